"""Fernet tokens with built-in Spark expressions.

A Fernet token is URL-safe base64 of

    0x80 | 8-byte big-endian epoch seconds | 16-byte IV | AES-128-CBC ciphertext | HMAC-SHA256

where the HMAC covers every byte before it.  Of the 32-byte key, bytes 0-15
sign and bytes 16-31 encrypt.  Both directions run inside the JVM:
``sha2`` builds the HMAC (RFC 2104), ``try_aes_decrypt``/``aes_encrypt`` do
the block cipher with PKCS#7 padding, and no row leaves the executor.

The key bytes become literals of the plan; :func:`redact_keys` hides them
from plan strings.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VERSION = b"\x80"
HMAC_BLOCK = 64
# Smallest token: version, time, IV, one cipher block and the HMAC.
MIN_TOKEN_BYTES = 1 + 8 + 16 + 16 + 32
# Token bytes that are not ciphertext: version, time, IV and HMAC.
OVERHEAD_BYTES = 1 + 8 + 16 + 32
# Largest epoch second that still maps to a timestamp (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799


def decode_key(fernet_key: str) -> bytes:
    """Raw bytes of a URL-safe base64 Fernet key; it must hold 32 bytes."""
    raw = base64.urlsafe_b64decode(fernet_key.strip().encode("ascii"))
    if len(raw) != 32:
        raise ValueError("a Fernet key holds exactly 32 bytes")
    return raw


def encode_key(raw: bytes) -> str:
    """URL-safe base64 text of a 32-byte key."""
    if len(raw) != 32:
        raise ValueError("a Fernet key holds exactly 32 bytes")
    return base64.urlsafe_b64encode(raw).decode("ascii")


def _pads(sign_key: bytes) -> tuple[bytes, bytes]:
    block = sign_key.ljust(HMAC_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in block), bytes(b ^ 0x5C for b in block)


def hmac_sha256(message: Column, sign_key: bytes) -> Column:
    """HMAC-SHA256 of a binary column as 32 raw bytes."""
    inner_pad, outer_pad = _pads(sign_key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def token_bytes(token: Column) -> Column:
    """Bytes of URL-safe base64 text, padding and outer white space optional; null when
    not base64."""
    # One pass finds the digits; the lambda binds them.  Empty when the text holds anything else.
    digits = F.regexp_extract(token, r"^\s*+([A-Za-z0-9_-]++)={0,2}\s*+\z", 1)

    def decoded(d: Column) -> Column:
        plain = F.replace(F.replace(d, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
        return F.when((d != "") & (F.octet_length(d) % 4 != 1), F.unbase64(plain))

    return F.element_at(F.transform(F.array(digits), decoded), 1)


def open_bytes(raw: Column, keys: Sequence[bytes]) -> Column:
    """Authenticate and decrypt the decoded bytes of a token under any of ``keys``.

    Returns the plaintext bytes, or null when the bytes are null or
    malformed, the version byte is wrong, the length is not whole cipher
    blocks, the HMAC matches no key, or the PKCS#7 padding is bad.  The
    token time is not checked against any clock (no expiry).  ``raw``
    should be a plain column (see :func:`token_bytes`), since it is
    referenced several times.
    """
    if not keys:
        raise ValueError("at least one key is needed")
    n = F.length(raw)
    shape_ok = (
        (n >= MIN_TOKEN_BYTES)
        & ((n - OVERHEAD_BYTES) % 16 == 0)
        & (raw.substr(F.lit(1), F.lit(1)) == F.lit(VERSION))
    )
    signed = raw.substr(F.lit(1), n - 32)
    mac = raw.substr(n - 31, F.lit(32))
    iv_and_cipher = raw.substr(F.lit(10), n - OVERHEAD_BYTES + 16)
    plain = None
    for key in keys:
        attempt = F.when(
            hmac_sha256(signed, key[:16]) == mac,
            F.try_aes_decrypt(iv_and_cipher, F.lit(key[16:]), F.lit("CBC"), F.lit("PKCS")),
        )
        plain = attempt if plain is None else F.coalesce(plain, attempt)
    return F.when(shape_ok, plain)


def token_time(raw: Column, plain: Column) -> Column:
    """The token's 8-byte big-endian time as a UTC timestamp, for opened tokens."""
    seconds = F.conv(F.hex(raw.substr(F.lit(2), F.lit(8))), 16, 10).try_cast("decimal(20,0)")
    return F.when(
        plain.isNotNull() & (seconds <= MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds.cast("bigint")),
    )


def _urlsafe_b64(binary: Column) -> Column:
    # base64 may break lines after 76 characters; the first replacement joins them.
    text = F.replace(F.base64(binary), F.lit("\r\n"), F.lit(""))
    return F.replace(F.replace(text, F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))


def seal_token(plaintext: Column, key: bytes, iv: Column | None = None, at: Column | None = None) -> Column:
    """Encrypt a binary column into a fresh Fernet token under ``key``.

    Each row gets its own random IV from ``aes_encrypt`` unless ``iv`` is
    given (tests only); either way ``aes_encrypt`` returns the IV followed by
    the ciphertext, which is exactly the middle of a token.  ``at`` is the token time, by default the time of
    the query.  The ciphertext is bound once through a lambda so that the
    HMAC signs exactly the bytes that end up in the token.
    """
    enc_key = F.lit(key[16:])
    if iv is None:
        cipher = F.aes_encrypt(plaintext, enc_key, F.lit("CBC"), F.lit("PKCS"))
    else:
        cipher = F.aes_encrypt(plaintext, enc_key, F.lit("CBC"), F.lit("PKCS"), iv)
    seconds = F.unix_seconds(F.current_timestamp()) if at is None else at.cast("bigint")
    header = F.concat(F.lit(VERSION), F.unhex(F.lpad(F.hex(seconds), 16, "0")))
    sign_key = key[:16]

    def assemble(c: Column) -> Column:
        signed = F.concat(header, c)
        return _urlsafe_b64(F.concat(signed, hmac_sha256(signed, sign_key)))

    return F.when(plaintext.isNotNull(), F.element_at(F.transform(F.array(cipher), assemble), 1))


def token_length(n_bytes: int) -> int:
    """Characters of a padded token for ``n_bytes`` of plaintext."""
    raw = OVERHEAD_BYTES + 16 * (n_bytes // 16 + 1)
    return 4 * ((raw + 2) // 3)


def redact_keys(spark: SparkSession, keys: Sequence[bytes]) -> None:
    """Hide key-derived literals from plan strings and the UI.

    Binary literals render as hex; the redaction regex matches the hex of
    the encryption halves and both HMAC pads of every key.
    """
    parts = []
    for key in keys:
        inner, outer = _pads(key[:16])
        for value in (key[16:], inner, outer):
            parts.append(value.hex())
            parts.append(value.hex().upper())
    current = spark.conf.get("spark.sql.redaction.string.regex", None)
    # Patterns are only ever added: earlier keys and the session's own stay hidden.
    new = [p for p in dict.fromkeys(parts) if p not in (current or "")]
    if new:
        spark.conf.set("spark.sql.redaction.string.regex", "|".join([current, *new] if current else new))
