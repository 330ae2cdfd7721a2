"""Fernet tokens built from Spark expressions, against a known token and
Python's hmac module, in both directions."""

import base64
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from loglake.functions.fernet import open_bytes, seal_token, token_bytes, token_length, token_time

# Test key: the bytes 0 to 31; it guards nothing.
KEY = bytes(range(32))
IV = bytes.fromhex("1f1e1d1c1b1a19181716151413121110")
TIME = 1679062085
KNOWN = "gAAAAABkFHRFHx4dHBsaGRgXFhUUExIREF9FwyYl5tqzn-CKM6a6ZXCTMSOS9B3IPUQTv_xKHos5dA5gyl9Hjg02bw1wYEqehg=="


def _open(spark, tokens, keys=(KEY,)):
    df = spark.createDataFrame([(t,) for t in tokens], "data string")
    raw = df.select("data", token_bytes(F.col("data")).alias("raw"))
    opened = raw.select("raw", open_bytes(F.col("raw"), list(keys)).alias("plaintext"))
    rows = opened.select(
        F.col("plaintext").isNotNull().alias("valid"), "plaintext",
        token_time(F.col("raw"), F.col("plaintext")).alias("token_time"),
    ).collect()
    return rows


def test_known_token_opens(spark):
    (out,) = _open(spark, [KNOWN])
    assert out.valid and bytes(out.plaintext) == b"hello"
    assert int(out.token_time.timestamp()) == TIME


def test_known_token_is_rebuilt_with_fixed_iv_and_time(spark):
    df = spark.createDataFrame([(b"hello",)], "p binary")
    token = df.select(seal_token(F.col("p"), KEY, iv=F.lit(IV), at=F.lit(TIME)).alias("t")).first().t
    assert token == KNOWN


def _flip(token: str, index: int) -> str:
    raw = bytearray(base64.urlsafe_b64decode(token))
    raw[index] ^= 1
    return base64.urlsafe_b64encode(bytes(raw)).decode()


def test_tampering_is_rejected(spark):
    raw_len = len(base64.urlsafe_b64decode(KNOWN))
    # Made-up corruptions of the known token for the test.
    tampered = [
        _flip(KNOWN, 10),  # IV
        _flip(KNOWN, 30),  # ciphertext
        _flip(KNOWN, raw_len - 1),  # HMAC
        _flip(KNOWN, 0),  # version byte
        KNOWN[:-8],  # truncated
        KNOWN[:20] + "!" + KNOWN[21:],  # not base64
        "",
        None,
    ]
    assert [o.valid for o in _open(spark, tampered)] == [False] * len(tampered)
    assert not _open(spark, [KNOWN], keys=[bytes(32)])[0].valid


def test_outer_space_and_missing_padding_are_accepted(spark):
    outs = _open(spark, ["  " + KNOWN + "\n", KNOWN.rstrip("=")])
    assert all(o.valid for o in outs)


def test_second_key_opens_tokens_of_a_rotated_key(spark):
    assert _open(spark, [KNOWN], keys=[bytes(32), KEY])[0].valid


@pytest.mark.parametrize("n", [0, 5, 16, 300])
def test_round_trip_lengths_and_hmac(spark, n):
    plain = bytes((7 * i) % 256 for i in range(n))
    df = spark.createDataFrame([(plain,), (plain,)], "p binary")
    tokens = [r.t for r in df.select(seal_token(F.col("p"), KEY).alias("t")).collect()]
    assert tokens[0] != tokens[1], "each row gets its own IV"
    for t in tokens:
        assert len(t) == token_length(n) and "\n" not in t
        raw = base64.urlsafe_b64decode(t)
        expect = hmac.new(KEY[:16], raw[:-32], hashlib.sha256).digest()
        assert raw[-32:] == expect
    outs = _open(spark, tokens)
    assert all(o.valid and bytes(o.plaintext) == plain for o in outs)


def test_key_text_round_trips():
    from loglake.functions.fernet import decode_key, encode_key

    assert decode_key(encode_key(KEY)) == KEY
    with pytest.raises(ValueError):
        encode_key(KEY[:16])
