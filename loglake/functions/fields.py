"""Compact encodings of the payload fields, and their inverses.

Each function maps a column to a column with built-in expressions only, so
the work stays inside whole-stage code generation on the executors.

* user ids: 64 hex digits become 44 characters, each 32-digit half written
  as 16 bytes of URL-safe base64 without padding;
* methods: ``GET`` is 1, ``POST`` is 2, anything else 0;
* url paths: the six known segments become the digits 0-5;
* event times: ``YYYY-MM-DDTHH:MM:SS.fffZ`` loses its century and
  punctuation (``yyMMddHHmmss``, optionally followed by the fraction).

Codecs that can meet input they cannot map take ``on_error``: ``"null"``
(the default, so reports and quarantines can count such rows) or
``"fail"``, which stops the query at the first such value.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column
from pyspark.sql import functions as F

# The method codes: GET is 1, POST is 2; every other verb is stored as 0.
METHOD_CODES = {"GET": 1, "POST": 2}

# The url path dictionary: segment words and their codes.
URL_SEGMENTS = ["api", "users", "products", "data", "product", "log"]

HEX64 = "^[0-9a-fA-F]{64}$"
B64_HALF = "^[A-Za-z0-9_-]{22}$"


def _checked(value: Column, source: Column, on_error: str, what: str) -> Column:
    """``value``, or for a non-null ``source`` that gives null: null with
    ``on_error="null"``, a failed query with ``on_error="fail"``."""
    if on_error == "null":
        return value
    if on_error != "fail":
        raise ValueError("on_error is 'null' or 'fail'")
    return F.when(source.isNotNull() & value.isNull(), F.raise_error(F.lit(f"invalid {what}"))).otherwise(value)


def _b64_half(hex32: Column) -> Column:
    # 16 bytes give 24 base64 characters ending in '=='; dropping the padding
    # (and any line break) leaves 22.
    return F.translate(F.base64(F.unhex(hex32)), "+/=\r\n", "-_")


def user_id_ok(user_id: Column) -> Column:
    """True for exactly 64 hex digits, either case; false otherwise, null included."""
    return F.coalesce(user_id.rlike(HEX64), F.lit(False))


def compact_user_id(user_id: Column, on_error: str = "null") -> Column:
    """44-character compact form of a 64-hex id (any case); null otherwise."""
    value = F.when(
        user_id_ok(user_id),
        F.concat(_b64_half(F.substring(user_id, 1, 32)), _b64_half(F.substring(user_id, 33, 32))),
    )
    return _checked(value, user_id, on_error, "user id")


def compact_user_id_text(user_id: str) -> str:
    """The compact form of one 64-hex id, for building filters on the driver."""
    raw = bytes.fromhex(user_id.strip())
    if len(raw) != 32:
        raise ValueError("a user id is 64 hex digits")
    halves = (raw[:16], raw[16:])
    return "".join(base64.urlsafe_b64encode(h).decode("ascii").rstrip("=") for h in halves)


def _hex_half(b64_22: Column) -> Column:
    raw = F.try_to_binary(F.concat(F.translate(b64_22, "-_", "+/"), F.lit("==")), F.lit("base64"))
    # Only canonical text restores: the last character may carry just two
    # significant bits, so re-encoding must give the same 22 characters.
    canonical = _b64_half(F.hex(raw)) == b64_22
    return F.when((F.length(raw) == 16) & canonical, F.lower(F.hex(raw)))


def restore_user_id(compact: Column, on_error: str = "null") -> Column:
    """64 lowercase hex digits from a 44-character compact id; null otherwise."""
    first, second = F.substring(compact, 1, 22), F.substring(compact, 23, 22)
    shape = (F.length(compact) == 44) & first.rlike(B64_HALF) & second.rlike(B64_HALF)
    value = F.when(shape, F.concat(_hex_half(first), _hex_half(second)))
    return _checked(value, compact, on_error, "compact user id")


def encode_method(method: Column) -> Column:
    """1 for exactly ``GET``, 2 for exactly ``POST``, else 0 (never null)."""
    expr = F.lit(0)
    for verb, code in reversed(list(METHOD_CODES.items())):
        expr = F.when(method == verb, F.lit(code)).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("int")


def decode_method(code: Column, on_error: str = "null") -> Column:
    """The verb for codes 1 and 2; null for 0 (any other verb), and for
    unknown codes null or, with ``on_error="fail"``, a failed query."""
    expr = F.lit(None).cast("string")
    for verb, value in METHOD_CODES.items():
        expr = F.when(code == value, F.lit(verb)).otherwise(expr)
    return _checked(expr, F.when(code != 0, code), on_error, "method code")


def url_parts(url: Column) -> Column:
    """The non-empty '/'-separated parts of a path."""
    return F.filter(F.split(url, "/"), lambda p: p != "")


def _segment_code(part: Column) -> Column:
    expr = F.lit(None).cast("string")
    for code, word in reversed(list(enumerate(URL_SEGMENTS))):
        expr = F.when(part == word, F.lit(str(code))).otherwise(expr)
    return expr


def _segment_word(part: Column) -> Column:
    expr = F.lit(None).cast("string")
    for code, word in reversed(list(enumerate(URL_SEGMENTS))):
        expr = F.when(part == str(code), F.lit(word)).otherwise(expr)
    return expr


def is_known_segment(part: Column) -> Column:
    """True when a path part is one of the six dictionary words (case-sensitive)."""
    return part.isin(URL_SEGMENTS)


def url_ok(url: Column) -> Column:
    """True when every non-empty part of a non-null path is a known segment."""
    return F.coalesce(url.isNotNull() & F.forall(url_parts(url), is_known_segment), F.lit(False))


def encode_url(url: Column, on_error: str = "null") -> Column:
    """Codes of the path's parts joined by '/'; null when any part is unknown."""
    value = F.when(url_ok(url), F.array_join(F.transform(url_parts(url), _segment_code), "/"))
    return _checked(value, url, on_error, "url path")


def decode_url(code: Column, on_error: str = "null") -> Column:
    """Path words for a coded url, without outer slashes; null on unknown codes."""
    words = F.transform(url_parts(code), _segment_word)
    value = F.when(F.forall(words, lambda w: w.isNotNull()), F.array_join(words, "/"))
    return _checked(value, code, on_error, "coded url")


def compact_time_fraction(in_date: Column) -> Column:
    """Every ASCII digit after the first two characters (century dropped)."""
    return F.regexp_replace(F.substring(in_date, 3, 1 << 30), "[^0-9]", "")


def compact_time_seconds(in_date: Column) -> Column:
    """The ASCII digits among characters 3-19: ``yyMMddHHmmss`` for ISO text."""
    return F.regexp_replace(F.substring(in_date, 3, 17), "[^0-9]", "")


def parse_compact_time(compact: Column, on_error: str = "null") -> Column:
    """UTC timestamp of exactly 12 digits ``yyMMddHHmmss`` (year 20yy), else null.

    Assumes a UTC session time zone (see :func:`loglake.session.use_utc`).
    """
    value = F.when(
        compact.rlike("^[0-9]{12}$"),
        F.try_to_timestamp(F.concat(F.lit("20"), compact), F.lit("yyyyMMddHHmmss")),
    )
    return _checked(value, compact, on_error, "compact time")


def compact_time_ok(compact: Column) -> Column:
    """True when ``compact`` is 12 digits forming a real UTC time of year 20yy."""
    return F.coalesce(parse_compact_time(compact).isNotNull(), F.lit(False))


def hour_columns(compact: Column) -> list[Column]:
    """year ('20'+yy), month, day and hour as text, straight from the digits."""
    return [
        F.concat(F.lit("20"), F.substring(compact, 1, 2)).alias("year"),
        F.substring(compact, 3, 2).alias("month"),
        F.substring(compact, 5, 2).alias("day"),
        F.substring(compact, 7, 2).alias("hour"),
    ]


def stored_hour_columns() -> list[Column]:
    """The hour columns as read back from directory names.  Those hold no empty text,
    which a too short time gives: it reads as null beside a year."""
    later = [F.when(F.col("year").isNotNull(), F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("month", "day", "hour")]
    return [F.col("year"), *later]


def restore_time(compact: Column) -> Column:
    """ISO text rebuilt by position with century 20, without validation."""
    def piece(start: int, length: int) -> Column:
        return F.substring(compact, start, length)

    return F.concat(
        F.lit("20"), piece(1, 2), F.lit("-"), piece(3, 2), F.lit("-"), piece(5, 2),
        F.lit("T"), piece(7, 2), F.lit(":"), piece(9, 2), F.lit(":"), piece(11, 2),
        F.lit("."), F.substring(compact, 13, 1 << 30), F.lit("Z"),
    )


ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"


def parse_iso_time(in_date: Column) -> Column:
    """UTC timestamp of strict ``yyyy-MM-ddTHH:mm:ss.F{1,6}Z`` text, else null."""
    return F.when(
        in_date.rlike(ISO_PATTERN),
        F.try_to_timestamp(in_date, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (with fraction) as a timestamp, to the microsecond."""
    return F.timestamp_micros(F.round(seconds * 1_000_000).cast("bigint"))


def minute_label(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """``yyMMddHHmm`` of epoch seconds as wall-clock time in ``tz``, truncated."""
    ts = F.timestamp_seconds(F.floor(epoch_seconds).cast("bigint"))
    return F.date_format(F.from_utc_timestamp(ts, tz), "yyMMddHHmm")


def event_hour(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The UTC hour as a timestamp from the four text directory columns."""
    return F.try_to_timestamp(F.concat(year, month, day, hour), F.lit("yyyyMMddHH"))
