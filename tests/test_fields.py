"""Compact field codecs on hand-made values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglake.functions import fields


def _one(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r.o for r in df.select(fn(F.col("v")).alias("o")).collect()]


HEX = "2c624232cdd221771294dfbb310aca000a0df6ac8b66b696d90ef06fdefb64a3"
COMPACT = "LGJCMs3SIXcSlN-7MQrKAACg32rItmtpbZDvBv3vtkow"


def test_user_ids(spark):
    assert _one(spark, fields.compact_user_id, [HEX, HEX.upper(), "f" * 64, HEX[:63], "z" * 64, None, " " + HEX]) == [
        COMPACT, COMPACT, "_____________________w_____________________w", None, None, None, None,
    ]
    assert _one(spark, fields.restore_user_id, [COMPACT, "_" * 44, COMPACT[:43], None]) == [HEX, None, None, None]


def test_user_id_round_trip_law(spark):
    hexes = [f"{i:064x}" for i in (0, 1, 2**255 + 12345, 2**256 - 1)]
    df = spark.createDataFrame([(h,) for h in hexes], "h string")
    back = df.select(fields.restore_user_id(fields.compact_user_id(F.col("h"))).alias("b")).collect()
    assert [r.b for r in back] == hexes


def test_methods(spark):
    assert _one(spark, fields.encode_method, ["GET", "POST", "DELETE", "get", " Post", None]) == [1, 2, 0, 0, 0, 0]
    assert _one(spark, fields.decode_method, [1, 2, 0, 7, None], "int") == ["GET", "POST", None, None, None]


def test_urls(spark):
    got = _one(spark, fields.encode_url, ["/api//products/product/", "/", "/api/cart", "/api/users?x=1", None])
    assert got == ["0/2/4", "", None, None, None]
    assert _one(spark, fields.decode_url, ["0/2/4", "", "6", "01", "0//1", None]) == [
        "api/products/product", "", None, None, "api/users", None,
    ]


def test_times(spark):
    values = ["2023-03-17T14:08:05.123Z", "2023-03-17T14:08:05.123456Z", "2023-03-17T14:08:05Z",
              "1999-12-31T23:59:59.000Z", "2026-02-25T14:08:05.123+09:00", "yesterday", None]
    assert _one(spark, fields.compact_time_fraction, values) == [
        "230317140805123", "230317140805123456", "230317140805", "991231235959000", "2602251408051230900", "", None,
    ]
    assert _one(spark, fields.compact_time_seconds, values) == [
        "230317140805", "230317140805", "230317140805", "991231235959", "260225140805", "", None,
    ]
    assert _one(spark, fields.restore_time, ["230317140805123", "260217140805", "991231235959000", None]) == [
        "2023-03-17T14:08:05.123Z", "2026-02-17T14:08:05.Z", "2099-12-31T23:59:59.000Z", None,
    ]


def test_parse_times(spark):
    got = _one(spark, fields.parse_compact_time, ["230317140805", "231317140805", "23031714080", "260229000000", None])
    assert got == [dt.datetime(2023, 3, 17, 14, 8, 5), None, None, None, None]
    iso = ["2023-03-17T14:08:05.1Z", "2023-03-17T14:08:05.123456Z", "2023-03-17T14:08:05Z",
           "2023-03-17T14:08:05.1234567Z", "2023-03-17T14:08:05.123+09:00", "2023-3-17T14:08:05.1Z",
           " 2023-03-17T14:08:05.1Z"]
    assert _one(spark, fields.parse_iso_time, iso) == [
        dt.datetime(2023, 3, 17, 14, 8, 5, 100000), dt.datetime(2023, 3, 17, 14, 8, 5, 123456),
        None, None, None, None, None,
    ]


@pytest.mark.parametrize("tz,label", [("UTC", "2303171408"), ("Asia/Seoul", "2303172308")])
def test_minute_labels(spark, tz, label):
    assert _one(spark, lambda c: fields.minute_label(c, tz), [1679062085.123, None], "double") == [label, None]


@pytest.mark.parametrize(
    "fn,good,bad,type_",
    [
        (fields.encode_url, "/api/users", "/api/cart", "string"),
        (fields.compact_user_id, HEX, HEX[:63], "string"),
        (fields.decode_method, 1, 7, "int"),
        (fields.parse_compact_time, "230317140805", "231317140805", "string"),
    ],
)
def test_fail_mode_stops_at_bad_values(spark, fn, good, bad, type_):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    assert _one(spark, lambda c: fn(c, on_error="fail"), [good, None], type_)[1] is None
    with pytest.raises((PySparkException, Py4JJavaError)):
        _one(spark, lambda c: fn(c, on_error="fail"), [good, bad], type_)


def test_driver_side_compact_id_matches_the_column(spark):
    assert fields.compact_user_id_text(HEX) == COMPACT
    assert fields.compact_user_id_text(HEX.upper()) == COMPACT
