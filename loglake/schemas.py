"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("recordId", T.LongType()),
        T.StructField("ArrivalTimeStamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ]
)

# An envelope as it appears inside a JSON array (landed file or archive).
ENVELOPE_ELEMENT = T.StructType(
    [
        T.StructField("recordId", T.LongType()),
        T.StructField("ArrivalTimeStamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ]
)

FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ARCHIVES = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

HOUR_COLUMNS = ["year", "month", "day", "hour"]

# The eight payload keys, in the order the API server writes them.
PAYLOAD_KEYS = ["user_id", "record_id", "activity", "url", "method", "name", "inDate", "detail"]

# Every payload key read as text: numbers, booleans and nested values keep
# their JSON spelling, strings are unquoted.
PAYLOAD_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS])

COMPACT_FIELDS = ["user_id", "record_id", "activity", "url", "method", "name", "inDate", "detail"]

LAKE_ROWS = T.StructType(
    [
        T.StructField("range_name", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("method", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("inDate", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

FERNET_KEYS = T.StructType(
    [
        T.StructField("key_id", T.LongType()),
        T.StructField("fernet_key", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Rejected envelopes with the first check that each failed.
QUARANTINE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("recordId", T.LongType()),
        T.StructField("ArrivalTimeStamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ]
)
