"""Values of decrypted payloads, read as text and typed, against plain Python.

The payloads are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from loglake.functions.fernet import decode_key, encode_key, seal_token
from loglake.plans import envelope_reports, lake_jobs

KEY = bytes(range(32))
NUMBERS = '{"x":[1.10,-0,1e-05,12345678901234567.89,1234567890123456789],"y":"7.0"}'
PAYLOADS = [
    f'{{"user_id": "u", "record_id": 12, "activity": "view 1.50", "url": null, "method": true, "name": "a\\"1.10", "detail": {NUMBERS}}}',
    '{"record_id":1.10,"inDate":1e-05,"detail":1234567890123456789,"extra":1}',
    '{"record_id":"34","detail":"1.10","name":[1, 2.50]}',
    "{'record_id': '5x', 'name': \"it's\", 'detail': {'a': None, 'b': True}}",
    '{"record_id":99999999999999999999}',
    '{"record_id": 1',
    "[1]",
]
# What each column holds for the payloads above.
TEXTS = {
    "user_id": ["u", None, None, None, None, None, None],
    "record_id": ["12", "1.10", "34", "5x", "99999999999999999999", None, None],
    "activity": ["view 1.50", None, None, None, None, None, None],
    "url": [None] * 7,
    "method": ["true", None, None, None, None, None, None],
    "name": ['a"1.10', None, "[1,2.50]", "it's", None, None, None],
    "inDate": [None, "1e-05", None, None, None, None, None],
    "detail": [NUMBERS, "1234567890123456789", "1.10", '{"a":null,"b":true}', None, None, None],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("payloads"))
    rows = [(1, i, i, float(i), text) for i, text in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows + rows[:2], "batch_id long, pos int, recordId long, ArrivalTimeStamp double, text string")
    df = df.select("batch_id", "pos", F.current_timestamp().alias("landed_at"), "recordId", "ArrivalTimeStamp",
                   seal_token(F.encode("text", "UTF-8"), KEY).alias("data"))
    df.write.parquet(f"{root}/envelopes.parquet")
    keys = spark.createDataFrame([(1, encode_key(KEY))], "key_id long, fernet_key string")
    keys.withColumn("created_at", F.current_timestamp()).write.parquet(f"{root}/fernet_keys.parquet")
    assert decode_key(encode_key(KEY)) == KEY
    return root


def test_fields_as_text(spark, store):
    rows = sorted(envelope_reports.flatten_payload(spark, store).collect(), key=lambda r: r.pos)
    assert {c: [r[c] for r in rows] for c in TEXTS} == TEXTS


def test_fields_typed(spark, store):
    rows = sorted(envelope_reports.parse_payload(spark, store).collect(), key=lambda r: r.pos)
    assert [r.readable for r in rows] == [True] * 5 + [False] * 2
    assert [r.record_id for r in rows] == [12, None, 34, None, None, None, None]
    for column in TEXTS.keys() - {"record_id"}:
        assert [r[column] for r in rows] == TEXTS[column]
    assert [(r.recordId, r.ArrivalTimeStamp) for r in rows] == [(i, float(i)) for i in range(7)]


def test_compact_payloads_keep_numbers(spark):
    df = spark.createDataFrame([(PAYLOADS[0], "U", "0", 0, "26")], "payload_json string, user_id string, url string, method int, inDate string")
    text = lake_jobs.with_payload_maps(df).select(lake_jobs.compact_payload_json()).first()[0]
    assert f'"detail":{NUMBERS}' in text and json.loads(text)["name"] == 'a"1.10'
