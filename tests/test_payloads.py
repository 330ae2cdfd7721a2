"""Reading payload text in JSON or Python literal form."""

from loglake.operators.decode import parse_payloads

# Made-up payload texts for the test, in both quoting styles and broken forms.
TEXTS = [
    '{"user_id": "a", "record_id": 5, "detail": {"b": 1, "a": [true, null]}, "referrer": "x"}',
    "{'user_id': 'a', 'record_id': '5', 'name': \"O'Brien\", 'detail': None, 'ok': True}",
    "{'name': 'café', 'activity': 'view'}",
    '{"name": "\\u00e9t\\u00e9"}',
    '{"user_id": "a", "record_id": 5',
    "[1, 2]",
    "not a payload",
    '{"a": 1, "a": 2}',
    None,
]


def test_parse_both_forms(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, plaintext string")
    rows = {r.i: r for r in parse_payloads(df).select("i", "readable", "payload").collect()}
    assert [rows[i].readable for i in range(len(TEXTS))] == [True, True, True, True, False, False, False, True, False]
    first = rows[0].payload
    assert (first.user_id, first.record_id, first.detail) == ("a", "5", '{"b":1,"a":[true,null]}')
    second = rows[1].payload
    assert (second.record_id, second.name, second.detail) == ("5", "O'Brien", None)
    assert rows[2].payload.name == "café"
    assert rows[3].payload.name == "été"
    assert rows[4].payload is None


def test_python_helper_only_sees_non_json_rows(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "plaintext string")
    plan = parse_payloads(df)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
