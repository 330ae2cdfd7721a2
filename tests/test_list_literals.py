"""Lists written as JSON or as Python literals, read in the JVM where possible."""

import ast
import json

import pytest
from pyspark.sql import functions as F

from loglake.functions.literal import plain_list_text
from loglake.sources.envelope_arrays import literal_or_json_arrays
from loglake.sources.tables import read_table

# Made-up bodies, some corrupted on purpose.
BODIES = [
    "[]", " [ ] \n", "[{'recordId': 1, 'ArrivalTimeStamp': 1.5, 'data': 'None True \\\\ \"x\" [False]'}]",
    '[{"recordId": None, "ArrivalTimeStamp": None, "data": "it\'s None"}, {\'data\': None}, True, None]',
    r"[{'recordId': 2, 'data': 'it\'s \x41'}]", r"[{'recordId': 3, 'data': 'é\n'}]",
    "[{'recordId': 4, 'data': 'cut", "[{'recordId': 4}, {'data']", "{'recordId': 5}", "", "[None",
    "[NaN]", "[{'recordId': NoneTrue}]", "[{'recordId': 6,},]", '[{"recordId": 7, "data": "None"}]', None,
]


def _python(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        try:
            value = ast.literal_eval((text or "").strip())
        except (ValueError, SyntaxError):
            return None
    try:
        json.dumps(value, allow_nan=False)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _typed(element):
    element = element if isinstance(element, dict) else {}
    return element.get("recordId"), element.get("ArrivalTimeStamp"), element.get("data")


def test_lists_read_as_python_reads_them(spark):
    df = spark.createDataFrame(list(enumerate(BODIES)), "i int, body string")
    got = sorted((r.i, -1 if r.pos is None else r.pos, r.recordId, r.ArrivalTimeStamp, r.data)
                 for r in literal_or_json_arrays(df, "body").collect())
    want = []
    for i, text in enumerate(BODIES):
        value = _python(text)
        elements = [(-1, None)] if value is None else list(enumerate(value))
        want += [(i, pos, *_typed(e)) for pos, e in elements]
    assert got == want


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_stored_archives_need_no_python(spark, data_dir, store):
    archives = read_table(spark, f"{data_dir}/{store}", "archives").where("body IS NOT NULL")
    plain = archives.select("body", F.from_json(plain_list_text(F.col("body")), "array<string>").alias("read"))
    left = plain.where("read IS NULL").collect()
    assert all(_python(r.body) is None or "\\" in r.body for r in left)
    assert len(left) < archives.count() / 10
