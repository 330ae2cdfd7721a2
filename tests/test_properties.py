"""Properties: results do not depend on input partitioning, and the compact
codecs invert each other on generated values."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglake.functions import fields
from loglake.operators import decode
from loglake import schemas
from loglake.plans import envelope_reports, inputs
from loglake.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_archive_segments_ignore_input_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    keys = inputs.keys(spark, root)
    env = read_table(spark, root, "envelopes")
    shuffled = env.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))

    def segments(df):
        rows = envelope_reports.segment_rows(decode.classify(decode.decode_envelopes(df, keys), "fraction"))
        return rows.select("batch_id", "pos", "segment_no", "archive_name", *schemas.COMPACT_FIELDS)

    assert _rows(segments(env)) == _rows(segments(shuffled))


SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.text(alphabet="0123456789abcdefABCDEF", min_size=64, max_size=64), min_size=1, max_size=8))
def test_user_ids_round_trip(spark, hexes):
    df = spark.createDataFrame([(h,) for h in hexes], "h string")
    out = df.select("h", fields.restore_user_id(fields.compact_user_id(F.col("h"))).alias("b")).collect()
    assert all(r.b == r.h.lower() for r in out)


WORDS = ["api", "users", "products", "data", "product", "log"]


@SLOW
@given(st.lists(st.lists(st.sampled_from(WORDS + [""]), max_size=6), min_size=1, max_size=8))
def test_known_paths_round_trip(spark, paths):
    urls = ["/" + "/".join(p) for p in paths]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    out = df.select("u", fields.decode_url(fields.encode_url(F.col("u"))).alias("back")).collect()
    assert all(r.back == "/".join(x for x in r.u.split("/") if x) for r in out)


@SLOW
@given(st.lists(st.text(alphabet=string.ascii_letters + "/?=", max_size=20), min_size=1, max_size=8))
def test_unknown_segments_never_encode(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    out = df.select("u", fields.encode_url(F.col("u")).alias("code")).collect()
    for r in out:
        parts = [x for x in r.u.split("/") if x]
        known = all(x in WORDS for x in parts)
        assert (r.code is not None) == known


_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)
_VALUES = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), _TEXT)
_PAYLOADS = st.fixed_dictionaries(
    {k: _VALUES for k in ["user_id", "record_id", "activity", "url", "method", "name", "inDate"]},
    optional={"detail": st.dictionaries(_TEXT, _VALUES, max_size=3), "referrer": _TEXT},
)


@SLOW
@given(st.lists(_PAYLOADS, min_size=1, max_size=6))
def test_python_literal_and_json_read_alike(spark, payloads):
    import json

    from loglake.operators.decode import parse_payloads

    # Generated payloads, written both as a Python repr and as JSON.
    texts = [(i, repr(p), json.dumps(p, ensure_ascii=bool(i % 2))) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(texts, "i int, a string, b string")
    lit = parse_payloads(df.withColumnRenamed("a", "plaintext")).select("i", "readable", "payload")
    js = parse_payloads(df.withColumnRenamed("b", "plaintext")).select("i", "readable", "payload")
    got_a = {r.i: (r.readable, r.payload) for r in lit.collect()}
    got_b = {r.i: (r.readable, r.payload) for r in js.collect()}
    assert got_a == got_b
    assert all(readable for readable, _ in got_a.values())
