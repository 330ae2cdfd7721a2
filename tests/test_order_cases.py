"""Order and replay cases on hand-made envelopes, end to end.

Every payload here is made up for the test and sealed with a test key.
"""

from pyspark.sql import functions as F

from loglake.functions import fields
from loglake.operators import batching, decode
from loglake.plans import envelope_reports, lake_jobs
from tests.envelopes import envelopes_at

KEY = bytes(range(32, 64))  # test key, guards nothing


CASES = {
    1: ["2023-03-17T14:00:00.000Z", "2023-03-17T14:30:00.000Z"],  # one hour
    2: ["2023-03-17T14:59:00.000Z", "2023-03-17T15:00:00.000Z"],  # boundary
    3: ["2023-03-17T14:00:00.000Z", "2023-03-17T15:00:00.000Z", "2023-03-17T14:30:00.000Z"],  # hour returns
    4: ["2023-03-17T14:00:00.000Z", "2023-03-17T15:00:00.000Z", "2023-03-17T16:00:00.000Z"],  # three hours
    5: ["2023-03-17T14:00:00.000Z", "2023-03-18T14:00:00.000Z"],  # same hour, next day
    6: ["2023-03-17T14:30:00.000Z", "2023-03-17T14:10:00.000Z"],  # out of order
    7: ["2023-03-17T14:00:%02d.000Z" % (i % 60) for i in range(250)],  # long batch
}


def _classified(spark, batches):
    return decode.classify(decode.decode_envelopes(envelopes_at(spark, KEY, batches), [KEY]), "fraction")


def _by_batch(rows, *cols):
    out = {}
    for r in rows:
        out.setdefault(r.batch_id, []).append(tuple(r[c] for c in cols))
    return {b: sorted(v) for b, v in out.items()}


def test_runs_slices_and_names(spark):
    classified = _classified(spark, CASES)
    assert classified.where("reason IS NOT NULL").count() == 0
    digits = decode.positions_by_batch(
        classified.select("batch_id", "pos", fields.compact_time_fraction(
            F.col("payload.inDate")).alias("c"))
    )
    hour_runs = batching.run_numbers(digits, F.substring("c", 7, 2)).collect()
    runs = {b: max(s for _, s in v) + 1 for b, v in _by_batch(hour_runs, "pos", "segment_no").items()}
    assert runs == {1: 1, 2: 2, 3: 3, 4: 3, 5: 1, 6: 1, 7: 1}

    archive = envelope_reports.segment_rows(classified).collect()
    segments = {b: len({s for _, s, _ in v}) for b, v in _by_batch(archive, "pos", "segment_no", "archive_name").items()}
    assert segments == {1: 1, 2: 2, 3: 3, 4: 3, 5: 2, 6: 1, 7: 1}
    names = {r.archive_name for r in archive if r.batch_id == 6}
    assert names == {"20230317141000000"}  # the last row by position, not the latest time
    assert sum(1 for r in archive if r.batch_id == 7) == 250  # nothing beyond 100 is lost

    compact = decode.positions_by_batch(decode.compact_rows(classified))
    ranges = {(r.batch_id, r.slice): r.range_name for r in lake_jobs.range_slices(compact).collect()}
    assert ranges[(6, "head")] == "230317143000~230317141000"
    assert (1, "rest") not in ranges
    assert {k for k in ranges if k[0] == 3} == {(3, "head"), (3, "rest")}
    slices = _by_batch(lake_jobs.range_slices(compact).collect(), "pos", "slice")
    assert slices[3] == [(0, "head"), (1, "rest"), (2, "head")]
    assert slices[2] == [(0, "head"), (1, "rest")]
    assert [s for _, s in slices[4]].count("rest") == 2


def test_each_row_is_filed_under_its_own_hour(spark, scratch_dir):
    classified_env = envelopes_at(spark, KEY, {4: CASES[4]})
    lake_jobs.compact_log(classified_env, [KEY], f"{scratch_dir}/t", f"{scratch_dir}/q")
    table = lake_jobs.read_compact_table(spark, f"{scratch_dir}/t")
    assert sorted(r.hour for r in table.collect()) == ["14", "15", "16"]


def test_replay_and_late_batches(spark, scratch_dir):
    a = envelopes_at(spark, KEY, {11: CASES[1]})
    b = envelopes_at(spark, KEY, {12: ["2023-03-17T14:45:00.000Z"]})
    late = envelopes_at(spark, KEY, {13: ["2023-03-07T14:45:00.000Z"]})  # ten days old
    t, q = f"{scratch_dir}/t", f"{scratch_dir}/q"
    lake_jobs.compact_log(a, [KEY], t, q)
    lake_jobs.compact_log(b, [KEY], t, q)
    lake_jobs.compact_log(b, [KEY], t, q)
    lake_jobs.compact_log(late, [KEY], t, q)
    rows = lake_jobs.read_compact_table(spark, t).collect()
    assert sorted((r.batch_id, r.pos) for r in rows) == [(11, 0), (11, 1), (12, 0), (13, 0)]
    assert {r.day for r in rows if r.batch_id == 13} == {"07"}


def test_empty_input_gives_empty_output(spark, scratch_dir):
    empty = spark.createDataFrame(
        [], "batch_id long, pos int, landed_at timestamp, recordId long, ArrivalTimeStamp double, data string")
    classified = decode.classify(decode.decode_envelopes(empty, [KEY]), "fraction")
    assert envelope_reports.segment_rows(classified).count() == 0
