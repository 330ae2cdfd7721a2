"""Writing a batch or dataset again leaves exactly its new version."""

from pyspark.sql import functions as F

from loglake.plans import lake_jobs
from loglake.sinks.units import read_units, write_units
from tests.envelopes import envelopes_at

KEY, OTHER_KEY = bytes(range(32)), bytes(range(32, 64))  # test keys, guard nothing
TWO_HOURS = ["2023-03-17T14:05:00.000Z", "2023-03-17T15:05:00.000Z"]
ONE_HOUR = ["2023-03-17T14:05:00.000Z", "2023-03-17T14:06:00.000Z", "2023-03-17T14:07:00.000Z"]


def _compact(spark, batches):
    from loglake.operators import decode

    return decode.compact_rows(decode.classify(decode.decode_envelopes(envelopes_at(spark, KEY, batches), [KEY])))


def test_units_with_null_keys_and_without_rows(spark, scratch_dir):
    schema = "unit string, part string, n long"
    path = f"{scratch_dir}/table"

    def write(rows, units=None):
        units = None if units is None else spark.createDataFrame([(u,) for u in units], "unit string")
        write_units(spark.createDataFrame(rows, schema), path, ["part"], "unit", units)
        table = read_units(spark, path, spark.createDataFrame([], schema).schema, "unit")
        return sorted((r.unit or "", r.part, r.n) for r in table.collect())

    assert write([("a", "x", 1), ("a", "y", 2), (None, "x", 3)]) == [("", "x", 3), ("a", "x", 1), ("a", "y", 2)]
    assert write([(None, "y", 4)]) == [("", "y", 4), ("a", "x", 1), ("a", "y", 2)]
    assert write([("a", "x", 5), ("a", "x", 5)]) == [("", "y", 4), ("a", "x", 5), ("a", "x", 5)]
    assert write([], ["a"]) == [("", "y", 4)]


def test_rows_of_an_unfinished_write_are_not_read(spark, scratch_dir):
    schema = "unit string, n long"
    path = f"{scratch_dir}/table"
    write_units(spark.createDataFrame([("a", 1)], schema), path, [], "unit")
    spark.createDataFrame([("a", 2)], schema).write.parquet(f"{path}/rows/version=1")  # never committed
    table = read_units(spark, path, spark.createDataFrame([], schema).schema, "unit")
    assert [(r.unit, r.n) for r in table.collect()] == [("a", 1)]


def test_a_dataset_published_with_fewer_hours(spark, scratch_dir):
    path = f"{scratch_dir}/lake"
    for times in (TWO_HOURS, ONE_HOUR):
        lake_jobs.publish_lake(_compact(spark, {1: times}).withColumn("range_name", F.lit("r")), path)
    assert [r.hour for r in lake_jobs.read_lake(spark, path).collect()] == ["14"] * 3


def test_a_batch_staged_and_landed_again(spark, scratch_dir):
    for times in (TWO_HOURS, ONE_HOUR):
        lake_jobs.stage_ranges(_compact(spark, {1: times, 2: TWO_HOURS}), f"{scratch_dir}/stage")
        lake_jobs.land_raw(envelopes_at(spark, KEY, {1: times, 2: TWO_HOURS}), f"{scratch_dir}/raw")
    want = [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    for back in (lake_jobs.read_staged(spark, f"{scratch_dir}/stage"), lake_jobs.read_raw(spark, f"{scratch_dir}/raw")):
        assert sorted((r.batch_id, r.pos) for r in back.collect()) == want


def test_a_load_with_the_right_key_empties_the_quarantine(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    envelopes = envelopes_at(spark, KEY, {1: TWO_HOURS})
    counts = []
    for key in (OTHER_KEY, KEY, OTHER_KEY):
        lake_jobs.compact_log(envelopes, [key], table, quarantine)
        counts.append((lake_jobs.read_compact_table(spark, table).count(),
                       lake_jobs.read_quarantine(spark, quarantine).count()))
    assert counts == [(0, 2), (2, 0), (0, 2)]


def test_archives_of_a_batch_archived_again(spark, scratch_dir):
    for times in (TWO_HOURS, ONE_HOUR):
        lake_jobs.archive_envelopes(envelopes_at(spark, KEY, {1: times}), [KEY], f"{scratch_dir}/rows",
                                    f"{scratch_dir}/archives", f"{scratch_dir}/quarantine")
    archives = lake_jobs.read_archives(spark, f"{scratch_dir}/archives").collect()
    assert sorted((r.archive_name[:10], r.pos) for r in archives) == [("2023031714", i) for i in range(3)]
    assert lake_jobs.read_archive_rows(spark, f"{scratch_dir}/rows").count() == 3


def test_reading_the_table_needs_no_shuffle(spark, scratch_dir):
    for _ in range(2):
        lake_jobs.compact_log(envelopes_at(spark, KEY, {1: TWO_HOURS}), [KEY], f"{scratch_dir}/t", f"{scratch_dir}/q")
    table = lake_jobs.read_compact_table(spark, f"{scratch_dir}/t")
    assert "Exchange hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
