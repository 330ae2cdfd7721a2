"""Loading the lake through staging, and reading some dates of it."""

import pytest

from loglake.plans import envelope_reports, lake_jobs, lake_loads
from loglake.sinks.writers import path_exists
from tests.envelopes import envelopes_at
from tests.rows import assert_same_rows, spark_rows

KEY = bytes(range(32))  # test key, guards nothing
EVENING = ["2023-03-17T22:00:00.000Z", "2023-03-17T23:00:00.000Z", "2023-03-18T00:00:00.000Z"]


def _load(spark, scratch_dir, run, batches):
    lake_loads.load_lake(envelopes_at(spark, KEY, batches), [KEY], f"{scratch_dir}/stage{run}", f"{scratch_dir}/lake",
                         f"{scratch_dir}/quarantine")
    return sorted((r.batch_id, r.slice, r.hour) for r in lake_loads.read_loaded(spark, f"{scratch_dir}/lake").collect())


def test_a_batch_loaded_again_leaves_its_new_version(spark, scratch_dir):
    other = [(2, "head", "22"), (2, "rest", "00"), (2, "rest", "23")]
    assert _load(spark, scratch_dir, 1, {1: EVENING, 2: EVENING}) == [
        (1, "head", "22"), (1, "rest", "00"), (1, "rest", "23"), *other]
    assert _load(spark, scratch_dir, 2, {1: EVENING[1:2]}) == [(1, "head", "23"), *other]
    assert _load(spark, scratch_dir, 3, {1: ["no time"]}) == other


def test_the_load_equals_the_staged_slices_and_clears_staging(spark, data_dir, monkeypatch, scratch_dir):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(lake_loads, "run_folder", lambda *_: scratch_dir)
    loaded = lake_loads.staged_lake_load(spark, root)
    columns = lake_jobs.RANGE_COLUMNS
    assert_same_rows(spark_rows(loaded, columns), spark_rows(lake_jobs.parquet_range_sink(spark, root), columns))
    assert not path_exists(spark, f"{scratch_dir}/stage")


def test_a_failed_publish_leaves_staging_for_a_later_run(spark, data_dir, monkeypatch, scratch_dir):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(lake_loads, "run_folder", lambda *_: scratch_dir)
    with pytest.raises(Exception, match="nowhere"):
        lake_loads.staged_lake_load(spark, root, "nowhere://lake")
    lake_loads.publish_staged(spark, f"{scratch_dir}/stage", f"{scratch_dir}/lake")
    assert lake_loads.read_loaded(spark, f"{scratch_dir}/lake").count() == envelope_reports.compact_table(spark, root).count()


def test_dates_of_the_table_are_read_from_their_directories(spark, scratch_dir):
    lake_jobs.compact_log(envelopes_at(spark, KEY, {1: [*EVENING, "2023-03-10T00:00:00.000Z"]}), [KEY],
                          f"{scratch_dir}/t", f"{scratch_dir}/q")
    table = lake_jobs.read_compact_table(spark, f"{scratch_dir}/t")

    def hours(*dates):
        return sorted(f"{r.event_hour:%d-%H}" for r in lake_loads.activity_between(table, *dates).collect())

    assert hours() == ["17-22", "17-23", "18-00"]
    assert hours("2023-03-10", "2023-03-17") == ["10-00", "17-22", "17-23"]
    assert hours("2023-03-11", "2023-03-16") == []
    plan = lake_loads.activity_between(table, "2023-03-18", "2023-03-18")._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [", 1)[1].split("PushedFilters")[0]
