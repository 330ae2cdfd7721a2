"""Streaming ingest ends equal to the batch jobs, across a stop and restart."""

from pyspark.sql import functions as F

from loglake import schemas
from loglake.plans import envelope_reports, inputs, lake_jobs
from loglake.streaming import ingest
from tests.envelopes import envelopes_at
from tests.rows import assert_same_rows, spark_rows


def _land(spark, root, landing, parity):
    # Lands half of the store's batches as one file; the other half later.
    env = spark.read.schema(schemas.ENVELOPES).parquet(f"{root}/envelopes.parquet")
    env.where(F.col("batch_id") % 2 == parity).coalesce(1).write.mode("append").parquet(landing)


def test_restart_resumes_and_matches_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    keys = inputs.keys(spark, root)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, root, landing, 0)

    def run():
        stream = ingest.landed_stream(spark, landing)
        q = ingest.start_hourly_counts(stream, keys, f"{out}/table", f"{out}/quarantine", f"{out}/counts",
                                       f"{out}/checkpoint")
        q.awaitTermination()

    run()
    _land(spark, root, landing, 1)
    run()
    run()  # nothing new: a restart adds nothing

    table = lake_jobs.read_compact_table(spark, f"{out}/table")
    batch = envelope_reports.compact_table(spark, root)
    assert_same_rows(spark_rows(table, table.columns), spark_rows(batch, table.columns))

    quarantine = lake_jobs.read_quarantine(spark, f"{out}/quarantine")
    want_q = envelope_reports.payload_quarantine(spark, root)
    assert_same_rows(spark_rows(quarantine, quarantine.columns), spark_rows(want_q, quarantine.columns))

    counts = ingest.read_counts(spark, f"{out}/counts")
    want_c = envelope_reports.hourly_activity_counts(spark, root)
    assert_same_rows(spark_rows(counts, counts.columns), spark_rows(want_c, counts.columns))


def test_replayed_micro_batch_replaces_itself(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    keys = inputs.keys(spark, root)
    env = spark.read.schema(schemas.ENVELOPES).parquet(f"{root}/envelopes.parquet")
    table, quarantine = f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    for _ in range(2):  # the same epoch delivered twice
        lake_jobs.compact_log(env, keys, table, quarantine)
    stored = lake_jobs.read_compact_table(spark, table)
    assert stored.count() == envelope_reports.compact_table(spark, root).count()


def test_a_batch_delivered_again_replaces_its_rows_and_counts(spark, scratch_dir):
    key = bytes(range(32))
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"

    def deliver(times):
        envelopes_at(spark, key, {1: times}).coalesce(1).write.mode("append").parquet(landing)
        stream = ingest.landed_stream(spark, landing)
        ingest.start_hourly_counts(stream, [key], f"{out}/table", f"{out}/quarantine", f"{out}/counts",
                                   f"{out}/checkpoint").awaitTermination()
        counts = ingest.read_counts(spark, f"{out}/counts").collect()
        return sorted((r.event_hour.hour, r.n_records) for r in counts)

    assert deliver(["2023-03-17T14:05:00.000Z", "2023-03-17T15:05:00.000Z"]) == [(14, 1), (15, 1)]
    assert deliver(["2023-03-17T14:05:00.000Z", "2023-03-17T14:06:00.000Z"]) == [(14, 2)]
