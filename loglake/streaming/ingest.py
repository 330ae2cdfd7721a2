"""Structured Streaming versions of the ingest jobs.

Landed files are read as a file stream with an explicit schema; a file is
never split across micro-batches, so each landed batch arrives whole.  Every
micro-batch runs the batch job through ``foreachBatch``:

* the jobs replace whole landed batches, so a micro-batch replayed after a
  restart, or a batch delivered again later, takes the place of its earlier rows;
* nothing is dropped for lateness: there is no watermark, and an old event
  hour simply receives more rows.

The checkpoint folder holds the source offsets; a restart resumes after the
last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglake import schemas
from loglake.plans import envelope_reports, fetch_jobs, lake_jobs
from loglake.sinks.units import read_all_versions, read_units, replaced_units, write_units

HOURS = schemas.HOUR_COLUMNS


def landed_stream(spark: SparkSession, path: str, schema=schemas.ENVELOPES, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed files (oldest first), with ``schema``.

    ``path`` is a landing directory or a glob pattern of landed files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_stream(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_log_ingest(stream: DataFrame, keys: Sequence[bytes], table_path: str, quarantine_path: str,
                     checkpoint: str, available_now: bool = True,
                     processing_time: str = "3 minutes") -> StreamingQuery:
    """Keep the compact hourly table and its quarantine current."""

    def each(batch: DataFrame, _epoch: int) -> None:
        lake_jobs.compact_log(batch, keys, table_path, quarantine_path)

    return run_stream(stream, each, checkpoint, available_now, processing_time)


def recount_hours(spark: SparkSession, table_path: str, counts_path: str, version: int) -> None:
    """Recompute the hourly counts of every hour that ``version`` of the compact
    table touched: those it wrote, and those that held earlier rows of a batch
    it replaced.  An hour left without rows loses its counts."""
    ever = read_all_versions(spark, table_path, lake_jobs.COMPACT_TABLE)
    replaced = replaced_units(spark, table_path, lake_jobs.COMPACT_TABLE, "batch_id")
    replaced = replaced.where(F.col("version") == version)
    written = ever.where(F.col("version") == version).select(*HOURS)
    touched = written.union(ever.join(replaced, "batch_id", "left_semi").select(*HOURS)).distinct()
    touched = touched.persist()
    try:
        rows = lake_jobs.read_compact_table(spark, table_path).join(touched, HOURS, "left_semi")
        counts = envelope_reports.hourly_counts(rows).select(
            "*",
            F.date_format("event_hour", "yyyy").alias("year"),
            F.date_format("event_hour", "MM").alias("month"),
            F.date_format("event_hour", "dd").alias("day"),
            F.date_format("event_hour", "HH").alias("hour"),
        )
        write_units(counts, counts_path, HOURS, HOURS, touched)
    finally:
        touched.unpersist()


def start_hourly_counts(stream: DataFrame, keys: Sequence[bytes], table_path: str, quarantine_path: str,
                        counts_path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str = "3 minutes") -> StreamingQuery:
    """Maintain exact hourly activity counts: each micro-batch lands its rows
    in the compact table, then recounts the hours it touched from that table,
    so distinct users stay exact and a replay is counted once."""

    def each(batch: DataFrame, _epoch: int) -> None:
        version = lake_jobs.compact_log(batch, keys, table_path, quarantine_path)
        recount_hours(batch.sparkSession, table_path, counts_path, version)

    return run_stream(stream, each, checkpoint, available_now, processing_time)


COUNTS_COLUMNS = ["event_hour", "activity", "method", "n_records", "n_users"]


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("activity", T.StringType()),
        T.StructField("method", T.IntegerType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_users", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in HOURS],
    ]
)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The hourly counts table kept by :func:`start_hourly_counts`."""
    return read_units(spark, counts_path, COUNTS_SCHEMA, HOURS).select(*COUNTS_COLUMNS)


def start_archive_ingest(stream: DataFrame, keys: Sequence[bytes], archive_path: str, rows_path: str,
                         quarantine_path: str, checkpoint: str, available_now: bool = True,
                         processing_time: str = "5 minutes") -> StreamingQuery:
    """Archive each micro-batch's segments as gzip JSON Lines and quarantine
    its invalid envelopes."""

    def each(batch: DataFrame, _epoch: int) -> None:
        lake_jobs.archive_envelopes(batch, keys, rows_path, archive_path, quarantine_path)

    return run_stream(stream, each, checkpoint, available_now, processing_time)


def start_fetch_landing(stream: DataFrame, landing_path: str, failures_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Land endpoint responses as they arrive, with the failure log."""

    def each(batch: DataFrame, _epoch: int) -> None:
        fetch_jobs.land_fetches(batch, landing_path, failures_path)

    return run_stream(stream, each, checkpoint, available_now, processing_time)
