"""The periodic load of the lake through a staging area, and dated reads of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake import schemas
from loglake.functions import fields
from loglake.operators import decode
from loglake.plans import envelope_reports, inputs, lake_jobs
from loglake.session import run_folder
from loglake.sinks.dataset_files import remove_own_datasets
from loglake.sinks.units import covered_units, read_units, write_units
from loglake.sinks.writers import remove_own_folder

HOURS = schemas.HOUR_COLUMNS
LOADED_COLUMNS = [*lake_jobs.RANGE_COLUMNS, *HOURS]
LOADED_TABLE = T.StructType(
    [*lake_jobs.RANGE_TABLE.fields, *[T.StructField(c, T.StringType()) for c in HOURS]]
)


def publish_staged(spark: SparkSession, stage_path: str, lake_path: str) -> None:
    """File every staged row under its own event hour, replacing whole batches."""
    staged = lake_jobs.read_staged(spark, stage_path)
    batches = covered_units(spark, stage_path, lake_jobs.RANGE_TABLE, "batch_id")
    rows = staged.select("*", *fields.hour_columns(F.col("inDate")))
    write_units(rows, lake_path, HOURS, "batch_id", batches)


def load_lake(
    envelopes: DataFrame, keys: Sequence[bytes], stage_path: str, lake_path: str, quarantine_path: str
) -> None:
    """Stage the slices of each landed batch, then publish them from the staged
    files.  Rejected envelopes go to the quarantine with their first failing
    check.  ``stage_path`` is left as it is, whether the publish succeeds or not.
    """
    rows = lake_jobs.classified_positions(envelopes, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batches = envelopes.select("batch_id")
        # Few rows are rejected: they need few files.
        rejected = rows.where("reason IS NOT NULL").select(*decode.QUARANTINE_COLUMNS).hint("rebalance")
        write_units(rejected, quarantine_path, [], "batch_id", batches)
        lake_jobs.stage_ranges(rows.where("reason IS NULL"), stage_path, batches)
    finally:
        rows.unpersist()
    publish_staged(envelopes.sparkSession, stage_path, lake_path)


def read_loaded(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake as filled by :func:`publish_staged`."""
    return read_units(spark, lake_path, LOADED_TABLE, "batch_id").select(*LOADED_COLUMNS)


def staged_lake_load(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Load every landed batch into the lake through a staging folder of this run.

    Staging is cleared only after the publish committed.  If the publish fails,
    the staged datasets stay, and :func:`publish_staged` can finish the load.
    """
    out = run_folder(spark, "staged_lake_load")
    lake = lake_path or f"{out}/lake"
    load_lake(inputs.table(spark, root, "envelopes"), inputs.keys(spark, root), f"{out}/stage", lake,
              f"{out}/quarantine")
    remove_own_datasets(lake_jobs.staged_datasets(spark, f"{out}/stage"), f"{out}/stage/rows")
    remove_own_folder(spark, f"{out}/stage")
    return read_loaded(spark, lake)


def activity_between(table: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Hourly activity of the compact table between two event dates
    (``yyyy-MM-dd``), both included.

    By default the last date is the table's latest and the range covers seven
    days.  The dates are compared with the directory columns, so only the
    directories of the range are read.
    """
    date = F.concat_ws("-", "year", "month", "day")
    if last is None:
        last = table.agg(F.max(date)).first()[0]
        if last is None:
            return envelope_reports.hourly_counts(table)
    end = F.lit(last).cast("date")
    start = F.date_sub(end, 6) if first is None else F.lit(first).cast("date")
    return envelope_reports.hourly_counts(
        table.where((date >= start.cast("string")) & (date <= end.cast("string")))
    )


def recent_hourly_activity(
    spark: SparkSession, root: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Write the compact table, then report the hourly activity of some dates from it."""
    out = run_folder(spark, "recent_hourly_activity")
    lake_jobs.compact_log(inputs.table(spark, root, "envelopes"), inputs.keys(spark, root), f"{out}/table",
                          f"{out}/quarantine")
    return activity_between(lake_jobs.read_compact_table(spark, f"{out}/table"), first, last)
