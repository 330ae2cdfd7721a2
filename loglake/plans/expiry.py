"""Deleting old lake records that the archives still hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators import lake as lake_steps
from loglake.plans import archive_jobs, inputs
from loglake.plans.erasure import LAKE_COLUMNS, drop_rows, read_datasets, store_datasets
from loglake.session import run_folder
from loglake.sinks.gzip_files import remove_own_files

COMPARED = ["user_id", "activity", "url", "method", "name", "inDate"]


def judged_rows(lake: DataFrame, archived: DataFrame, keep_days: float) -> DataFrame:
    """``lake`` with the ``reason`` why each row stays, null for those that may go.

    A row may go if its event time is more than ``keep_days`` before the latest one and
    ``archived`` holds the same record with the same fields (``detail`` as a JSON value).
    """
    time = lake_steps.event_time()
    latest = lake.agg(F.max(F.unix_seconds(time))).first()[0]
    limit = F.timestamp_seconds(F.lit((latest or 0) - keep_days * 86400))
    value = archive_jobs.canonical_json(F.col("detail")).alias("_detail")
    held = archived.where("record_id IS NOT NULL").select("record_id", *COMPARED, value, F.lit(True).alias("_held")).distinct()
    held = held.withColumnsRenamed({c: f"_{c}" for c in ["record_id", *COMPARED]})
    rows = lake.withColumn("_value", value)
    same: Column = (F.col("record_id") == F.col("_record_id")) & F.col("_value").eqNullSafe(F.col("_detail"))
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    reason = (
        F.when(time.isNull(), F.lit("no time")).when(time >= limit, F.lit("recent"))
        .when(F.col("_held").isNull(), F.lit("not archived"))
    )
    return rows.join(held, same, "left").select(*lake.columns, reason.alias("reason"))


def expire_lake(spark: SparkSession, lake_path: str, archived: DataFrame, keep_days: float, unarchived_path: str) -> DataFrame:
    """Delete expired rows of a stored lake, replacing only the datasets that lose some.

    Old records that no archive holds stay and are listed at ``unarchived_path``.  Returns the
    replaced files as :func:`loglake.plans.erasure.drop_rows` does."""
    rows = judged_rows(read_datasets(spark, lake_path), archived, keep_days)
    rows.where("reason = 'not archived'").select(*LAKE_COLUMNS).write.parquet(unarchived_path)
    return drop_rows(rows.withColumn("dropped", F.col("reason").isNull()), lake_path)


def lake_retention_expiry(spark: SparkSession, root: str, keep_days: float = 7.0) -> DataFrame:
    """Store the lake, expire it against the archives, and tell of each row left why it stayed."""
    out = run_folder(spark, "lake_retention_expiry")
    store_datasets(inputs.table(spark, root, "lake_rows"), f"{out}/lake")
    decoded = archive_jobs.decoded_archive_rows(inputs.table(spark, root, "archives"), inputs.keys(spark, root))
    archived = archive_jobs.backfill_rows(decoded).persist()
    try:
        remove_own_files(expire_lake(spark, f"{out}/lake", archived, keep_days, f"{out}/unarchived"), f"{out}/lake")
    finally:
        archived.unpersist()
    return judged_rows(read_datasets(spark, f"{out}/lake"), archived, keep_days).select(*LAKE_COLUMNS, "reason")
