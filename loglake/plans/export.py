"""Sharing the history without showing who did what."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.fernet import hmac_sha256, redact_keys
from loglake.plans.insights import timed_history
from loglake.session import run_folder

GROUP = ["event_hour", "activity", "url", "method"]


def anonymous_rows(rows: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Timed history rows without names, ids and details.

    A user has one pseudonym a day: a keyed hash of the date and the user id under the 32-byte
    ``secret``.  Rows stay only if at least ``k`` users share their hour, activity, url and
    method."""
    redact_keys(rows.sparkSession, [secret, secret[16:] + secret[:16]])
    day = F.date_format("t", "yyyy-MM-dd ")
    # One key signs all 32 bytes: both halves of the secret count.
    message = F.encode(F.concat(day, "user_id"), "UTF-8")
    pseudonym = F.lower(F.hex(hmac_sha256(hmac_sha256(message, secret[:16]), secret[16:])))
    named = rows.where("user_id IS NOT NULL").select(
        F.date_trunc("hour", "t").alias("event_hour"), "activity", "url", "method", pseudonym.alias("pseudonym")
    )
    # Rows of one pseudonym combine first, so a busy group is as large as its users are many.
    counted = named.groupBy(*GROUP, "pseudonym").agg(F.count("*").alias("n"))
    shared = counted.withColumn("users", F.count("*").over(Window.partitionBy(*GROUP))).where(F.col("users") >= k)
    return shared.select(*GROUP, "pseudonym", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("col")


def anonymous_log_export(spark: SparkSession, root: str, k: int = 5, secret: bytes | None = None) -> DataFrame:
    """Write the anonymous history as its own table and read it back.  By default the secret is
    drawn for this run and forgotten."""
    out = run_folder(spark, "anonymous_log_export")
    rows = anonymous_rows(timed_history(spark, root), os.urandom(32) if secret is None else secret, k)
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)
