"""User sessions kept current while landed batches stream in.

Each micro-batch lands its rows in the compact table.  Only what they can change is worked
out again: the stored sessions that a new or replaced record touches, read back from the
hours that these sessions cover.  No record is too late, and none is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglake import schemas
from loglake.functions import fields
from loglake.operators import lake as lake_steps
from loglake.plans import lake_jobs
from loglake.sinks.units import read_all_versions, read_units, replaced_units, write_units
from loglake.streaming.ingest import run_stream

HOURS = schemas.HOUR_COLUMNS
SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_paths", T.LongType()),
])
SESSION_KEY = ["user_id", "start_time"]


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """The stored sessions, one row for each."""
    return read_units(spark, sessions_path, SESSIONS, SESSION_KEY).select(*SESSIONS.fieldNames())


def sessions_of(rows: DataFrame, gap_minutes: float) -> DataFrame:
    """The sessions of compact rows with their time ``t``."""
    numbers = lake_steps.session_numbers(rows.select("user_id", "t").distinct(), gap_minutes)
    return rows.join(numbers, ["user_id", "t"]).groupBy("user_id", "session_no").agg(
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
        (F.countDistinct("record_id") + F.count_if(F.col("record_id").isNull())).alias("n_records"),
        F.countDistinct("url").alias("n_paths"),
    ).drop("session_no")


def _hours_between(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.date_trunc("hour", first), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR")))


def update_sessions(spark: SparkSession, table_path: str, sessions_path: str, version: int, gap_minutes: float) -> None:
    """Bring the stored sessions in line with ``version`` of the compact table."""
    ever = read_all_versions(spark, table_path, lake_jobs.COMPACT_TABLE)
    replaced = replaced_units(spark, table_path, lake_jobs.COMPACT_TABLE, "batch_id").where(F.col("version") == version)
    changed = ever.where(F.col("version") == version).select("user_id", "inDate")
    changed = changed.union(ever.join(replaced, "batch_id", "left_semi").select("user_id", "inDate"))
    changed = changed.select("user_id", lake_steps.event_time().alias("t")).distinct().checkpoint()

    # Stretches of time to look at again: every change, and each session within reach of one.
    gap = F.make_dt_interval(secs=F.lit(gap_minutes * 60))
    stored = read_sessions(spark, sessions_path)
    near = changed.select(F.col("user_id").alias("_user"), _hours_between(F.col("t") - gap, F.col("t") + gap).alias("_hour"), "t")
    reach = stored.select(*SESSION_KEY, "end_time", _hours_between(F.col("start_time"), F.col("end_time")).alias("hour"))
    within = (F.col("t") >= F.col("start_time") - gap) & (F.col("t") <= F.col("end_time") + gap)
    touched = reach.join(near, (F.col("user_id") == F.col("_user")) & (F.col("hour") == F.col("_hour")) & within, "left_semi")
    touched = touched.select(*SESSION_KEY, "end_time").distinct().checkpoint()
    stretches = touched.union(changed.select("user_id", "t", "t"))
    stretches = stretches.select(
        F.col("user_id").alias("_user"), "start_time", "end_time", _hours_between(F.col("start_time"), F.col("end_time")).alias("h")
    )
    parts = [F.date_format("h", form).alias(f"_{c}") for c, form in zip(HOURS, ["yyyy", "MM", "dd", "HH"], strict=True)]
    stretches = stretches.select("_user", "start_time", "end_time", *parts)

    # The hour columns let Spark read the directories of these hours only.
    rows = lake_jobs.read_compact_table(spark, table_path).withColumn("t", fields.parse_compact_time(F.col("inDate")))
    same = (F.col("user_id") == F.col("_user")) & F.col("t").between(F.col("start_time"), F.col("end_time"))
    for c in HOURS:
        same = same & (F.col(c) == F.col(f"_{c}"))
    sessions = sessions_of(rows.join(stretches, same, "left_semi"), gap_minutes).checkpoint()
    write_units(sessions, sessions_path, [], SESSION_KEY, touched.select(*SESSION_KEY).union(sessions.select(*SESSION_KEY)))


def start_user_sessions(stream: DataFrame, keys: Sequence[bytes], table_path: str, quarantine_path: str,
                        sessions_path: str, checkpoint: str, gap_minutes: float = 30.0, available_now: bool = True,
                        processing_time: str = "3 minutes") -> StreamingQuery:
    """Maintain the compact table, its quarantine and every user's sessions."""

    def each(batch: DataFrame, _epoch: int) -> None:
        version = lake_jobs.compact_log(batch, keys, table_path, quarantine_path)
        update_sessions(batch.sparkSession, table_path, sessions_path, version, gap_minutes)

    return run_stream(stream, each, checkpoint, available_now, processing_time)
