"""Steps over the compact lake: record de-duplication and user sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions import fields

COPY_ORDER = ["user_id", "activity", "url", "method", "name", "inDate", "detail"]


def event_time(in_date: str = "inDate") -> Column:
    """UTC event time of a compact ``yyMMddHHmmss`` time, null if not real."""
    return fields.parse_compact_time(F.col(in_date))


def normalised_activity(col: str = "activity") -> Column:
    """Activity trimmed of outer white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def dedup_records(lake: DataFrame) -> DataFrame:
    """One row per non-null ``record_id``: the copy with the smallest
    ``range_name``, then the smallest compact fields (nulls first), with
    ``n_copies``.  An aggregation, so copies are combined map-side and a
    record id never needs more than its own copies in one place."""
    keyed = lake.where(F.col("record_id").isNotNull())
    best = F.min(F.struct("range_name", *[c for c in COPY_ORDER if c in lake.columns])).alias("_best")
    picked = keyed.groupBy("record_id").agg(best, F.count("*").alias("n_copies"))
    return picked.select("record_id", "_best.*", "n_copies")


def counted_records(lake: DataFrame) -> DataFrame:
    """Lake rows where equal non-null record ids count once (the chosen copy)
    and rows with a null record id each count."""
    cols = ["range_name", "record_id", *[c for c in COPY_ORDER if c in lake.columns]]
    once = dedup_records(lake).select(*cols)
    unnamed = lake.where(F.col("record_id").isNull()).select(*cols)
    return once.unionByName(unnamed)


def session_numbers(times: DataFrame, gap_minutes: float) -> DataFrame:
    """Session numbers over distinct ``(user_id, t)`` rows.

    A new session starts at a user's first time and after every idle gap of
    more than ``gap_minutes``.  The window runs over distinct times, so a
    user's partition is bounded by the seconds of the time span, however many
    records share those seconds.
    """
    by_user = Window.partitionBy("user_id").orderBy("t")
    prev = F.lag("t").over(by_user)
    gap = F.unix_seconds(F.col("t")) - F.unix_seconds(prev)
    starts = times.withColumn(
        "_start", F.when(prev.isNull() | (gap > F.lit(gap_minutes * 60.0)), 1).otherwise(0)
    )
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("session_no", F.sum("_start").over(running).cast("int")).drop("_start")


def timed_records(lake: DataFrame) -> DataFrame:
    """Counted records with a real event time ``t``, without ``detail``: it is
    long, and as the last tie-breaker it does not change the other columns."""
    rows = counted_records(lake.drop("detail")).withColumn("t", event_time())
    return rows.where(F.col("t").isNotNull())


def sessionised(lake: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Every timed record with the ``session_no`` of its user's session."""
    rows = timed_records(lake)
    times = rows.select("user_id", "t").distinct()
    numbered = session_numbers(times, gap_minutes)
    numbered = numbered.withColumnsRenamed({"user_id": "_user", "t": "_t"})
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("t") == F.col("_t"))
    return rows.join(numbered, same).drop("_user", "_t")
