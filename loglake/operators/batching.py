"""Order-dependent steps within a landed batch.

A batch is one landed response: its rows share ``batch_id`` and are ordered
by ``pos``.  Names and splits follow position, never the minimum or maximum
time, so every step here is a window partitioned by ``batch_id`` and ordered
by ``pos``.  A batch holds a few hundred rows, so one batch always fits in
one task; the shuffle on ``batch_id`` is shared by all windows of a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions import fields


def by_batch():
    """All rows of a batch."""
    return Window.partitionBy("batch_id")


def in_order():
    """The rows of a batch in position order."""
    return Window.partitionBy("batch_id").orderBy("pos")


def up_to_here():
    """From a batch's first row up to the current row, in position order."""
    return in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_here():
    """The rows of a batch before the current row, in position order."""
    return in_order().rowsBetween(Window.unboundedPreceding, -1)


def run_numbers(df: DataFrame, key: Column, name: str = "segment_no") -> DataFrame:
    """Number maximal runs of equal ``key`` in ``pos`` order within a batch.

    The first row is run 0; every row whose key differs from the previous
    row's starts the next run, so keys 14, 15, 14 give runs 0, 1, 2.
    """
    with_key = df.withColumn("_run_key", key)
    changed = F.when(
        F.lag("_run_key").over(in_order()).isNull()
        | (F.lag("_run_key").over(in_order()) == F.col("_run_key")),
        F.lit(0),
    ).otherwise(F.lit(1))
    flagged = with_key.withColumn("_changed", changed)
    numbered = flagged.withColumn(name, F.sum("_changed").over(up_to_here()).cast("int"))
    return numbered.drop("_run_key", "_changed")


def head_slices(df: DataFrame, hour: Column, time_known: Column | None = None) -> DataFrame:
    """Label rows 'head' when their hour of day equals the batch's anchor hour
    and 'rest' otherwise; null when the hour is unknown.

    The anchor is the hour of the row with the smallest ``pos`` among rows
    whose hour is known.
    """
    known = hour.isNotNull() if time_known is None else time_known
    with_hour = df.withColumn("_hour", hour).withColumn("_known", known)
    anchor = F.min_by("_hour", F.when(F.col("_known"), F.col("pos"))).over(by_batch())
    labelled = with_hour.withColumn(
        "slice",
        F.when(~F.col("_known"), F.lit(None).cast("string"))
        .when(F.col("_hour") == anchor, F.lit("head"))
        .otherwise(F.lit("rest")),
    )
    return labelled.drop("_hour", "_known")


def first_rows(df: DataFrame) -> DataFrame:
    """The row with the smallest ``pos`` of every batch."""
    ranked = df.withColumn("_rank", F.row_number().over(in_order()))
    return ranked.where("_rank = 1").drop("_rank")


def chunk_numbers(df: DataFrame, size: int = 100) -> DataFrame:
    """``chunk_no = floor(pos / size)``: archive units of at most ``size``
    positions, numbering the overflow instead of dropping it."""
    if size <= 0:
        raise ValueError("size must be positive")
    return df.withColumn("chunk_no", F.floor(F.col("pos") / F.lit(size)).cast("int"))


def arrival_ranges(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per batch: the arrival minute labels of the first and last rows with an
    arrival time, by position, and ``name = first-last``."""
    timed = F.when(F.col("ArrivalTimeStamp").isNotNull(), F.col("pos"))
    ranges = df.repartition("batch_id").groupBy("batch_id").agg(
        F.min_by("ArrivalTimeStamp", timed).alias("_first"),
        F.max_by("ArrivalTimeStamp", timed).alias("_last"),
        F.count_distinct("pos").alias("n_rows"),
    )
    first = fields.minute_label(F.col("_first"), tz)
    last = fields.minute_label(F.col("_last"), tz)
    return ranges.select(
        "batch_id",
        first.alias("first_label"),
        last.alias("last_label"),
        F.concat_ws("-", first, last).alias("_name"),
        "n_rows",
    ).select(
        "batch_id",
        "first_label",
        "last_label",
        F.when(F.col("first_label").isNotNull(), F.col("_name")).alias("name"),
        "n_rows",
    )
