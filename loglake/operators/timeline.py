"""Looking up what was the latest at a given time, without pairing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_at(times: DataFrame, marks: DataFrame, span: Column, keys: Sequence[str] = ()) -> DataFrame:
    """``times`` (``keys`` and ``t``) with ``latest``, the greatest ``mark`` of ``marks``
    (``keys``, ``t`` and ``mark``) at or before ``t``; marks must not fall in the course
    of time.

    ``span`` maps ``t`` to the start of a stretch of time.  Times and marks meet in a
    window for each stretch, and one number for each stretch carries the latest mark on
    to the next ones, so no task holds a whole timeline.
    """
    nothing = F.lit(None).cast(marks.schema["mark"].dataType)
    line = times.select(*keys, "t", nothing.alias("mark"), F.lit(True).alias("asked"))
    line = line.union(marks.select(*keys, "t", "mark", F.lit(False))).withColumn("span", span)
    # The frame ends with all rows of the same time.
    so_far = F.max("mark").over(Window.partitionBy(*keys, "span").orderBy("t"))
    line = line.withColumn("latest", so_far).where("asked")
    carried = marks.withColumn("span", span).groupBy(*keys, "span").agg(F.max("mark").alias("mark"))
    spans = line.select(*keys, "span").distinct().withColumn("mark", nothing).union(carried)
    spans = spans.groupBy(*keys, "span").agg(F.max("mark").alias("mark"))
    before = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*keys, "span", F.max("mark").over(before).alias("earlier"))
    found = line.join(spans, [*keys, "span"])
    return found.select(*keys, "t", F.coalesce("latest", "earlier").alias("latest"))
