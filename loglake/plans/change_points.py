"""Hours at which the volume of an activity changed lastingly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.plans import insights

#: Sums closer than this share of them count as equal.
TOLERANCE = 1e-9
_RUNS = "activity string, run_no int, start_at long, end_at long, n_records long"


def stretches(hours: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts and lengths of the longest stretches of equal hourly counts, from the
    ascending ``hours`` that have records; the hours between them count 0."""
    empty = np.diff(hours) - 1
    at = np.flatnonzero(empty) + 1
    values, lengths = np.insert(counts, at, 0), np.insert(np.ones_like(counts), at, empty[at - 1])
    first = np.flatnonzero(np.append(True, np.diff(values) != 0))
    return values[first], np.add.reduceat(lengths, first)


def cheapest_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """First stretch of each run, when the squared differences between hours and their
    run's mean, plus a penalty per run, are smallest.

    The penalty is ``ln(n)`` times the mean squared difference of neighbouring hours.  Of
    equal sums the one with fewest runs wins, then the one whose last run starts earliest.
    A cut inside a stretch of equal hours is never best, so only its ends are tried; a
    start that already costs more than a cut here would is not tried again.
    """
    n = int(lengths.sum())
    penalty = math.log(n) * float((np.diff(values).astype(float) ** 2).sum()) / max(n - 1, 1)
    # Around the middle, squares stay small and lose no digits.
    level = (values - int(np.median(values))).astype(float)
    hours, total, squares = (np.append(0.0, np.cumsum(lengths * level**power)) for power in (0, 1, 2))
    slack = TOLERANCE * (squares[-1] + penalty)
    cost, runs, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int), np.zeros(len(values) + 1, int)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (hours[end] - hours[starts])
        so_far = cost[starts] + np.maximum(spread, 0)
        sums = so_far + penalty
        equal = np.flatnonzero(sums <= sums.min() * (1 + TOLERANCE))
        best = equal[np.argmin(runs[starts[equal]])]
        cost[end], runs[end], last[end] = sums[best], runs[starts[best]] + 1, starts[best]
        starts = np.append(starts[so_far <= cost[end] + slack], end)
    found, end = [], len(values)
    while end:
        end = int(last[end])
        found.append(end)
    return np.array(found[::-1])


def _cut(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    at, counts = table.column("at").to_numpy(), table.column("n").to_numpy()
    values, lengths = stretches(at, counts)
    first = cheapest_runs(values, lengths)
    begins = at[0] + np.append(0, np.cumsum(lengths))[first]
    ends = np.append(begins[1:], at[-1] + 1) - 1
    records = np.add.reduceat(values * lengths, first)
    names = pa.array([key[0].as_py()] * len(first), pa.string())
    columns = [names, pa.array(np.arange(1, len(first) + 1, dtype=np.int32)), *map(pa.array, (begins, ends, records))]
    return pa.Table.from_arrays(columns, ["activity", "run_no", "start_at", "end_at", "n_records"])


def lasting_changes(rows: DataFrame) -> DataFrame:
    """The runs of hours with a steady volume, per ``activity`` of ``rows``, which have an
    event time ``t``.  A null activity is one of its own.

    Records are counted per hour first, so one task holds no more than the hours of one
    activity, however many records they have."""
    hour = F.floor(F.unix_seconds("t") / 3600).alias("at")
    hourly = rows.groupBy("activity", hour).agg(F.count("*").alias("n"))
    runs = hourly.groupBy("activity").applyInArrow(_cut, _RUNS)
    n_hours = F.col("end_at") - F.col("start_at") + 1
    return runs.select(
        "activity", "run_no", F.timestamp_seconds(F.col("start_at") * 3600).alias("start_hour"),
        F.timestamp_seconds(F.col("end_at") * 3600).alias("end_hour"), "n_records",
        (F.col("n_records") / n_hours).alias("mean_count"),
    )


def activity_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each activity of the whole history changed its volume, such as after a release."""
    return lasting_changes(insights.timed_history(spark, root, detail=False))
