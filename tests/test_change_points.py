"""Cuts of hourly series against every possible cut, over made-up series."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from loglake.plans import change_points

START = dt.datetime(2026, 2, 27, 22)


def best_cut(series):
    """Starts of the runs of the best of all cuts, by the rule for equal sums."""
    n = len(series)
    penalty = math.log(n) * sum((a - b) ** 2 for a, b in itertools.pairwise(series)) / max(n - 1, 1)
    cuts = []
    for size in range(n):
        for inner in itertools.combinations(range(1, n), size):
            starts = (0, *inner)
            cost = penalty * len(starts)
            for a, b in zip(starts, (*inner, n), strict=True):
                mean = sum(series[a:b]) / (b - a)
                cost += sum((x - mean) ** 2 for x in series[a:b])
            cuts.append((cost, starts))
    least = min(cost for cost, _ in cuts)
    return min((s for cost, s in cuts if cost <= least * (1 + 1e-9)), key=lambda s: (len(s), s[::-1]))


def test_cuts_are_the_best_of_all():
    rng = random.Random(1)
    for _ in range(250):
        series = [rng.choice([0, 0, 1, 2, 9, 30]) for _ in range(rng.randrange(1, 10))]
        series[0] = series[-1] = max(series[0], series[-1], 1)
        hours = np.flatnonzero(series)
        values, lengths = change_points.stretches(hours, np.array(series)[hours])
        assert np.repeat(values, lengths).tolist() == series
        first = np.append(0, np.cumsum(lengths))[change_points.cheapest_runs(values, lengths)]
        assert tuple(first.tolist()) == best_cut(series), series


def test_planted_changes_are_found(spark):
    rng = random.Random(2)
    levels = [(60, 10), (30, 40), (90, 0), (50, 12)]
    rows, hour, want = [], 0, []
    for n_hours, level in levels:
        want.append(START + dt.timedelta(hours=hour))
        for _ in range(n_hours):
            t = START + dt.timedelta(hours=hour, minutes=rng.randrange(60))
            rows += [("view", t)] * (level and level + rng.choice([-1, 0, 1]))
            hour += 1
    rows += [(None, START), (None, START + dt.timedelta(hours=1)), ("once", START + dt.timedelta(days=9000))]
    df = spark.createDataFrame(rows, "activity string, t timestamp")
    got = change_points.lasting_changes(df).orderBy("activity", "run_no").collect()
    runs = [r for r in got if r.activity == "view"]
    assert [r.start_hour for r in runs] == want and [r.run_no for r in runs] == [1, 2, 3, 4]
    assert sum(r.n_records for r in runs) == sum(a == "view" for a, _ in rows)
    assert runs[2].n_records == 0 and runs[2].end_hour == want[3] - dt.timedelta(hours=1)
    assert [tuple(r) for r in got if r.activity is None] == [(None, 1, START, START + dt.timedelta(hours=1), 2, 1.0)]
    assert [r.mean_count for r in got if r.activity == "once"] == [1.0]
    assert change_points.lasting_changes(df.limit(0)).count() == 0
