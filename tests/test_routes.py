"""Recurring url sequences against plain enumeration, over made-up sessions."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from loglake.plans import routes

START = dt.datetime(2026, 2, 27, 22)
LAKE = "range_name string, user_id string, record_id string, activity string, url string, method int, name string, inDate string"


def made_up_lake(rng):
    rows = []
    for user in [None, "", *"abcdefgh"]:
        t = START
        for i in range(rng.randrange(1, 22)):
            t += dt.timedelta(minutes=rng.choice([0, 0, 1, 45]))
            record = rng.choice([None, f"{user}-{i}"])
            rows.append(("r", user, record, "view", rng.choice(["0", "0/1", "2", "", "3/3"]), 1, None, f"{t:%y%m%d%H%M%S}"))
    return [*rows, *[r for r in rows[:9] if r[2]], ("r", "a", "late", "view", "0", 1, None, "260231000000")]


def sessions_of(rows):
    """Urls of each session, in order."""
    once = {r[2] or i: r for i, r in enumerate(rows) if r[7] != "260231000000"}
    found = []
    for user in {r[1] for r in once.values()}:
        last = None
        own = sorted((r for r in once.values() if r[1] == user), key=lambda r: (r[7], r[2] is not None, r[2] or "", r[4]))
        for r in own:
            t = dt.datetime.strptime(r[7], "%y%m%d%H%M%S")
            if last is None or t - last > dt.timedelta(minutes=30):
                found.append([])
            found[-1].append(r[4])
            last = t
    return found


@pytest.mark.parametrize(("block", "min_share"), [(256, 0.05), (2, 0.12)])
def test_sequences_that_sessions_share(spark, scratch_dir, monkeypatch, block, min_share):
    monkeypatch.setattr(routes, "BLOCK", block)
    rows = made_up_lake(random.Random(block))
    sessions = sessions_of(rows)
    counts = Counter()
    for urls in sessions:
        counts.update({c for n in range(2, len(urls) + 1) for c in itertools.combinations(urls, n)})
    want = {" > ".join(c): (len(c), n, n / len(sessions)) for c, n in counts.items() if n >= 2 and n / len(sessions) >= min_share}
    places = routes.visited_places(spark.createDataFrame(rows, LAKE))
    got = routes.frequent_sequences(places, min_share, f"{scratch_dir}/work").collect()
    assert {r.path_sequence: (r.n_steps, r.n_sessions, r.share) for r in got} == want
    assert len(got) == len(want) and max(r.n_steps for r in got) > 2


def test_no_sessions(spark, scratch_dir):
    places = routes.visited_places(spark.createDataFrame([], LAKE))
    assert routes.frequent_sequences(places, 0.01, f"{scratch_dir}/work").count() == 0
