"""Analytics without SQL oracles: brute-force versions on small built rows."""

import numpy as np
from pyspark.sql import functions as F

from loglake.plans import lake_reports, navigation


def test_rank_is_the_damped_walk_fixed_point(spark):
    # A small made-up graph with a self-loop and a node without outgoing edges.
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "c", 1), ("a", "d", 1)]
    df = spark.createDataFrame(edges, "from_url string, to_url string, n_transitions long")
    got = {r.url: (r.rank, r.out_weight) for r in navigation.navigation_rank_of(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[nodes.index(a), nodes.index(b)] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.array([sum(r[i] * w[i, j] / out[i] for i in range(n) if out[i] > 0) for j in range(n)])
        dangling = sum(r[i] for i in range(n) if out[i] == 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for i, u in enumerate(nodes):
        assert abs(got[u][0] - r[i]) <= 1e-6 * r[i]
        assert got[u][1] == int(out[i])


def test_approximate_distinct_users_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    est = {r.event_day: (r.n_users_est, r.n_rows) for r in lake_reports.approx_distinct_users_per_day(spark, root).collect()}
    lake = spark.read.parquet(f"{root}/lake_rows.parquet")
    t = F.try_to_timestamp(F.concat(F.lit("20"), "inDate"), F.lit("yyyyMMddHHmmss"))
    exact = (
        lake.where(F.col("inDate").rlike("^[0-9]{12}$")).select(F.to_date(t).alias("d"), "user_id")
        .where("d IS NOT NULL").groupBy("d").agg(F.countDistinct("user_id").alias("u"), F.count("*").alias("n"))
    )
    for r in exact.collect():
        n_est, n_rows = est[r.d]
        assert n_rows == r.n
        assert abs(n_est - r.u) <= 0.05 * r.u


def test_transitions_follow_session_order(spark):
    # Made-up lake rows of one user: two sessions split by an idle hour.
    cols = "range_name string, year string, month string, day string, hour string, user_id string, " \
           "record_id string, activity string, url string, method int, name string, inDate string, detail string"
    rows = [
        ("r", "2026", "02", "10", "10", "u", "1", "view", "0/2", 1, "n", "260210100000", None),
        ("r", "2026", "02", "10", "10", "u", "2", "view", "0/2/4", 1, "n", "260210100500", None),
        ("r", "2026", "02", "10", "10", "u", "3", "view", "0/1", 1, "n", "260210100500", None),
        ("r", "2026", "02", "10", "11", "u", "4", "view", "0/5", 1, "n", "260210113000", None),
        ("s", "2026", "02", "10", "11", "u", "4", "view", "0/5", 1, "n", "260210113000", None),
    ]
    got = {(r.from_url, r.to_url): r.n_transitions
           for r in lake_reports.path_transitions_of(spark.createDataFrame(rows, cols)).collect()}
    assert got == {("0/2", "0/2/4"): 1, ("0/2/4", "0/1"): 1}


def test_forecast_matches_a_pandas_version(spark):
    import datetime as dt

    import pandas as pd

    # Made-up hourly history of two activities over three days.
    start = dt.datetime(2026, 2, 1)
    rows = []
    for h in range(72):
        t = start + dt.timedelta(hours=h)
        if h % 5:
            rows.append(("view", t, 10 + (h % 24)))
        if h % 7 == 0:
            rows.append(("error", t, 2))
    history = spark.createDataFrame(rows, "activity string, hour timestamp, n long")
    got = {(r.activity, r.forecast_hour): r.expected_records
           for r in navigation.forecast_from_history(history, horizon_hours=6).collect()}

    frame = pd.DataFrame(rows, columns=["activity", "hour", "n"])
    want = {}
    for activity, part in frame.groupby("activity"):
        hours = pd.date_range(part.hour.min(), frame.hour.max(), freq="h")
        dense = part.set_index("hour").n.reindex(hours, fill_value=0)
        recent = dense[dense.index > dense.index.max() - pd.Timedelta(hours=24)].mean()
        level = recent / dense.mean() if dense.mean() > 0 else 1.0
        profile = dense.groupby(dense.index.hour).mean()
        for step in range(1, 7):
            when = dense.index.max() + pd.Timedelta(hours=step)
            want[(activity, when.to_pydatetime())] = profile[when.hour] * level
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_forecast_of_new_rare_and_unnamed_activities(spark):
    import datetime as dt

    # Made-up history: one activity began two hours ago, one has not been seen for days, one has no name.
    last = dt.datetime(2026, 2, 5, 12)
    rows = [("new", last, 6), ("new", last - dt.timedelta(hours=1), 2), ("rare", last - dt.timedelta(hours=80), 1),
            (None, last - dt.timedelta(hours=30), 3), (None, last, 3)]
    history = spark.createDataFrame(rows, "activity string, hour timestamp, n long")
    got = navigation.forecast_from_history(history, horizon_hours=24).collect()
    assert {(r.activity, r.step) for r in got} == {(a, s) for a in ("new", "rare", None) for s in range(1, 25)}
    assert {r.forecast_hour - dt.timedelta(hours=r.step) for r in got} == {last}
    new = {r.step: r.expected_records for r in got if r.activity == "new"}
    assert (new[1], new[23], new[24]) == (4.0, 2.0, 6.0)
    assert {r.expected_records for r in got if r.activity == "rare"} == {0.0}
    assert navigation.forecast_from_history(history.limit(0)).count() == 0


def test_landed_records_without_an_id_count_each(spark):
    lake = spark.createDataFrame([], "range_name string, record_id string, user_id string, activity string, "
                                     "url string, method int, name string, inDate string, detail string")
    landed = spark.createDataFrame([(None, "view", "260201000000")] * 2 + [("1", "view", "260201000000")] * 2,
                                   "record_id string, activity string, inDate string")
    assert [r.n for r in navigation.hourly_history(lake, landed).collect()] == [3]


def test_an_hour_of_unusual_activity_is_flagged(spark):
    # Made-up lake rows: users with eight records a day, spread over eight hours; one day has them all in one hour.
    rows = []
    for u in range(20):
        for d in range(1, 7):
            for i in range(8):
                hour = 10 if (u, d) == (0, 6) else 8 + i
                rows.append(("r", f"user{u}", f"{u}-{d}-{i}", "view", "0", 1, "n", f"2602{d:02d}{hour:02d}{i:02d}00", None))
    lake = spark.createDataFrame(rows, "range_name string, user_id string, record_id string, activity string, "
                                       "url string, method int, name string, inDate string, detail string")
    scores = navigation.anomaly_scores(navigation.user_day_features(lake))
    assert {(r.user_id, r.peak_hour) for r in scores.where("flagged").collect()} == {("user0", 8)}


def test_a_planted_burst_is_flagged(spark):
    # Made-up lake rows: twenty steady users over six days, one of whom
    # bursts with errors on the last day.
    cols = "range_name string, year string, month string, day string, hour string, user_id string, " \
           "record_id string, activity string, url string, method int, name string, inDate string, detail string"
    rows, rid = [], 0
    for u in range(20):
        for d in range(1, 7):
            n = 60 if (u == 0 and d == 6) else 4
            for i in range(n):
                rid += 1
                activity = "error" if (u == 0 and d == 6) else "view"
                stamp = f"2602{d:02d}10{i // 60:02d}{i % 60:02d}"
                rows.append(("r", "2026", "02", f"{d:02d}", "10", f"user{u}", str(rid), activity, f"0/{i % 3}",
                             1, "n", stamp, None))
    lake = spark.createDataFrame(rows, cols)
    scores = navigation.anomaly_scores(navigation.user_day_features(lake))
    flagged = {(r.user_id, str(r.day)) for r in scores.where("flagged").collect()}
    assert flagged == {("user0", "2026-02-06")}


def test_sessionised_records_carry_their_session(spark):
    from loglake.operators import lake as lake_ops

    # Made-up lake rows of one user: three records, an idle hour after the second.
    cols = "range_name string, year string, month string, day string, hour string, user_id string, " \
           "record_id string, activity string, url string, method int, name string, inDate string, detail string"
    rows = [("r", "2026", "02", "10", "10", "u", str(i), "view", "0", 1, "n", t, None)
            for i, t in enumerate(["260210100000", "260210101000", "260210113000"])]
    got = {r.record_id: r.session_no for r in lake_ops.sessionised(spark.createDataFrame(rows, cols)).collect()}
    assert got == {"0": 1, "1": 1, "2": 2}


def test_lookup_of_an_empty_lake_is_empty(spark, data_dir, scratch_dir):
    from loglake.plans import navigation as nav

    root = f"{data_dir}/sf0.001"
    store = f"{scratch_dir}/store"
    for table in ["envelopes", "archives", "fernet_keys", "lake_rows"]:
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        rows.where(F.lit(table != "lake_rows")).write.parquet(f"{store}/{table}.parquet")
    assert nav.user_activity_lookup(spark, store).count() == 0
