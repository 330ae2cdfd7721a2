"""Timelines, user sketches, referrals and errors against plain loops over made-up rows."""

import datetime as dt
import random

from loglake.plans import export, insights

START = dt.datetime(2026, 2, 27, 22, 0)


def compact(t):
    return t.strftime("%y%m%d%H%M%S")


def test_newest_archive_of_each_record(spark):
    rng = random.Random(1)
    archives = [(i, f"p{i}", START + dt.timedelta(seconds=rng.randrange(300_000), milliseconds=rng.choice([0, 0, 1, 999])))
                for i in range(40)]
    archives += [(90, "twin", archives[0][2]), (91, "twin", archives[0][2])]
    times = [START + dt.timedelta(seconds=rng.randrange(-5000, 320_000)) for _ in range(300)]
    times += [a[2].replace(microsecond=0) for a in archives] + times[:3]
    lake = [("r", str(i), compact(t)) for i, t in enumerate(times)] + [("r", None, "260231000000"), ("r", "x", "")]
    got = insights.newest_archive(
        spark.createDataFrame(lake, "range_name string, record_id string, inDate string"),
        spark.createDataFrame(archives, "object_id long, archive_path string, stored_at timestamp"),
    ).collect()
    assert len(got) == len(times)
    for r in got:
        stored = [(s, i, p) for i, p, s in archives if s <= r.event_time]
        want = max(stored) if stored else (None, None, None)
        assert r.event_time == times[int(r.record_id)]
        assert (r.stored_at, r.object_id, r.archive_path) == want
        assert r.age_seconds == (int((r.event_time - want[0]).total_seconds() // 1) if stored else None)
    assert insights.newest_archive(spark.createDataFrame(lake, "range_name string, record_id string, inDate string"),
                                   spark.createDataFrame([], "object_id long, archive_path string, stored_at timestamp")
                                   ).where("object_id IS NULL").count() == len(times)


def test_users_of_last_hours(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(f"u{rng.randrange(3000)}", compact(START + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 31, 60, 200]), minutes=rng.randrange(60))))
            for _ in range(9000)]
    rows += [(None, compact(START)), ("u1", "soon"), ("u1", None)]
    df = spark.createDataFrame(rows, "user_id string, inDate string")
    late, early = df.where("inDate < '260301'"), df.where("inDate >= '260301' OR inDate IS NULL")
    for part in (early, late, late):  # old hours come later, and once more
        insights.add_user_sketches(part, f"{scratch_dir}/users")
    got = {(r.event_hour, r.window_hours): r.n_users_est
           for r in insights.users_of_last_hours(spark, f"{scratch_dir}/users", [1, 24, 48]).collect()}
    active = {}
    for user, t in rows[:9000]:
        active.setdefault(dt.datetime.strptime(t[:8], "%y%m%d%H"), set()).add(user)
    assert got.keys() == {(h, w) for h in active for w in (1, 24, 48)}
    for (hour, w), estimate in got.items():
        exact = len(set().union(*(u for h, u in active.items() if dt.timedelta(0) <= hour - h < dt.timedelta(hours=w))))
        assert abs(estimate - exact) <= 0.05 * exact


HISTORY = "user_id string, activity string, detail string, t timestamp"


def test_revenue_goes_to_the_latest_referral(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):
        t = START + dt.timedelta(hours=rng.randrange(0, 2000, 7))
        user = rng.choice(["a", "b", "c", None])
        if rng.random() < 0.5:
            detail = rng.choice(['{"ref":"ad"}', '{"ref":"mail","x":1}', '{"ref":null}', '{"ref":7}', None, "[]"])
            rows.append((user, "view", detail, t))
        else:
            detail = rng.choice(['{"paid":true,"amount":2.5}', '{"paid":true,"amount":4}', '{"paid":"true","amount":3}',
                                 '{"paid":false,"amount":3}', '{"paid":true,"amount":"3"}', '{"paid":true}', None])
            rows.append((user, "purchase", detail, t))
    want = {}
    views = {'{"ref":"ad"}': "ad", '{"ref":"mail","x":1}': "mail"}
    paid = {'{"paid":true,"amount":2.5}': 2.5, '{"paid":true,"amount":4}': 4.0}
    for user, activity, detail, t in rows:
        if user and activity == "purchase" and detail in paid:
            refs = [(s, views[d]) for u, a, d, s in rows if u == user and a == "view" and d in views and s <= t]
            n, buyers, total = want.setdefault((t.date(), max(refs)[1] if refs else None), (0, set(), 0.0))
            want[t.date(), max(refs)[1] if refs else None] = (n + 1, buyers | {user}, total + paid[detail])
    got = insights.referral_revenue(spark.createDataFrame(rows, HISTORY)).collect()
    assert {(r.purchase_date, r.ref): (r.n_purchases, r.n_buyers, r.revenue) for r in got} == {
        k: (n, len(b), total) for k, (n, b, total) in want.items()
    }


def test_errors_by_code_and_origin(spark):
    rng = random.Random(4)
    details = {'{"code":500,"trace":"Db.run at x at y"}': ("500", "Db.run"), '{"code":"E1.10"}': ("E1.10", None),
               '{"code":1.10,"trace":"whole"}': ("1.10", "whole"), '["code"]': (None, None), None: (None, None)}
    rows = [(rng.choice(["a", "b", None]), rng.choice(["error", "view"]), rng.choice(list(details)),
             START + dt.timedelta(minutes=rng.randrange(0, 6000, 10))) for _ in range(300)]
    want = {}
    for user, activity, detail, t in rows:
        if activity == "error":
            stays = any(u == user and dt.timedelta(0) < s - t <= dt.timedelta(minutes=30) for u, _, _, s in rows)
            want.setdefault(details[detail], []).append((user, t, user is not None and not stays))
    got = insights.grouped_errors(spark.createDataFrame(rows, HISTORY)).collect()
    assert {(r.code, r.origin): tuple(r[2:]) for r in got} == {
        k: (len(e), len({u for u, _, _ in e} - {None}), sum(x for _, _, x in e), min(t for _, t, _ in e), max(t for _, t, _ in e))
        for k, e in want.items()
    }


def test_export_hides_users_and_rare_behaviour(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abcdefgh"), rng.choice(["view", "click", None]), rng.choice(["0", None]), rng.choice([0, 1]),
             START + dt.timedelta(hours=rng.choice([0, 1, 26]), minutes=i % 60)) for i in range(150)]
    rows += [(None, "view", "0", 1, START)] * 9
    df = spark.createDataFrame(rows, "user_id string, activity string, url string, method int, t timestamp")

    def run(secret):
        return sorted(map(tuple, export.anonymous_rows(df, secret, 5).collect()), key=repr)

    groups = {}
    for user, activity, url, method, t in rows[:150]:
        groups.setdefault((t.replace(minute=0), activity, url, method), []).append(user)
    want = {g: sorted(users.count(u) for u in set(users)) for g, users in groups.items() if len(set(users)) >= 5}
    first = run(bytes(range(32)))
    got = {}
    for *group, name in first:
        got.setdefault(tuple(group), []).append(name)
    assert {g: sorted(names.count(n) for n in set(names)) for g, names in got.items()} == want and want
    per_day = {}
    for hour, *_, name in first:
        per_day.setdefault(hour.date(), set()).add(name)
    assert all(len(names) <= 8 for names in per_day.values())
    assert sum(map(len, per_day.values())) == len(set().union(*per_day.values()))  # no name on two dates
    assert run(bytes(range(32))) == first
    assert not {r[-1] for r in first} & {r[-1] for r in run(bytes(range(16)) + bytes(16))}
    plan = export.anonymous_rows(df, bytes(range(32)))._jdf.queryExecution().toString()
    assert not any(bytes(b ^ 0x36 for b in half).hex() in plan.lower() for half in (range(16), range(16, 32)))
