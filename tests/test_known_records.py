"""Incoming records looked up in a stored lake, against plain loops over made-up rows."""

import random

from pyspark.sql import functions as F

from loglake.plans import known_records

ROWS = "source string, location string, load int, user_id string, record_id string, activity string, url string, method int, name string, inDate string, detail string"


def made_up_rows(rng, source, loads, ids):
    return [
        (source, f"{load}:{i}", load, "u", rng.choice(ids), "view", "0", 1, None, rng.choice(["260227220000", "260228010203", "26", None]), None)
        for load in loads for i in range(rng.randrange(1, 30))
    ]


def test_each_load_is_told_what_came_before(spark, scratch_dir):
    rng = random.Random(1)
    ids = [None, "", "7", "07", *[str(i) for i in range(100, 160)]]
    lake, index = f"{scratch_dir}/lake", f"{scratch_dir}/index"
    stored = []
    for n, loads in enumerate([[0], [3, 1, 2], [5, 4]]):
        rows = made_up_rows(rng, f"s{n}", loads, ids)
        want = {}
        for load in sorted(loads):
            part = [r for r in rows if r[2] == load]
            for r in part:
                before = stored.count(r[4]) if r[4] is not None else 0
                want[r[0], r[1]] = (r[4], before, before > 0)
            stored += [r[4] for r in part]
        got = known_records.load_records(spark.createDataFrame(rows, ROWS), lake, index, f"{scratch_dir}/report{n}").collect()
        assert {(r.source, r.location): tuple(r[2:]) for r in got} == want and len(got) == len(rows)
    assert spark.read.parquet(lake).count() == len(stored)


def test_only_hours_that_may_hold_a_record_are_read(spark, scratch_dir):
    lake, index = f"{scratch_dir}/lake", f"{scratch_dir}/index"
    rows = [("s", str(i), 0, "u", f"id{i}", "view", "0", 1, None, f"2602{1 + i // 24:02}{i % 24:02}0000", None) for i in range(60)]
    known_records.add_records(spark.createDataFrame(rows, ROWS), lake, index)
    wanted = spark.createDataFrame([("id5",), ("id30",), ("new",)], "record_id string")
    assert known_records.hours_to_read(wanted, index) == ["26020105", "26020206"]
    held = known_records.stored_copies(wanted, lake, index)
    assert {tuple(r) for r in held.collect()} == {("id5", 1), ("id30", 1)}
    scan = held._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_hour" in scan and "26020105" in scan
    assert held.select(F.sum("n_held")).first()[0] == 2
