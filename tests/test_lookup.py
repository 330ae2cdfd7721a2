"""Archive lookup by name on hand-made archive rows."""

import datetime as dt

from loglake.plans.archive_jobs import latest_versions, lookup_archives
from loglake.sources.tables import read_table

T0 = dt.datetime(2026, 2, 10, 20, 0)


def _archives(spark):
    # Made-up stored objects: one path stored three times (two at the same
    # time), one stored once, and one whose name differs only in case.
    rows = [
        (1, "data/2026/02/04/02/20260204023625679.gz", "20260204023625679", T0, "[1]"),
        (2, "data/2026/02/04/02/20260204023625679.gz", "20260204023625679", T0 + dt.timedelta(hours=1), "[2]"),
        (3, "data/2026/02/04/02/20260204023625679.gz", "20260204023625679", T0 + dt.timedelta(hours=1), "[3]"),
        (4, "data/2026/02/10/19/20260210190426735.gz", "20260210190426735", T0, "[4]"),
        (5, "data/2026/02/10/19/2026021019042673X.gz", "2026021019042673X", T0, "[5]"),
    ]
    return spark.createDataFrame(rows, "object_id long, archive_path string, archive_name string, stored_at timestamp, body string")


def test_lookup_by_list_and_by_frame(spark):
    archives = _archives(spark)
    names = ["20260204023625679.gz", "20260210190426735", "2026021019042673x", "nothing", " 20260210190426735"]
    by_list = {r.archive_name: (r.object_id, r.body) for r in lookup_archives(archives, names).collect()}
    assert by_list == {"20260204023625679": (3, "[3]"), "20260210190426735": (4, "[4]")}
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    by_frame = {r.archive_name: (r.object_id, r.body) for r in lookup_archives(archives, frame).collect()}
    assert by_frame == by_list


def test_versions(spark):
    archives = _archives(spark)
    latest = {r.archive_path: r.object_id for r in latest_versions(archives).collect()}
    assert latest["data/2026/02/04/02/20260204023625679.gz"] == 3
    assert len(latest) == 3


def test_no_body_is_shuffled(spark, data_dir):
    archives = read_table(spark, f"{data_dir}/sf0.01", "archives")
    names = archives.select(archives.archive_name.alias("name"))
    for found in (latest_versions(archives), lookup_archives(archives, names)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert found.count() == archives.select("archive_path").distinct().count()
