"""Jobs that rewrite parts of the stores: erasure, file merges, sealing old rows, and the
recovery of quarantined paths."""

import glob
import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglake import schemas
from loglake.functions import fields
from loglake.functions.fernet import seal_token
from loglake.plans import archive_jobs, erasure, expiry, inputs, lake_archiving, lake_merge, lake_reports
from loglake.sinks.gzip_files import remove_own_files
from loglake.sources.tables import read_table
from tests.envelopes import USER

LAKE_COLUMNS = schemas.LAKE_ROWS.fieldNames()


def files_of(folder):
    """Every data file with what identifies its content."""
    found = {}
    for path in glob.glob(f"{folder}/**/*", recursive=True):
        if os.path.isfile(path) and path.endswith((".parquet", ".gz")):
            stat = os.stat(path)
            found[os.path.relpath(path, folder)] = (stat.st_ino, stat.st_mtime_ns, stat.st_size)
    return found


def counted(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture()
def small_store(spark, data_dir):
    return f"{data_dir}/sf0.001"


def test_erasure_rewrites_only_what_held_the_user(spark, small_store, scratch_dir):
    keys = inputs.keys(spark, small_store)
    lake, archives = read_table(spark, small_store, "lake_rows"), read_table(spark, small_store, "archives")
    erasure.store_datasets(lake, f"{scratch_dir}/lake")
    erasure.store_objects(archives, f"{scratch_dir}/archives")
    user = erasure.busiest_user(lake)
    users = Counter(r.user_id for r in lake.collect())
    assert users[user] == max(users.values()) and user == min(u for u, n in users.items() if n == users[user])

    before = {part: files_of(f"{scratch_dir}/{part}") for part in ("lake/rows", "archives")}
    elements = archive_jobs.gzip_archive_scan(spark, small_store)
    opened = archive_jobs.decode.decode_envelopes(elements, keys)
    opened = opened.select("object_id", "recordId", "data", F.when(F.col("readable"), F.col("payload.user_id")).alias("owner"))
    everything = opened.collect()
    holders = {r.object_id for r in everything if r.owner == user}
    assert holders and len(holders) < archives.count()

    remove_own_files(erasure.erase_from_lake(spark, f"{scratch_dir}/lake", user), f"{scratch_dir}/lake")
    emptied = erasure.erase_from_archives(spark, f"{scratch_dir}/archives", keys, user, f"{scratch_dir}/unreadable")
    remove_own_files(emptied, f"{scratch_dir}/archives")
    left = erasure.remaining(spark, f"{scratch_dir}/lake", f"{scratch_dir}/archives")

    assert counted(left.where("store = 'lake'"), LAKE_COLUMNS) == counted(lake.where(F.col("user_id") != user), LAKE_COLUMNS)
    got = left.where("store = 'archive'").collect()
    assert Counter((r.object_id, r.recordId, r.data) for r in got) == Counter(
        (r.object_id, r.recordId, r.data) for r in everything if r.owner != user
    )
    positions = {}
    for r in got:
        positions.setdefault(r.object_id, []).append(r.pos)
    assert all(sorted(p) == list(range(len(p))) for o, p in positions.items() if o in holders)

    ranges = {r.range_name for r in lake.where(F.col("user_id") == user).collect()}
    after = {part: files_of(f"{scratch_dir}/{part}") for part in before}
    for path, known in before["lake/rows"].items():
        held = any(f"range_name={name}/" in path for name in ranges)
        assert (after["lake/rows"].get(path) == known) != held, path
    for path, known in before["archives"].items():
        held = int(path.split(".")[-2]) in holders
        assert (after["archives"].get(path) == known) != held, path


def lake_rows(spark, names, hour="05"):
    rows = [(n, "2026", "03", "01", hour, "u", f"{n}-{i}", "view", "0", 1, None, f"260301{hour}0000", None)
            for n in names for i in range(3)]
    return spark.createDataFrame(rows, schemas.LAKE_ROWS)


def test_merge_keeps_rows_and_later_publishes_replace_their_own(spark, scratch_dir):
    first = lake_rows(spark, ["a~1", "b~2", "c+3"])
    erasure.store_datasets(first, scratch_dir)
    erasure.store_datasets(lake_rows(spark, ["alone"], "07"), scratch_dir)
    quiet = {p: k for p, k in files_of(f"{scratch_dir}/rows").items() if "hour=07" in p}
    replaced = lake_merge.merge_small_files(spark, scratch_dir)
    every = first.union(lake_rows(spark, ["alone"], "07"))
    assert counted(lake_merge.read_merged_lake(spark, scratch_dir), LAKE_COLUMNS) == counted(every, LAKE_COLUMNS)
    assert remove_own_files(replaced, scratch_dir) == 3
    merged = lake_merge.read_merged_lake(spark, scratch_dir)
    assert counted(merged, LAKE_COLUMNS) == counted(every, LAKE_COLUMNS)
    assert {(r.hour, r.n_datasets, r.n_rows, r.n_files) for r in lake_merge.merge_report(merged).collect()} == {
        ("05", 3, 9, 1), ("07", 1, 3, 1)
    }
    files = files_of(f"{scratch_dir}/rows")
    assert quiet.items() <= files.items()
    assert lake_merge.merge_small_files(spark, scratch_dir) is None and files_of(f"{scratch_dir}/rows") == files

    again = lake_rows(spark, ["b~2"]).where("record_id = 'b~2-1'")
    erasure.store_datasets(again, scratch_dir)
    want = every.where("range_name != 'b~2'").union(again)
    assert counted(lake_merge.read_merged_lake(spark, scratch_dir), LAKE_COLUMNS) == counted(want, LAKE_COLUMNS)
    lake_merge.merge_small_files(spark, scratch_dir)
    assert counted(lake_merge.read_merged_lake(spark, scratch_dir), LAKE_COLUMNS) == counted(want, LAKE_COLUMNS)


def test_merge_plans_few_files_near_the_target(spark):
    files = [("a", 10)] * 5 + [("b", 100)] * 3 + [("c", 100), ("c", 10)] + [("d", 40)] * 10 + [("e", 45)] * 2
    df = spark.createDataFrame([("y", "m", "d", h, n) for h, n in files], "year string, month string, day string, hour string, length long")
    assert {r.hour: r.parts for r in lake_merge.plan_merge(df, 100).collect()} == {"a": 1, "d": 4, "e": 1}


def test_sealed_lake_restores_by_name(spark, small_store, scratch_dir):
    key = inputs.keys(spark, small_store)[0]
    lake = read_table(spark, small_store, "lake_rows")
    extra = lake_rows(spark, [f"r{i}" for i in range(80)]).withColumn("detail", F.lit('{"a":[1.10,"x"],"b":null}'))
    lake = lake.union(extra).union(extra.limit(5)).union(extra.limit(1).withColumn("inDate", F.lit("260231")))
    sealed = lake_archiving.seal_lake(lake, key, f"{scratch_dir}/rows", f"{scratch_dir}/archives", f"{scratch_dir}/untimed")
    rows = sealed.collect()
    assert spark.read.parquet(f"{scratch_dir}/untimed").count() == 1 and len(rows) == lake.count() - 1
    assert len({r.data for r in rows}) == len(rows)
    archives = {}
    for r in rows:
        archives.setdefault(r.archive_path, []).append(r.pos)
        hour = r.archive_name[:10]
        assert hour == "20" + r.inDate[:8]
        assert r.archive_path == f"data/{hour[:4]}/{hour[4:6]}/{hour[6:8]}/{hour[8:]}/{r.archive_name}.gz"
    assert all(sorted(p) == list(range(len(p))) and len(p) <= 100 for p in archives.values())
    for path, positions in archives.items():
        with gzip.open(f"{scratch_dir}/archives/{path}", "rt") as body:
            assert len(json.load(body)) == len(positions)

    columns = ["user_id", "record_id", "activity", "url", "method", "name", "inDate", "detail"]
    restored = archive_jobs.restore_archive_files(spark, f"{scratch_dir}/archives", sorted({r.archive_name for r in rows}), [key])
    want = lake_reports.restore_lake_records_of(lake.where(fields.compact_time_ok(F.col("inDate"))))
    same = archive_jobs.canonical_json(F.col("detail"))
    assert restored.where("NOT valid").count() == 0
    assert counted(restored.withColumn("detail", same), columns) == counted(want.withColumn("detail", same), columns)


def quarantined(spark, key, urls):
    """Quarantine rows whose payloads have these urls, made up for the tests."""
    rows = []
    for (batch_id, pos), (url, time) in urls.items():
        payload = {"user_id": USER, "record_id": pos, "activity": "view", "url": url, "method": "GET", "name": "n",
                   "inDate": time, "detail": None}
        rows.append((batch_id, pos, "url", pos, 1.0, json.dumps(payload)))
    df = spark.createDataFrame(rows, "batch_id long, pos int, reason string, recordId long, ArrivalTimeStamp double, text string")
    return df.withColumn("data", seal_token(F.encode("text", "UTF-8"), key)).drop("text").cache()


def test_nothing_to_archive(spark, scratch_dir):
    empty = spark.createDataFrame([], schemas.LAKE_ROWS)
    sealed = lake_archiving.seal_lake(empty, bytes(32), f"{scratch_dir}/r", f"{scratch_dir}/a", f"{scratch_dir}/u")
    assert sealed.count() == 0


def test_only_archived_old_rows_expire(spark, scratch_dir):
    def row(name, record, time, detail='{"a":1,"b":2}', user="u"):
        return (name, "2026", "03", "01", "05", user, record, "view", "0", 1, None, time, detail)

    lake = [
        row("old", "1", "260201000000"), row("old", "1", "260201000000"), row("old", "2", "260201000000"),
        row("old", "3", "260201000000", None), row("old", None, "260201000000"), row("old", "4", "260201000000", "x"),
        row("edge", "5", "260301120000"), row("edge", "6", "260301115959"), row("new", "1", "260308120000"),
        row("odd", "1", "26"),
    ]
    archived = [row("", "1", "260201000000", '{"b":2, "a":1}'), row("", "2", "260201000000", user="v"),
                row("", "3", "260201000000", None), row("", None, "260201000000"), row("", "4", "260201000000", "y"),
                row("", "5", "260301120000"), row("", "6", "260301115959"), row("", "6", "260301115959")]
    lake, archived = (spark.createDataFrame(r, schemas.LAKE_ROWS) for r in (lake, archived))
    erasure.store_datasets(lake, f"{scratch_dir}/lake")
    before = files_of(f"{scratch_dir}/lake/rows")
    remove_own_files(expiry.expire_lake(spark, f"{scratch_dir}/lake", archived, 7, f"{scratch_dir}/kept"), f"{scratch_dir}/lake")
    left = erasure.read_datasets(spark, f"{scratch_dir}/lake").drop("file_path")
    reasons = sorted((r.range_name, r.record_id or "", r.reason) for r in expiry.judged_rows(left, archived, 7).collect())
    assert reasons == [("edge", "5", "recent"), ("new", "1", "recent"), ("odd", "1", "no time"),
                       ("old", "", "not archived"), ("old", "2", "not archived"), ("old", "4", "not archived")]
    assert spark.read.parquet(f"{scratch_dir}/kept").count() == 3
    after = files_of(f"{scratch_dir}/lake/rows")
    assert all((path in after) == ("range_name=new" in path or "range_name=odd" in path) for path in before)
    expiry.expire_lake(spark, f"{scratch_dir}/lake", archived, 7, f"{scratch_dir}/again")
    assert files_of(f"{scratch_dir}/lake/rows") == after
