"""Replay safety of the partitioned writers."""

import gzip
import json

from pyspark.sql import functions as F

from loglake.plans import lake_jobs
from loglake.sources.tables import read_table


def test_republishing_replaces_only_that_dataset(spark, data_dir, scratch_dir):
    lake = read_table(spark, f"{data_dir}/sf0.01", "lake_rows")
    names = [r.range_name for r in lake.select("range_name").distinct().orderBy("range_name").limit(2).collect()]
    path = f"{scratch_dir}/lake"
    first = lake.where(F.col("range_name") == names[0])
    second = lake.where(F.col("range_name") == names[1])
    lake_jobs.publish_lake(first, path)
    lake_jobs.publish_lake(second, path)
    lake_jobs.publish_lake(first, path)
    published = lake_jobs.read_lake(spark, path)
    counts = {r.range_name: r["count"] for r in published.groupBy("range_name").count().collect()}
    assert counts == {names[0]: first.count(), names[1]: second.count()}


def test_each_archive_is_one_gzip_file_in_its_hour(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch_dir}/archives"
    from loglake.plans import inputs

    rows = lake_jobs.archive_rows(inputs.table(spark, root, "envelopes"), inputs.keys(spark, root))
    lake_jobs.write_archives(rows, out)
    lake_jobs.write_archives(rows, out)  # a replay replaces, never adds
    back = lake_jobs.read_archives(spark, out)
    per_segment = back.groupBy("batch_id", "segment_no").agg(F.countDistinct("archive_path").alias("n"))
    assert per_segment.where("n != 1").count() == 0
    assert back.count() == rows.count()
    for path, name in back.select("archive_path", "archive_name").distinct().collect():
        assert path.startswith(f"data/{name[:4]}/{name[4:6]}/{name[6:8]}/{name[8:10]}/{name}_") and path.endswith(".gz")
        with gzip.open(f"{out}/{path}", "rt", encoding="utf-8") as lines:
            positions = [json.loads(line)["pos"] for line in lines]
        assert positions and positions == sorted(positions)


def test_stored_archives_restore_by_name_from_their_hours_only(spark, data_dir, scratch_dir):
    from loglake.functions import fields
    from loglake.plans import archive_jobs, inputs

    root = f"{data_dir}/sf0.001"
    keys = inputs.keys(spark, root)
    rows = lake_jobs.archive_rows(inputs.table(spark, root, "envelopes"), keys).cache()
    out = f"{scratch_dir}/archives"
    lake_jobs.write_archives(rows, out)
    names = [r.archive_name for r in rows.select("archive_name").distinct().orderBy("archive_name").limit(2).collect()]
    restored = archive_jobs.restore_stored_archives(spark, out, [names[0] + ".gz", names[1]], keys)
    hours = {f"/data/{n[:4]}/{n[4:6]}/{n[6:8]}/{n[8:10]}/" for n in names}
    archives = [f for f in restored.inputFiles() if f.endswith(".gz")]
    assert archives and all(any(h in f for h in hours) for f in archives)
    got = sorted((r.archive_name, r.pos, r.user_id, r.url, r.method, r.inDate) for r in restored.collect())
    want = sorted(
        (r.archive_name, r.pos, r.u, r.p, r.m, r.t)
        for r in rows.where(F.col("archive_name").isin(names)).select(
            "archive_name", "pos",
            fields.restore_user_id(F.col("user_id")).alias("u"),
            fields.decode_url(F.col("url")).alias("p"),
            fields.decode_method(F.col("method")).alias("m"),
            fields.restore_time(F.col("inDate")).alias("t"),
        ).collect()
    )
    assert got == want and got
    rows.unpersist()


def test_store_restore_by_name_frame_matches_the_archived_rows(spark, data_dir):
    from loglake.functions import fields
    from loglake.plans import archive_jobs

    root = f"{data_dir}/sf0.001"
    restored = archive_jobs.archive_store_restore(spark, root)
    got = sorted((r.archive_name, r.pos, r.user_id, r.url, r.method, r.inDate) for r in restored.collect())
    archived = lake_jobs.archive_logs(spark, root)
    want = sorted(
        (r.archive_name, r.pos, r.u, r.p, r.m, r.t)
        for r in archived.select(
            "archive_name", "pos",
            fields.restore_user_id(F.col("user_id")).alias("u"),
            fields.decode_url(F.col("url")).alias("p"),
            fields.decode_method(F.col("method")).alias("m"),
            fields.restore_time(F.col("inDate")).alias("t"),
        ).collect()
    )
    assert got == want and got


def test_published_hours_keep_the_empty_texts_of_short_times(spark, scratch_dir):
    staged = spark.createDataFrame(
        [("a~b", "u", "1", "view", "0", 1, None, t, None) for t in ("2603", "260301", "", "260301051500")],
        "range_name string, user_id string, record_id string, activity string, url string, method int, name string, "
        "inDate string, detail string",
    )
    lake_jobs.publish_lake(staged, scratch_dir)
    got = {r.inDate: (r.year, r.month, r.day, r.hour) for r in lake_jobs.read_lake(spark, scratch_dir).collect()}
    assert got == {"2603": ("2026", "03", "", ""), "260301": ("2026", "03", "01", ""), "": ("20", "", "", ""),
                   "260301051500": ("2026", "03", "01", "05")}
