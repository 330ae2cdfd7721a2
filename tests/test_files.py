"""Reading the older pipeline's files: landed JSON arrays and bare-layout
gzip archives, written here from the store's own tables."""

import gzip
import os

from pyspark.sql import functions as F

from loglake.sources.files import archive_file_path, read_archive_files
from loglake.sources.tables import read_table
from loglake.plans import archive_jobs


def test_bare_archive_files(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    latest = archive_jobs.latest_versions(read_table(spark, root, "archives")).collect()
    store = os.path.join(scratch_dir, "bucket")
    for r in latest:
        path = archive_file_path(store, r.archive_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(r.body)
    scanned = archive_jobs.archived_envelopes(read_table(spark, root, "archives"))
    want = sorted(tuple(r) for r in scanned.select("archive_name", "pos", "recordId", "ArrivalTimeStamp", "data").collect())
    everything = read_archive_files(spark, store).select("archive_name", "pos", "recordId", "ArrivalTimeStamp", "data")
    assert sorted(tuple(r) for r in everything.collect()) == want

    names = sorted({r.archive_name for r in latest})[:2]
    some = read_archive_files(spark, store, [names[0] + ".gz", names[1]])
    assert {r.archive_name for r in some.collect()} == set(names)
    assert some.where(F.col("file_path").contains(names[0][:4])).count() == some.count()


def test_bare_archive_files_restore_like_stored_ones(spark, data_dir, scratch_dir):
    from loglake.plans import inputs

    root = f"{data_dir}/sf0.01"
    keys = inputs.keys(spark, root)
    latest = archive_jobs.latest_versions(read_table(spark, root, "archives")).collect()
    store = os.path.join(scratch_dir, "bucket")
    for r in latest:
        path = archive_file_path(store, r.archive_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(r.body)
    names = sorted(r.archive_name for r in latest)[:3]
    got = archive_jobs.restore_archive_files(spark, store, names, keys)
    want = archive_jobs.restore_logs(spark, root, names)
    cols = want.columns
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())
