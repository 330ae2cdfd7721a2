import os

from loglake.plans import lake_jobs
from loglake.sinks.dataset_files import read_datasets, remove_own_datasets, write_datasets, write_listed_datasets


def test_each_dataset_is_one_file_that_spark_reads_back(spark, scratch_dir):
    rows = [("a", "x/1", 2), ("a", "x/1", 1), ("b", "50%", 1), ("c", "", 1), ("é=", "~", 3)]
    df = spark.createDataFrame(rows, "name string, part string, pos int").repartition("part")
    assert write_datasets(df, f"{scratch_dir}/rows", ["part"]) == 4

    back = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    # A directory cannot hold an empty text; Spark reads it as null.
    assert {tuple(r) for r in back.select("name", "part", "pos").collect()} == {
        (name, part or None, pos) for name, part, pos in rows
    }
    assert len(back.inputFiles()) == 4


def test_no_rows_leave_a_folder_that_can_be_read(spark, scratch_dir):
    df = spark.createDataFrame([], "part string, pos int")
    assert write_datasets(df, f"{scratch_dir}/rows", ["part"]) == 0
    assert spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows").count() == 0


def test_listed_datasets_are_read_and_removed(spark, scratch_dir):
    rows = [("a", "x/1", 2), ("a", "x/1", 1), ("b", "50%", 1), (None, "", 1), ("é=", None, 3)]
    df = spark.createDataFrame(rows, "name string, part string, pos int").repartition("part")
    write_listed_datasets(df.where("pos < 3"), f"{scratch_dir}/rows", ["part"], f"{scratch_dir}/list")
    write_listed_datasets(df.where("pos = 3"), f"{scratch_dir}/rows", ["part"], f"{scratch_dir}/list")

    listed = spark.read.parquet(f"{scratch_dir}/list")
    back = read_datasets(listed.where("part IS NOT NULL AND part != ''"), f"{scratch_dir}/rows", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == [("a", "x/1", 1), ("a", "x/1", 2), ("b", "50%", 1)]
    remove_own_datasets(listed.where("part = 'x/1'"), f"{scratch_dir}/rows")
    assert sorted(os.listdir(f"{scratch_dir}/rows")) == ["part=50%25", "part=__HIVE_DEFAULT_PARTITION__"]


def test_staged_slices_are_found_without_looking_through_their_directories(spark, scratch_dir):
    row = {"batch_id": 1, "pos": 0, "inDate": "230317220000"}
    compact = spark.createDataFrame([row], lake_jobs.COMPACT_TABLE)
    lake_jobs.stage_ranges(compact, f"{scratch_dir}/stage")
    staged = lake_jobs.read_staged(spark, f"{scratch_dir}/stage")
    assert [(r.range_name, r.slice) for r in staged.collect()] == [("230317220000~230317220000", "head")]
    assert not any("/stage/rows/" in file for file in staged.inputFiles())
