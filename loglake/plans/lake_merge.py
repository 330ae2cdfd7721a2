"""Merging the many small files of a lake's hours.

Every load adds files to the hours that it touches.  A merge writes the rows of an hour to
few files, in which each row keeps its dataset and the version that published it.  So a
dataset that is published again afterwards still replaces exactly its own rows.  The merged
files count once they are complete; from then on readers leave out what they replace.

Merges and publishes of one lake run one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake import schemas
from loglake.functions import fields
from loglake.plans import inputs, lake_jobs
from loglake.plans.erasure import store_datasets
from loglake.session import run_folder
from loglake.sinks.gzip_files import path_below, remove_own_files
from loglake.sinks.units import current_rows, new_version, read_all_versions
from loglake.sinks.writers import path_exists

HOURS = schemas.HOUR_COLUMNS
TARGET_BYTES = 128 << 20
#: The directory of merged files, where others name their dataset.
MERGED = "merged"
_STORED = T.StructType(
    [*lake_jobs.LAKE_TABLE.fields, T.StructField("dataset", T.StringType()), T.StructField("published", T.LongType())]
)
_MERGES = T.StructType([*[T.StructField(c, T.StringType()) for c in HOURS], T.StructField("merge", T.LongType())])


def _same_hour(left: DataFrame, right: DataFrame) -> Column:
    same = F.lit(True)
    for c in HOURS:
        same = same & left[c].eqNullSafe(right[c])
    return same


def _unmerged(spark: SparkSession, lake_path: str, files: DataFrame) -> DataFrame:
    """``files`` (or rows), with their hour and ``version``, without those that a later
    merge of the hour replaced."""
    if not path_exists(spark, f"{lake_path}/merges"):
        return files
    merges = spark.read.schema(_MERGES).parquet(f"{lake_path}/merges").groupBy(*HOURS).agg(F.max("merge").alias("merge"))
    return files.join(merges, _same_hour(files, merges) & (files["version"] < merges["merge"]), "left_anti")


def _current(spark: SparkSession, lake_path: str) -> DataFrame:
    """Current rows with their dataset, the version that ``published`` them and ``path``."""
    rows = read_all_versions(spark, lake_path, _STORED).select("*", path_below("rows/").alias("path"))
    rows = _unmerged(spark, lake_path, rows)
    published = F.coalesce("published", "version")
    rows = rows.withColumns({
        "range_name": F.coalesce("dataset", "range_name"), "published": published, "version": published
    }).drop("dataset")
    return current_rows(spark, lake_path, rows, lake_jobs.LAKE_TABLE, "range_name")


def read_merged_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The current rows of a lake, merged or not, with ``path``, the file of each."""
    rows = _current(spark, lake_path)
    others = [c for c in schemas.LAKE_ROWS.fieldNames() if c not in ("range_name", *HOURS)]
    return rows.select("range_name", *fields.stored_hour_columns(), *others, "path")


def _files(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every file that readers use: its hour, ``version``, ``path`` and ``length``.  No file is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{lake_path}/rows")
    address = F.replace(F.col("path"), F.lit("+"), F.lit("%2B"))
    listed = listed.where(F.col("path").endswith(".parquet")).select(path_below("rows/", address).alias("path"), "length")

    def directory(name: str) -> Column:
        value = F.regexp_extract("path", rf"/{name}=([^/]*)/", 1)
        return F.when(value != "__HIVE_DEFAULT_PARTITION__", value).alias(name)

    files = listed.select("*", *[directory(c) for c in HOURS], directory("version").cast("long").alias("version"))
    return _unmerged(spark, lake_path, files)


def plan_merge(files: DataFrame, target_bytes: int) -> DataFrame:
    """The hours with two or more files below half the target, and into how many
    ``parts`` their rows go: fewer than now, each about as large as the target."""
    small = F.count_if(F.col("length") < target_bytes / 2)
    hours = files.groupBy(*HOURS).agg(small.alias("small"), F.count("*").alias("n"), F.sum("length").alias("bytes"))
    parts = F.greatest(F.lit(1), F.least(F.round(F.col("bytes") / target_bytes), F.col("n") - 1)).cast("int")
    return hours.where("small > 1").select(*HOURS, parts.alias("parts"))


def merge_small_files(spark: SparkSession, lake_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame | None:
    """Merge each hour of a published lake until at most one of its files is smaller than half of
    ``target_bytes``; hours for which that holds already are left alone.

    Returns the ``path`` below ``lake_path`` of the files replaced, null if there are none.
    Readers no longer use them: remove them."""
    replaced = None
    # Merged files pack better than small ones, so an hour may need another turn with fewer parts.
    while True:
        files = _files(spark, lake_path).checkpoint()
        hours = plan_merge(files, target_bytes).checkpoint()
        if hours.isEmpty():
            return replaced
        merge = new_version()
        rows = _current(spark, lake_path)
        part = F.pmod(F.xxhash64("range_name", *schemas.COMPACT_FIELDS), F.col("parts"))
        chosen = rows.join(hours, _same_hour(rows, hours)).select(
            *schemas.COMPACT_FIELDS, F.col("range_name").alias("dataset"), "published",
            *[rows[c] for c in HOURS], F.lit(MERGED).alias("range_name"), part.alias("part"),
        )
        out = chosen.repartition(*HOURS, "part").drop("part").withColumn("version", F.lit(merge))
        out.write.mode("append").partitionBy(*lake_jobs.LAKE_PARTITIONS, "version").parquet(f"{lake_path}/rows")
        hours.select(*HOURS, F.lit(merge).alias("merge")).write.mode("append").parquet(f"{lake_path}/merges")
        old = files.join(hours, _same_hour(files, hours), "left_semi").select("path")
        replaced = old if replaced is None else replaced.union(old)


def merge_report(rows: DataFrame) -> DataFrame:
    """Datasets, rows and data files of every stored hour."""
    return rows.groupBy(*HOURS).agg(
        F.countDistinct("range_name").alias("n_datasets"), F.count("*").alias("n_rows"), F.countDistinct("path").alias("n_files")
    )


def lake_file_merge(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Store the lake with its datasets in files of their own, merge them, and report each hour."""
    lake = f"{run_folder(spark, 'lake_file_merge')}/lake"
    store_datasets(inputs.table(spark, root, "lake_rows"), lake)
    replaced = merge_small_files(spark, lake, target_bytes)
    if replaced is not None:
        remove_own_files(replaced, lake)
    return merge_report(read_merged_lake(spark, lake))
