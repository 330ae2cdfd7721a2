"""Removing one user's records from the lake and the archives.

Only what holds the user is written anew: the lake datasets with a row of theirs and the
archive files with an envelope of theirs.  Everything else stays as it is, to the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake import schemas
from loglake.operators import decode
from loglake.plans import inputs, lake_jobs
from loglake.session import run_folder
from loglake.sinks.gzip_files import path_below, remove_own_files, write_gzip_lines
from loglake.sinks.units import read_units, write_units
from loglake.sinks.writers import path_exists
from loglake.sources.envelope_arrays import literal_or_json_arrays

LAKE_COLUMNS = schemas.LAKE_ROWS.fieldNames()
ELEMENT_COLUMNS = ["object_id", "archive_path", "pos", "recordId", "ArrivalTimeStamp", "data"]


def store_datasets(rows: DataFrame, lake_path: str) -> None:
    """Store lake rows in the directories that they name, one dataset per ``range_name``."""
    write_units(rows.select(*LAKE_COLUMNS), lake_path, lake_jobs.LAKE_PARTITIONS, "range_name")


def read_datasets(spark: SparkSession, lake_path: str) -> DataFrame:
    """The rows stored by :func:`store_datasets`, with the ``file_path`` of each."""
    return read_units(spark, lake_path, lake_jobs.LAKE_TABLE, "range_name").select(*LAKE_COLUMNS, "file_path")


def store_objects(archives: DataFrame, store_path: str) -> None:
    """Store every archive object as a gzip file of its own: its path with the ``object_id``
    before the ending, as several versions share a path."""
    path = F.concat(F.regexp_replace("archive_path", r"\.gz$", ""), F.lit("."), F.col("object_id").cast("string"), F.lit(".gz"))
    write_gzip_lines(archives.select(path.alias("path"), F.lit(0).alias("pos"), F.col("body").alias("line")), store_path).count()


def read_objects(spark: SparkSession, store_path: str) -> DataFrame:
    """One row per envelope of the stored objects, with ``path``, the object's file below the
    store.  An object that cannot be read has one row with null ``pos``."""
    if path_exists(spark, f"{store_path}/data"):
        files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(f"{store_path}/data")
        files = files.select(path_below("data/").alias("path"), F.col("value").alias("body"))
    else:
        files = spark.createDataFrame([], "path string, body string")
    objects = files.select(
        F.regexp_extract("path", r"\.([0-9]+)\.gz$", 1).cast("long").alias("object_id"),
        F.regexp_replace("path", r"\.[0-9]+\.gz$", ".gz").alias("archive_path"), "path", "body",
    )
    return literal_or_json_arrays(objects, "body").select(*ELEMENT_COLUMNS, "path")


def drop_rows(rows: DataFrame, lake_path: str) -> DataFrame:
    """Write the datasets that have rows marked ``dropped`` again without these.

    ``rows`` are all rows of :func:`read_datasets` with that mark.  Returns the ``path`` below
    ``lake_path`` of the files replaced.  No reader uses them any more, but they still hold
    the dropped rows: remove them."""
    held = rows.where("dropped").select("range_name").distinct().checkpoint()
    datasets = rows.join(held, "range_name", "left_semi")
    replaced = datasets.select(path_below("rows/", F.col("file_path")).alias("path")).distinct().checkpoint()
    rest = datasets.where("NOT dropped").select(*LAKE_COLUMNS)
    write_units(rest, lake_path, lake_jobs.LAKE_PARTITIONS, "range_name", held)
    return replaced


def erase_from_lake(spark: SparkSession, lake_path: str, user_id: str) -> DataFrame:
    """Remove the rows of the compact ``user_id``; see :func:`drop_rows` for the result."""
    owned = F.col("user_id").eqNullSafe(user_id)
    return drop_rows(read_datasets(spark, lake_path).withColumn("dropped", owned), lake_path)


def erase_from_archives(
    spark: SparkSession, store_path: str, keys: Sequence[bytes], user_id: str, unreadable_path: str
) -> DataFrame:
    """Replace the archive files that hold the compact ``user_id`` by ones without them.

    Elements that cannot be opened stay, as do bodies that cannot be read: they may hold the
    user and are listed at ``unreadable_path``.  Returns the ``path`` of the files with no
    other envelope, which are left as they are: remove them."""
    elements = read_objects(spark, store_path)
    # Only the verdict on each element is kept, not what it holds.
    opened = decode.decode_envelopes(elements, keys)
    readable = F.coalesce(F.col("valid"), F.lit(False)) & F.col("readable")
    owner = F.coalesce(readable & (decode.payload_field("user_id") == user_id), F.lit(False))
    judged = opened.select("object_id", "archive_path", "path", "pos", readable.alias("readable"), owner.alias("erased")).checkpoint()
    unreadable = judged.where(F.col("pos").isNull() | ~F.col("readable")).select("object_id", "archive_path", "pos")
    unreadable.write.parquet(unreadable_path)

    per_file = judged.groupBy("path").agg(F.count_if("erased").alias("erased"), F.count("*").alias("all")).where("erased > 0")
    gone = judged.where("erased").select("path", "pos")
    left = elements.join(per_file.where("erased < all").select("path"), "path", "left_semi").join(gone, ["path", "pos"], "left_anti")
    # An archive is one run of a fetch, so its envelopes are few.
    envelope = F.struct("pos", F.struct("recordId", "ArrivalTimeStamp", "data").alias("e"))
    bodies = left.groupBy("path").agg(F.array_sort(F.collect_list(envelope)).alias("l"))
    body = F.to_json(F.transform("l", lambda x: x["e"]))
    # The new bodies are complete before the first file is replaced.
    lines = bodies.select("path", F.lit(0).alias("pos"), body.alias("line")).checkpoint()
    write_gzip_lines(lines, store_path).count()
    return per_file.where("erased = all").select("path")


def busiest_user(lake: DataFrame) -> str | None:
    """The ``user_id`` with most lake rows, the smallest of several; null without rows."""
    users = lake.where("user_id IS NOT NULL").groupBy("user_id").count()
    found = users.orderBy(F.col("count").desc(), "user_id").first()
    return found.user_id if found else None


ERASED_COLUMNS = ["store", *LAKE_COLUMNS, *ELEMENT_COLUMNS]


def user_id_erasure(spark: SparkSession, root: str, user_id: str | None = None) -> DataFrame:
    """Store the lake and the archives, erase a user (by default the busiest) from both, and
    read back what is left."""
    out = run_folder(spark, "user_id_erasure")
    lake, archives = inputs.table(spark, root, "lake_rows"), inputs.table(spark, root, "archives")
    user = busiest_user(lake) if user_id is None else user_id
    store_datasets(lake, f"{out}/lake")
    store_objects(archives, f"{out}/archives")
    if user is not None:
        remove_own_files(erase_from_lake(spark, f"{out}/lake", user), f"{out}/lake")
        emptied = erase_from_archives(spark, f"{out}/archives", inputs.keys(spark, root), user, f"{out}/unreadable")
        remove_own_files(emptied, f"{out}/archives")
    return remaining(spark, f"{out}/lake", f"{out}/archives")


def remaining(spark: SparkSession, lake_path: str, store_path: str) -> DataFrame:
    """The rows of both stores, each with its ``store`` and nulls for the other's columns."""
    fields_of = {f.name: f.dataType for f in [*schemas.LAKE_ROWS, *schemas.ARCHIVES, *schemas.ENVELOPES]}

    def side(rows: DataFrame, store: str) -> DataFrame:
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast(fields_of[c]).alias(c) for c in ERASED_COLUMNS[1:]]
        return rows.select(F.lit(store).alias("store"), *columns)

    lake = side(read_datasets(spark, lake_path).drop("file_path"), "lake")
    return lake.union(side(read_objects(spark, store_path).drop("path"), "archive"))
