"""Tables whose units -- a batch, a dataset, an archive -- are replaced whole.

A write never touches earlier files.  It adds its rows under a new ``version``
directory and lists the units that it covers, also those without any row left.
From then on readers leave out all earlier rows of these units, in whatever
partitions they lie.

A table folder holds

* ``rows``: the data, partitioned by the caller's columns and ``version``;
* ``units``: which version covered which units;
* ``replaced``: the units that an earlier version covered already;
* ``commits``: one row per finished version, written last.

A write that fails leaves rows that no reader sees, and is simply run again.
Readers need no shuffle: the two lists they join with stay small unless much of
the table is rewritten.  Versions are clock times, so the clocks of machines
that write to one table in turn must agree better than the time between writes.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.sinks.writers import path_exists

VERSION = T.StructField("version", T.LongType())


def new_version() -> int:
    """A version later than all that this machine gave before."""
    return time.time_ns()


def write_units(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    unit: str | Sequence[str],
    units: DataFrame | None = None,
    fmt: str = "parquet",
    **options: str,
) -> int:
    """Make ``rows`` the only rows of their units and return the new version.

    ``unit`` names the columns that identify a unit.  ``units`` holds the units
    that this write covers; give it when some may have no row in ``rows``.
    """
    spark = rows.sparkSession
    keys = [unit] if isinstance(unit, str) else list(unit)
    version = new_version()
    out = rows.hint("rebalance", *partition_cols) if partition_cols else rows
    out = out.withColumn("version", F.lit(version))
    writer = out.write.mode("append").partitionBy(*partition_cols, "version")
    writer.format(fmt).options(**options).save(f"{path}/rows")

    commit_units(spark, path, (rows if units is None else units).select(*keys).distinct(), version)
    return version


def commit_units(spark: SparkSession, path: str, covered: DataFrame, version: int) -> None:
    """Make the rows of ``version`` the only ones of the ``covered`` units."""
    keys = covered.columns
    if path_exists(spark, f"{path}/units"):
        known = spark.read.schema(covered.schema).parquet(f"{path}/units")
        again = covered.join(known, _same(covered, known, keys), "left_semi")
        again.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{path}/replaced")
    covered.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{path}/units")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/commits")


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    same = F.lit(True)
    for key in keys:
        same = same & left[key].eqNullSafe(right[key])
    return same


def read_all_versions(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Every row ever written, with its ``version``.  ``schema`` covers the
    partition columns, so directory values keep their types ('02' stays text)."""
    return spark.read.schema(T.StructType([*schema.fields, VERSION])).format(fmt).load(f"{path}/rows")


def replaced_units(spark: SparkSession, path: str, schema: T.StructType, unit: str | Sequence[str]) -> DataFrame:
    """Units written again, with the ``version`` that replaced earlier rows."""
    keys = [unit] if isinstance(unit, str) else list(unit)
    listed = T.StructType([*[schema[k] for k in keys], VERSION])
    if not path_exists(spark, f"{path}/replaced"):
        return spark.createDataFrame([], listed)
    return spark.read.schema(listed).parquet(f"{path}/replaced")


def covered_units(spark: SparkSession, path: str, schema: T.StructType, unit: str) -> DataFrame:
    """Every unit that the table was ever given, also those without rows."""
    return spark.read.schema(T.StructType([schema[unit]])).parquet(f"{path}/units").distinct()


def read_units(
    spark: SparkSession, path: str, schema: T.StructType, unit: str | Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """The current rows of a table written by :func:`write_units`, with the
    ``file_path`` of each; no rows when nothing was written yet."""
    if not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("file_path", T.StringType())]))
    rows = read_all_versions(spark, path, schema, fmt).select("*", F.col("_metadata.file_path").alias("file_path"))
    return current_rows(spark, path, rows, schema, unit)


def current_rows(
    spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType, unit: str | Sequence[str]
) -> DataFrame:
    """``rows`` (with their ``version``) without those of unfinished or replaced versions."""
    keys = [unit] if isinstance(unit, str) else list(unit)
    commits = spark.read.schema(T.StructType([VERSION])).parquet(f"{path}/commits")
    rows = rows.join(commits, "version", "left_semi")
    if path_exists(spark, f"{path}/replaced"):
        newer = replaced_units(spark, path, schema, keys).join(commits, "version", "left_semi")
        rows = rows.join(newer, _same(rows, newer, keys) & (rows["version"] < newer["version"]), "left_anti")
    return rows.drop("version")
