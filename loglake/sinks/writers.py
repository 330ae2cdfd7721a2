"""Partitioned, replay-safe writers.

Every writer uses dynamic partition overwrite: a write replaces exactly the
partition directories it produces and leaves every other one alone.  The
last partition level names the unit that may be written again -- a load, a
dataset, an archive -- so that replaying one unit never deletes another
unit's rows in the same hour.

Before a write, rows are shuffled with a ``rebalance`` hint on the partition
columns: rows of one directory meet in as few tasks as possible (few small
files), while adaptive execution splits a directory that holds too many rows
for one task instead of letting a hot hour become one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _dynamic(df: DataFrame, partition_cols: Sequence[str]):
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def write_parquet(df: DataFrame, path: str, partition_cols: Sequence[str], rebalance: bool = True) -> None:
    """Write ``df`` as Parquet under ``path``, replacing only its partitions."""
    out = df.hint("rebalance", *partition_cols) if rebalance else df
    _dynamic(out, partition_cols).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
