"""Readers for files written by the older pipeline.

* Landed batches: one JSON array of envelopes per file, e.g.
  ``json_file/2303171408-2303171412.json``.
* Archives: ``data/YYYY/MM/DD/HH/<name>.gz``, each the gzip of a Python
  literal (or JSON) list of envelopes.

A whole-file array cannot be split, so each file is read whole
(``wholetext``) by one task and parallelism comes from the number of files.
Spark decompresses ``.gz`` files itself.  The elements become rows with
their 0-based position by the same code that explodes stored bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.sources.envelope_arrays import json_arrays, literal_or_json_arrays


def _whole_files(spark: SparkSession, paths: Sequence[str] | str, recursive: bool) -> DataFrame:
    reader = spark.read.option("wholetext", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.text(paths if isinstance(paths, str) else list(paths))
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of every landed JSON array file under ``path``:
    ``file_path``, ``batch_name`` (the file name without extension), ``pos``,
    ``recordId``, ``ArrivalTimeStamp`` and ``data``."""
    files = _whole_files(spark, path, recursive=True)
    files = files.withColumn("batch_name", F.regexp_extract("file_path", r"([^/]*?)(\.json)?$", 1))
    return json_arrays(files, "body").drop("body")


def archive_file_path(root: str, name: str) -> str:
    """``<root>/data/YYYY/MM/DD/HH/<name>.gz`` for an archive name."""
    bare = name[:-3] if name.endswith(".gz") else name
    return f"{root.rstrip('/')}/data/{bare[0:4]}/{bare[4:6]}/{bare[6:8]}/{bare[8:10]}/{bare}.gz"


def read_archive_files(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """One row per envelope of bare-layout archive files under ``root``.

    With ``names`` only those files are opened: each name's first ten
    characters give its directory, so nothing else is listed or read.
    Without names every ``.gz`` file below ``root/data`` is read.  An
    unreadable file keeps one row with null ``pos``.
    """
    if names is None:
        files = _whole_files(spark, f"{root.rstrip('/')}/data", recursive=True)
        files = files.where(F.col("file_path").endswith(".gz"))
    else:
        files = _whole_files(spark, sorted({archive_file_path(root, n) for n in names}), recursive=False)
    files = files.withColumn("archive_name", F.regexp_extract("file_path", r"([^/]*)\.gz$", 1))
    return literal_or_json_arrays(files, "body").drop("body")
