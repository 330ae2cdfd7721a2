"""Reading every staged compact dataset at once.

Staged datasets live under ``year=/month=/day=/hour=/range_name=``
directories.  One read covers them all; the directory values become typed
columns from an explicit schema, so ``month=02`` stays the text ``'02'``
and filters on them prune directories instead of reading files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglake import schemas

STAGED_COLUMNS = [f.name for f in schemas.LAKE_ROWS.fields]
STAGE_PARTITIONS = ["year", "month", "day", "hour", "range_name"]
STAGED_SCHEMA = T.StructType(
    [f for f in schemas.LAKE_ROWS.fields if f.name not in STAGE_PARTITIONS]
    + [T.StructField(c, T.StringType()) for c in STAGE_PARTITIONS]
)


def scan_staged(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every staged row with its dataset name and directory as columns."""
    return spark.read.schema(STAGED_SCHEMA).parquet(stage_root).select(*STAGED_COLUMNS)


# SQL that states the same rows (DuckDB dialect): the scan changes nothing.
PARQUET_STAGE_SCAN_SQL = """
SELECT range_name, year, month, day, hour, user_id, record_id, activity, url, method, name, inDate, detail
FROM lake_rows
"""
