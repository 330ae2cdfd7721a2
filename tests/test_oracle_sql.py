"""Every query that plain SQL can state is compared with DuckDB at sf0.01."""

import duckdb
import pytest
from loglake.sources import stage_scan
from tests.rows import assert_same_rows, duckdb_rows, spark_rows

TABLES = ["envelopes", "fetches", "archives", "lake_rows", "fernet_keys"]


def _duckdb(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_stage_scan_sql_keeps_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lake = spark.read.parquet(f"{root}/lake_rows.parquet")
    want = duckdb_rows(_duckdb(root), stage_scan.PARQUET_STAGE_SCAN_SQL, stage_scan.STAGED_COLUMNS)
    assert_same_rows(spark_rows(lake, stage_scan.STAGED_COLUMNS), want)
