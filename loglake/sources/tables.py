"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake import schemas
from loglake.functions.fernet import decode_key

TABLE_SCHEMAS = {
    "envelopes": schemas.ENVELOPES,
    "fetches": schemas.FETCHES,
    "archives": schemas.ARCHIVES,
    "lake_rows": schemas.LAKE_ROWS,
    "fernet_keys": schemas.FERNET_KEYS,
}


def table_path(root: str, name: str) -> str:
    """The file of table ``name`` in the store at ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the log tables stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def fernet_keys(keys_df: DataFrame) -> list[bytes]:
    """Raw key bytes, newest first (``created_at``, then ``key_id``).

    Tokens are accepted under any of them, as with key rotation; new tokens
    are sealed with the first.  The table grows with key rotations, not with
    the logs.
    """
    rows = (
        keys_df.where("fernet_key IS NOT NULL")
        .orderBy(keys_df.created_at.desc_nulls_last(), keys_df.key_id.desc_nulls_last())
        .select("fernet_key")
        .collect()
    )
    if not rows:
        raise ValueError("the key table holds no key")
    return [decode_key(r.fernet_key) for r in rows]


def read_keys(spark: SparkSession, root: str) -> list[bytes]:
    """The store's Fernet keys (see :func:`fernet_keys`)."""
    return fernet_keys(read_table(spark, root, "fernet_keys"))
