"""Loading the tables of one log store and decoding its envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.functions.fernet import redact_keys
from loglake.operators import decode
from loglake.session import use_utc
from loglake.sources.tables import read_keys, read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the store's tables, read with its explicit schema in a UTC session."""
    use_utc(spark)
    return read_table(spark, root, name)


def keys(spark: SparkSession, root: str) -> list[bytes]:
    """The store's Fernet keys, hidden from plan strings from now on."""
    use_utc(spark)
    found = read_keys(spark, root)
    redact_keys(spark, found)
    return found


def decoded_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope row, opened, parsed and classified (repeats kept)."""
    return decode.classify(decode.decode_envelopes(table(spark, root, "envelopes"), keys(spark, root)))


def readable_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes whose token is valid and whose plaintext is an object."""
    return decoded_envelopes(spark, root).where("valid AND readable")
