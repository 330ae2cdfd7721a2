"""Weighted rendezvous sharding.

Every shard draws a number from the record's key; the lowest draw, divided by
the shard's weight, takes the record.  A new shard only ever takes records into
itself, and a removed one only gives up its own, so few records move.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import numbered, read


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record among ``weights`` (shard number: positive weight).

    Records with equal keys share a shard, those with a null key too.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and every weight must be positive")
    draws = []
    for shard, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((-F.log(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.array_min(F.array(*draws)) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 16 equal shards by id, numbered within their
    shard, with the shard each would have if a seventeenth were added.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    Repeated ids share a shard and keep numbers of their own.
    """
    shards = {s: 1.0 for s in range(16)}
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards | {16: 1.0}).alias("grown_shard"),
    )
    return numbered(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
