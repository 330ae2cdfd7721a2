"""Reports over the landed batches that need no decryption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import fields
from loglake.operators import batching, decode
from loglake.plans import inputs


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return inputs.table(spark, root, "envelopes")


def drop_envelope_of(envelopes: DataFrame) -> DataFrame:
    """The envelopes without their record id and arrival time."""
    return envelopes.drop("recordId", "ArrivalTimeStamp")


def drop_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row without its record id and arrival time."""
    return drop_envelope_of(_envelopes(spark, root))


def batch_head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first envelope of every batch by position."""
    return batching.first_rows(_envelopes(spark, root))


def batch_arrival_ranges(spark: SparkSession, root: str) -> DataFrame:
    """``first-last`` arrival minute names of every batch, by position."""
    return batching.arrival_ranges(_envelopes(spark, root))


def arrival_minute_labels(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """``yyMMddHHmm`` arrival label of every distinct envelope in ``tz``."""
    rows = decode.distinct_positions(_envelopes(spark, root).select("batch_id", "pos", "ArrivalTimeStamp"))
    return rows.withColumn("label", fields.minute_label(F.col("ArrivalTimeStamp"), tz))


def fixed_size_chunks(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Archive units of at most ``size`` positions per batch."""
    rows = batching.chunk_numbers(_envelopes(spark, root).select("batch_id", "pos"), size)
    # One exchange by batch serves the distinct positions and the chunk totals.
    rows = rows.repartition("batch_id")
    return rows.groupBy("batch_id", "chunk_no").agg(
        F.count_distinct("pos").alias("n_rows"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos")
    )


def batch_integrity_report(spark: SparkSession, root: str, max_positions: int = 100) -> DataFrame:
    """Repeated rows, missing positions, oversize and landing delay per batch."""
    per_batch = _envelopes(spark, root).repartition("batch_id").groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("pos").alias("n_positions"),
        F.max("pos").alias("max_pos"),
        F.min("ArrivalTimeStamp").alias("first_arrival"),
        F.max("ArrivalTimeStamp").alias("last_arrival"),
        F.max("landed_at").alias("landed_at"),
    )
    return per_batch.select(
        "batch_id",
        "n_rows",
        "n_positions",
        (F.col("n_rows") - F.col("n_positions")).alias("n_repeated"),
        "max_pos",
        (F.col("max_pos") + 1 - F.col("n_positions")).cast("bigint").alias("n_missing"),
        (F.col("n_positions") > max_positions).alias("oversize"),
        "first_arrival",
        "last_arrival",
        "landed_at",
        (F.unix_micros("landed_at") / F.lit(1_000_000.0) - F.col("last_arrival")).alias("landing_delay"),
    )


def duplicate_envelope_report(spark: SparkSession, root: str) -> DataFrame:
    """Records that sit at two or more distinct positions, and where.

    Copies of a position share its record id, so one exchange by record id
    serves the removal of copies, the per-batch totals and the per-record
    totals.  Whether all copies carry one token is ``min = max`` over the
    tokens, with none missing, rather than a distinct count.
    """
    rows = (
        _envelopes(spark, root).where("recordId IS NOT NULL").select("batch_id", "pos", "recordId", "data")
        .repartition("recordId").dropDuplicates(["recordId", "batch_id", "pos"])
    )
    per_batch = rows.groupBy("recordId", "batch_id").agg(
        F.count("*").alias("_n"), F.count("data").alias("_n_data"),
        F.min("data").alias("_lo"), F.max("data").alias("_hi"),
    )
    per_record = per_batch.groupBy("recordId").agg(
        F.sum("_n").cast("bigint").alias("n_copies"),
        F.count("*").alias("n_batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.sum("_n_data").alias("_n_data"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    return per_record.where("n_copies >= 2").select(
        "recordId",
        "n_copies",
        "n_batches",
        "first_batch",
        "last_batch",
        ((F.col("_n_data") == F.col("n_copies")) & (F.col("_lo") == F.col("_hi"))).alias("same_token"),
    )


# SQL that states the same results over the raw tables (DuckDB dialect);
# tests compare the Spark jobs with it.

DROP_ENVELOPE_SQL = """
SELECT batch_id, pos, landed_at, data FROM envelopes
"""

BATCH_HEAD_ROWS_SQL = """
SELECT batch_id, pos, landed_at, recordId, ArrivalTimeStamp, data
FROM (SELECT DISTINCT * FROM envelopes)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY pos) = 1
"""

FIXED_SIZE_CHUNKS_SQL = """
SELECT batch_id, CAST(pos // 100 AS INTEGER) AS chunk_no, count(DISTINCT pos) AS n_rows,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM envelopes GROUP BY 1, 2
"""

BATCH_INTEGRITY_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT pos) AS n_positions,
       count(*) - count(DISTINCT pos) AS n_repeated, max(pos) AS max_pos,
       max(pos) + 1 - count(DISTINCT pos) AS n_missing, count(DISTINCT pos) > 100 AS oversize,
       min(ArrivalTimeStamp) AS first_arrival, max(ArrivalTimeStamp) AS last_arrival,
       max(landed_at) AS landed_at,
       epoch_us(max(landed_at)) / 1e6 - max(ArrivalTimeStamp) AS landing_delay
FROM envelopes GROUP BY batch_id
"""

DUPLICATE_ENVELOPES_SQL = """
WITH copies AS (SELECT DISTINCT batch_id, pos, recordId, data FROM envelopes WHERE recordId IS NOT NULL)
SELECT recordId, count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(data) = count(*) AND count(DISTINCT data) = 1 AS same_token
FROM copies GROUP BY recordId HAVING count(*) >= 2
"""

ARRIVAL_MINUTE_LABELS_SQL = """
SELECT DISTINCT batch_id, pos, ArrivalTimeStamp,
       strftime(make_timestamp(CAST(floor(ArrivalTimeStamp) AS BIGINT) * 1000000), '%y%m%d%H%M') AS label
FROM envelopes
"""

BATCH_ARRIVAL_RANGES_SQL = """
WITH per_batch AS (
  SELECT batch_id,
         arg_min(ArrivalTimeStamp, pos) FILTER (WHERE ArrivalTimeStamp IS NOT NULL) AS first_at,
         arg_max(ArrivalTimeStamp, pos) FILTER (WHERE ArrivalTimeStamp IS NOT NULL) AS last_at,
         count(DISTINCT pos) AS n_rows
  FROM envelopes GROUP BY batch_id)
SELECT batch_id,
       strftime(make_timestamp(CAST(floor(first_at) AS BIGINT) * 1000000), '%y%m%d%H%M') AS first_label,
       strftime(make_timestamp(CAST(floor(last_at) AS BIGINT) * 1000000), '%y%m%d%H%M') AS last_label,
       strftime(make_timestamp(CAST(floor(first_at) AS BIGINT) * 1000000), '%y%m%d%H%M') || '-' ||
       strftime(make_timestamp(CAST(floor(last_at) AS BIGINT) * 1000000), '%y%m%d%H%M') AS name,
       n_rows
FROM per_batch
"""
