"""Telling which incoming records the lake already holds, from the few hours that may hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake import schemas
from loglake.plans import archive_jobs, envelope_reports, inputs
from loglake.session import run_folder
from loglake.sinks.writers import path_exists

RECORD = [f for f in schemas.LAKE_ROWS.fields if f.name in schemas.COMPACT_FIELDS]
LAKE = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RECORD)}, event_hour string"
INDEX = "mark long, event_hour string"
SEEN = ["source", "location", "record_id", "n_before", "seen"]


def _mark():
    return F.xxhash64("record_id").alias("mark")


def add_records(rows: DataFrame, lake_path: str, index_path: str) -> None:
    """Append compact ``rows`` to the lake, and to its index the hours that now hold them.

    The index goes first: if the job dies in between, it names an hour too many, which
    costs a look but no record."""
    hour = F.when(F.col("inDate").rlike("^[0-9]{8}"), F.substring("inDate", 1, 8)).otherwise("none").alias("event_hour")
    filed = rows.select(*[f.name for f in RECORD], hour)
    filed.where("record_id IS NOT NULL").select(_mark(), "event_hour").distinct().write.mode("append").parquet(index_path)
    filed.hint("rebalance", "event_hour").write.mode("append").partitionBy("event_hour").parquet(lake_path)


def hours_to_read(wanted: DataFrame, index_path: str) -> list[str]:
    """Event hours that may hold one of the ``wanted`` record ids: at most all hours of the
    lake's time span."""
    spark = wanted.sparkSession
    if not path_exists(spark, index_path):
        return []
    index = spark.read.schema(INDEX).parquet(index_path)
    hours = index.join(wanted.select(_mark()), "mark", "left_semi").select("event_hour").distinct()
    return sorted(r.event_hour for r in hours.collect())


def stored_copies(wanted: DataFrame, lake_path: str, index_path: str) -> DataFrame:
    """How many lake rows (``n_held``) have each ``wanted`` record id that the lake holds."""
    spark = wanted.sparkSession
    hours = hours_to_read(wanted, index_path)
    if not hours:
        return wanted.sparkSession.createDataFrame([], "record_id string, n_held long")
    held = spark.read.schema(LAKE).parquet(lake_path).where(F.col("event_hour").isin(hours))
    return held.join(wanted, "record_id", "left_semi").groupBy("record_id").agg(F.count("*").alias("n_held"))


def load_records(rows: DataFrame, lake_path: str, index_path: str, report_path: str) -> DataFrame:
    """Load ``rows`` into the lake and tell of each how often it was there before its load.

    ``rows`` have a ``source``, a ``location``, the compact fields and ``load``, any value
    that orders the loads they belong to; they are read more than once and must not change.
    Copies within one load do not count for each other.  A null record id is never seen.
    The report is written to ``report_path``, a new folder, before the lake changes."""
    per_load = rows.where("record_id IS NOT NULL").groupBy("record_id", "load").agg(F.count("*").alias("n"))
    # A record's window holds one row per load, however many copies each brings.
    earlier = Window.partitionBy("record_id").orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    per_load = per_load.withColumn("n_earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    held = stored_copies(per_load.select("record_id").distinct(), lake_path, index_path)
    before = per_load.join(held, "record_id", "left").select(
        "record_id", "load", (F.col("n_earlier") + F.coalesce("n_held", F.lit(0))).alias("n_before")
    )
    told = rows.select("source", "location", "record_id", "load").join(before, ["record_id", "load"], "left")
    told = told.withColumn("n_before", F.coalesce("n_before", F.lit(0))).withColumn("seen", F.col("n_before") > 0)
    told.select(*SEEN).write.parquet(report_path)
    add_records(rows, lake_path, index_path)
    return rows.sparkSession.read.schema(told.select(*SEEN).schema).parquet(report_path)


def record_seen_before(spark: SparkSession, root: str) -> DataFrame:
    """Load the archives and then every landed batch into the lake, telling which records it had."""
    out = run_folder(spark, "record_seen_before")
    lake, index = f"{out}/lake", f"{out}/index"
    add_records(inputs.table(spark, root, "lake_rows"), lake, index)
    archived = archive_jobs.decoded_archive_rows(inputs.table(spark, root, "archives"), inputs.keys(spark, root))
    batches = inputs.table(spark, root, "envelopes").groupBy("batch_id").agg(F.min("landed_at").alias("landed_at"))
    landed = envelope_reports.compact_table(spark, root).join(batches, "batch_id")
    told = None
    for source, rows, unit, load in [
        ("archive", archive_jobs.backfill_rows(archived), "archive_name", F.lit(0)),
        ("landed", landed, "batch_id", F.struct("landed_at", "batch_id")),
    ]:
        location = F.concat_ws(":", unit, "pos").alias("location")
        rows = rows.select(F.lit(source).alias("source"), location, load.alias("load"), *[f.name for f in RECORD])
        # Decrypted once, then read for the question and for the load.
        rows.write.parquet(f"{out}/incoming_{source}")
        incoming = spark.read.schema(rows.schema).parquet(f"{out}/incoming_{source}")
        part = load_records(incoming, lake, index, f"{out}/report_{source}")
        told = part if told is None else told.union(part)
    return told
