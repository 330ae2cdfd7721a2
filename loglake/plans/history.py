"""One history over the lake, the landed logs and the archives, and what users do in it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake import schemas
from loglake.functions import fields
from loglake.operators import lake as lake_steps
from loglake.plans import archive_jobs, envelope_reports, inputs, lake_jobs
from loglake.session import run_folder
from loglake.sinks.writers import write_parquet

# Of a record's copies, the one from the first of these sources is kept.
SOURCES = ["lake", "landed", "archive"]
HOURS = schemas.HOUR_COLUMNS


def merged_history(lake: DataFrame, landed: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per record id over three sources of compact rows, with the number
    of rows that each source has of it.  A row without a record id stays alone.

    Copies combine before the shuffle.  Columns that ``lake`` lacks are left out
    of all sources.
    """
    kept = [c for c in lake_steps.COPY_ORDER if c in lake.columns]
    rows = None
    for order, df in enumerate([lake, landed, archive]):
        part = df.select(F.lit(order).alias("_order"), "record_id", *kept)
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("_order") == i).alias(f"n_{name}") for i, name in enumerate(SOURCES)]
    # Rows without a record id are grouped by all they hold, and come out as often as they
    # went in: each source is read once.
    row = F.struct("_order", *kept)
    groups = rows.groupBy("record_id", F.when(F.col("record_id").isNull(), row).alias("_alone"))
    groups = groups.agg(F.min(row).alias("_first"), *counts)
    alone = F.col("record_id").isNull()
    total = sum((F.col(f"n_{name}") for name in SOURCES), F.lit(0))
    each = F.explode(F.sequence(F.lit(1), F.when(alone, total).otherwise(1)))
    found = [F.when(alone, F.least(f"n_{name}", F.lit(1))).otherwise(F.col(f"n_{name}")).alias(f"n_{name}") for name in SOURCES]
    every = groups.select("record_id", "_first.*", *found, each.alias("_copy"))
    source = F.element_at(F.array(*[F.lit(name) for name in SOURCES]), F.col("_order") + 1)
    columns = [c for c in schemas.COMPACT_FIELDS if c == "record_id" or c in kept]
    return every.select(source.alias("source"), *columns, *[f"n_{name}" for name in SOURCES])


def unified_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole history by event hour and read it back.  Envelopes and
    archive elements that cannot be read go to quarantine tables beside it."""
    out = run_folder(spark, "unified_log_history")
    keys = inputs.keys(spark, root)
    lake_jobs.compact_log(inputs.table(spark, root, "envelopes"), keys, f"{out}/landed", f"{out}/landed_quarantine")
    decoded = archive_jobs.decoded_archive_rows(inputs.table(spark, root, "archives"), keys)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        archive_jobs.backfill_lake(decoded, f"{out}/archived", f"{out}/archive_quarantine")
    finally:
        decoded.unpersist()
    history = merged_history(
        inputs.table(spark, root, "lake_rows"),
        lake_jobs.read_compact_table(spark, f"{out}/landed"),
        archive_jobs.read_backfilled(spark, f"{out}/archived"),
    )
    hours = fields.hour_columns(F.col("inDate"))
    filed = history.select("*", *hours)
    write_parquet(filed, f"{out}/history", HOURS)
    # Directories cannot hold an empty text, which a short time gives; the time itself can.
    return spark.read.schema(filed.schema).parquet(f"{out}/history").select(*history.columns, *hours)


def retention(history: DataFrame) -> DataFrame:
    """How many users of each first active date are active again on each later date."""
    days = history.select("user_id", lake_steps.event_time().cast("date").alias("day"))
    days = days.where("user_id IS NOT NULL AND day IS NOT NULL").distinct()
    # A user's window holds one row per date.
    first = F.min("day").over(Window.partitionBy("user_id"))
    since = days.select(first.alias("cohort_date"), F.date_diff("day", first).alias("days_since"))
    active = since.groupBy("cohort_date", "days_since").agg(F.count("*").alias("n_users"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_date"))
    active = active.withColumn("cohort_size", size)
    return active.select(
        "cohort_date", "days_since", "cohort_size", "n_users", (F.col("n_users") / F.col("cohort_size")).alias("share")
    )


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of each day's new users, how many come back on each later day."""
    archived = archive_jobs.decoded_archive_rows(inputs.table(spark, root, "archives"), inputs.keys(spark, root))
    # detail is long and, as the last tie-breaker, changes no other column.
    return retention(merged_history(
        inputs.table(spark, root, "lake_rows").drop("detail"),
        envelope_reports.compact_table(spark, root),
        archive_jobs.backfill_rows(archived),
    ))


FUNNEL = ["view", "add_to_cart", "purchase"]


def purchase_funnel(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Per day, how many user sessions go on from viewing to the cart and to buying."""
    return funnel(inputs.table(spark, root, "lake_rows"), gap_minutes)


def funnel(lake: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions per starting date, and those that reach each step in order.

    A session is reduced to its distinct times per step, so its windows are
    bounded by the seconds it lasts, however many records it has.
    """
    activity = lake_steps.normalised_activity()
    rows = lake_steps.sessionised(lake, gap_minutes)
    steps = rows.select("user_id", "session_no", "t", F.when(activity.isin(FUNNEL), activity).alias("step")).distinct()
    session = Window.partitionBy("user_id", "session_no")
    step, t = F.col("step"), F.col("t")
    steps = steps.withColumn("_viewed", F.min(F.when(step == "view", t)).over(session))
    carted = F.when((step == "add_to_cart") & (t >= F.col("_viewed")), t)
    steps = steps.withColumn("_carted", F.min(carted).over(session))
    per_session = steps.groupBy("user_id", "session_no").agg(
        F.min("t").cast("date").alias("session_date"),
        F.max("_viewed").isNotNull().alias("_view"),
        F.max("_carted").isNotNull().alias("_cart"),
        F.max(F.coalesce((step == "purchase") & (t >= F.col("_carted")), F.lit(False))).alias("_purchase"),
    )
    return per_session.groupBy("session_date").agg(
        F.count("*").alias("n_sessions"),
        F.count_if("_view").alias("n_view"),
        F.count_if("_cart").alias("n_cart"),
        F.count_if("_purchase").alias("n_purchase"),
    )
