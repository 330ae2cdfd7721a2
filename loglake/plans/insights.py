"""Questions over the event times of the stores: what had been archived when a record
happened, how many users were active lately, what brings in money, and what breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions.literal import as_written, marked_numbers
from loglake.operators import lake as lake_steps
from loglake.operators.timeline import latest_at
from loglake.plans import archive_jobs, envelope_reports, history, inputs
from loglake.session import run_folder
from loglake.sinks.writers import path_exists

# -- the newest archive at a record's time ---------------------------------------


def newest_archive(lake: DataFrame, archives: DataFrame) -> DataFrame:
    """Each timed lake row with the archive stored last at or before its event time.

    Event times are whole seconds, so each second is looked up once, however many
    records share it."""
    rows = lake.select("range_name", "record_id", "inDate", lake_steps.event_time().alias("t")).where("t IS NOT NULL")
    stored = F.timestamp_seconds(F.ceil(F.unix_micros("stored_at") / 1_000_000))
    newest = F.max(F.struct("stored_at", "object_id", "archive_path")).alias("mark")
    found = latest_at(rows.select("t").distinct(), archives.groupBy(stored.alias("t")).agg(newest), F.date_trunc("day", "t"))
    age = F.floor((F.unix_micros("event_time") - F.unix_micros("stored_at")) / 1_000_000)
    return rows.join(found, "t").select(
        "range_name", "record_id", "inDate", F.col("t").alias("event_time"), F.col("latest.object_id").alias("object_id"),
        F.col("latest.archive_path").alias("archive_path"), F.col("latest.stored_at").alias("stored_at"),
    ).withColumn("age_seconds", age)


def archive_version_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Which archive was the newest when each lake record happened."""
    return newest_archive(inputs.table(spark, root, "lake_rows"), inputs.table(spark, root, "archives"))


# -- distinct users of the last hours ----------------------------------------------

SKETCHES = T.StructType([T.StructField("event_hour", T.TimestampType()), T.StructField("users", T.BinaryType())])
#: Sketches of 2**14 registers: a standard error below one hundredth.
SKETCH_BITS = 14


def add_user_sketches(records: DataFrame, sketch_path: str) -> None:
    """Add the users of ``records`` (``user_id``, ``inDate``) to the stored summaries: one
    sketch for each event hour.  Records added twice change nothing, and none is read again."""
    hour = F.date_trunc("hour", lake_steps.event_time()).alias("event_hour")
    timed = records.where("user_id IS NOT NULL").select(hour, "user_id").where("event_hour IS NOT NULL")
    sketches = timed.groupBy("event_hour").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    sketches.write.mode("append").parquet(sketch_path)


def users_of_last_hours(spark: SparkSession, sketch_path: str, windows: Sequence[int] = (24, 168, 720)) -> DataFrame:
    """Estimated distinct users in the hours that end with each active hour, from the
    stored summaries alone."""
    if not path_exists(spark, sketch_path):
        return spark.createDataFrame([], "event_hour timestamp, window_hours int, n_users_est double")
    hours = spark.read.schema(SKETCHES).parquet(sketch_path)
    hours = hours.groupBy("event_hour").agg(F.hll_union_agg("users").alias("users"))
    hours = hours.withColumn("at", F.floor(F.unix_seconds("event_hour") / 3600))
    length = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_hours")
    # An hour counts in its own stretch, as long as the window, and in the next one.
    stretch = F.floor(F.col("at") / F.col("window_hours"))
    spread = hours.select("*", length).withColumn("own", stretch)
    spread = spread.withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    result = None
    for w in windows:
        frame = Window.partitionBy("stretch").orderBy("at").rangeBetween(1 - w, 0)
        part = spread.where(F.col("window_hours") == w).withColumn("all", F.hll_union_agg("users").over(frame))
        part = part.where("stretch = own").select(
            "event_hour", "window_hours", F.hll_sketch_estimate("all").cast("double").alias("n_users_est")
        )
        result = part if result is None else result.union(part)
    return result


def rolling_distinct_users(spark: SparkSession, root: str, windows: Sequence[int] = (24, 168, 720)) -> DataFrame:
    """Summarise the users of lake, landed logs and archives, and report each hour."""
    sketches = f"{run_folder(spark, 'rolling_distinct_users')}/users"
    for records in _sources(spark, root):
        add_user_sketches(records, sketches)
    return users_of_last_hours(spark, sketches, windows)


def _sources(spark: SparkSession, root: str) -> list[DataFrame]:
    archived = archive_jobs.decoded_archive_rows(inputs.table(spark, root, "archives"), inputs.keys(spark, root))
    return [
        inputs.table(spark, root, "lake_rows"),
        envelope_reports.compact_table(spark, root),
        archive_jobs.backfill_rows(archived),
    ]


# -- revenue by referral -----------------------------------------------------------


def timed_history(spark: SparkSession, root: str, detail: bool = True) -> DataFrame:
    """The whole history, one row per record, with its event time ``t``; rows without one
    are left out.

    It is stored, so that reports that look at it several times decode the logs once.
    ``detail`` is long and, as the last tie-breaker, changes no other column: leave it out
    where it is not needed."""
    lake, *others = _sources(spark, root)
    rows = history.merged_history(lake if detail else lake.drop("detail"), *others)
    rows = rows.withColumn("t", lake_steps.event_time())
    rows = rows.where("t IS NOT NULL").withColumn("activity", lake_steps.normalised_activity())
    folder = run_folder(spark, "timed_history")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _detail(key: str, kinds: Sequence[str], as_type: str) -> Column:
    """The value of a key of ``detail``, if it has one of these kinds."""
    detail = F.try_parse_json("detail")
    kind = F.schema_of_variant(F.try_variant_get(detail, f"$.{key}", "variant"))
    known = F.startswith(kind, F.lit(kinds[0]))
    for other in kinds[1:]:
        known = known | F.startswith(kind, F.lit(other))
    return F.when(known, F.try_variant_get(detail, f"$.{key}", as_type))


def referral_revenue(rows: DataFrame) -> DataFrame:
    """Paid purchases per day, credited to the ``ref`` of the buyer's latest view with one.

    ``rows`` are timed history rows.  Referrals and purchases are looked up per user and
    second, so a busy user's timeline is bounded by the time that it covers."""
    rows = rows.where("user_id IS NOT NULL AND activity IN ('view', 'purchase')")
    numbers = ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"]
    bought = rows.where("activity = 'purchase'").select(
        "user_id", "t", _detail("paid", ["BOOLEAN"], "boolean").alias("paid"), _detail("amount", numbers, "double").alias("amount")
    ).where("paid AND amount IS NOT NULL")
    led = rows.where("activity = 'view'").select("user_id", "t", _detail("ref", ["STRING"], "string").alias("ref"))
    led = led.where("ref IS NOT NULL").groupBy("user_id", "t").agg(F.max(F.struct("t", "ref")).alias("mark"))
    found = latest_at(bought.select("user_id", "t").distinct(), led, F.date_trunc("month", "t"), ["user_id"])
    credited = bought.join(found, ["user_id", "t"]).withColumn("ref", F.col("latest.ref"))
    return credited.groupBy(F.col("t").cast("date").alias("purchase_date"), "ref").agg(
        F.count("*").alias("n_purchases"), F.countDistinct("user_id").alias("n_buyers"), F.sum("amount").alias("revenue")
    )


def revenue_by_referral(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, buyers and revenue per day and referral source."""
    return referral_revenue(timed_history(spark, root))


# -- errors by code and origin -----------------------------------------------------


def grouped_errors(rows: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Errors by the code and the origin that their ``detail`` names, with the errors after
    which the user did nothing more for ``gap_minutes``.

    ``rows`` are timed history rows.  The next sign of life is looked up per user and second."""
    seen = rows.where("user_id IS NOT NULL").select("user_id", "t").distinct()
    later = F.lead("t").over(Window.partitionBy("user_id").orderBy("t"))
    gap = F.unix_seconds(later) - F.unix_seconds("t")
    left = seen.select("user_id", "t", F.coalesce(gap > gap_minutes * 60, F.lit(True)).alias("left"))
    named = F.when(F.ltrim("detail").startswith("{"), marked_numbers(F.col("detail")))
    detail = F.from_json(named, "code string, trace string")
    errors = rows.where("activity = 'error'").select("user_id", "t", detail.alias("d"))
    errors = errors.select(
        "user_id", "t", as_written(F.col("d.code")).alias("code"),
        F.substring_index(as_written(F.col("d.trace")), " at ", 1).alias("origin"),
    )
    return errors.join(left, ["user_id", "t"], "left").groupBy("code", "origin").agg(
        F.count("*").alias("n_errors"), F.countDistinct("user_id").alias("n_users"), F.count_if("left").alias("n_left"),
        F.min("t").alias("first_time"), F.max("t").alias("last_time"),
    )


def error_groups(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """What breaks, for whom and since when."""
    return grouped_errors(timed_history(spark, root), gap_minutes)
