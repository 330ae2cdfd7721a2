"""Navigation analytics over the lake: path importance, user lookup,
activity forecasts and anomalous users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import fields
from loglake.operators import lake as lake_ops
from loglake.plans import archive_jobs, envelope_reports, inputs, lake_reports
from loglake.session import checkpoint_root

DAMPING = 0.85


def navigation_rank_of(
    transitions: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10, check_every: int = 10,
) -> DataFrame:
    """PageRank of coded paths over the weighted transition graph.

    The walk follows an edge a->b with probability w(a,b) / W(a), jumps to a
    uniform node with probability 1 - damping, and leaves a node without
    outgoing edges uniformly.  Iterating ``y = (1 - damping) + damping * M y``
    without redistributing dangling mass converges to a multiple of that
    fixed point, so ranks are ``y / sum(y)`` and no global scalar is needed
    inside the loop.  Every ``check_every`` iterations the vector is
    checkpointed (cutting lineage) and the largest relative change decides
    whether to stop; the remaining error is below ``tolerance * damping /
    (1 - damping)``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be at least 0 and below 1, tolerance above 0")
    spark = transitions.sparkSession
    checkpoint_root(spark)
    edges = transitions.where("from_url IS NOT NULL AND to_url IS NOT NULL").select(
        F.col("from_url").alias("src"), F.col("to_url").alias("dst"), F.col("n_transitions").alias("w")
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    nodes = edges.select(F.col("src").alias("url")).union(edges.select(F.col("dst").alias("url"))).distinct()
    nodes = nodes.join(out_weight.withColumnRenamed("src", "url"), "url", "left").select(
        "url", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight")
    ).checkpoint()
    moves = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    moves = moves.checkpoint()

    def step(y: DataFrame) -> DataFrame:
        flow = y.join(moves, y.url == moves.src).groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("f"))
        joined = nodes.select("url").join(flow, nodes.url == flow.dst, "left")
        return joined.select("url", (F.lit(1 - damping) + F.lit(damping) * F.coalesce("f", F.lit(0.0))).alias("y"))

    y = nodes.select("url", F.lit(1.0).alias("y")).checkpoint()
    while True:
        previous = y
        for _ in range(check_every):
            y = step(y)
        y = y.checkpoint()
        change = (
            y.join(previous.withColumnRenamed("y", "y0"), "url")
            .agg(F.max(F.abs(F.col("y") - F.col("y0")) / F.col("y")).alias("d"))
            .first()["d"]
        )
        if change is None or change < tolerance:
            break
    total = y.agg(F.sum("y")).scalar()
    ranked = y.join(nodes, "url")
    return ranked.select("url", (F.col("y") / total).alias("rank"), "out_weight")


def navigation_rank(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each coded path in the users' navigation graph."""
    return navigation_rank_of(lake_reports.path_transitions_of(inputs.table(spark, root, "lake_rows")))


LOOKUP_COLUMNS = ["source", "location", "record_id", "activity", "name", "url", "method", "inDate"]


def _words(url) -> F.Column:
    return F.when(fields.url_ok(url), F.array_join(fields.url_parts(url), "/"))


def user_activity_lookup_of(
    envelopes_decoded: DataFrame, archive_restored: DataFrame, lake_restored: DataFrame, user_hex: str
) -> DataFrame:
    """Every record of one user across landings, archives and the lake."""
    wanted = user_hex.strip().lower()
    # Copies of an envelope name the same user, so only this user's are shuffled.
    landed = decode_distinct(envelopes_decoded.where(F.lower(F.col("payload.user_id")) == F.lit(wanted))).select(
        F.lit("landed").alias("source"),
        F.concat_ws(":", F.col("batch_id").cast("string"), F.col("pos").cast("string")).alias("location"),
        F.col("payload.record_id").alias("record_id"),
        F.col("payload.activity").alias("activity"),
        F.col("payload.name").alias("name"),
        _words(F.col("payload.url")).alias("url"),
        F.when(F.col("payload.method").isin("GET", "POST"), F.col("payload.method")).alias("method"),
        F.col("payload.inDate").alias("inDate"),
    )
    archived = archive_restored.where(F.col("valid") & (F.col("user_id") == F.lit(wanted))).select(
        F.lit("archive").alias("source"),
        F.concat_ws(":", F.col("archive_name"), F.col("pos").cast("string")).alias("location"),
        "record_id", "activity", "name", "url", "method", "inDate",
    )
    lake = lake_restored.where(F.col("user_id") == F.lit(wanted)).select(
        F.lit("lake").alias("source"),
        F.col("range_name").alias("location"),
        "record_id", "activity", "name", "url", "method", "inDate",
    )
    return landed.unionByName(archived).unionByName(lake).select(*LOOKUP_COLUMNS)


def decode_distinct(decoded: DataFrame) -> DataFrame:
    """Readable envelopes, one per ``(batch_id, pos)``."""
    return decoded.where("valid AND readable").dropDuplicates(["batch_id", "pos"])


def busiest_user(lake: DataFrame) -> str:
    """Hex id of the user with most lake rows (ties: smallest compact id)."""
    row = (
        lake.where(fields.restore_user_id(F.col("user_id")).isNotNull())
        .groupBy("user_id").count()
        .orderBy(F.col("count").desc(), F.col("user_id"))
        .select(fields.restore_user_id(F.col("user_id")).alias("hex"))
        .first()
    )
    return row["hex"] if row else ""


def user_activity_lookup(spark: SparkSession, root: str, user_hex: str | None = None) -> DataFrame:
    """A user's records in readable form; by default the busiest lake user."""
    lake = inputs.table(spark, root, "lake_rows")
    user = busiest_user(lake) if user_hex is None else user_hex
    keys = inputs.keys(spark, root)
    archives = inputs.table(spark, root, "archives")
    restored = archive_jobs.restored_archive_rows(archive_jobs.decoded_archive_rows(archives, keys))
    # Only the user's own compact id restores to the user, so this filter is
    # exact and reaches the lake scan.  An empty lake has no default user.
    if not user:
        return user_activity_lookup_of(
            inputs.decoded_envelopes(spark, root).where(F.lit(False)), restored.where(F.lit(False)),
            lake_reports.restore_lake_records_of(lake.where(F.lit(False))), "0" * 64,
        )
    lake_rows = lake.where(F.col("user_id") == F.lit(fields.compact_user_id_text(user)))
    return user_activity_lookup_of(
        inputs.decoded_envelopes(spark, root),
        restored.where("pos IS NOT NULL"),
        lake_reports.restore_lake_records_of(lake_rows),
        user,
    )


def hourly_history(lake: DataFrame, compact: DataFrame) -> DataFrame:
    """Records per activity and UTC hour from the lake (one row per record id)
    and the landed logs not yet in the lake."""
    lake_rows = lake_ops.timed_records(lake).select("record_id", lake_ops.normalised_activity().alias("activity"), "t")
    landed = compact.select(
        "record_id", lake_ops.normalised_activity().alias("activity"), lake_ops.event_time().alias("t")
    ).where("t IS NOT NULL")
    fresh = landed.where("record_id IS NOT NULL").join(lake_rows.select("record_id"), "record_id", "left_anti")
    fresh = fresh.dropDuplicates(["record_id"])
    both = lake_rows.unionByName(fresh).unionByName(landed.where("record_id IS NULL"))
    return both.groupBy("activity", F.date_trunc("hour", "t").alias("hour")).agg(F.count("*").alias("n"))


def forecast_from_history(history: DataFrame, horizon_hours: int = 24, recent_hours: int = 24) -> DataFrame:
    """Seasonal-profile forecast per activity for the ``horizon_hours`` after the
    last hour of the whole history.

    The expected count at an hour of day is the activity's mean count there since
    its first record (empty hours count as zero), scaled by the ratio of the last
    ``recent_hours`` to its mean.  An hour of day that the activity has not lived
    through yet takes its mean over all hours.  A null activity is one of its own.
    ``history`` has at most one row per activity and hour.
    """
    last = history.agg(F.max("hour")).first()[0]
    end = F.lit(last).cast("timestamp")
    hours_since = (F.unix_seconds(end) - F.unix_seconds("hour")) / 3600
    per_activity = history.groupBy("activity").agg(
        (F.max(hours_since) + 1).alias("span"),
        F.sum("n").alias("total"),
        F.sum(F.when(hours_since < recent_hours, F.col("n")).otherwise(0)).alias("recent"),
        # Records by hour of day.
        *[F.sum(F.when(F.hour("hour") == h, F.col("n")).otherwise(0)).alias(f"_at_{h}") for h in range(24)],
    )
    steps = per_activity.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))))
    steps = steps.withColumn("forecast_hour", end + F.make_dt_interval(hours=F.col("step")))
    # How often the forecast's hour of day lies within the activity's span.
    back = 24 - F.pmod(F.col("step"), F.lit(24))
    back = F.when(back == 24, 0).otherwise(back)
    times = F.when(back < F.col("span"), F.floor((F.col("span") - 1 - back) / 24) + 1)
    mean = F.col("total") / F.col("span")
    at_hour = F.element_at(F.array(*[F.col(f"_at_{h}") for h in range(24)]), F.hour("forecast_hour") + 1)
    recent_mean = F.col("recent") / F.least("span", F.lit(recent_hours))
    return steps.select(
        "activity",
        "forecast_hour",
        "step",
        (F.coalesce(at_hour / times, mean) * recent_mean / mean).alias("expected_records"),
    )


def activity_volume_forecast(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Records per activity expected in each of the next ``horizon_hours``."""
    lake = inputs.table(spark, root, "lake_rows")
    compact = envelope_reports.compact_table(spark, root)
    # The history (activities x hours) feeds several aggregates; a reliable
    # checkpoint computes it once and cuts the lineage back to the scans.
    checkpoint_root(spark)
    history = hourly_history(lake, compact).checkpoint()
    return forecast_from_history(history, horizon_hours)


def user_day_features(lake: DataFrame) -> DataFrame:
    """Per user and event day: records, active hours, records of the busiest
    hour, distinct paths, error share."""
    rows = lake_ops.timed_records(lake)
    per_path = rows.groupBy("user_id", F.date_trunc("hour", "t").alias("hour"), "url").agg(
        F.count("*").alias("n"), F.count_if(lake_ops.normalised_activity() == "error").alias("errors")
    )
    per_path = per_path.withColumn("in_hour", F.sum("n").over(Window.partitionBy("user_id", "hour")))
    return per_path.groupBy("user_id", F.to_date("hour").alias("day")).agg(
        F.sum("n").alias("n_records"),
        F.count_distinct("hour").alias("n_hours"),
        F.max("in_hour").alias("peak_hour"),
        F.count_distinct("url").alias("n_paths"),
        (F.sum("errors") / F.sum("n")).alias("error_rate"),
    )


FEATURES = ["n_records", "n_hours", "peak_hour", "n_paths", "error_rate"]


def anomaly_scores(features: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Scores of each user-day against the user's other days and against all
    users that day; flagged when either robust score passes ``threshold``.

    Against the population: (x - median) / (1.4826 * MAD) with the day's
    approximate median and MAD, fixed-size sketches per day.  Against the
    user's history: a z-score over the user's other days, from sums in a
    window over days (a user has at most one row per day).
    """
    by_day = features.groupBy("day").agg(
        *[F.percentile_approx(f, 0.5, 10_000).alias(f"{f}_med") for f in FEATURES]
    )
    with_med = features.join(by_day, "day")
    mad = with_med.groupBy("day").agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med")), 0.5, 10_000).alias(f"{f}_mad") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"{f}_sd") for f in FEATURES],
    )
    scored = with_med.join(mad, "day")
    user = Window.partitionBy("user_id")
    for f in FEATURES:
        n = F.count(f).over(user) - 1
        s = F.sum(f).over(user) - F.col(f)
        ss = F.sum(F.col(f) * F.col(f)).over(user) - F.col(f) * F.col(f)
        mean = s / n
        std = F.sqrt(F.greatest(ss / n - mean * mean, F.lit(0.0)))
        # A day where most users agree has MAD 0; its spread falls back to the
        # standard deviation, and a day with no spread scores 0.
        scale = F.coalesce(
            F.when(F.col(f"{f}_mad") > 0, F.lit(1.4826) * F.col(f"{f}_mad")),
            F.when(F.col(f"{f}_sd") > 0, F.col(f"{f}_sd")),
        )
        scored = scored.withColumn(
            f"{f}_pop", F.coalesce((F.col(f) - F.col(f"{f}_med")) / scale, F.lit(0.0))
        ).withColumn(f"{f}_self", F.when(n >= 2, (F.col(f) - mean) / F.greatest(std, F.lit(1e-9))))
    pop = F.greatest(*[F.abs(F.col(f"{f}_pop")) for f in FEATURES])
    own = F.greatest(*[F.coalesce(F.abs(F.col(f"{f}_self")), F.lit(0.0)) for f in FEATURES])
    return scored.select(
        "user_id", "day", "n_records", "n_hours", "peak_hour", "n_paths", "error_rate",
        pop.alias("population_score"), own.alias("history_score"),
        ((pop > threshold) & (own > threshold)).alias("flagged"),
    )


def anomalous_user_detection(spark: SparkSession, root: str) -> DataFrame:
    """User-days whose activity departs sharply from their own history and from other users."""
    # The user-day features feed the medians, the spreads and the scores; a
    # reliable checkpoint computes them once.
    checkpoint_root(spark)
    features = user_day_features(inputs.table(spark, root, "lake_rows")).checkpoint()
    return anomaly_scores(features)
