"""Reports over the compact plaintext lake (``lake_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import fields
from loglake.operators import lake as lake_ops
from loglake.plans import inputs


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return inputs.table(spark, root, "lake_rows")


def decode_methods(spark: SparkSession, root: str) -> DataFrame:
    """Each stored method code with its verb (null when not restorable)."""
    counts = _lake(spark, root).groupBy("method").agg(F.count("*").alias("n_rows"))
    return counts.select("method", fields.decode_method(F.col("method")).alias("verb"), "n_rows")


def decode_url_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each stored coded url with its path words."""
    counts = _lake(spark, root).groupBy("url").agg(F.count("*").alias("n_rows"))
    return counts.select("url", fields.decode_url(F.col("url")).alias("path"), "n_rows")


def restore_times(spark: SparkSession, root: str) -> DataFrame:
    """Each stored compact time rebuilt as ISO text."""
    rows = _lake(spark, root).select("inDate").distinct()
    return rows.select("inDate", fields.restore_time(F.col("inDate")).alias("restored"))


def restore_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each stored compact user id expanded to 64 hex digits."""
    rows = _lake(spark, root).select("user_id").distinct()
    return rows.select("user_id", fields.restore_user_id(F.col("user_id")).alias("restored"))


def parse_compact_times(spark: SparkSession, root: str) -> DataFrame:
    """Each stored compact time as a timestamp and its hour of day."""
    rows = _lake(spark, root).select("inDate").distinct()
    dt = fields.parse_compact_time(F.col("inDate"))
    return rows.select("inDate", dt.alias("dt"), F.hour(dt).alias("hour"))


def own_hour_columns() -> list:
    """year, month, day and hour taken from a row's own compact time."""
    return fields.hour_columns(F.col("inDate"))


def hour_partition_path(spark: SparkSession, root: str) -> DataFrame:
    """Each row's own year/month/day/hour from its event time, and its path."""
    rows = _lake(spark, root).select("range_name", "record_id", "inDate", *own_hour_columns())
    path = F.concat_ws("/", F.lit("data"), "year", "month", "day", "hour", "range_name")
    return rows.withColumn("path", path)


def misfiled_lake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored under another directory than their own event hour, per dataset."""
    own = F.concat(*[c for c in own_hour_columns()])
    own_dir = F.struct(*own_hour_columns())
    stored = F.concat("year", "month", "day", "hour")
    rows = _lake(spark, root).select(
        "range_name", "year", "month", "day", "hour",
        F.when(F.coalesce(own != stored, F.lit(True)), 1).otherwise(0).alias("_misfiled"),
        own_dir.alias("_own"),
    )
    return rows.groupBy("range_name", "year", "month", "day", "hour").agg(
        F.count("*").alias("n_rows"),
        F.sum("_misfiled").cast("bigint").alias("n_misfiled"),
        F.count_distinct("_own").alias("n_hours"),
    )


def method_mix_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per activity, how many lake rows used GET, POST or another verb."""
    rows = _lake(spark, root).select(lake_ops.normalised_activity().alias("activity"), "method")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("activity").agg(
        count_if(F.col("method") == 1).alias("n_get"),
        count_if(F.col("method") == 2).alias("n_post"),
        count_if(F.col("method").isNull() | ~F.col("method").isin(1, 2)).alias("n_other"),
        F.count("*").alias("n_rows"),
    )


def top_paths_per_day(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` coded paths with most rows on each event day."""
    rows = _lake(spark, root).select(F.to_date(lake_ops.event_time()).alias("event_day"), "url")
    counts = rows.where("event_day IS NOT NULL").groupBy("event_day", "url").agg(F.count("*").alias("n_rows"))
    order = Window.partitionBy("event_day").orderBy(F.col("n_rows").desc(), F.col("url").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("event_day", "rank", "url", "n_rows")


def top_users_by_records(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most distinct record ids, and their share of all records."""
    named = _lake(spark, root).where("record_id IS NOT NULL")
    per_user = named.select("user_id", "record_id").distinct().groupBy("user_id").agg(
        F.count("*").alias("n_records")
    )
    total = named.agg(F.count_distinct("record_id")).scalar()
    top = per_user.orderBy(F.col("n_records").desc(), F.col("user_id").asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_records").desc(), F.col("user_id").asc_nulls_last()))
    )
    return ranked.select("rank", "user_id", "n_records", (F.col("n_records") / total).alias("share"))


def hour_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Empty UTC hours between the first and last hour with lake rows."""
    hours = (
        _lake(spark, root)
        .select(F.date_trunc("hour", lake_ops.event_time()).alias("h"))
        .where("h IS NOT NULL")
        .distinct()
    )
    span = hours.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("h"))
    gaps = every.join(hours, "h", "left_anti")
    order = Window.orderBy("h")
    prev = F.lag("h").over(order)
    starts = gaps.withColumn(
        "_start", F.when(prev.isNull() | (F.unix_seconds("h") - F.unix_seconds(prev) > 3600), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "gap_no", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.select(F.col("h").alias("gap_hour"), "gap_no")


def user_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct activities and first/last times per user and event hour."""
    rows = lake_ops.timed_records(_lake(spark, root))
    keyed = rows.select(
        "user_id",
        F.date_trunc("hour", "t").alias("event_hour"),
        lake_ops.normalised_activity().alias("_activity"),
        "inDate",
    )
    return keyed.groupBy("user_id", "event_hour").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("_activity").alias("n_activities"),
        F.min("inDate").alias("first_time"),
        F.max("inDate").alias("last_time"),
    )


def user_sessions(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each user's records separated by idle gaps over ``gap_minutes``.

    Session numbers come from a window over distinct (user, second) rows;
    records are joined back on (user, second), so the counts per session are
    plain aggregates that combine partially before their shuffle.
    """
    rows = lake_ops.sessionised(_lake(spark, root), gap_minutes)
    return rows.groupBy("user_id", "session_no").agg(
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
        F.count("*").alias("n_records"),
        F.count_distinct("url").alias("n_paths"),
    )


def path_transitions_of(lake: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Moves between coded paths of consecutive records within a session.

    Records are ordered by time, then record id, then url (nulls first).
    Moves inside one second come from a window over that user's second
    (a sort, which spills, never a gathered list); each second's first and
    last url are ``min_by``/``max_by`` aggregates; the move into a second
    comes from the last url of the user's previous second in the same
    session, over a window of distinct (user, second) rows, so a user's
    partition is bounded by the seconds of the time span however many
    records the user has.
    """
    rows = lake_ops.timed_records(lake).select("user_id", "t", "record_id", "url")
    in_second = Window.partitionBy("user_id", "t").orderBy(
        F.col("record_id").asc_nulls_first(), F.col("url").asc_nulls_first()
    )
    inside = (
        rows.select("user_id", F.lag("url").over(in_second).alias("from_url"), F.col("url").alias("to_url"),
                    F.row_number().over(in_second).alias("_rn"))
        .where("_rn > 1")
        .drop("_rn")
    )
    order_key = F.struct("record_id", "url")
    per_second = rows.groupBy("user_id", "t").agg(
        F.min_by("url", order_key).alias("_first"), F.max_by("url", order_key).alias("_last")
    )
    numbered = lake_ops.session_numbers(per_second, gap_minutes)
    by_user = Window.partitionBy("user_id").orderBy("t")
    across = numbered.select(
        "user_id",
        F.lag("_last").over(by_user).alias("from_url"),
        F.col("_first").alias("to_url"),
        F.coalesce(F.lag("session_no").over(by_user) == F.col("session_no"), F.lit(False)).alias("_same"),
    ).where("_same").drop("_same")
    moves = inside.unionByName(across)
    return moves.groupBy("from_url", "to_url").agg(
        F.count("*").alias("n_transitions"), F.count_distinct("user_id").alias("n_users")
    )


def path_transition_counts(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Consecutive-record moves between coded paths within user sessions."""
    return path_transitions_of(_lake(spark, root), gap_minutes)


def detail_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys of the JSON ``detail`` per activity, and how often they are null."""
    rows = _lake(spark, root).select(lake_ops.normalised_activity().alias("activity"), "detail")
    is_object = F.coalesce(
        F.ltrim("detail").startswith("{") & F.try_parse_json("detail").isNotNull(), F.lit(False)
    )
    m = F.from_json(F.when(is_object, F.col("detail")), "map<string,string>")

    def entry(key, n_rows, n_null):
        return F.struct(key.alias("key_name"), n_rows.alias("n_rows"), n_null.alias("n_null"))

    none = F.lit(None).cast("string")
    key_entries = F.transform(
        F.map_entries(m), lambda e: entry(e["key"], F.lit(1), F.when(e["value"].isNull(), 1).otherwise(0))
    )
    # Every row also feeds the activity's null-key row: 1 when its detail is
    # not an object, 0 otherwise, so each activity gets that row.
    other = F.array(entry(none, F.when(is_object, 0).otherwise(1), F.lit(0)))
    entries = rows.select("activity", F.inline(F.when(is_object, F.concat(key_entries, other)).otherwise(other)))
    return entries.groupBy("activity", "key_name").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_null").cast("bigint").alias("n_null")
    )


def approx_distinct_users_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per event day, and exact rows.

    The sketch is fixed-size per day and partial sketches merge before the
    shuffle, so a busy day or a hot user costs no extra memory.
    """
    rows = _lake(spark, root).select(F.to_date(lake_ops.event_time()).alias("event_day"), "user_id")
    return rows.where("event_day IS NOT NULL").groupBy("event_day").agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"), F.count("*").alias("n_rows")
    )


def restore_lake_records_of(lake: DataFrame) -> DataFrame:
    """Lake rows in readable form: hex user id, verb, path words, ISO time."""
    return lake.select(
        "range_name",
        fields.restore_user_id(F.col("user_id")).alias("user_id"),
        "record_id",
        "activity",
        fields.decode_url(F.col("url")).alias("url"),
        fields.decode_method(F.col("method")).alias("method"),
        "name",
        fields.restore_time(F.col("inDate")).alias("inDate"),
        "detail",
    )


def restore_lake_records(spark: SparkSession, root: str) -> DataFrame:
    """Every lake row in readable form."""
    return restore_lake_records_of(_lake(spark, root))


def deduplicated_lake(lake: DataFrame) -> DataFrame:
    """One row per record id, filed under its own event hour."""
    best = lake_ops.dedup_records(lake)
    return best.select(
        "record_id", "range_name", "n_copies", *lake_ops.COPY_ORDER, *fields.hour_columns(F.col("inDate"))
    )


# SQL that states the same results over lake_rows (DuckDB dialect); tests
# compare the Spark jobs with it.  A real compact time is 12 digits that
# parse as yyyyMMddHHmmss after the century 20.

_EVENT_TIME = "(CASE WHEN regexp_full_match(inDate, '[0-9]{12}') THEN try_strptime('20' || inDate, '%Y%m%d%H%M%S') END)"
_ACTIVITY = "lower(regexp_replace(activity, '^\\s+|\\s+$', '', 'g'))"
_COUNTED = """
  SELECT * FROM lake_rows WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY range_name, user_id NULLS FIRST,
    activity NULLS FIRST, url NULLS FIRST, method NULLS FIRST, name NULLS FIRST, inDate NULLS FIRST,
    detail NULLS FIRST) = 1
  UNION ALL SELECT * FROM lake_rows WHERE record_id IS NULL
"""

DECODE_METHODS_SQL = """
SELECT method, CASE method WHEN 1 THEN 'GET' WHEN 2 THEN 'POST' END AS verb, count(*) AS n_rows
FROM lake_rows GROUP BY method
"""

DECODE_URL_PATHS_SQL = """
WITH u AS (SELECT url, count(*) AS n_rows FROM lake_rows GROUP BY url),
p AS (SELECT url, n_rows, list_filter(string_split(url, '/'), lambda x: x <> '') AS parts FROM u)
SELECT url,
       CASE WHEN url IS NULL THEN NULL
            WHEN len(list_filter(parts, lambda x: x NOT IN ('0', '1', '2', '3', '4', '5'))) > 0 THEN NULL
            ELSE array_to_string(list_transform(parts, lambda x: CASE x WHEN '0' THEN 'api' WHEN '1' THEN 'users'
                 WHEN '2' THEN 'products' WHEN '3' THEN 'data' WHEN '4' THEN 'product' ELSE 'log' END), '/')
       END AS path,
       n_rows
FROM p
"""

RESTORE_TIMES_SQL = """
SELECT DISTINCT inDate,
       '20' || substr(inDate, 1, 2) || '-' || substr(inDate, 3, 2) || '-' || substr(inDate, 5, 2) || 'T' ||
       substr(inDate, 7, 2) || ':' || substr(inDate, 9, 2) || ':' || substr(inDate, 11, 2) || '.' ||
       substr(inDate, 13) || 'Z' AS restored
FROM lake_rows
"""

PARSE_COMPACT_TIMES_SQL = f"""
SELECT inDate, {_EVENT_TIME} AS dt, hour({_EVENT_TIME}) AS hour
FROM (SELECT DISTINCT inDate FROM lake_rows)
"""

HOUR_PARTITION_PATH_SQL = """
SELECT range_name, record_id, inDate, '20' || substr(inDate, 1, 2) AS year, substr(inDate, 3, 2) AS month,
       substr(inDate, 5, 2) AS day, substr(inDate, 7, 2) AS hour,
       'data/20' || substr(inDate, 1, 2) || '/' || substr(inDate, 3, 2) || '/' || substr(inDate, 5, 2) || '/' ||
       substr(inDate, 7, 2) || '/' || range_name AS path
FROM lake_rows
"""

MISFILED_LAKE_ROWS_SQL = """
SELECT range_name, year, month, day, hour, count(*) AS n_rows,
       sum(CASE WHEN coalesce(('20' || substr(inDate, 1, 2)) || substr(inDate, 3, 2) || substr(inDate, 5, 2)
            || substr(inDate, 7, 2) <> year || month || day || hour, true) THEN 1 ELSE 0 END) AS n_misfiled,
       count(DISTINCT ('20' || substr(inDate, 1, 2), substr(inDate, 3, 2), substr(inDate, 5, 2),
                       substr(inDate, 7, 2))) AS n_hours
FROM lake_rows GROUP BY range_name, year, month, day, hour
"""

METHOD_MIX_SQL = f"""
SELECT {_ACTIVITY} AS activity,
       sum(CASE WHEN method = 1 THEN 1 ELSE 0 END) AS n_get,
       sum(CASE WHEN method = 2 THEN 1 ELSE 0 END) AS n_post,
       sum(CASE WHEN method IS NULL OR method NOT IN (1, 2) THEN 1 ELSE 0 END) AS n_other,
       count(*) AS n_rows
FROM lake_rows GROUP BY 1
"""

TOP_PATHS_PER_DAY_SQL = f"""
WITH c AS (SELECT CAST({_EVENT_TIME} AS DATE) AS event_day, url, count(*) AS n_rows
           FROM lake_rows WHERE {_EVENT_TIME} IS NOT NULL GROUP BY 1, 2)
SELECT event_day, CAST(row_number() OVER (PARTITION BY event_day ORDER BY n_rows DESC, url ASC NULLS LAST)
       AS INTEGER) AS rank, url, n_rows
FROM c QUALIFY rank <= 5
"""

TOP_USERS_SQL = """
WITH r AS (SELECT DISTINCT user_id, record_id FROM lake_rows WHERE record_id IS NOT NULL),
u AS (SELECT user_id, count(*) AS n_records FROM r GROUP BY user_id),
t AS (SELECT count(DISTINCT record_id) AS total FROM lake_rows WHERE record_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, n_records, n_records / total AS share
FROM u, t QUALIFY rank <= 10
"""

HOUR_COVERAGE_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT date_trunc('hour', {_EVENT_TIME}) AS h FROM lake_rows WHERE {_EVENT_TIME} IS NOT NULL),
s AS (SELECT min(h) AS lo, max(h) AS hi FROM h),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS gap_hour FROM s),
e AS (SELECT gap_hour FROM g WHERE gap_hour NOT IN (SELECT h FROM h)),
f AS (SELECT gap_hour, CASE WHEN lag(gap_hour) OVER (ORDER BY gap_hour) = gap_hour - INTERVAL 1 HOUR
                            THEN 0 ELSE 1 END AS start FROM e)
SELECT gap_hour, CAST(sum(start) OVER (ORDER BY gap_hour) AS INTEGER) AS gap_no FROM f
"""

USER_HOURLY_ACTIVITY_SQL = f"""
WITH c AS ({_COUNTED})
SELECT user_id, date_trunc('hour', {_EVENT_TIME}) AS event_hour, count(*) AS n_records,
       count(DISTINCT {_ACTIVITY}) AS n_activities, min(inDate) AS first_time, max(inDate) AS last_time
FROM c WHERE {_EVENT_TIME} IS NOT NULL GROUP BY 1, 2
"""

USER_SESSIONS_SQL = f"""
WITH c AS ({_COUNTED}),
t AS (SELECT user_id, url, {_EVENT_TIME} AS t FROM c WHERE {_EVENT_TIME} IS NOT NULL),
d AS (SELECT DISTINCT user_id, t FROM t),
s AS (SELECT user_id, t, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800
                              THEN 1 ELSE 0 END AS start
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY t)),
n AS (SELECT user_id, t, CAST(sum(start) OVER (PARTITION BY user_id ORDER BY t) AS INTEGER) AS session_no FROM s)
SELECT t.user_id, n.session_no, min(t.t) AS start_time, max(t.t) AS end_time, count(*) AS n_records,
       count(DISTINCT t.url) AS n_paths
FROM t JOIN n ON t.user_id = n.user_id AND t.t = n.t GROUP BY 1, 2
"""

PATH_TRANSITIONS_SQL = f"""
WITH c AS ({_COUNTED}),
t AS (SELECT user_id, record_id, url, {_EVENT_TIME} AS t FROM c WHERE {_EVENT_TIME} IS NOT NULL),
d AS (SELECT DISTINCT user_id, t FROM t),
s AS (SELECT user_id, t, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800
                              THEN 1 ELSE 0 END AS start
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY t)),
n AS (SELECT user_id, t, sum(start) OVER (PARTITION BY user_id ORDER BY t) AS session_no FROM s),
r AS (SELECT t.*, n.session_no FROM t JOIN n ON t.user_id = n.user_id AND t.t = n.t),
m AS (SELECT user_id, lag(url) OVER w AS from_url, url AS to_url, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY user_id, session_no ORDER BY t, record_id NULLS FIRST, url NULLS FIRST))
SELECT from_url, to_url, count(*) AS n_transitions, count(DISTINCT user_id) AS n_users
FROM m WHERE rn > 1 GROUP BY 1, 2
"""

DETAIL_FIELD_PROFILE_SQL = f"""
WITH r AS (SELECT {_ACTIVITY} AS activity, detail,
                  CASE WHEN json_valid(detail) THEN json_type(detail) = 'OBJECT' ELSE false END AS is_obj
           FROM lake_rows),
k AS (SELECT activity, detail, unnest(json_keys(detail)) AS key_name FROM r WHERE is_obj)
SELECT activity, key_name, count(*) AS n_rows,
       sum(CASE WHEN json_type(json_extract(detail, '$."' || key_name || '"')) = 'NULL' THEN 1 ELSE 0 END) AS n_null
FROM k GROUP BY 1, 2
UNION ALL
SELECT activity, NULL AS key_name, sum(CASE WHEN is_obj THEN 0 ELSE 1 END) AS n_rows, 0 AS n_null
FROM r GROUP BY 1
"""

RESTORE_USER_IDS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM lake_rows),
h AS (SELECT user_id,
             CASE WHEN regexp_full_match(user_id, '[A-Za-z0-9_-]{44}') THEN
               from_base64(translate(substr(user_id, 1, 22), '-_', '+/') || '==') END AS a,
             CASE WHEN regexp_full_match(user_id, '[A-Za-z0-9_-]{44}') THEN
               from_base64(translate(substr(user_id, 23, 22), '-_', '+/') || '==') END AS b
      FROM u)
SELECT user_id,
       CASE WHEN translate(to_base64(a), '+/=', '-_') = substr(user_id, 1, 22)
             AND translate(to_base64(b), '+/=', '-_') = substr(user_id, 23, 22)
            THEN lower(hex(a) || hex(b)) END AS restored
FROM h
"""

RESTORE_LAKE_RECORDS_SQL = """
WITH p AS (SELECT *, list_filter(string_split(url, '/'), lambda x: x <> '') AS parts,
             CASE WHEN regexp_full_match(user_id, '[A-Za-z0-9_-]{44}') THEN
               from_base64(translate(substr(user_id, 1, 22), '-_', '+/') || '==') END AS a,
             CASE WHEN regexp_full_match(user_id, '[A-Za-z0-9_-]{44}') THEN
               from_base64(translate(substr(user_id, 23, 22), '-_', '+/') || '==') END AS b
           FROM lake_rows)
SELECT range_name,
       CASE WHEN translate(to_base64(a), '+/=', '-_') = substr(user_id, 1, 22)
             AND translate(to_base64(b), '+/=', '-_') = substr(user_id, 23, 22)
            THEN lower(hex(a) || hex(b)) END AS user_id,
       record_id, activity,
       CASE WHEN url IS NULL THEN NULL
            WHEN len(list_filter(parts, lambda x: x NOT IN ('0', '1', '2', '3', '4', '5'))) > 0 THEN NULL
            ELSE array_to_string(list_transform(parts, lambda x: CASE x WHEN '0' THEN 'api' WHEN '1' THEN 'users'
                 WHEN '2' THEN 'products' WHEN '3' THEN 'data' WHEN '4' THEN 'product' ELSE 'log' END), '/')
       END AS url,
       CASE method WHEN 1 THEN 'GET' WHEN 2 THEN 'POST' END AS method,
       name,
       '20' || substr(inDate, 1, 2) || '-' || substr(inDate, 3, 2) || '-' || substr(inDate, 5, 2) || 'T' ||
       substr(inDate, 7, 2) || ':' || substr(inDate, 9, 2) || ':' || substr(inDate, 11, 2) || '.' ||
       substr(inDate, 13) || 'Z' AS inDate,
       detail
FROM p
"""
