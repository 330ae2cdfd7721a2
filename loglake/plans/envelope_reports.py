"""Reports and column jobs over the landed envelopes.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the store's tables, and returns a lazy DataFrame.  Envelopes are decoded on
the executors that read them; only the projected output columns reach the
shuffle that removes repeated ``(batch_id, pos)`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake import schemas
from loglake.functions import fields
from loglake.functions.fernet import seal_token
from loglake.operators import batching, decode
from loglake.plans import inputs
from loglake.session import run_folder
from loglake.sinks.units import read_units, write_units


def _p(name: str):
    return decode.payload_field(name)


def _distinct(df: DataFrame) -> DataFrame:
    return decode.distinct_positions(df)


def decrypt_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Token validity, plaintext and token time of every distinct envelope."""
    df = inputs.decoded_envelopes(spark, root)
    return _distinct(
        df.select(
            "batch_id",
            "pos",
            F.coalesce("valid", F.lit(False)).alias("valid"),
            F.when(F.col("valid"), F.col("plaintext")).alias("plaintext"),
            "token_time",
        )
    )


def flatten_payload(spark: SparkSession, root: str) -> DataFrame:
    """The eight payload keys as text columns for every valid token."""
    df = inputs.decoded_envelopes(spark, root).where("valid")
    return _distinct(df.select("batch_id", "pos", *[_p(k).alias(k) for k in schemas.PAYLOAD_KEYS]))


def _digits_only(text):
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    """Typed payload next to the envelope; ``readable`` flags unreadable text."""
    df = inputs.decoded_envelopes(spark, root).where("valid")
    return _distinct(
        df.select(
            "batch_id",
            "pos",
            "recordId",
            "ArrivalTimeStamp",
            "readable",
            _p("user_id").alias("user_id"),
            _digits_only(_p("record_id")).alias("record_id"),
            _p("activity").alias("activity"),
            _p("url").alias("url"),
            _p("method").alias("method"),
            _p("name").alias("name"),
            _p("inDate").alias("inDate"),
            _p("detail").alias("detail"),
        )
    )


def compact_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """The payload user id of every readable envelope with its 44-character compact form."""
    df = inputs.readable_envelopes(spark, root)
    uid = _p("user_id")
    return _distinct(df.select("batch_id", "pos", uid.alias("user_id"), fields.compact_user_id(uid).alias("compact")))


def encode_methods(spark: SparkSession, root: str) -> DataFrame:
    """The payload verb of every readable envelope with its method code."""
    df = inputs.readable_envelopes(spark, root)
    m = _p("method")
    return _distinct(df.select("batch_id", "pos", m.alias("method"), fields.encode_method(m).alias("code")))


def encode_url_paths(spark: SparkSession, root: str) -> DataFrame:
    """The payload path of every readable envelope with its coded form, if it has one."""
    df = inputs.readable_envelopes(spark, root)
    url = _p("url")
    return _distinct(
        df.select(
            "batch_id", "pos", url.alias("url"), fields.encode_url(url).alias("code"), fields.url_ok(url).alias("ok")
        )
    )


def compact_times_fraction(spark: SparkSession, root: str) -> DataFrame:
    """The payload event time of every readable envelope in the archive form (all digits)."""
    df = inputs.readable_envelopes(spark, root)
    t = _p("inDate")
    return _distinct(df.select("batch_id", "pos", t.alias("inDate"), fields.compact_time_fraction(t).alias("compact")))


def compact_times_seconds(spark: SparkSession, root: str) -> DataFrame:
    """The payload event time of every readable envelope in the lake form, and whether it is real."""
    df = inputs.readable_envelopes(spark, root)
    t = _p("inDate")
    compact = fields.compact_time_seconds(t)
    return _distinct(
        df.select(
            "batch_id", "pos", t.alias("inDate"), compact.alias("compact"), fields.compact_time_ok(compact).alias("valid")
        )
    )


def parse_iso_times(spark: SparkSession, root: str) -> DataFrame:
    """The payload event time of every readable envelope parsed as strict ISO text."""
    df = inputs.readable_envelopes(spark, root)
    t = _p("inDate")
    return _distinct(df.select("batch_id", "pos", t.alias("inDate"), fields.parse_iso_time(t).alias("ts")))


def _readable_positions(spark: SparkSession, root: str, *cols, by_batch: bool = False) -> DataFrame:
    rows = inputs.readable_envelopes(spark, root).select("batch_id", "pos", *cols)
    return decode.positions_by_batch(rows) if by_batch else _distinct(rows)


def head_hour_split(spark: SparkSession, root: str) -> DataFrame:
    """'head' for rows in the hour of day of the batch's first timed row."""
    t = fields.parse_compact_time(fields.compact_time_seconds(_p("inDate")))
    rows = _readable_positions(spark, root, F.hour(t).alias("hour"), by_batch=True)
    return batching.head_slices(rows, F.col("hour")).select("batch_id", "pos", "hour", "slice")


def hour_run_segments(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive rows with the same hour of day within a batch."""
    compact = fields.compact_time_fraction(_p("inDate"))
    rows = _readable_positions(spark, root, compact.alias("_compact"), by_batch=True)
    rows = rows.where(F.length("_compact") >= 8)
    rows = rows.withColumn("hour", F.substring("_compact", 7, 2))
    return batching.run_numbers(rows, F.col("hour")).select("batch_id", "pos", "hour", "segment_no")


def slice_time_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Size and first~last compact times of each non-empty head/rest slice."""
    compact = fields.compact_time_seconds(_p("inDate"))
    rows = _readable_positions(spark, root, compact.alias("_compact"), by_batch=True)
    t = fields.parse_compact_time(F.col("_compact"))
    sliced = batching.head_slices(rows, F.hour(t)).where("slice IS NOT NULL")
    ranges = sliced.groupBy("batch_id", "slice").agg(
        F.count("*").alias("n_rows"),
        F.min_by("_compact", "pos").alias("first_time"),
        F.max_by("_compact", "pos").alias("last_time"),
    )
    return ranges.withColumn("range_name", F.concat_ws("~", "first_time", "last_time"))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct envelope the compact table rejects, with its first failing check."""
    return _distinct(decode.quarantine_rows(inputs.decoded_envelopes(spark, root)))


def payload_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the quarantine as its own table and read it back.

    Pass the same ``quarantine_path`` in every run to keep what earlier runs
    found; a batch that is checked again replaces its own rows.  By default the
    table lies in a folder of this run."""
    out = quarantine_path or run_folder(spark, "payload_quarantine")
    batches = inputs.table(spark, root, "envelopes").select("batch_id")
    write_units(quarantined(spark, root), out, [], "batch_id", batches)
    return read_units(spark, out, schemas.QUARANTINE, "batch_id").drop("file_path")


def token_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: missing, unauthenticated, unreadable and readable envelopes."""
    df = decode.positions_by_batch(
        inputs.decoded_envelopes(spark, root).select(
            "batch_id",
            "pos",
            "landed_at",
            F.col("data").isNull().alias("_null"),
            F.coalesce("valid", F.lit(False)).alias("_valid"),
            "readable",
        )
    )

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return df.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("n_rows"),
        count_if(F.col("_null")).alias("n_null"),
        count_if(~F.col("_null") & ~F.col("_valid")).alias("n_bad_token"),
        count_if(F.col("_valid") & ~F.col("readable")).alias("n_unreadable"),
        count_if(F.col("_valid") & F.col("readable")).alias("n_readable"),
    )


def payload_keys_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each known key is missing or null, and which extra keys appear.

    Every row emits one entry per known key (missing or not) and one per
    extra key it carries; a single aggregation over those entries gives the
    profile, with partial counts combined before the shuffle.
    """
    rows = _readable_positions(spark, root, F.from_json("payload_json", "map<string,string>").alias("m"))
    known = schemas.PAYLOAD_KEYS

    def entry(key, kind, n_records, n_null):
        return F.struct(
            key.alias("key_name"), F.lit(kind).alias("kind"), n_records.alias("n_records"), n_null.alias("n_null")
        )

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    known_entries = [
        entry(
            F.lit(k),
            "missing",
            flag(~F.map_contains_key("m", F.lit(k))),
            flag(F.map_contains_key("m", F.lit(k)) & F.try_element_at("m", F.lit(k)).isNull()),
        )
        for k in known
    ]
    extra_entries = F.transform(
        F.filter(F.map_entries("m"), lambda e: ~e["key"].isin(known)),
        lambda e: entry(e["key"], "extra", F.lit(1), flag(e["value"].isNull())),
    )
    entries = rows.select(F.inline(F.concat(F.array(*known_entries), extra_entries)))
    return entries.groupBy("key_name", "kind").agg(
        F.sum("n_records").cast("bigint").alias("n_records"), F.sum("n_null").cast("bigint").alias("n_null")
    )


def unknown_path_segments(spark: SparkSession, root: str) -> DataFrame:
    """Path segments outside the six-word dictionary, by rows and distinct urls."""
    url = _p("url")
    rows = _readable_positions(spark, root, url.alias("url")).where("url IS NOT NULL")
    segments = rows.select("url", F.explode(F.array_distinct(fields.url_parts(F.col("url")))).alias("segment"))
    unknown = segments.where(~fields.is_known_segment(F.col("segment")))
    return unknown.groupBy("segment").agg(
        F.count("*").alias("n_records"), F.count_distinct("url").alias("n_urls")
    )


def _timed_rows(spark: SparkSession, root: str) -> DataFrame:
    ts = fields.parse_iso_time(_p("inDate"))
    rows = _readable_positions(spark, root, "ArrivalTimeStamp", ts.alias("event_time"), by_batch=True)
    return rows.where("event_time IS NOT NULL")


def _lag(event_time: str = "event_time"):
    return F.col("ArrivalTimeStamp") - F.unix_micros(F.col(event_time)) / F.lit(1_000_000.0)


def arrival_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of arrival delay per arrival day.

    ``percentile_approx`` keeps a bounded sketch per day and merges partial
    sketches, so the day with most arrivals costs no more memory than any
    other; with ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    rows = _timed_rows(spark, root).where("ArrivalTimeStamp IS NOT NULL")
    rows = rows.select(
        F.to_date(fields.epoch_to_timestamp(F.col("ArrivalTimeStamp"))).alias("arrival_day"), _lag().alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("arrival_day").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("arrival_day", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def late_record_report(spark: SparkSession, root: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Records whose event time is more than ``limit_seconds`` before arrival."""
    rows = _timed_rows(spark, root)
    hour = F.date_trunc("hour", F.col("event_time"))
    earlier_max = F.max(hour).over(batching.before_here())
    flagged = rows.withColumn("hour_returned", F.coalesce(earlier_max > hour, F.lit(False)))
    late = flagged.where(F.col("ArrivalTimeStamp").isNotNull()).withColumn("lag_seconds", _lag())
    return late.where(F.col("lag_seconds") > F.lit(limit_seconds)).select(
        "batch_id",
        "pos",
        "event_time",
        fields.epoch_to_timestamp(F.col("ArrivalTimeStamp")).alias("arrival_time"),
        "lag_seconds",
        "hour_returned",
    )


def compact_table(spark: SparkSession, root: str, *extra, by_batch: bool = False) -> DataFrame:
    """Rows of the compact log table (one per valid distinct position),
    optionally with ``extra`` columns of the decoded row; ``by_batch`` keeps
    them hash-partitioned by batch for later per-batch windows."""
    rows = _compact_with(inputs.decoded_envelopes(spark, root), *extra)
    return decode.positions_by_batch(rows) if by_batch else _distinct(rows)


def _compact_with(classified: DataFrame, *extra) -> DataFrame:
    valid = classified.where(F.col("reason").isNull())
    body = valid.select("batch_id", "pos", *decode.compact_columns("seconds"), *extra)
    return body.select("*", *fields.hour_columns(F.col("inDate")))


def compaction_size_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Characters of the compact fields against the encrypted envelopes, per batch.

    One projection gives each row's token length and, for rows the compact
    table keeps, the length of its compact fields; one exchange on
    ``batch_id`` then serves the de-duplication and the per-batch sums.
    """
    classified = inputs.decoded_envelopes(spark, root)
    compact = classified.select(
        "batch_id",
        "pos",
        F.coalesce(F.length("data"), F.lit(0)).alias("raw_chars"),
        F.col("reason").isNull().alias("_kept"),
        *decode.compact_columns("seconds"),
    )
    text_cols = ["user_id", "record_id", "activity", "url", "name", "inDate", "detail"]
    compact_len = sum((F.coalesce(F.length(c), F.lit(0)) for c in text_cols), F.lit(1))
    per_row = decode.positions_by_batch(
        compact.select("batch_id", "pos", "raw_chars", "_kept", F.when(F.col("_kept"), compact_len).alias("_compact"))
    )
    per_batch = per_row.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.sum("raw_chars").cast("bigint").alias("raw_chars"),
        F.sum("_compact").cast("bigint").alias("compact_chars"),
        F.count("_compact").alias("_n_kept"),
    )
    return per_batch.where("_n_kept > 0").select(
        "batch_id",
        "n_rows",
        "raw_chars",
        "compact_chars",
        F.when(F.col("raw_chars") > 0, F.col("compact_chars") / F.col("raw_chars")).alias("ratio"),
    )


def restore_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Which compact fields restore to the payload text, per compact row."""
    rows = compact_table(
        spark,
        root,
        _p("user_id").alias("_uid"),
        _p("method").alias("_method"),
        _p("url").alias("_url"),
        _p("inDate").alias("_in_date"),
    )

    def same(a, b):
        return F.coalesce(a == b, F.lit(False))

    user_ok = same(fields.restore_user_id(F.col("user_id")), F.lower("_uid"))
    method_ok = same(fields.decode_method(F.col("method")), F.col("_method"))
    # Decoding yields the parts without empty ones, so a leading, trailing or
    # doubled slash in the payload url is exactly what the code cannot restore.
    url_ok = same(fields.decode_url(F.col("url")), F.col("_url"))
    time_ok = same(fields.restore_time(fields.compact_time_fraction(F.col("_in_date"))), F.col("_in_date"))
    checked = rows.select(
        "batch_id",
        "pos",
        user_ok.alias("user_ok"),
        method_ok.alias("method_ok"),
        url_ok.alias("url_ok"),
        time_ok.alias("time_ok"),
    )
    return checked.withColumn("all_ok", F.col("user_ok") & F.col("method_ok") & F.col("url_ok") & F.col("time_ok"))


SERIALIZED_KEYS = ["user_id", "record_id", "activity", "url", "method", "name", "inDate", "detail"]


def serialize_columns(df: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per compact row, keys in payload order, nulls kept."""
    body = F.to_json(F.struct(*SERIALIZED_KEYS), {"ignoreNullFields": "false"})
    return df.select("batch_id", "pos", body.alias("text"))


def serialize_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every compact row as one line of UTF-8 JSON, ready to be sealed again."""
    return serialize_columns(compact_table(spark, root))


def encrypt_payloads(spark: SparkSession, root: str) -> DataFrame:
    """A fresh token, with its own random IV, for every valid plaintext."""
    found = inputs.keys(spark, root)
    df = inputs.decoded_envelopes(spark, root).where("valid")
    rows = _distinct(df.select("batch_id", "pos", "plain_bytes"))
    return rows.select("batch_id", "pos", seal_token(F.col("plain_bytes"), found[0]).alias("data"))


def _activity_key():
    return F.lower(F.regexp_replace(F.col("activity"), r"^\s+|\s+$", ""))


HOURLY_KEYS = ["event_hour", "activity", "method"]


def _hourly_keyed(rows: DataFrame) -> DataFrame:
    return rows.select(
        fields.event_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour")).alias("event_hour"),
        _activity_key().alias("activity"),
        "method",
        "user_id",
        *[c for c in ("batch_id", "pos") if c in rows.columns],
    )


def hourly_activity_counts_of(rows: DataFrame) -> DataFrame:
    """Records and distinct users per event hour, activity and method code.

    ``rows`` are compact rows that may still hold copies of a
    ``(batch_id, pos)``.  Copies meet by that key, which no user dominates;
    the counts then combine before each of their shuffles.
    """
    narrow = rows.select("batch_id", "pos", *schemas.HOUR_COLUMNS, "activity", "method", "user_id")
    return hourly_counts(narrow.dropDuplicates(["batch_id", "pos"]))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """:func:`hourly_activity_counts_of` for rows without copies."""
    per_user = _hourly_keyed(rows).groupBy(*HOURLY_KEYS, "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy(*HOURLY_KEYS).agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count("user_id").alias("n_users")
    )


def hourly_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """What activity is in the encrypted logs, hour by hour: records and users per event hour, activity and method."""
    return hourly_activity_counts_of(_compact_with(inputs.decoded_envelopes(spark, root)))


def distinct_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct compact user ids and records per event hour, counted
    like :func:`hourly_activity_counts_of`."""
    keyed = _hourly_keyed(_compact_with(inputs.decoded_envelopes(spark, root)))
    once = keyed.dropDuplicates(["batch_id", "pos"])
    per_user = once.groupBy("event_hour", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("event_hour").agg(
        F.count("user_id").alias("n_users"), F.sum("n").cast("bigint").alias("n_records")
    )


def segment_rows(classified: DataFrame) -> DataFrame:
    """Valid rows in the archive form, numbered into same date-and-hour runs.

    ``classified`` carries the archive rule's ``reason``
    (``decode.classify(..., time_form="fraction")``): validity follows the
    compact table except that the time keeps every digit after the century
    and only its first 12 digits must form a real time.
    """
    rows = classified.where(F.col("reason").isNull()).select(
        "batch_id", "pos", "recordId", "ArrivalTimeStamp", "payload_json", *decode.compact_columns("fraction")
    )
    rows = decode.positions_by_batch(rows)
    numbered = batching.run_numbers(rows, F.substring("inDate", 1, 8))
    name = F.concat(F.lit("20"), F.max_by("inDate", "pos").over(Window.partitionBy("batch_id", "segment_no")))
    return numbered.withColumn("archive_name", name)


def archive_classified(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope decoded and classified by the archive rule."""
    decoded = decode.decode_envelopes(inputs.table(spark, root, "envelopes"), inputs.keys(spark, root))
    return decode.classify(decoded, "fraction")


def segment_archive_names(spark: SparkSession, root: str) -> DataFrame:
    """Name each same-hour run after the compact time of its last row by position."""
    rows = segment_rows(archive_classified(spark, root))
    return rows.groupBy("batch_id", "segment_no").agg(
        F.first("archive_name").alias("archive_name"),
        F.count("*").alias("n_records"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )
