"""Decoding landed envelopes: authenticate, decrypt, parse and compact.

The steps are narrow (no shuffle): each envelope row is decoded on the
executor that read it.  De-duplication by ``(batch_id, pos)`` is left to the
caller, after the columns it needs have been projected, so that a shuffle
carries only those columns.

Two expensive expressions -- the token check and the JSON parse -- are
materialised through ``inline(array(struct(...)))``.  A generator is never
merged into neighbouring projections, so each is evaluated exactly once per
row even when several columns and filters refer to its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake import schemas
from loglake.functions import fields
from loglake.functions.fernet import open_bytes, token_bytes, token_time
from loglake.functions.literal import as_written, json_object_text, marked_numbers

# Quarantine reasons, in the order the checks are applied.
REASONS = ["token", "payload", "user_id", "url", "inDate"]


def materialise(df: DataFrame, *named: Column) -> DataFrame:
    """Add ``named`` columns through a generator, so each is computed once."""
    return df.select("*", F.inline(F.array(F.struct(*named))))


def open_envelopes(df: DataFrame, keys: Sequence[bytes], data_col: str = "data") -> DataFrame:
    """Add ``valid``, ``plaintext`` (UTF-8 text), ``plain_bytes`` and ``token_time``.

    A token is valid when it authenticates under one of ``keys`` and its
    padding is sound; the plaintext is null otherwise.
    """
    with_bytes = materialise(df, token_bytes(F.col(data_col)).alias("_token_bytes"))
    opened = materialise(with_bytes, open_bytes(F.col("_token_bytes"), keys).alias("plain_bytes"))
    plain = F.col("plain_bytes")
    return opened.select(
        *[c for c in opened.columns if c not in ("_token_bytes", "plain_bytes")],
        plain.isNotNull().alias("valid"),
        plain,
        # Bytes that are not UTF-8 cannot be read as text; keep them null.
        F.try_validate_utf8(plain.cast("string")).alias("plaintext"),
        token_time(F.col("_token_bytes"), plain).alias("token_time"),
    )


def parse_payloads(df: DataFrame, text_col: str = "plaintext") -> DataFrame:
    """Add ``payload_json`` (normalised JSON text), ``readable`` and
    ``payload``, a struct of the eight known keys read as text."""
    with_json = df.withColumn("payload_json", json_object_text(F.col(text_col)))
    parsed = F.from_json(marked_numbers(F.col("payload_json")), schemas.PAYLOAD_TEXT)
    # The lambda binds the parsed payload once for its eight fields.
    payload = F.transform(F.array(parsed), lambda p: F.struct(*[as_written(p[k]).alias(k) for k in schemas.PAYLOAD_KEYS]))
    return materialise(
        with_json,
        F.col("payload_json").isNotNull().alias("readable"),
        F.when(F.col("payload_json").isNotNull(), payload[0]).alias("payload"),
    )


def decode_envelopes(df: DataFrame, keys: Sequence[bytes]) -> DataFrame:
    """Open and parse every envelope: see :func:`open_envelopes` and
    :func:`parse_payloads`."""
    return parse_payloads(open_envelopes(df, keys))


def payload_field(name: str) -> Column:
    """One of the eight payload keys of a parsed row, as text."""
    return F.col("payload").getField(name)


def quarantine_reason(time_form: str = "seconds") -> Column:
    """The first failing check of a decoded row, or null for a valid row.

    ``time_form`` names the time rule: ``"seconds"`` (the lake: the digits
    among characters 3-19 form a real time) or ``"fraction"`` (archives:
    the first 12 of all digits after the century form a real time).
    """
    uid, url = payload_field("user_id"), payload_field("url")
    in_date = payload_field("inDate")
    if time_form == "seconds":
        time_ok = fields.compact_time_ok(fields.compact_time_seconds(in_date))
    else:
        time_ok = fields.compact_time_ok(F.substring(fields.compact_time_fraction(in_date), 1, 12))
    return (
        F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("token"))
        .when(~F.col("readable"), F.lit("payload"))
        .when(~fields.user_id_ok(uid), F.lit("user_id"))
        .when(~fields.url_ok(url), F.lit("url"))
        .when(~time_ok, F.lit("inDate"))
    )


def compact_columns(time_digits: str = "seconds") -> list[Column]:
    """The compact payload columns of a decoded row.

    ``time_digits`` is ``"seconds"`` for the lake form (12 digits) or
    ``"fraction"`` for the archive form (every digit after the century).
    """
    in_date = payload_field("inDate")
    compact_time = (
        fields.compact_time_seconds(in_date)
        if time_digits == "seconds"
        else fields.compact_time_fraction(in_date)
    )
    return [
        fields.compact_user_id(payload_field("user_id")).alias("user_id"),
        payload_field("record_id").alias("record_id"),
        payload_field("activity").alias("activity"),
        fields.encode_url(payload_field("url")).alias("url"),
        fields.encode_method(payload_field("method")).alias("method"),
        payload_field("name").alias("name"),
        compact_time.alias("inDate"),
        payload_field("detail").alias("detail"),
    ]


def classify(decoded: DataFrame, time_form: str = "seconds") -> DataFrame:
    """Add ``reason`` (null for rows the compact table, or with
    ``time_form="fraction"`` the archives, keep)."""
    return decoded.withColumn("reason", quarantine_reason(time_form))


def compact_rows(classified: DataFrame) -> DataFrame:
    """Rows of the compact log table: batch_id, pos, the eight compact
    fields and the year/month/day/hour of the event time."""
    valid = classified.where(F.col("reason").isNull())
    body = valid.select("batch_id", "pos", *compact_columns("seconds"))
    return body.select("*", *fields.hour_columns(F.col("inDate")))


QUARANTINE_COLUMNS = ["batch_id", "pos", "reason", "recordId", "ArrivalTimeStamp", "data"]


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Envelopes the compact table rejects, with the first failing check."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per ``(batch_id, pos)``; repeated rows of a position are copies."""
    return df.dropDuplicates(["batch_id", "pos"])


def positions_by_batch(df: DataFrame) -> DataFrame:
    """One row per ``(batch_id, pos)``, hash-partitioned by ``batch_id``.

    One exchange on ``batch_id`` serves both the de-duplication (rows of a
    position share a batch) and every later window or aggregate per batch,
    so the plan shuffles the projected columns once instead of twice.
    """
    return df.repartition("batch_id").dropDuplicates(["batch_id", "pos"])
