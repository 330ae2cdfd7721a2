"""Jobs over the encrypted gzip archives of the older pipeline.

An archive is one stored object: a list of envelopes whose tokens hold the
compact payload (44-character user id, method code, coded url, compact
time).  Objects can be stored again under the same path; the version with
the latest ``stored_at`` (ties: the larger ``object_id``) is the current one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake import schemas
from loglake.functions import fields
from loglake.functions.fernet import encode_key, redact_keys, seal_token
from loglake.operators import decode
from loglake.plans import inputs
from loglake.session import run_folder
from loglake.sinks.units import read_units, write_units
from loglake.sources.envelope_arrays import literal_or_json_arrays

def _archives(spark: SparkSession, root: str) -> DataFrame:
    return inputs.table(spark, root, "archives")


def archive_path_of(name):
    """``data/YYYY/MM/DD/HH/<name>.gz`` from the first ten characters of a name."""
    return F.concat(
        F.lit("data/"),
        F.substring(name, 1, 4), F.lit("/"),
        F.substring(name, 5, 2), F.lit("/"),
        F.substring(name, 7, 2), F.lit("/"),
        F.substring(name, 9, 2), F.lit("/"),
        name, F.lit(".gz"),
    )


def bare_name(name):
    """The name without a final ``.gz``."""
    return F.regexp_replace(name, r"\.gz$", "")


def _without_others(archives: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """``archives`` without superseded versions and, if ``paths`` (``archive_path``) are
    given, without all others.

    What to leave out is worked out from narrow columns and stored, so Spark knows its
    size: while that is small, no body is shuffled.
    """
    spark = archives.sparkSession
    stored = archives.select("object_id", "archive_path", "stored_at")
    newest_first = Window.partitionBy("archive_path").orderBy(F.desc("stored_at"), F.desc("object_id"))
    ranked = stored.withColumn("version", F.row_number().over(newest_first))
    others = ranked.where("version > 1").select("object_id")
    if paths is not None:
        others = others.union(stored.join(paths, "archive_path", "left_anti").select("object_id"))
    folder = run_folder(spark, "superseded_archives")
    others.write.parquet(folder)
    return archives.join(spark.read.schema(others.schema).parquet(folder), "object_id", "left_anti")


def latest_versions(archives: DataFrame) -> DataFrame:
    """The current version of every archive path."""
    return _without_others(archives).select("object_id", "archive_path", "archive_name", "stored_at", "body")


def lookup_archives(archives: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Latest version of each requested archive name.

    ``names`` is a list of names (each may end in ``.gz``) or a DataFrame
    with a ``name`` column.  A list becomes an ``IN`` filter on
    ``archive_path`` that reaches the Parquet scan, so only row groups that
    can hold the named paths are read.
    """
    if isinstance(names, DataFrame):
        found = _without_others(archives, names.select(archive_path_of(bare_name(F.col("name"))).alias("archive_path")))
    else:
        bare = sorted({n[:-3] if n.endswith(".gz") else n for n in names})
        paths = [f"data/{n[0:4]}/{n[4:6]}/{n[6:8]}/{n[8:10]}/{n}.gz" for n in bare]
        found = _without_others(archives.where(F.col("archive_path").isin(paths)))
    name = F.regexp_extract("archive_path", r"([^/]*)\.gz$", 1).alias("archive_name")
    return found.select(name, "archive_path", "object_id", "stored_at", "body")


def archive_lookup(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """Latest stored version of named archives; by default every stored name."""
    archives = _archives(spark, root)
    requested = archives.select(F.col("archive_name").alias("name")) if names is None else names
    return lookup_archives(archives, requested)


def archive_version_report(spark: SparkSession, root: str) -> DataFrame:
    """Paths stored more than once, with their versions and whether content changed."""
    per_path = _archives(spark, root).groupBy("archive_path").agg(
        F.max("archive_name").alias("archive_name"),
        F.count("*").alias("n_versions"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"),
        F.max(F.struct("stored_at", "object_id")).getField("object_id").alias("latest_object_id"),
        # Two strings per path instead of a distinct set of bodies.
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return per_path.where("n_versions >= 2")


def gzip_archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version's body as one row per listed envelope."""
    rows = literal_or_json_arrays(_archives(spark, root).select("object_id", "archive_name", "body"), "body")
    return rows.select("object_id", "archive_name", "pos", "recordId", "ArrivalTimeStamp", "data")


def archived_envelopes(archives: DataFrame) -> DataFrame:
    """Envelopes of the current version of every archive, with ``pos``."""
    rows = literal_or_json_arrays(latest_versions(archives), "body").drop("body")
    return rows


def decoded_archive_rows(archives: DataFrame, keys: Sequence[bytes]) -> DataFrame:
    """Current archive envelopes opened and parsed (compact payloads)."""
    return decode.decode_envelopes(archived_envelopes(archives), keys)


def _pf(name: str):
    return decode.payload_field(name)


def restored_archive_rows(decoded: DataFrame) -> DataFrame:
    """Archive envelopes with readable payloads: hex user id, verb, path words
    and ISO time; payload columns are null when ``valid`` is false."""
    ok = F.coalesce(F.col("valid"), F.lit(False)) & F.coalesce(F.col("readable"), F.lit(False))

    def keep(c):
        return F.when(ok, c)

    return decoded.select(
        "archive_name",
        "pos",
        "recordId",
        "ArrivalTimeStamp",
        ok.alias("valid"),
        keep(fields.restore_user_id(_pf("user_id"))).alias("user_id"),
        keep(_pf("record_id")).alias("record_id"),
        keep(_pf("activity")).alias("activity"),
        keep(fields.decode_url(_pf("url"))).alias("url"),
        keep(fields.decode_method(_pf("method").try_cast("int"))).alias("method"),
        keep(_pf("name")).alias("name"),
        keep(fields.restore_time(F.regexp_replace(_pf("inDate"), "[^0-9]", ""))).alias("inDate"),
        keep(_pf("detail")).alias("detail"),
    )


def restore_logs(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """Named archives (by default all) restored to readable envelopes."""
    found = archive_lookup(spark, root, names)
    rows = literal_or_json_arrays(found, "body").drop("body")
    decoded = decode.decode_envelopes(rows, inputs.keys(spark, root))
    return restored_archive_rows(decoded).where("pos IS NOT NULL")


def restore_stored_archives(
    spark: SparkSession, archive_root: str, names: Sequence[str] | DataFrame, keys: Sequence[bytes]
) -> DataFrame:
    """Restore archives written by :func:`loglake.plans.lake_jobs.write_archives`.

    Each name's first ten characters give its hour directory, and only the named
    directories are listed and read.  ``names`` is a list, or a DataFrame with a column
    ``archive_name``, of which only the distinct hours reach the driver.
    """
    from loglake.plans import lake_jobs

    if isinstance(names, DataFrame):
        wanted = names.select(bare_name(F.col("archive_name")).alias("archive_name")).distinct()
        hours = wanted.select(F.substring("archive_name", 1, 10)).distinct().collect()
        hours = [h for (h,) in hours if h]
    else:
        bare = sorted({n[:-3] if n.endswith(".gz") else n for n in names})
        if not bare:
            raise ValueError("no archive names given")
        hours = [n[:10] for n in bare]
    lines = lake_jobs.read_archives(spark, archive_root, [f"{h[:4]}/{h[4:6]}/{h[6:8]}/{h[8:10]}" for h in hours])
    if isinstance(names, DataFrame):
        lines = lines.join(wanted, "archive_name", "left_semi")
    else:
        lines = lines.where(F.col("archive_name").isin(bare))
    decoded = decode.decode_envelopes(lines.drop("archive_path"), keys)
    return restored_archive_rows(decoded)


def archive_store_restore(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed batch into a fresh store of this library's own
    layout, then restore every archive from that store by name."""
    from loglake.plans import lake_jobs

    out = run_folder(spark, "archive_store_restore")
    keys = inputs.keys(spark, root)
    written = lake_jobs.archive_envelopes(
        inputs.table(spark, root, "envelopes"), keys,
        f"{out}/rows", f"{out}/archives", f"{out}/quarantine",
    )
    return restore_stored_archives(spark, f"{out}/archives", written.select("archive_name"), keys)


def restore_archive_files(
    spark: SparkSession, root: str, names: Sequence[str], keys: Sequence[bytes]
) -> DataFrame:
    """Restore bare-layout archive files ``<root>/data/YYYY/MM/DD/HH/<name>.gz``
    by name, opening only the named files."""
    from loglake.sources.files import read_archive_files

    rows = read_archive_files(spark, root, names).where("pos IS NOT NULL")
    return restored_archive_rows(decode.decode_envelopes(rows, keys))


def backfill_rows(decoded: DataFrame) -> DataFrame:
    """Readable archive elements in the lake's compact columns."""
    ok = F.coalesce(F.col("valid"), F.lit(False)) & F.coalesce(F.col("readable"), F.lit(False))
    compact_time = F.substring(F.regexp_replace(_pf("inDate"), "[^0-9]", ""), 1, 12)
    rows = decoded.where(ok).select(
        "archive_name",
        "pos",
        _pf("user_id").alias("user_id"),
        _pf("record_id").alias("record_id"),
        _pf("activity").alias("activity"),
        _pf("url").alias("url"),
        _pf("method").try_cast("int").alias("method"),
        _pf("name").alias("name"),
        compact_time.alias("inDate"),
        _pf("detail").alias("detail"),
    )
    return rows.select("archive_name", "pos", *fields.hour_columns(F.col("inDate")), *rows.columns[2:])


def backfill_quarantine(decoded: DataFrame) -> DataFrame:
    """Archive elements that cannot be backfilled, with the reason."""
    reason = (
        F.when(F.col("pos").isNull(), F.lit("body"))
        .when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("token"))
        .when(~F.col("readable"), F.lit("payload"))
    )
    return decoded.withColumn("reason", reason).where("reason IS NOT NULL").select(
        "archive_name", "pos", "reason", "recordId", "ArrivalTimeStamp", "data"
    )


BACKFILL_PARTITIONS = ["year", "month", "day", "hour", "range_name"]
BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in ["year", "month", "day", "hour"]],
        *[f for f in schemas.LAKE_ROWS.fields if f.name not in ("range_name", "year", "month", "day", "hour")],
        T.StructField("range_name", T.StringType()),
    ]
)


def backfill_lake(decoded: DataFrame, lake_path: str, quarantine_path: str) -> None:
    """Write backfilled rows into the hourly lake layout, one dataset per
    archive (``range_name`` = archive name), replacing only those datasets;
    unreadable elements go to their own quarantine table."""
    archives = decoded.select("archive_name")
    rows = backfill_rows(decoded).withColumn("range_name", F.concat(F.lit("archive-"), F.col("archive_name")))
    write_units(rows, lake_path, BACKFILL_PARTITIONS, "archive_name", archives)
    write_units(backfill_quarantine(decoded), quarantine_path, [], "archive_name", archives)


def read_backfilled(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake rows written by :func:`backfill_lake`."""
    back = read_units(spark, lake_path, BACKFILL_SCHEMA, "archive_name")
    others = [c for c in BACKFILL_SCHEMA.fieldNames()[2:-1] if c not in schemas.HOUR_COLUMNS]
    return back.select("archive_name", "pos", *fields.stored_hour_columns(), *others)


def lake_backfill_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every current archive into a fresh lake folder and read it back."""
    decoded = decoded_archive_rows(_archives(spark, root), inputs.keys(spark, root)).persist()
    out = run_folder(spark, "lake_backfill")
    try:
        backfill_lake(decoded, f"{out}/lake", f"{out}/quarantine")
    finally:
        decoded.unpersist()
    return read_backfilled(spark, f"{out}/lake")


def canonical_json(text):
    """JSON text with object keys sorted and spacing removed; other text as is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


MATCH_FIELDS = ["user_id", "activity", "url", "method", "name", "inDate"]


def reconcile(archive_side: DataFrame, lake_side: DataFrame) -> DataFrame:
    """Compare records by ``record_id`` without pairing rows.

    Each row is reduced to a fingerprint of its compared fields; a record's
    fields match when some fingerprint occurs on both sides.  Grouping by
    ``(record_id, fingerprint)`` and then by ``record_id`` never builds the
    pairs of copies.
    """
    def side(df, is_archive):
        return df.where("record_id IS NOT NULL").select(
            "record_id",
            F.struct(*[F.col(c) for c in MATCH_FIELDS], canonical_json(F.col("detail")).alias("detail")).alias("_fp"),
            F.lit(1 if is_archive else 0).alias("_a"),
            F.lit(0 if is_archive else 1).alias("_l"),
        )

    # One exchange on record_id serves both groupings; a record has only a
    # few copies, so there is nothing to combine before it.
    both = side(archive_side, True).unionByName(side(lake_side, False)).repartition("record_id")
    per_fp = both.groupBy("record_id", "_fp").agg(F.sum("_a").alias("_na"), F.sum("_l").alias("_nl"))
    per_record = per_fp.groupBy("record_id").agg(
        F.sum("_na").cast("bigint").alias("n_archive"),
        F.sum("_nl").cast("bigint").alias("n_lake"),
        F.max(F.when((F.col("_na") > 0) & (F.col("_nl") > 0), 1).otherwise(0)).alias("_match"),
    )
    status = (
        F.when((F.col("n_archive") > 0) & (F.col("n_lake") > 0), F.lit("both"))
        .when(F.col("n_archive") > 0, F.lit("archive_only"))
        .otherwise(F.lit("lake_only"))
    )
    return per_record.select(
        "record_id",
        "n_archive",
        "n_lake",
        status.alias("status"),
        F.when(status == "both", F.col("_match") == 1).alias("fields_match"),
    )


def archive_lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Archived records against the lake, record by record."""
    decoded = decoded_archive_rows(_archives(spark, root), inputs.keys(spark, root))
    return reconcile(backfill_rows(decoded), inputs.table(spark, root, "lake_rows"))


def rekeyed_rows(opened: DataFrame, new_key: bytes) -> DataFrame:
    """Every current archive element; valid tokens sealed again under ``new_key``."""
    ok = F.coalesce(F.col("valid"), F.lit(False))
    return opened.where("pos IS NOT NULL").select(
        "archive_path",
        "archive_name",
        "pos",
        "recordId",
        "ArrivalTimeStamp",
        ok.alias("rekeyed"),
        F.when(ok, seal_token(F.col("plain_bytes"), new_key)).otherwise(F.col("data")).alias("data"),
    )


def rekeyed_archives(rows: DataFrame, first_object_id) -> DataFrame:
    """One new stored version per archive path, in the shape of the archive
    table: a fresh ``object_id`` from ``first_object_id`` upwards, the same
    path and name, the time of storing, and the envelopes in ``pos`` order
    as a JSON list.  A stored archive is one run of a fetch of at most 100
    records, so gathering one archive's elements is bounded."""
    envelope = F.struct("pos", F.struct("recordId", "ArrivalTimeStamp", "data").alias("e"))
    per_path = rows.groupBy("archive_path", "archive_name").agg(F.sort_array(F.collect_list(envelope)).alias("_l"))
    return per_path.select(
        (first_object_id + F.monotonically_increasing_id()).alias("object_id"),
        "archive_path",
        "archive_name",
        F.current_timestamp().alias("stored_at"),
        F.to_json(F.transform("_l", lambda x: x["e"])).alias("body"),
    )


def rekey_archives(spark: SparkSession, root: str, new_key: bytes | None = None) -> DataFrame:
    """Re-encrypt every current archive under ``new_key`` (random by default),
    store each as a new version under its own path, and report every element.

    The new key is stored beside the versions, in the shape of the key table:
    whoever keeps the archives needs it to open them."""
    key = os.urandom(32) if new_key is None else new_key
    redact_keys(spark, [key])
    archives = _archives(spark, root)
    # The plaintexts are sealed again as they are, so they need not be parsed.
    opened = decode.open_envelopes(archived_envelopes(archives), inputs.keys(spark, root))
    out = run_folder(spark, "rekey_archives")
    # New tokens are random: write them once and build the stored versions
    # from the written elements, so both agree even if executors are lost.
    rows = rekeyed_rows(opened, key)
    rows.write.parquet(f"{out}/elements")
    elements = spark.read.schema(rows.schema).parquet(f"{out}/elements")
    first_id = archives.agg(F.max("object_id") + 1).scalar()
    new_keys = spark.createDataFrame([(1, encode_key(key), datetime.now(UTC))], schemas.FERNET_KEYS)
    new_keys.write.parquet(f"{out}/fernet_keys.parquet")
    rekeyed_archives(elements, first_id).write.parquet(f"{out}/archives.parquet")
    return elements.select("archive_name", "pos", "recordId", "ArrivalTimeStamp", "rekeyed", "data")


# SQL that states the same report over archives (DuckDB dialect).
ARCHIVE_VERSION_SQL = """
SELECT archive_path, max(archive_name) AS archive_name, count(*) AS n_versions,
       min(stored_at) AS first_stored, max(stored_at) AS last_stored,
       arg_max(object_id, (stored_at, object_id)) AS latest_object_id,
       count(DISTINCT body) = 1 AS same_body
FROM archives GROUP BY archive_path HAVING count(*) >= 2
"""
