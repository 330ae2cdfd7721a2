"""Jobs that write the lake, its staging area, landings and archives.

Each job has two layers: a function over DataFrames and output paths that a
data team schedules (``compact_log``, ``publish_lake``, ``write_archives``
...), and a ``(spark, root)`` wrapper that runs it over the store's tables
into a fresh folder under the shared checkpoint root and reads the result
back.  Writes replace whole batches or datasets, so every job can be re-run or
replayed, also with other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake import schemas
from loglake.functions import fields
from loglake.functions.fernet import seal_token
from loglake.functions.literal import as_written, marked_numbers
from loglake.operators import batching, decode
from loglake.plans import envelope_reports, inputs, lake_reports
from loglake.session import run_folder
from loglake.sinks.dataset_files import FOLDER, read_datasets, write_listed_datasets
from loglake.sinks.gzip_files import write_gzip_lines
from loglake.sinks.units import (
    VERSION,
    commit_units,
    current_rows,
    new_version,
    read_all_versions,
    read_units,
    write_units,
)
from loglake.sinks.writers import path_exists, write_parquet

HOURS = schemas.HOUR_COLUMNS
COMPACT_COLUMNS = ["batch_id", "pos", *schemas.COMPACT_FIELDS, *HOURS]


def _string_fields(names: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


COMPACT_TABLE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        *[f for f in schemas.LAKE_ROWS.fields if f.name in schemas.COMPACT_FIELDS],
        *_string_fields(HOURS),
    ]
)


def classified_positions(envelopes: DataFrame, keys: Sequence[bytes]) -> DataFrame:
    """One decoded row per ``(batch_id, pos)``: compact columns for valid rows,
    the reason and the original envelope for rejected ones.

    The token is carried only for rejected rows, so the de-duplicating
    shuffle moves compact text, not ciphertext.  It brings each batch together,
    so that later steps per batch need no other.
    """
    classified = decode.classify(decode.decode_envelopes(envelopes, keys))
    rejected = F.col("reason").isNotNull()
    rows = classified.select(
        "batch_id",
        "pos",
        "reason",
        *decode.compact_columns("seconds"),
        F.when(rejected, F.col("recordId")).alias("recordId"),
        F.when(rejected, F.col("ArrivalTimeStamp")).alias("ArrivalTimeStamp"),
        F.when(rejected, F.col("data")).alias("data"),
    )
    rows = rows.select("*", *fields.hour_columns(F.col("inDate")))
    return decode.positions_by_batch(rows)


def compact_log(envelopes: DataFrame, keys: Sequence[bytes], table_path: str, quarantine_path: str) -> int:
    """Decode landed envelopes into the compact hourly table.

    Valid rows go to ``table_path`` by year, month, day and hour; rejected
    rows, with their first failing check, go to ``quarantine_path``.  Loading a
    batch again replaces its rows in both, in whatever hours they were.
    Payloads are never logged.  Returns the new version of the table.
    """
    rows = classified_positions(envelopes, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batches = rows.select("batch_id")
        rejected = rows.where("reason IS NOT NULL").select(*decode.QUARANTINE_COLUMNS)
        write_units(rejected, quarantine_path, [], "batch_id", batches)
        kept = rows.where("reason IS NULL").select(*COMPACT_COLUMNS)
        return write_units(kept, table_path, HOURS, "batch_id", batches)
    finally:
        rows.unpersist()


def read_compact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The compact table: one row per valid ``(batch_id, pos)``."""
    return read_units(spark, table_path, COMPACT_TABLE, "batch_id").select(*COMPACT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine: one row per rejected ``(batch_id, pos)``."""
    return read_units(spark, quarantine_path, schemas.QUARANTINE, "batch_id").select(*decode.QUARANTINE_COLUMNS)


def compact_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the compact job over every landed envelope and read the table back."""
    out = run_folder(spark, "compact_log_table")
    envelopes = inputs.table(spark, root, "envelopes")
    compact_log(envelopes, inputs.keys(spark, root), f"{out}/table", f"{out}/quarantine")
    return read_compact_table(spark, f"{out}/table")


# -- staging by head/rest slice ----------------------------------------------

RANGE_COLUMNS = ["range_name", "batch_id", "slice", "pos", *schemas.COMPACT_FIELDS]


def range_slices(compact: DataFrame) -> DataFrame:
    """Label compact rows 'head' or 'rest' by the hour of day of the batch's
    first row and name every slice ``<first inDate>~<last inDate>`` by position."""
    sliced = batching.head_slices(compact, F.substring("inDate", 7, 2), F.lit(True))
    by_slice = Window.partitionBy("batch_id", "slice")
    name = F.concat_ws("~", F.min_by("inDate", "pos").over(by_slice), F.max_by("inDate", "pos").over(by_slice))
    return sliced.withColumn("range_name", name).select(*RANGE_COLUMNS)


RANGE_TABLE = T.StructType(
    [
        T.StructField("slice", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        *[f for f in schemas.LAKE_ROWS.fields if f.name in schemas.COMPACT_FIELDS],
        T.StructField("range_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stage_ranges(compact: DataFrame, stage_path: str, batches: DataFrame | None = None) -> None:
    """Stage one Parquet dataset per non-empty slice, partitioned by
    ``range_name`` and ``batch_id``; writing a batch again replaces its datasets.
    ``batches`` lists the batches staged when some may have no valid row."""
    version = new_version()
    # Slices are cut per batch, so each batch is in one partition.
    rows = range_slices(compact).withColumn("version", F.lit(version))
    write_listed_datasets(rows, f"{stage_path}/rows", ["range_name", "batch_id", "version"], f"{stage_path}/datasets")
    covered = (compact if batches is None else batches).select("batch_id").distinct()
    commit_units(compact.sparkSession, stage_path, covered, version)


def staged_datasets(spark: SparkSession, stage_path: str) -> DataFrame:
    """Every dataset ever staged, with its ``version`` and its ``folder`` below ``rows``."""
    listed = T.StructType([RANGE_TABLE["range_name"], RANGE_TABLE["batch_id"], VERSION, FOLDER])
    return spark.read.schema(listed).parquet(f"{stage_path}/datasets")


def read_staged(spark: SparkSession, stage_path: str) -> DataFrame:
    """All staged slices.  Their datasets are found by the list that staging keeps: there
    are too many directories to look through."""
    if not path_exists(spark, f"{stage_path}/commits"):
        return spark.createDataFrame([], RANGE_TABLE).select(*RANGE_COLUMNS)
    current = current_rows(spark, stage_path, staged_datasets(spark, stage_path), RANGE_TABLE, "batch_id")
    return read_datasets(current, f"{stage_path}/rows", RANGE_TABLE).select(*RANGE_COLUMNS)


def parquet_range_sink(spark: SparkSession, root: str) -> DataFrame:
    """Stage every batch's head and rest slices as datasets and read them back."""
    out = run_folder(spark, "parquet_range_sink")
    batches = inputs.table(spark, root, "envelopes").select("batch_id")
    stage_ranges(envelope_reports.compact_table(spark, root, by_batch=True), f"{out}/stage", batches)
    return read_staged(spark, f"{out}/stage")


# -- publishing the lake -------------------------------------------------------

LAKE_PARTITIONS = [*HOURS, "range_name"]
PUBLISHED_COLUMNS = ["range_name", *HOURS, *schemas.COMPACT_FIELDS]
LAKE_TABLE = T.StructType(
    [
        *[f for f in schemas.LAKE_ROWS.fields if f.name in schemas.COMPACT_FIELDS],
        *_string_fields(LAKE_PARTITIONS),
    ]
)


def publish_lake(staged: DataFrame, lake_path: str) -> None:
    """File every staged row under its own event hour and dataset.

    Publishing a dataset (``range_name``) again replaces exactly its earlier
    rows, and other datasets of the same hour stay untouched.  Staged inputs
    are left in place; the publish commits before anyone may clear them.
    """
    rows = staged.select("range_name", *schemas.COMPACT_FIELDS, *fields.hour_columns(F.col("inDate")))
    write_units(rows, lake_path, LAKE_PARTITIONS, "range_name")


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The published lake with its directory values as text columns."""
    rows = read_units(spark, lake_path, LAKE_TABLE, "range_name")
    return rows.select("range_name", *fields.stored_hour_columns(), *schemas.COMPACT_FIELDS)


def lake_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every staged dataset of ``lake_rows`` into a fresh lake and read it back."""
    out = run_folder(spark, "lake_publish")
    publish_lake(inputs.table(spark, root, "lake_rows"), f"{out}/lake")
    return read_lake(spark, f"{out}/lake")


def lake_dedup_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record id across the lake, written by its own event hour."""
    out = run_folder(spark, "lake_dedup_records")
    best = lake_reports.deduplicated_lake(inputs.table(spark, root, "lake_rows"))
    columns = best.columns
    write_parquet(best, f"{out}/records", HOURS)
    back = spark.read.schema(best.schema).parquet(f"{out}/records")
    return back.select(*[c for c in columns if c not in HOURS], *fields.stored_hour_columns()).select(*columns)


# -- raw landing ---------------------------------------------------------------

RAW_COLUMNS = ["batch_id", "arrival_range", "pos", "recordId", "ArrivalTimeStamp", "data"]


def with_arrival_ranges(envelopes: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct envelopes with their batch's ``first-last`` arrival minute name."""
    rows = decode.positions_by_batch(envelopes)
    timed = F.when(F.col("ArrivalTimeStamp").isNotNull(), F.col("pos"))
    first = F.min_by("ArrivalTimeStamp", timed).over(batching.by_batch())
    last = F.max_by("ArrivalTimeStamp", timed).over(batching.by_batch())
    name = F.concat_ws("-", fields.minute_label(first, tz), fields.minute_label(last, tz))
    return rows.withColumn("arrival_range", F.when(first.isNotNull(), name)).select(*RAW_COLUMNS)


RAW_TABLE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("recordId", T.LongType()),
        T.StructField("ArrivalTimeStamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
        T.StructField("arrival_range", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def land_raw(envelopes: DataFrame, landing_path: str) -> None:
    """Store each batch, still encrypted, as JSON under its arrival range and
    ``batch_id``; landing a batch again replaces only that batch."""
    write_units(with_arrival_ranges(envelopes), landing_path, ["arrival_range", "batch_id"], "batch_id", fmt="json")


def read_raw(spark: SparkSession, landing_path: str) -> DataFrame:
    """All landed envelopes, still encrypted."""
    return read_units(spark, landing_path, RAW_TABLE, "batch_id", "json").select(*RAW_COLUMNS)


def raw_json_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every batch, still encrypted, under its arrival range and read it back."""
    out = run_folder(spark, "raw_json_landing")
    land_raw(inputs.table(spark, root, "envelopes"), f"{out}/landing")
    return read_raw(spark, f"{out}/landing")


# -- archives ------------------------------------------------------------------

ARCHIVE_COLUMNS = [
    "batch_id", "pos", "segment_no", "archive_name", "recordId", "ArrivalTimeStamp", "data",
    *schemas.COMPACT_FIELDS,
]


def json_string(text: F.Column) -> F.Column:
    """``text`` as a JSON string literal, escaped by JSON rules."""
    quoted = F.to_json(F.array(text))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)


# The payload keys that the archive form rewrites, and how.
ARCHIVE_REWRITES = ["user_id", "url", "method", "inDate"]


def with_payload_maps(df: DataFrame) -> DataFrame:
    """Add the payload's top-level values twice: as JSON text (``_texts``,
    keys in their order) and typed (``_typed``), each parsed once per row."""
    return decode.materialise(
        df,
        F.from_json(marked_numbers(F.col("payload_json")), "map<string,string>").alias("_texts"),
        F.from_json(F.col("payload_json"), "map<string,variant>").alias("_typed"),
    )


def compact_payload_json() -> F.Column:
    """The compact payload as one JSON object, from ``with_payload_maps`` rows.

    It is the payload with user_id, url, method and inDate replaced in place
    by their compact values (method a number); every other key keeps its
    position and its JSON value.  A payload without a method gains
    ``"method":0`` at the end.
    """
    compact = {
        "user_id": json_string(F.col("user_id")),
        "url": json_string(F.col("url")),
        "method": F.col("method").cast("string"),
        "inDate": json_string(F.col("inDate")),
    }

    def value(key: F.Column, text: F.Column) -> F.Column:
        kind = F.schema_of_variant(F.element_at(F.col("_typed"), key))
        original = (
            F.when(text.isNull(), F.lit("null"))
            .when(kind == "STRING", json_string(text))
            .otherwise(as_written(text))
        )
        expr = original
        for name in reversed(ARCHIVE_REWRITES):
            expr = F.when(key == name, compact[name]).otherwise(expr)
        return expr

    members = F.transform(
        F.map_entries(F.col("_texts")),
        lambda e: F.concat(json_string(e["key"]), F.lit(":"), value(e["key"], e["value"])),
    )
    method_missing = F.when(
        ~F.map_contains_key(F.col("_texts"), F.lit("method")),
        F.array(F.concat(F.lit('"method":'), compact["method"])),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(F.lit("{"), F.array_join(F.concat(members, method_missing), ","), F.lit("}"))


def archive_rows(envelopes: DataFrame, keys: Sequence[bytes]) -> DataFrame:
    """Valid envelopes, segmented and named, each re-sealed with a fresh IV
    under the first key; the compact fields ride along as columns."""
    classified = decode.classify(decode.decode_envelopes(envelopes, keys), "fraction")
    return sealed_segments(classified, keys)


def sealed_segments(classified: DataFrame, keys: Sequence[bytes]) -> DataFrame:
    """Archive rows of envelopes classified by the archive rule."""
    segmented = with_payload_maps(envelope_reports.segment_rows(classified))
    plaintext = F.encode(compact_payload_json(), "UTF-8")
    sealed = segmented.withColumn("data", seal_token(plaintext, keys[0]))
    return sealed.select(*ARCHIVE_COLUMNS)


ARCHIVE_LINE = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("segment_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("recordId", T.LongType()),
        T.StructField("ArrivalTimeStamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ]
)


def hour_directory(name: F.Column) -> F.Column:
    """``data/YYYY/MM/DD/HH`` from the first ten characters of an archive name."""
    parts = [F.substring(name, start, length) for start, length in ((1, 4), (5, 2), (7, 2), (9, 2))]
    return F.concat_ws("/", F.lit("data"), *parts)


def write_archives(rows: DataFrame, archive_path: str, batches: DataFrame | None = None) -> None:
    """One gzip JSON Lines file per ``(batch_id, segment_no)``, lines in ``pos`` order,
    in the plain hour directory ``data/YYYY/MM/DD/HH`` of the archive name.

    The file is named after the archive, its batch and segment, so archives of different
    batches never meet, and after the version of this write.  Writing a batch again
    replaces its archives; ``batches`` lists the batches written when some may have no
    archive left."""
    spark = rows.sparkSession
    version = new_version()
    name = F.concat_ws("_", "archive_name", F.col("batch_id").cast("string"), F.col("segment_no").cast("string"),
                       F.lit(str(version)))
    lines = rows.select(
        F.concat(hour_directory(F.col("archive_name")), F.lit("/"), name, F.lit(".gz")).alias("path"),
        "pos",
        F.to_json(F.struct(*ARCHIVE_LINE.fieldNames())).alias("line"),
    )
    write_gzip_lines(lines, archive_path).write.mode("append").parquet(f"{archive_path}/files")
    covered = (rows if batches is None else batches).select("batch_id").distinct()
    commit_units(spark, archive_path, covered, version)


def read_archives(spark: SparkSession, archive_path: str, hours: Sequence[str] | None = None) -> DataFrame:
    """Archive lines with ``archive_path``, the file's path below the archives' folder.

    ``hours`` names hour directories (``YYYY/MM/DD/HH``): only these are listed and read."""
    wanted = [f"{archive_path}/data"] if hours is None else [f"{archive_path}/data/{h}" for h in sorted(set(hours))]
    found = [folder for folder in wanted if path_exists(spark, folder)]
    if not found:
        return spark.createDataFrame([], T.StructType([*ARCHIVE_LINE.fields, T.StructField("archive_path", T.StringType())]))
    lines = spark.read.schema(ARCHIVE_LINE).option("recursiveFileLookup", "true").json(found)
    file = F.regexp_extract(F.col("_metadata.file_path"), r"(data/[^?]*)$", 1)
    lines = lines.select("*", file.alias("archive_path"))
    lines = lines.withColumn("version", F.regexp_extract("archive_path", r"_([0-9]+)\.gz$", 1).cast("long"))
    return current_rows(spark, archive_path, lines, ARCHIVE_LINE, "batch_id").drop("version")


ARCHIVE_ROWS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("segment_no", T.IntegerType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("recordId", T.LongType()),
        T.StructField("ArrivalTimeStamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
        *[f for f in schemas.LAKE_ROWS.fields if f.name in schemas.COMPACT_FIELDS],
    ]
)


def archive_envelopes(
    envelopes: DataFrame, keys: Sequence[bytes], rows_path: str, archive_path: str, quarantine_path: str
) -> DataFrame:
    """Archive landed envelopes: rejected ones go to the quarantine with the
    first failing check, valid ones are sealed, written and archived.

    Sealing draws random IVs, so recomputing a lost partition would give other
    tokens.  The sealed rows are therefore written first, and the archives are
    built from that table: both stay identical whatever executors are lost.
    Archiving a batch again replaces it everywhere.  Returns the rows written
    by this call.
    """
    spark = envelopes.sparkSession
    classified = decode.classify(decode.decode_envelopes(envelopes, keys), "fraction")
    # Rejected rows keep their token, the others only what the archives need.
    classified = classified.withColumn("data", F.when(F.col("reason").isNotNull(), F.col("data")))
    classified = classified.drop("plaintext", "plain_bytes", "token_time").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batches = classified.select("batch_id")
        rejected = decode.distinct_positions(decode.quarantine_rows(classified))
        write_units(rejected, quarantine_path, [], "batch_id", batches)
        version = write_units(sealed_segments(classified, keys), rows_path, [], "batch_id", batches)
        written = read_all_versions(spark, rows_path, ARCHIVE_ROWS)
        written = written.where(F.col("version") == version).select(*ARCHIVE_COLUMNS)
        write_archives(written, archive_path, batches)
        return written
    finally:
        classified.unpersist()


def read_archive_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """The archived rows of every batch."""
    return read_units(spark, rows_path, ARCHIVE_ROWS, "batch_id").select(*ARCHIVE_COLUMNS)


def archive_logs(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed batch into a fresh store; return the archived rows."""
    out = run_folder(spark, "archive_logs")
    written = archive_envelopes(
        inputs.table(spark, root, "envelopes"), inputs.keys(spark, root),
        f"{out}/rows", f"{out}/archives", f"{out}/quarantine",
    )
    return written.select(*ARCHIVE_COLUMNS)


SINK_COLUMNS = ["archive_path", "archive_name", "batch_id", "segment_no", "pos", "recordId", "ArrivalTimeStamp", "data"]


def gzip_archive_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the archives of every batch and read the stored lines back."""
    out = run_folder(spark, "gzip_archive_sink")
    envelopes = inputs.table(spark, root, "envelopes")
    write_archives(archive_rows(envelopes, inputs.keys(spark, root)), f"{out}/archives", envelopes.select("batch_id"))
    return read_archives(spark, f"{out}/archives").select(*SINK_COLUMNS)


# SQL that states the same published rows over lake_rows (DuckDB dialect).

LAKE_PUBLISH_SQL = """
SELECT range_name, '20' || substr(inDate, 1, 2) AS year, substr(inDate, 3, 2) AS month,
       substr(inDate, 5, 2) AS day, substr(inDate, 7, 2) AS hour,
       user_id, record_id, activity, url, method, name, inDate, detail
FROM lake_rows
"""

LAKE_DEDUP_SQL = """
SELECT record_id, range_name, n_copies, user_id, activity, url, method, name, inDate, detail,
       '20' || substr(inDate, 1, 2) AS year, substr(inDate, 3, 2) AS month,
       substr(inDate, 5, 2) AS day, substr(inDate, 7, 2) AS hour
FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS n_copies FROM lake_rows WHERE record_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY range_name, user_id NULLS FIRST,
  activity NULLS FIRST, url NULLS FIRST, method NULLS FIRST, name NULLS FIRST, inDate NULLS FIRST,
  detail NULLS FIRST) = 1
"""
