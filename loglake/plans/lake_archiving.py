"""Sealing lake rows into encrypted archives, so that old hours can leave the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake import schemas
from loglake.functions import fields
from loglake.functions.fernet import seal_token
from loglake.plans import inputs, lake_jobs
from loglake.session import run_folder
from loglake.sinks.gzip_files import write_gzip_lines
from loglake.sinks.units import new_version
from loglake.sources.files import read_archive_files

#: Envelopes of an archive, and lake rows of an hour that one task puts in order.
ARCHIVE_SIZE, GROUP_ROWS = 100, 100_000
ENVELOPE = ["recordId", "ArrivalTimeStamp", "data"]
SEALED_COLUMNS = ["archive_path", "archive_name", "pos", *ENVELOPE, "range_name", *schemas.COMPACT_FIELDS]


def compact_json() -> F.Column:
    """The eight compact fields as a JSON object, with ``detail`` as the object or list it holds."""
    def member(name: str) -> F.Column:
        text = F.col(name)
        if name == "method":
            value = text.cast("string")
        elif name == "detail":
            nested = F.ltrim(text).rlike(r"^[\[{]") & F.try_parse_json(text).isNotNull()
            value = F.when(nested, text).otherwise(lake_jobs.json_string(text))
        else:
            value = lake_jobs.json_string(text)
        return F.concat(F.lit(f'"{name}":'), F.coalesce(F.when(text.isNotNull(), value), F.lit("null")))

    return F.concat(F.lit("{"), F.concat_ws(",", *[member(c) for c in schemas.COMPACT_FIELDS]), F.lit("}"))


def in_archives(lake: DataFrame, version: int) -> DataFrame:
    """``lake`` with the ``archive_name`` and ``pos`` of every row: up to ``ARCHIVE_SIZE``
    rows of one event hour share an archive.

    A name is the hour, then ``v`` and the version of the run, the group and the archive
    in it.  Large hours are dealt into groups, so no task holds a whole hour.
    """
    hour = F.substring("inDate", 1, 8)
    content = F.xxhash64(*lake.columns)
    sizes = lake.groupBy(hour.alias("_hour")).agg(F.ceil(F.count("*") / GROUP_ROWS).alias("_groups"))
    rows = lake.withColumn("_hour", hour).join(sizes, "_hour")
    rows = rows.withColumn("_group", F.pmod(content, F.col("_groups")))
    place = F.row_number().over(Window.partitionBy("_hour", "_group").orderBy(content)) - 1
    rows = rows.withColumn("_place", place)
    archive = F.floor(F.col("_place") / ARCHIVE_SIZE).cast("string")
    name = F.concat(F.lit("20"), "_hour", F.lit(f"v{version}-"), F.col("_group").cast("string"), F.lit("-"), archive)
    return rows.select(*lake.columns, name.alias("archive_name"), (F.col("_place") % ARCHIVE_SIZE).cast("int").alias("pos"))


def seal_lake(lake: DataFrame, key: bytes, rows_path: str, archive_root: str, untimed_path: str) -> DataFrame:
    """Seal every lake row with a real time into an archive ``data/YYYY/MM/DD/HH/<name>.gz``
    under ``archive_root``; rows without one are listed at ``untimed_path``.

    Sealing draws random IVs, so the sealed rows are stored at ``rows_path`` first and the
    archives are written from there.  The lake and earlier archives stay as they are.
    Returns the sealed rows."""
    timed = fields.compact_time_ok(F.col("inDate"))
    lake.where(~timed).write.parquet(untimed_path)
    rows = in_archives(lake.where(timed).select("range_name", *schemas.COMPACT_FIELDS), new_version())
    record = F.when(F.col("record_id").rlike("^-?[0-9]+$"), F.col("record_id").try_cast("bigint"))
    sealed = rows.select(
        F.concat(lake_jobs.hour_directory(F.col("archive_name")), F.lit("/"), F.col("archive_name"), F.lit(".gz")).alias("archive_path"),
        "archive_name", "pos", record.alias("recordId"), F.lit(None).cast("double").alias("ArrivalTimeStamp"),
        seal_token(F.encode(compact_json(), "UTF-8"), key).alias("data"), "range_name", *schemas.COMPACT_FIELDS,
    )
    sealed.write.parquet(rows_path)
    stored = lake.sparkSession.read.schema(sealed.schema).parquet(rows_path)
    envelope = F.struct("pos", F.struct(*ENVELOPE).alias("e"))
    bodies = stored.groupBy("archive_path").agg(F.array_sort(F.collect_list(envelope)).alias("l"))
    body = F.to_json(F.transform("l", lambda x: x["e"]), {"ignoreNullFields": "false"})
    write_gzip_lines(bodies.select(F.col("archive_path").alias("path"), F.lit(0).alias("pos"), body.alias("line")), archive_root).count()
    return stored


def lake_to_archives(spark: SparkSession, root: str) -> DataFrame:
    """Seal the whole lake into archives and read them back, each envelope beside its row."""
    out = run_folder(spark, "lake_to_archives")
    lake = inputs.table(spark, root, "lake_rows")
    sealed = seal_lake(lake, inputs.keys(spark, root)[0], f"{out}/rows", f"{out}/archives", f"{out}/untimed")
    if sealed.isEmpty():
        return sealed.select(*SEALED_COLUMNS)
    written = read_archive_files(spark, f"{out}/archives").select("archive_name", "pos", *ENVELOPE)
    return written.join(sealed.drop(*ENVELOPE), ["archive_name", "pos"]).select(*SEALED_COLUMNS)
