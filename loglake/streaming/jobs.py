"""The streaming jobs run over a store's tables until every landed file is
processed (``availableNow``), then read their outputs back.

The store's table files are the landing area (a glob pattern selects
them): a stream over them sees every landed batch, and a run that is stopped and started again with the
same checkpoint folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake import schemas
from loglake.plans import fetch_jobs, inputs, lake_jobs
from loglake.session import run_folder
from loglake.sources.tables import table_path
from loglake.streaming import ingest, sessions


def _envelope_stream(spark: SparkSession, root: str) -> DataFrame:
    inputs.table(spark, root, "envelopes")
    return ingest.landed_stream(spark, table_path(root, "envelopes") + "*", schemas.ENVELOPES)


def _ingest(spark: SparkSession, root: str, job: str) -> str:
    out = run_folder(spark, job)
    query = ingest.start_log_ingest(
        _envelope_stream(spark, root), inputs.keys(spark, root), f"{out}/table", f"{out}/quarantine",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return out


def incremental_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The compact hourly table as kept current by the streaming ingest."""
    out = _ingest(spark, root, "incremental_log_ingest")
    return lake_jobs.read_compact_table(spark, f"{out}/table")


def stream_token_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table appended to by the streaming ingest."""
    out = _ingest(spark, root, "stream_token_quarantine")
    return lake_jobs.read_quarantine(spark, f"{out}/quarantine")


def stream_hourly_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly activity counts maintained by the stream, every touched hour recounted."""
    out = run_folder(spark, "stream_hourly_activity_counts")
    query = ingest.start_hourly_counts(
        _envelope_stream(spark, root), inputs.keys(spark, root), f"{out}/table", f"{out}/quarantine",
        f"{out}/counts", f"{out}/checkpoint",
    )
    query.awaitTermination()
    return ingest.read_counts(spark, f"{out}/counts")


def live_user_sessions(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Every user's sessions as kept current by the stream, late records included."""
    out = run_folder(spark, "live_user_sessions")
    query = sessions.start_user_sessions(
        _envelope_stream(spark, root), inputs.keys(spark, root), f"{out}/table", f"{out}/quarantine",
        f"{out}/sessions", f"{out}/checkpoint", gap_minutes,
    )
    query.awaitTermination()
    return sessions.read_sessions(spark, f"{out}/sessions")


def incremental_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Archived rows as produced by the streaming archive job."""
    out = run_folder(spark, "incremental_archive_ingest")
    query = ingest.start_archive_ingest(
        _envelope_stream(spark, root), inputs.keys(spark, root), f"{out}/archives", f"{out}/rows",
        f"{out}/quarantine", f"{out}/checkpoint",
    )
    query.awaitTermination()
    return lake_jobs.read_archive_rows(spark, f"{out}/rows")


def stream_fetch_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches as produced by the streaming landing of endpoint responses."""
    inputs.table(spark, root, "fetches")
    out = run_folder(spark, "stream_fetch_landing")
    stream = ingest.landed_stream(spark, table_path(root, "fetches") + "*", schemas.FETCHES)
    query = ingest.start_fetch_landing(stream, f"{out}/landed", f"{out}/failures", f"{out}/checkpoint")
    query.awaitTermination()
    return fetch_jobs.read_landed(spark, f"{out}/landed")
