"""Fetching log endpoints in parallel.

Requests are rows of a DataFrame, so their number is bounded by no machine: every task
takes a share of them and keeps a few under way at a time.  Tasks return the raw response
only -- endpoint, request, status and body text -- and the JSON arrays are exploded in the
JVM by :func:`fetched_envelopes`, the same code that reads landed files.  A failed request
gives its status (null on a timeout or a refused connection) and no body, so it is logged
instead of lost.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.sources.envelope_arrays import json_arrays

# Executors run this without the package installed: it travels with the
# task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "endpoint string, request_no long, status int, body string"
#: Requests that a task has under way, and so responses that it holds.
AT_ONCE = 8


def _fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, None
    except (OSError, ValueError):
        return None, None


def fetch_endpoints(requests: DataFrame, timeout: float = 30.0) -> DataFrame:
    """One row per row of ``requests`` (``endpoint``, ``request_no``) with the response's
    ``status`` and ``body``.  Whoever computes the result sends the requests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                for at in range(0, len(batch), AT_ONCE):
                    part = batch.slice(at, AT_ONCE)
                    found = list(pool.map(lambda url: _fetch(url, timeout), part.column("endpoint").to_pylist()))
                    status, body = zip(*found, strict=True)
                    columns = [*part.columns, pa.array(status, pa.int32()), pa.array(body, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["endpoint", "request_no", "status", "body"])

    asked = requests.select("endpoint", F.col("request_no").cast("long").alias("request_no"))
    return asked.where("endpoint IS NOT NULL").mapInArrow(run, RESPONSE_SCHEMA)


def fetched_envelopes(responses: DataFrame) -> DataFrame:
    """One row per envelope of every successful response, with its request
    and 0-based position."""
    ok = responses.where(F.col("status") == 200)
    return json_arrays(ok, "body").drop("body")
