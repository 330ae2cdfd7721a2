"""Envelopes made up for tests."""

import json

from pyspark.sql import functions as F

from loglake.functions.fernet import seal_token

USER = "ab" * 32


def envelopes_at(spark, key, batches):
    """One envelope per listed event time, by batch, sealed under ``key``."""
    rows = []
    for batch_id, times in batches.items():
        for pos, t in enumerate(times):
            payload = {"user_id": USER, "record_id": batch_id * 1000 + pos, "activity": "view",
                       "url": "/api/products", "method": "GET", "name": "n", "inDate": t, "detail": None}
            rows.append((batch_id, pos, batch_id * 1000 + pos, 1.7e9 + pos, json.dumps(payload)))
    df = spark.createDataFrame(rows, "batch_id long, pos int, recordId long, ArrivalTimeStamp double, text string")
    sealed = df.select(
        "batch_id", "pos", F.current_timestamp().alias("landed_at"), "recordId", "ArrivalTimeStamp",
        seal_token(F.encode("text", "UTF-8"), key).alias("data"),
    )
    # Sealing draws random IVs; caching keeps one set of tokens for the test.
    return sealed.cache()
