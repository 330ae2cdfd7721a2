"""Length buckets with the least padding.

Texts are cut into pieces of at most ``max_length`` tokens.  Dynamic programming
over the histogram of all piece lengths picks the bucket boundaries for which
padding every piece up to its bucket's boundary adds the fewest tokens.  Inside
a bucket, pieces fill batches that stay within a token budget.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import numbered, read, stored
from loglake.llm.tokens import encoder
from loglake.llm.words import sliced


def best_boundaries(counts: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds that minimise the padded total of
    pieces whose lengths occur ``counts`` times.  The last is the longest length."""
    lengths = np.array(sorted(counts), dtype=np.float64)
    if not len(lengths):
        return []
    upto = np.concatenate([[0], np.cumsum([counts[int(x)] for x in lengths])]).astype(np.float64)
    # cost[i]: least padded total of the i shortest lengths with the buckets used so far.
    cost = np.concatenate([[0.0], lengths * upto[1:]])
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        better, cut = np.zeros(len(cost)), np.zeros(len(cost), dtype=np.int64)
        for i in range(1, len(cost)):
            totals = cost[:i] + lengths[i - 1] * (upto[i] - upto[:i])
            cut[i] = np.argmin(totals)
            better[i] = totals[cut[i]]
        cost = better
        cuts.append(cut)
    bounds, i = [int(lengths[-1])], len(lengths)
    for cut in reversed(cuts):
        i = int(cut[i])
        if i:
            bounds.append(int(lengths[i - 1]))
    return bounds[::-1]


def pack(docs: DataFrame, length: Column, max_length: int, buckets: int, token_budget: int) -> DataFrame:
    """One row for each piece of each document: ``doc_id``, ``piece`` (from 0),
    ``start`` and ``n_tokens`` within the document, ``bucket``,
    ``padded_tokens`` and ``batch`` (from 0 within the bucket).

    ``length`` gives a document's tokens; null or less than 1 counts as 1.
    ``max_length`` bounds the histogram, which is all that reaches the driver.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and fit into the token budget")
    tokens = F.greatest(F.coalesce(length.cast("long"), F.lit(1)), F.lit(1))
    last = F.floor((F.col("tokens") - 1) / max_length)
    pieces = stored(
        docs.select("doc_id", tokens.alias("tokens"))
        .select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * max_length).alias("start"),
            F.least(F.lit(max_length), F.col("tokens") - F.col("piece") * max_length).alias("n_tokens"),
        ),
        "pieces",
    )
    histogram = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    bounds = best_boundaries(histogram, buckets) or [max_length]
    padded = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(padded, lambda b: b < F.col("n_tokens")))
    placed = pieces.withColumn("bucket", bucket).withColumn("padded_tokens", F.element_at(padded, F.col("bucket") + 1))
    per_batch = F.floor(F.lit(token_budget) / F.col("padded_tokens"))
    return numbered(placed, "bucket").select(
        "doc_id", "piece", "start", "n_tokens", "bucket", "padded_tokens", F.floor(F.col("slot") / per_batch).alias("batch")
    )


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row: those of its whole text (null: none) in the
    vocabulary stored at ``tokenizer``, which every executor can open, and one for the end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in sliced(batches):
            _, upto = encode.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(upto))], ["doc_id", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, tokens long")


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents packed by their tokens: pieces of up to 8,192 tokens, 16 buckets and batches
    of up to 65,536 tokens.  The default vocabulary is the byte-level one in the folder that
    ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(count_tokens(docs, path), F.col("tokens"), 8192, 16, 65536)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed by :func:`pack_texts`."""
    return pack_texts(read(spark, root, "documents"))
