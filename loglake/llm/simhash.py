"""Near-duplicate texts by SimHash fingerprints and covering-code anchors.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit in
one of their 32-bit halves.  The anchors of a half are the code words of the
Hamming code over 31 of its bits.  The code covers everything within radius 1:
each half is that close to one anchor, and a half that differs from it in 1 more
bit is within radius 2 of the same anchor.  So each fingerprint is sent to all
anchors within radius 2, and fingerprints are compared per anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.components import connected_components, spanning_stars
from loglake.llm.storage import read, stored
from loglake.llm.words import sliced

MAX_BITS = 3
SHINGLE_WORDS = 3
_VOTES_AT_ONCE = 1 << 16
#: Fingerprints of one anchor that a task compares at a time; more are split.
ANCHOR_BLOCK = 20_000

_POSITIONS = np.arange(1, 32)
#: For each syndrome of the Hamming code, the error patterns of at most 2 bits.
_FLIPS = [
    [sum(1 << int(p - 1) for p in {i, s ^ i} - {0}) for i in range(32) if i < s ^ i] if s else [0] for s in range(32)
]


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the text's shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), _VOTES_AT_ONCE):
        stops = ends[at : at + _VOTES_AT_ONCE]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:], stops, strict=False)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            values = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values.view(np.int64))], ["row", "bits"])

    return run


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (index, anchor) of fingerprints and the anchors near them."""
    index, found = [], []
    for half in (0, 1):
        bits = (values >> np.uint64(32 * half)) & np.uint64(2**31 - 1)
        syndrome = np.zeros(len(values), dtype=np.int64)
        for p in _POSITIONS:
            syndrome ^= np.where((bits >> np.uint64(p - 1)) & np.uint64(1), p, 0)
        for s in range(32):
            own = np.flatnonzero(syndrome == s)
            for flips in _FLIPS[s]:
                index.append(own)
                found.append((bits[own] ^ np.uint64(flips)).astype(np.int64) | (half << 31))
    return np.concatenate(index), np.concatenate(found)


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("bits").to_numpy()
        index, found = anchors(values.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(values[index])], ["anchor", "bits"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one anchor and block pair, as stars."""
    rest = np.zeros((3, 0), dtype=np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        anchor, pair, bits = rows
        a = b = np.zeros(0, dtype=np.int64)
        at, step = np.arange(len(bits)), 0
        while len(at):
            step += 1
            at = at[at + step < len(bits)]
            at = at[(anchor[at] == anchor[at + step]) & (pair[at] == pair[at + step])]
            near = at[np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= MAX_BITS]
            a, b = np.concatenate([a, bits[near]]), np.concatenate([b, bits[near + step]])
            if len(a) > 4 * len(bits):
                a, b = spanning_stars(a, b)
        return pa.RecordBatch.from_arrays(list(map(pa.array, spanning_stars(a, b))), ["a", "b"])

    for batch in batches:
        rows = np.array([batch.column(c).to_numpy() for c in ("anchor", "pair", "bits")])
        rows = np.concatenate([rest, rows], axis=1)
        # The last run may go on in the next batch.
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1])) if rows.shape[1] else []
        cut = int(last[-1]) + 1 if len(last) else 0
        rest = rows[:, cut:]
        if cut:
            yield links(rows[:, :cut])
    if rest.shape[1]:
        yield links(rest)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``distinct`` fingerprints (``bits``)
    which differ in at most ``MAX_BITS`` bits, directly or through others."""
    sent = distinct.mapInArrow(_send, "anchor long, bits long")
    crowded = stored(
        sent.groupBy("anchor").count().where(F.col("count") > ANCHOR_BLOCK).withColumnRenamed("anchor", "crowd"),
        "crowded_anchors",
    )
    # A crowded anchor is cut into blocks, and every two blocks meet in a task of their own.
    blocks = F.coalesce(F.ceil(F.col("count") / ANCHOR_BLOCK), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (
        sent.join(crowded, F.col("anchor") == F.col("crowd"), "left")
        .select("anchor", "bits", blocks.alias("blocks"))
        .select("anchor", "bits", "blocks", own.alias("own"), other.alias("other"))
        .select("anchor", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("pair"), "bits")
    )
    met = paired.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
    return met.mapInArrow(_compare, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``row`` (the number given there), ``bits`` (its
    fingerprint) and ``component``, a fingerprint that names its group.

    ``docs`` needs ``row`` and ``text``.  Texts whose fingerprints differ in at
    most ``MAX_BITS`` bits are in one group, and so are those they lead to.  Null
    and blank texts have fingerprint zero.
    """
    columns = docs.select("row", F.col("text").cast("string").alias("text"))
    prints = stored(columns.mapInArrow(_fingerprints(shingle), "row long, bits long"), "fingerprints")
    groups = connected_components(link_fingerprints(prints.select("bits").distinct()))
    named = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    return named.select("row", "bits", F.coalesce("component", "bits").alias("component"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one with the
    smallest ``doc_id`` (nulls last), or the first of several such rows."""
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "documents")
    groups = group_near_copies(rows.select("row", "doc.text")).select("row", "component")
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    kept = groups.join(ids, "row").groupBy("component").agg(F.min(order)["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of all documents: ``component_id`` is the smallest
    ``doc_id`` among the near-copies of a document, itself included."""
    docs = read(spark, root, "documents")
    groups = stored(group_near_copies(docs.select(F.col("doc_id").alias("row"), "text")), "near_copies")
    least = groups.groupBy("component").agg(F.min("row").alias("component_id"))
    return groups.join(least, "component").select(
        F.col("row").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
