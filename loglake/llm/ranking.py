"""The best documents for each of many queries, by reversed search.

The queries are indexed, not the documents: an inverted index over the queries' terms
travels to every task, and the documents stream through it.  A document touches only
the queries that share a term with it, and each query keeps a short heap of its best
documents so far.  The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import read, stored, text_blocks
from loglake.llm.words import ALPHANUMERIC, sliced, split_words

#: Bytes of queries that one pass over the documents serves: it bounds the index.
QUERY_BLOCK = 1 << 22
#: Scores that a task holds at a time.
SCORES = 1 << 21
#: Parts of a query's merged list, so that no task gets the heaps of all tasks at once.
MERGES = 64


class QueryIndex:
    """For each term, the queries that hold it and how often.  Terms are the runs
    of letters, digits and non-ASCII characters, A-Z read as a-z, told apart by
    64-bit hashes."""

    def __init__(self, texts: list[str | None]):
        self.size = len(texts)
        words = split_words(texts, ALPHANUMERIC, fold_case=True)
        query = np.repeat(np.arange(len(texts)), np.diff(words.first))
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        pairs, self.repeats = np.unique(term * len(texts) + query, return_counts=True)
        self.queries = pairs % max(1, len(texts))
        self.first = np.searchsorted(pairs, np.arange(len(self.terms) + 1) * len(texts))

    def count(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of every text, and (text, term, occurrences) for
        every term of the index in it."""
        words = split_words(texts, ALPHANUMERIC, fold_case=True)
        lengths = np.diff(words.first)
        if not len(self.terms):
            none = np.zeros(0, np.int64)
            return lengths, none, none, none
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hits = np.flatnonzero(self.terms[at] == words.hashes)
        text = np.repeat(np.arange(len(lengths)), lengths)[hits]
        pairs, occurrences = np.unique(text * len(self.terms) + at[hits], return_counts=True)
        return lengths, pairs // len(self.terms), pairs % len(self.terms), occurrences


class Statistics:
    """Documents with a term, all their terms, and the documents holding each
    term of the index; the weight of a term follows from them."""

    def __init__(self, documents: int, terms: int, holding: np.ndarray):
        self.documents, self.terms = documents, terms
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64
        )

    def norm(self, length: int) -> int:
        """Grows with a document's length from 75 by 25 for each average length."""
        return 75 + 25 * length * self.documents // self.terms


class TopLists:
    """The ``size`` best documents of every query so far; of equal scores, those with
    the smallest id (nulls last)."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.heaps: list[list[tuple]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)

    def offer(self, ids: list[int | None], scores: np.ndarray) -> None:
        for row, query in zip(*(x.tolist() for x in np.nonzero(scores >= self.least)), strict=True):
            heap, doc = self.heaps[query], ids[row]
            entry = (int(scores[row, query]), doc is not None, -(doc or 0))
            if len(heap) < self.size:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.size:
                self.least[query] = heap[0][0]

    def entries(self) -> list[tuple[int, int | None, int]]:
        """(query, document, score) of everything kept."""
        return [(q, -doc if known else None, score) for q, heap in enumerate(self.heaps) for score, known, doc in heap]


def _scores(index: QueryIndex, stats: Statistics, texts) -> Iterator[tuple[int, np.ndarray]]:
    """The scores of consecutive texts for all queries, as (first text, matrix)."""
    lengths, text, term, occurrences = index.count(texts)
    norms = np.array([stats.norm(int(n)) if n else 1 for n in lengths], np.int64)
    parts = stats.weights[term] * (1_000_000_000 * occurrences // (1000 * occurrences + 12 * norms[text]))
    rows = max(1, SCORES // max(1, index.size))
    fan = np.diff(index.first)[term]
    for start in range(0, len(lengths), rows):
        scores = np.zeros((min(rows, len(lengths) - start), index.size), np.int64)
        lo, hi = np.searchsorted(text, [start, start + rows])
        # Cut where a stretch of matches would reach more than SCORES postings.
        reach = np.cumsum(fan[lo:hi])
        while lo < hi:
            done = reach[len(reach) - (hi - lo)] - fan[lo]
            end = max(lo + 1, hi - len(reach) + int(np.searchsorted(reach, done + SCORES, side="right")))
            sizes = fan[lo:end]
            posting = np.repeat(index.first[term[lo:end]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            cell = np.repeat((text[lo:end] - start) * index.size, sizes) + index.queries[posting]
            np.add.at(scores.reshape(-1), cell, np.repeat(parts[lo:end], sizes) * index.repeats[posting])
            lo = end
        yield start, scores


def _corpus_statistics(docs: DataFrame, texts: list[str | None]) -> Statistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = QueryIndex(texts)
        sums = np.zeros(len(index.terms) + 2, np.int64)
        for batch in sliced(batches):
            lengths, _, term, _ = index.count(batch.column("text"))
            sums[:-2] += np.bincount(term, minlength=len(index.terms))
            sums[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "n"])

    # One number for each term of a block of queries: bounded by QUERY_BLOCK.
    found = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    table = found.orderBy("at").toArrow().column("n").to_numpy()
    return Statistics(int(table[-2]), int(table[-1]), table[:-2]) if len(table) else Statistics(0, 0, table)


def _best(lists: DataFrame, top: int) -> DataFrame:
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGES))
    merged = lists.withColumn("part", part)
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
    merged = merged.where(F.col("rank") <= top).drop("part", "rank")
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` documents
    for every item of ``items`` (``item_id``, ``text``), best first.

    A document scores for each term that it shares with an item: more for rare terms
    and for repeats, less if it is long.  Equal scores are ordered by ``doc_id``, nulls
    last.  Each row of ``docs`` is a document of its own, so repeated rows rank beside
    each other.  The texts of all rows with one ``item_id`` make up one item.  Documents
    and items without a term, null texts among them, are in no result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in text_blocks(items, QUERY_BLOCK):
        ids, texts = [i for i, _ in block], [t for _, t in block]
        stats = _corpus_statistics(rows, texts)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts, stats=stats) -> Iterator[pa.RecordBatch]:
            index, best = QueryIndex(texts), TopLists(len(texts), top)
            for batch in sliced(batches):
                docs_here = batch.column("doc_id").to_pylist()
                for start, scores in _scores(index, stats, batch.column("text")):
                    best.offer(docs_here[start : start + len(scores)], scores)
            query, doc, score = zip(*best.entries(), strict=True) if best.entries() else ((), (), ())
            columns = [pa.array([ids[q] for q in query], pa.int64()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

        part = stored(_best(rows.mapInArrow(search, "item_id long, doc_id long, score long"), top), "ranking")
        found = part if found is None else found.union(part)
    return found


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best of all documents for each benchmark item."""
    return rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
