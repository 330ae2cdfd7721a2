"""Benchmark items inside documents, by size-partitioned MinHash.

A short item inside a long document shares little with the document as a whole.
So items are partitioned by size, and for each size class a document is cut into
overlapping windows about as long as its items: whatever passage holds an item
lies inside one window and is a good part of it.  A window and an item that agree
in any MinHash value are a candidate; the share of the item's shingles that the
whole document contains then decides.

The MinHash values of a set come from one hash of each shingle: its first bits name
one of ``BINS``, and each bin keeps its least hash.  Items of few shingles would fill
too few bins, so their windows are single shingles, which always agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import read, stored
from loglake.llm.words import ALPHANUMERIC, Words, mix, sequences, sliced, split_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BINS = 128
#: Items of fewer shingles are looked up by each of them.  Of an item with more, at least 13
#: shingles are in a window of at most 64, where each is the least of its bin with a
#: probability over 3/4: all of them fail in fewer than one of ten million cases.
FEW_SHINGLES = 16
#: Windows whose bins a task fills at a time.
WINDOWS_TOGETHER = 1 << 14
#: Bytes of items that are searched for in one pass over the documents.
ITEM_BLOCK = 1 << 25

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_NONE = np.uint64(2**64 - 1)


def _words(texts) -> Words:
    return split_words(texts, ALPHANUMERIC, fold_case=True, single_characters=True)


def _shingle_texts(words: Words, i: int, size: int) -> set[bytes]:
    raw = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().lower()
    first, last = words.first[i], words.first[i + 1]
    spans = zip(words.starts[first:last] - words.offsets[i], words.ends[first:last] - words.offsets[i], strict=True)
    own = [raw[a:b] for a, b in spans]
    return {b" ".join(own[k : k + size]) for k in range(len(own) - size + 1)}


def _least(windows: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The MinHash values of numbered windows (in order), as (window, value)."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    names, row = np.unique(windows, return_inverse=True)
    found = []
    for at in range(0, len(names), WINDOWS_TOGETHER):
        lo, hi = np.searchsorted(row, [at, at + WINDOWS_TOGETHER])
        table = np.full(min(WINDOWS_TOGETHER, len(names) - at) * BINS, _NONE)
        np.minimum.at(table, (row[lo:hi] - at) * BINS + bins[lo:hi], shingles[lo:hi])
        filled = np.flatnonzero(table != _NONE)
        found.append((names[filled // BINS + at], table[filled]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class LeakFinder:
    """Finds the given items in texts."""

    def __init__(self, items: list[str | None]):
        words = _words(items)
        self.texts: list[set[bytes]] = []
        self.sizes = np.minimum(np.diff(words.first), SHINGLE_WORDS)
        # For each shingle length and size class: the values to look for, and their items.
        values: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
        for i, size in enumerate(self.sizes.tolist()):
            self.texts.append(_shingle_texts(words, i, size) if size else set())
            if size:
                own = np.unique(mix(sequences(words.hashes[words.first[i] : words.first[i + 1]], size)))
                few = len(own) < FEW_SHINGLES
                found = own if few else _least(np.zeros(len(own), np.int64), own)[1]
                values.setdefault((size, 0 if few else len(own).bit_length()), []).append((found, i))
        self.classes = {}
        for key, members in values.items():
            value, owner = np.concatenate([v for v, _ in members]), np.repeat([i for _, i in members], [len(v) for v, _ in members])
            order = np.argsort(value, kind="stable")
            self.classes[key] = value[order], owner[order]

    def _candidates(self, words: Words) -> set[tuple[int, int]]:
        """(text, item) of every window that agrees with an item."""
        found = set()
        lengths = np.diff(words.first)
        for (size, bits), (values, owners) in self.classes.items():
            shingles = mix(sequences(words.hashes, size))
            text = np.repeat(np.arange(len(lengths)), lengths)[: len(shingles)]
            inside = np.flatnonzero(np.arange(len(shingles)) + size <= words.first[text + 1])
            shingles, text = shingles[inside], text[inside]
            if not len(shingles):
                continue
            if bits:
                # Windows begin anew in each text.  Two rows of them, half a window apart.
                width = 2 << bits
                place = inside - words.first[text]
                room = lengths // width + 2
                base = (np.cumsum(room) - room)[text]
                rows = [_least(base + (place + shift) // width, shingles) for shift in (0, width // 2)]
                window, least = (np.concatenate(x) for x in zip(*rows, strict=True))
                text, shingles = np.searchsorted(np.cumsum(room), window, side="right"), least
            lo, hi = (np.searchsorted(values, shingles, side=s) for s in ("left", "right"))
            for k in np.flatnonzero(hi > lo):
                found.update((int(text[k]), int(i)) for i in owners[lo[k] : hi[k]])
        return found

    def find(self, texts) -> list[tuple[int, int, float]]:
        """(text, item, containment) of every item of which a text contains at
        least ``CONTAINMENT``."""
        words = _words(texts)
        found, held = [], (None, None, set())
        for text, item in sorted(self._candidates(words), key=lambda c: (c[0], self.sizes[c[1]], c[1])):
            size = int(self.sizes[item])
            if held[:2] != (text, size):
                held = text, size, _shingle_texts(words, text, size)
            share = len(self.texts[item] & held[2]) / len(self.texts[item])
            if share >= CONTAINMENT:
                found.append((text, item, share))
        return found


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= ITEM_BLOCK:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every document and item of
    ``benchmark`` (``item_id``, ``text``) that it contains.

    Words are compared without case and punctuation; in scripts without blanks each
    character is a word.  An item of fewer than five words is found where all of them stand
    in order.  Items without any word, null ones included, are never found.  Repeated
    items and documents are found each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder([text for _, text in items])
            for batch in sliced(batches):
                if found := finder.find(batch.column("text")):
                    text, item, share = zip(*found, strict=True)
                    ids = pa.array([items[i][0] for i in item], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)), ids, pa.array(share)],
                        ["doc_id", "item_id", "containment"],
                    )

        return rows.mapInArrow(scan, "doc_id long, item_id long, containment double")

    found = None
    for items in _item_blocks(benchmark):
        part = stored(search(items), "leaks")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item of ``benchmark``."""
    for items in _item_blocks(benchmark):
        texts = [text for _, text in items]

        def keep(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(texts)
            for batch in sliced(batches):
                clean = np.ones(len(batch), dtype=bool)
                clean[[text for text, _, _ in finder.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
