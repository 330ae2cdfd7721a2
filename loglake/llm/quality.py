"""Text quality by a factorisation machine.

Every text is a sparse vector of hashed words, of structure statistics and of
its length, each statistic as one of a few grades.  The model has a weight for
each feature and, through a short vector per feature, one for each pair.  The sum
over all pairs is half the square of the sum minus the sum of the squares, so a
text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import fold_of, labelled_sample, read
from loglake.llm.words import sliced, split_words

WORD_BITS = 14
GRADES = 12
#: Classes of bytes whose share in the text is a statistic.
BYTE_CLASSES = [
    range(ord("A"), ord("Z") + 1),
    range(ord("0"), ord("9") + 1),
    b"#*$%&|<>@^~_=+\\/",
    b"!?",
    b".,;:",
    b"\n",
    b" \t",
    range(0x80, 0x100),
]
_CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES)), dtype=np.float32)
for _k, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_members), _k] = 1
N_STATISTICS = len(BYTE_CLASSES) + 3
N_FEATURES = (1 << WORD_BITS) + N_STATISTICS * GRADES


class Features(NamedTuple):
    """Text ``i`` has features ``index[first[i]:first[i + 1]]`` with these values."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray


def featurise(texts) -> Features:
    words = split_words(texts)
    n = len(words.first) - 1
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    keys, counts = np.unique(
        (owner << np.uint64(WORD_BITS)) | (words.hashes >> np.uint64(64 - WORD_BITS)), return_counts=True
    )
    word_owner = (keys >> np.uint64(WORD_BITS)).astype(np.int64)
    norms = np.sqrt(np.bincount(word_owner, counts.astype(np.float64) ** 2, n))
    shares = np.zeros((n, N_STATISTICS))
    for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:], strict=False)):
        shares[i, : len(BYTE_CLASSES)] = np.bincount(words.data[a:b], minlength=256) @ _CLASS_OF_BYTE / max(1, b - a)
    sizes = np.diff(words.offsets)
    shares[:, -3] = np.bincount(word_owner, minlength=n) / np.maximum(n_words, 1)
    grades = np.log2(1 + 1023 * shares)
    grades[:, -2] = 2 * np.log2(1 + sizes / np.maximum(n_words, 1))
    grades[:, -1] = np.log2(1 + sizes) / 2
    grades = np.clip(grades, 0, GRADES - 1).astype(np.int64)
    statistics = (1 << WORD_BITS) + np.arange(N_STATISTICS) * GRADES + grades
    index = np.concatenate([(keys & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), statistics.ravel()])
    value = np.concatenate([counts / norms[word_owner], np.full(statistics.size, N_STATISTICS**-0.5)])
    order = np.argsort(np.concatenate([word_owner, np.repeat(np.arange(n), N_STATISTICS)]), kind="stable")
    sizes = np.bincount(word_owner, minlength=n) + N_STATISTICS
    return Features(np.concatenate([[0], np.cumsum(sizes)]), index[order], value[order].astype(np.float32))


class FactorisationMachine:
    """Binary classifier; ``weights`` has each feature's own weight first, then
    its vector of ``rank`` numbers."""

    def __init__(self, n_features: int, rank: int = 8, seed: int = 7):
        self.weights = np.random.default_rng(seed).normal(0, 0.05, (n_features, rank + 1)).astype(np.float32)
        self.weights[:, 0] = 0
        self.bias = 0.0

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.weights[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.first[:-1])
        squares = np.add.reduceat((scaled[:, 1:] ** 2).sum(axis=1), x.first[:-1])
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total, scaled

    def probability(self, x: Features) -> np.ndarray:
        """Probability of class 1; every text needs at least one feature."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0].astype(np.float64), -30, 30)))

    def fit(self, x: Features, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02, decay=1e-5):
        """Adam on the logistic loss."""
        rng = np.random.default_rng(11)
        mean, spread = np.zeros_like(self.weights), np.zeros_like(self.weights)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                sizes = x.first[rows + 1] - x.first[rows]
                first = np.concatenate([[0], np.cumsum(sizes)])
                entries = np.repeat(x.first[rows] - first[:-1], sizes) + np.arange(first[-1])
                own = Features(first, x.index[entries], x.value[entries])
                score, total, scaled = self._sums(own)
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
                slope = np.repeat(total, sizes, axis=0) - scaled
                slope[:, 0] = 1
                slope *= (np.repeat(error, sizes) * own.value)[:, None]
                gradient = decay * self.weights
                np.add.at(gradient, own.index, slope.astype(np.float32))
                step += 1
                mean += 0.1 * (gradient - mean)
                spread += 0.001 * (gradient**2 - spread)
                self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
                self.bias -= rate * 5 * float(error.sum())
        return self


def fit_quality(sample: DataFrame) -> FactorisationMachine:
    """A model for the ``label`` (0 or 1) of each ``text`` of a bounded sample;
    the texts' features are made by Spark, the model by this process."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            x = featurise(batch.column("text"))
            first = x.first.astype(np.int32)
            arrays = [pa.ListArray.from_arrays(first, pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *arrays], ["label", "index", "value"])

    rows = sample.orderBy("doc_id").mapInArrow(extract, "label int, index array<int>, value array<float>").toArrow()
    model = FactorisationMachine(N_FEATURES)
    if not len(rows):
        return model
    index, value = (rows.column(c).combine_chunks() for c in ("index", "value"))
    first = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
    x = Features(first, index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy())
    return model.fit(x, rows.column("label").to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every whole
    text; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            scores = pa.array(model.probability(featurise(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield batch.filter(pa.array(model.probability(featurise(batch.column("text"))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_model(spark: SparkSession, root: str, per_class: int = 2500) -> FactorisationMachine:
    """The model for ``labels.quality``, from at most ``per_class`` labelled
    documents of either class outside fold 1 of 3."""
    return fit_quality(
        labelled_sample(read(spark, root, "documents"), read(spark, root, "labels"), "quality", 3, 1, per_class)
    )


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; those of fold 1 of 3 were not learnt from."""
    return score_quality(read(spark, root, "documents"), quality_model(spark, root)).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
