"""Toxic texts by a subsequence string kernel.

Two words are similar if they share subsequences of four characters; a
subsequence counts less for each character it skips.  So a word still resembles an
insult after characters were inserted or left out.  A support vector machine
separates words of toxic texts from words of others, on Nyström features: the
kernel against a set of landmark words.  Kernel and machine are linear in the
subsequences, so the trained model is one weight per subsequence.  A text is as
toxic as its worst words; letters that stand alone, as in "w o r d" or "w.o.r.d",
are rated as one word too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import fold_of, labelled_sample, read
from loglake.llm.words import hash_runs, sliced, split_words

#: Characters of a subsequence and the most that it may skip in between: enough for
#: one between any two.
ORDER, SKIPS, DECAY = 4, 3, 0.6
_PATTERNS = [(0, *p) for p in combinations(range(1, ORDER + SKIPS), ORDER - 1)]
_WEIGHTS = [DECAY ** (p[-1] - ORDER + 1) for p in _PATTERNS]

#: 32 symbols: letters without case, four for bytes of other alphabets, one for
#: any other character, and the edge of a word.
_SYMBOL = np.full(256, 30, dtype=np.int32)
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(26)
_SYMBOL[0x80:] = 26 + np.arange(0x80) % 4
_EDGE = 31
N_CODES = 32**ORDER
_LETTERS = _SYMBOL < 30


def spelled_words(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at least three letters that each stand alone, joined: their bytes,
    where each run starts and ends there, and its text."""
    words = split_words(texts, _LETTERS)
    characters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
    alone = np.flatnonzero(characters[words.ends] - characters[words.starts] == 1)
    text = np.searchsorted(words.first, alone, side="right") - 1
    sizes = (words.ends - words.starts)[alone]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.repeat(words.starts[alone] - edges[:-1], sizes) + np.arange(edges[-1])]
    begins = np.flatnonzero((np.diff(alone, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(begins[1:], len(alone))[: len(begins)]
    long = ends - begins >= 3
    return data, edges[begins[long]], edges[ends[long]], text[begins[long]]


class Strings:
    """Words as runs of symbols, each between two edges."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts + 2
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts - 1 - self.first[:-1], sizes) + np.arange(self.first[-1])
        self.symbols = _SYMBOL[data[np.clip(at, 0, max(0, len(data) - 1))]] if len(data) else np.full(len(at), _EDGE)
        self.symbols[self.first[:-1]] = self.symbols[self.first[1:] - 1] = _EDGE
        self.left = np.repeat(self.first[1:], sizes) - np.arange(self.first[-1])  # symbols up to the word's end
        squares = sum(w * w * np.maximum(sizes - p[-1], 0) for p, w in zip(_PATTERNS, _WEIGHTS, strict=True))
        self.norm = np.sqrt(np.maximum(squares, 1))

    @classmethod
    def of(cls, words: list[bytes]) -> Strings:
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        return cls(np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]]), ends)

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per pattern: where it fits, the codes found there, and their weight."""
        for pattern, weight in zip(_PATTERNS, _WEIGHTS, strict=True):
            at = np.flatnonzero(self.left > pattern[-1])
            code = self.symbols[at]
            for offset in pattern[1:]:
                code = code << 5 | self.symbols[at + offset]
            yield at, code, weight

    def weigh(self, table: np.ndarray) -> np.ndarray:
        """For each word the sum of ``table`` over its subsequences, normalised."""
        total = np.zeros(len(self.symbols), dtype=np.float64)
        for at, code, weight in self.subsequences():
            total[at] += weight * table[code]
        return np.add.reduceat(total, self.first[:-1]) / self.norm if len(self.norm) else self.norm


class NystromMachine:
    """Squared-hinge support vector machine on the kernel against landmarks."""

    def __init__(self, landmarks: list[bytes]):
        strings = Strings.of(landmarks)
        owner = np.repeat(np.arange(len(landmarks)), np.diff(strings.first))
        codes, owners, weights = zip(*((c, owner[at], np.full(len(at), w)) for at, c, w in strings.subsequences()), strict=True)
        self.codes, column = np.unique(np.concatenate(codes), return_inverse=True)
        # rows[code, landmark]: weight of the subsequence in the landmark.
        self.rows = np.zeros((len(self.codes) + 1, len(landmarks)), dtype=np.float32)
        np.add.at(self.rows, (column, np.concatenate(owners)), np.concatenate(weights))
        self.rows /= strings.norm
        values, vectors = np.linalg.eigh(self.kernel(strings))
        good = values > 1e-6 * values.max()
        self.whiten = vectors[:, good] / np.sqrt(values[good])

    def kernel(self, strings: Strings) -> np.ndarray:
        """Kernel of every word with every landmark."""
        column = np.full(N_CODES, len(self.codes), dtype=np.int32)
        column[self.codes] = np.arange(len(self.codes))
        owner = np.repeat(np.arange(len(strings.norm)), np.diff(strings.first))
        out = np.zeros((len(strings.norm), self.rows.shape[1]), dtype=np.float64)
        for at, code, weight in strings.subsequences():
            known = np.flatnonzero(column[code] < len(self.codes))
            words, begin = np.unique(owner[at[known]], return_index=True)
            for k in range(0, len(words), 1024):
                stop = begin[k + 1024] if k + 1024 < len(words) else len(known)
                part = self.rows[column[code[known[begin[k] : stop]]]]
                out[words[k : k + 1024]] += weight * np.add.reduceat(part, begin[k : k + 1024] - begin[k])
        return out / strings.norm[:, None]

    def fit(self, strings: Strings, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
        """The trained model as one weight per subsequence code, and its offset."""
        x = np.hstack([self.kernel(strings) @ self.whiten, np.ones((len(labels), 1))])
        y, w = 2.0 * labels - 1, np.zeros(x.shape[1])
        ridge = np.full(len(w), penalty)
        ridge[-1] = 1e-3
        for _ in range(30):  # Newton steps on the rows inside the margin
            active = y * (x @ w) < 1
            a, c = x[active], weights[active]
            new = np.linalg.solve((a * c[:, None]).T @ a + np.diag(ridge), a.T @ (c * y[active]))
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        table = np.zeros(N_CODES, dtype=np.float32)
        table[self.codes] = self.rows[:-1] @ (self.whiten @ w[:-1])
        return table, float(w[-1])


class ToxicityModel:
    """``table`` and ``offset`` rate words; ``curve`` turns the worst ratings of a
    text into a probability."""

    def __init__(self, table: np.ndarray, offset: float, curve: np.ndarray):
        self.table, self.offset, self.curve = table, offset, curve

    def ratings(self, texts) -> np.ndarray:
        """Per text the highest rating of its words; -2 at least."""
        words = split_words(texts)
        worst = np.full(len(words.first) - 1, -2.0)
        owners = np.repeat(np.arange(len(worst)), np.diff(words.first))
        for data, starts, ends, text in ((words.data, words.starts, words.ends, owners), spelled_words(texts)):
            keys = hash_runs(data, starts, ends, fold_case=True)
            _, example, which = np.unique(keys, return_index=True, return_inverse=True)
            rated = Strings(data, starts[example], ends[example]).weigh(self.table) + self.offset
            full, first = np.unique(text, return_index=True)
            if len(full):
                worst[full] = np.maximum(worst[full], np.maximum.reduceat(rated[which], first))
        return worst

    def probability(self, texts) -> np.ndarray:
        return _logistic(self.curve[0] + self.curve[1] * self.ratings(texts))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(sample: DataFrame, landmarks: int = 256, rounds: int = 4, negatives: int = 12_000) -> ToxicityModel:
    """A model for the ``label`` (1: toxic) of each ``text`` of a bounded sample.

    Only whole texts are labelled, so each toxic text is stood for by one word:
    first the one that is most typical of toxic texts, then, in every further
    round, the one that the model of the round before rates worst.
    """
    rows = sample.orderBy("doc_id").select("text", "label").toArrow()
    texts, labels = rows.column("text").combine_chunks(), rows.column("label").to_numpy()
    blank = ToxicityModel(np.zeros(N_CODES, np.float32), 0.0, np.array([-5.0, 0.0]))
    if not 0 < labels.sum() < len(labels):
        return blank
    words = split_words(texts, fold_case=True)
    _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    owner = np.repeat(np.arange(len(labels)), np.diff(words.first))
    pairs = np.unique(owner * len(example) + which)  # each word once a text
    owner, which = pairs // len(example), pairs % len(example)
    toxic = np.bincount(which, labels[owner], len(example))
    clean = np.bincount(which, 1 - labels[owner], len(example))
    raw = words.data.tobytes()
    names = [raw[a:b].lower() for a, b in zip(words.starts[example], words.ends[example], strict=True)]
    strings = Strings.of(names)
    rating = np.log((toxic + 0.5) / labels.sum()) - np.log((clean + 0.5) / (1 - labels).sum())
    bags = [(a, b) for a, b, y in zip(*_bounds(owner, len(labels)), labels, strict=True) if y and b > a]
    harmless = np.flatnonzero(clean > 0)
    spread = harmless[np.argsort(words.hashes[example][harmless])]  # in the order of a hash: a fixed random choice
    for _ in range(rounds):
        witnesses, times = np.unique([which[a + np.argmax(rating[which[a:b]])] for a, b in bags], return_counts=True)
        common = witnesses[np.argsort(-times, kind="stable")][: landmarks // 2]
        hard = harmless[np.argsort(-rating[harmless], kind="stable")][: negatives // 4]
        machine = NystromMachine([names[i] for i in np.unique([*common, *hard[: landmarks // 4], *spread[: landmarks // 4]])])
        others = np.setdiff1d(np.union1d(hard, spread[:negatives]), witnesses)
        chosen = np.concatenate([witnesses, others])
        answers = np.concatenate([np.ones(len(witnesses)), np.zeros(len(others))])
        weights = np.concatenate([np.sqrt(times), np.ones(len(others))])
        table, offset = machine.fit(Strings.of([names[i] for i in chosen]), answers, weights)
        rating = strings.weigh(table) + offset
    model = ToxicityModel(table, offset, np.array([-5.0, 0.0]))
    worst, curve = model.ratings(texts), np.zeros(2)
    x = np.column_stack([np.ones(len(worst)), worst])
    for _ in range(50):  # Newton steps for the logistic curve
        p = _logistic(x @ curve)
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (labels - p) - 1e-2 * curve)
    model.curve = curve
    return model


def _bounds(owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(owner, np.arange(n)), np.searchsorted(owner, np.arange(n), side="right")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, of every whole
    text; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            scores = pa.array(model.probability(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield batch.filter(pa.array(model.probability(batch.column("text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_model(spark: SparkSession, root: str, per_class: int = 1500) -> ToxicityModel:
    """The model for ``labels.toxic``, from at most ``per_class`` labelled
    documents of either class outside fold 2 of 4."""
    return fit_toxicity(
        labelled_sample(read(spark, root, "documents"), read(spark, root, "labels"), "toxic", 4, 2, per_class)
    )


def screen_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; those of fold 2 of 4 were not learnt from."""
    return score_toxicity(read(spark, root, "documents"), toxicity_model(spark, root)).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
