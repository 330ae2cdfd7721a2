"""Word-bigram language model with Katz backoff.

A bigram seen up to ``CUTOFF`` times keeps the share of its count that the
Good-Turing estimate grants; what a context loses goes to the words never seen
after it, in proportion to their own probability.  That share is set so that the
probabilities after each context add up to exactly 1.

No task holds the model.  Texts travel to it as compressed blocks of bigrams, and
each step answers with sums per text:

1. words are counted; the most frequent get short codes;
2. bigrams too frequent for one bucket are counted, then rated where their texts
   are read;
3. all other bigrams of one word meet in one bucket (those of a frequent word are
   spread by context), which knows their counts and rates what was seen;
4. what a context must back off by is settled where all bigrams of that context
   meet.  Texts that ask for a rare context meet it there; the weights of frequent
   ones are few, and go to the texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import fold_of, read, stored
from loglake.llm.words import mix, sliced, split_words

CUTOFF = 5
#: Counts above the cutoff give up this share, so that every context can back off.
LEAST_LOSS = 1e-6
#: Words with a two-byte code; code 0 stands for all others.
MAX_CODES = 2**16 - 1
UNIT_WORDS = 1_200_000
UNIT_TEXTS = 2**15
BUCKET_WORDS = 1_200_000

START, END = np.uint64(1), np.uint64(2)
_BLOCKS = "kind string, place long, block binary"


def _pack(*arrays) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(arrays, protocol=5))


def _unpack(block: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(block))


def _rows(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    kinds, places, blocks = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(kinds), pa.array(places, pa.int64()), pa.array(blocks, pa.binary())], ["kind", "place", "block"]
    )


class Unit(NamedTuple):
    """Some texts: the tokens of all, each with its context and text."""

    docs: np.ndarray
    held_out: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    owners: np.ndarray


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[Unit]:
    parts, n_words, n_texts = [], 0, 0

    def joined() -> Unit:
        docs, held_out, sizes, words = (np.concatenate(c) for c in zip(*parts, strict=True))
        ends = np.cumsum(sizes) - 1
        contexts = np.roll(words, 1)
        contexts[np.concatenate([[0], ends[:-1] + 1])] = START
        return Unit(docs, held_out, sizes, words, contexts, np.repeat(np.arange(len(docs)), sizes))

    for batch in sliced(batches):
        for at in range(0, len(batch), UNIT_TEXTS):
            part = batch.slice(at, UNIT_TEXTS)
            found = split_words(part.column("text"), fold_case=True)
            if parts and (n_words + len(found.hashes) > UNIT_WORDS or n_texts + len(part) > UNIT_TEXTS):
                yield joined()
                parts, n_words, n_texts = [], 0, 0
            docs = np.array(part.column("doc_id").to_pylist(), dtype=object)
            held_out = part.column("held_out").to_numpy(zero_copy_only=False)
            words = np.insert(found.hashes, found.first[1:], END)
            parts.append((docs, held_out, np.diff(found.first) + 1, words))
            n_words, n_texts = n_words + len(words), n_texts + len(part)
    if parts:
        yield joined()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in _units(batches):
        words, counts = np.unique(unit.words[~unit.held_out[unit.owners]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def good_turing(times: dict[int, int]) -> np.ndarray:
    """Share that a count of 0 to ``CUTOFF + 1`` keeps (the last: any higher one),
    given how many things were counted once, twice, and so on.

    Where these are too few for Katz's formula to give falling counts, a count
    ``r`` keeps ``1 - 1 / (2 * r)``.
    """
    n = np.array([times.get(r, 0) for r in range(CUTOFF + 2)], dtype=np.float64)
    r = np.arange(1, CUTOFF + 1)
    keep = 1 - 0.5 / r
    if n[1:].all():
        rest = (CUTOFF + 1) * n[CUTOFF + 1] / n[1]
        formula = ((r + 1) * n[2:] / n[1:-1] / r - rest) / (1 - rest) if rest < 1 else keep
        if ((formula > 0) & (formula < 1)).all():
            keep = formula
    return np.concatenate([[0], keep, [1 - LEAST_LOSS]])


class Vocabulary(NamedTuple):
    """Totals over all training tokens, and the exact counts of frequent words."""

    tokens: int
    texts: int
    types: int
    keep: np.ndarray
    unseen: float
    words: np.ndarray
    counts: np.ndarray

    def code(self, words: np.ndarray) -> np.ndarray:
        """1 and up for frequent words, 0 for others."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0).astype(np.uint16)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of a word by its count; all words never seen share one."""
        seen = self.keep[np.minimum(counts, CUTOFF + 1)] * counts / max(self.tokens, 1)
        return np.where(counts > 0, seen, self.unseen)


def count_vocabulary(words: DataFrame) -> Vocabulary:
    """``words`` has each training ``word`` with its count ``n``."""
    row = words.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    times = {r.n: r["count"] for r in words.where(F.col("n") <= CUTOFF + 1).groupBy("n").count().collect()}
    texts = words.where(F.col("word") == int(END)).agg(F.sum("n")).first()[0] or 0
    frequent = words.orderBy(F.desc("n"), "word").limit(MAX_CODES - 1).toArrow()
    codes = np.append(frequent.column("word").to_numpy().view(np.uint64), START)
    counts = np.append(frequent.column("n").to_numpy(), texts).astype(np.int64)
    order = np.argsort(codes)
    keep, tokens = good_turing(times), row.n or 0
    lost = sum((1 - keep[r]) * r * times.get(r, 0) for r in range(1, CUTOFF + 1))
    low = sum(r * times.get(r, 0) for r in range(1, CUTOFF + 1))
    unseen = (lost + LEAST_LOSS * (tokens - low)) / tokens if tokens else 1.0
    return Vocabulary(tokens, texts, row.v, keep, unseen, codes[order], counts[order])


def _pair(codes: np.ndarray, before: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64) << 16 | before


class FrequentBigrams(NamedTuple):
    """Bigrams, by the codes of word and context, that one bucket should not hold,
    with their training counts."""

    pairs: np.ndarray
    counts: np.ndarray

    def count(self, codes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """0 for all other bigrams."""
        pairs = _pair(codes, before)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(np.append(self.pairs, -1)[at] == pairs, np.append(self.counts, 0)[at], 0)


def count_frequent_bigrams(rows: DataFrame, vocabulary: Vocabulary, least: int) -> FrequentBigrams:
    """Those seen more than ``least`` times in training; both of their words are
    at least as frequent, so few bigrams have to be counted."""
    frequent = np.append(vocabulary.counts > least, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _units(batches):
            learnt = ~unit.held_out[unit.owners]
            codes, before = vocabulary.code(unit.words[learnt]), vocabulary.code(unit.contexts[learnt])
            both = frequent[codes.astype(np.int64) - 1] & frequent[before.astype(np.int64) - 1]
            pairs, counts = np.unique(_pair(codes[both], before[both]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = rows.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > least).toArrow().sort_by("pair")
    return FrequentBigrams(found.column("pair").to_numpy(), found.column("n").to_numpy())


def _sums(vocabulary: Vocabulary, owners, n: int, repeats, words, counts, own, r) -> list[np.ndarray]:
    """For each of ``n`` texts, sums over its bigrams: how many were seen once,
    twice and so on in training, known words, and both ratings.  The rating of a
    bigram seen ``r`` times lacks only what ``r`` keeps."""
    rating = np.log10(np.where(r == 0, own, r))
    rating -= np.where((words != END) & (counts > 0), np.log10(np.maximum(counts, 1)), 0)
    base = np.log10((counts + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    grade = np.minimum(r, CUTOFF + 1)
    sums = [np.bincount(owners, repeats * (grade == g), n).astype(np.uint32) for g in range(1, CUTOFF + 2)]
    sums += [np.bincount(owners, repeats * (counts > 0), n).astype(np.uint32)]
    return [*sums, np.bincount(owners, repeats * base, n), np.bincount(owners, repeats * rating, n).astype(np.float32)]


def _send(vocabulary: Vocabulary, frequent: FrequentBigrams, buckets: int):
    """Blocks of bigrams for each bucket, each bigram of a text once; the texts'
    ids and the sums over their frequent bigrams travel with any of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, unit in enumerate(_units(batches)):
            name = (TaskContext.get().partitionId() << 24) + k
            # Equal bigrams of a text as one, in the order of the texts.
            same = mix(mix(unit.words * np.uint64(3)) + unit.contexts) + unit.owners.astype(np.uint64)
            _, first, repeats = np.unique(same, return_index=True, return_counts=True)
            order = np.argsort(first)
            first, repeats = first[order], repeats[order].astype(np.uint32)
            words, contexts, owners = unit.words[first], unit.contexts[first], unit.owners[first]
            codes, before = vocabulary.code(words), vocabulary.code(contexts)
            r = frequent.count(codes, before)
            here = np.flatnonzero(r)
            counts = vocabulary.counts[codes[here].astype(np.int64) - 1]
            known = owners[here], len(unit.docs), repeats[here], words[here], counts, vocabulary.probability(counts), r[here]
            texts = _pack(name, unit.docs, unit.held_out, unit.sizes, _sums(vocabulary, *known))
            rows = [("texts", (TaskContext.get().partitionId() + k) % buckets, texts)]
            way = np.where(codes > 0, mix(words * np.uint64(3) + contexts), words)
            bucket = (way >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.lexsort((words, bucket))
            order = order[r[order] == 0]
            filled, begins = np.unique(bucket[order], return_index=True)
            # The highest bit of an owner says that its text is held out.
            owners = (owners | np.where(unit.held_out[owners], UNIT_TEXTS, 0)).astype(np.uint16)
            ends = np.append(begins[1:], len(order))[: len(begins)]
            for b, begin, end in zip(filled.tolist(), begins, ends, strict=True):
                own = order[begin:end]
                rare, unknown = own[codes[own] == 0], own[before[own] == 0]
                parts = codes[own], before[own], owners[own], repeats[own], words[rare], contexts[unknown]
                rows.append(("bigrams", b, _pack(name, *parts)))
            yield _rows(rows)

    return run


def _rate(vocabulary: Vocabulary, buckets: int):
    """What one bucket knows: sums per text, counts per context, and the contexts
    that texts ask to back off from: frequent ones stay with the text's sums."""

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        blocks = {"texts": [], "bigrams": []}
        for kind, block in zip(table.column("kind").to_pylist(), table.column("block"), strict=True):
            blocks[kind].append(block)
        out = []
        out += [("texts", _unpack(b.as_py())[0], b.as_py()) for b in blocks["texts"]]
        if not blocks["bigrams"]:
            return pa.Table.from_batches([_rows(out)])
        words, contexts, codes, befores, owners, repeats, units = [], [], [], [], [], [], []
        for i, block in enumerate(blocks["bigrams"]):
            name, code, before, owner, repeat, rare, unknown = _unpack(block.as_py())
            for short, long, into in ((code, rare, words), (before, unknown, contexts)):
                full = vocabulary.words[np.maximum(short, 1) - 1]
                full[short == 0] = long
                into.append(full)
            codes.append(code)
            befores.append(before)
            repeats.append(repeat)
            owners.append(owner.astype(np.int64) + (i << 16))
            units.append(name)
        words, contexts, codes, befores = map(np.concatenate, (words, contexts, codes, befores))
        owners, repeats = np.concatenate(owners), np.concatenate(repeats)
        learnt = repeats * (owners & UNIT_TEXTS == 0)
        texts, owners = np.unique(owners, return_inverse=True)
        n, unit_of = len(texts), texts >> 16
        texts %= UNIT_TEXTS
        _, which = np.unique(words, return_inverse=True)
        counts = np.bincount(which, learnt)[which].astype(np.int64)
        frequent = codes > 0
        counts[frequent] = vocabulary.counts[codes[frequent] - 1]
        _, example, which = np.unique(mix(words * np.uint64(3)) + contexts, return_index=True, return_inverse=True)
        together = np.bincount(which, learnt).astype(np.int64)
        own = vocabulary.probability(counts)

        # Contexts, from each bigram seen in training once.
        seen = np.flatnonzero(together)
        names, group = np.unique(contexts[example[seen]], return_inverse=True)
        times = together[seen]
        low = [np.bincount(group, times == r, len(names)).astype(np.uint32) for r in range(1, CUTOFF + 1)]
        high = np.bincount(group, times * (times > CUTOFF), len(names)).astype(np.int64)
        mass = np.bincount(group, own[example[seen]], len(names))
        n_times = np.bincount(np.minimum(times, CUTOFF + 2), minlength=CUTOFF + 3)[: CUTOFF + 2]
        out.append(("times", 0, _pack(n_times)))

        # Texts, with the frequent contexts that they ask for.
        r = together[which]
        sums = _sums(vocabulary, owners, n, repeats, words, counts, own, r)
        ask = np.flatnonzero((r == 0) & (befores > 0))
        ask = ask[np.argsort(owners[ask], kind="stable")]
        edges = np.searchsorted(unit_of, np.arange(len(units) + 1))
        cuts = np.searchsorted(owners[ask], edges)
        for i, name in enumerate(units):
            at, mine = slice(edges[i], edges[i + 1]), ask[cuts[i] : cuts[i + 1]]
            asks = texts[owners[mine]].astype(np.uint16), befores[mine], repeats[mine]
            out.append(("sums", name, _pack(texts[at].astype(np.uint16), [x[at] for x in sums], *asks)))

        # Contexts meet again by their own hash, with those who ask for rare ones.
        ask = np.flatnonzero((r == 0) & (befores == 0))
        ask = ask[np.argsort(contexts[ask], kind="stable")]
        asked, asking, repeats = contexts[ask], owners[ask], repeats[ask]
        places = max(1, buckets // 4)
        steps = np.array([b * 2**64 // places for b in range(1, places)], np.uint64)
        cuts = [[0, *np.searchsorted(k, steps), len(k)] for k in (names, asked)]
        unit_names = np.array(units, dtype=np.int64)
        for b in range(places):
            s, t = (slice(c[b], c[b + 1]) for c in cuts)
            who = asking[t]
            if s.start < s.stop or len(who):
                texts_there = unit_names[unit_of[who]], texts[who].astype(np.uint16), repeats[t]
                out.append(("contexts", b, _pack(names[s], [x[s] for x in low], high[s], mass[s], asked[t], *texts_there)))
        return pa.Table.from_batches([_rows(out)])

    return run


def _weight(lost: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """log10(count * backoff weight): the texts' ratings are already divided by the
    count.  0 for contexts never seen."""
    return np.log10(np.where(lost > 0, lost / np.maximum(1 - mass, 1e-12), 1))


def _back_off(vocabulary: Vocabulary, keep: np.ndarray):
    """For the contexts of one bucket: what frequent ones lose and to how much, and
    the backoff weights of rare ones, added up for the texts that ask for them."""

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        blocks = [_unpack(b.as_py()) for b in table.column("block")]
        names, group = np.unique(np.concatenate([b[0] for b in blocks]), return_inverse=True)
        low = [np.bincount(group, np.concatenate([b[1][i] for b in blocks]), len(names)) for i in range(CUTOFF)]
        high, mass = (np.bincount(group, np.concatenate([b[i] for b in blocks]), len(names)) for i in (2, 3))
        lost = sum((1 - keep[i + 1]) * (i + 1) * low[i] for i in range(CUTOFF)) + (1 - keep[-1]) * high
        codes = vocabulary.code(names)
        weight = np.append(_weight(lost, mass), 0.0)
        asked, units, asking, repeats = (np.concatenate([b[i] for b in blocks]) for i in (4, 5, 6, 7))
        at = np.searchsorted(names, asked)
        at[np.append(names, np.uint64(0))[at] != asked] = len(names)
        texts, which = np.unique(units * UNIT_TEXTS + asking, return_inverse=True)
        added = np.bincount(which, repeats * weight[at], len(texts))
        unit, first = np.unique(texts // UNIT_TEXTS, return_index=True)
        ends = np.append(first[1:], len(texts))[: len(first)]
        rows = [("frequent", 0, _pack(codes[codes > 0], lost[codes > 0], mass[codes > 0]))]
        rows += [
            ("added", int(u), _pack(texts[a:b] % UNIT_TEXTS, added[a:b])) for u, a, b in zip(unit, first, ends, strict=True)
        ]
        return pa.Table.from_batches([_rows(rows)])

    return run


def _frequent_weights(backed: DataFrame, vocabulary: Vocabulary, frequent: FrequentBigrams, keep: np.ndarray) -> np.ndarray:
    """Backoff weight of each context with a code, in the order of the codes."""
    lost, mass = np.zeros(len(vocabulary.words)), np.zeros(len(vocabulary.words))
    for row in backed.where("kind = 'frequent'").select("block").toLocalIterator():
        codes, *parts = _unpack(bytes(row.block))
        lost[codes.astype(np.int64) - 1], mass[codes.astype(np.int64) - 1] = parts
    before = (frequent.pairs & MAX_CODES) - 1
    np.add.at(lost, before, (1 - keep[-1]) * frequent.counts)
    np.add.at(mass, before, vocabulary.probability(vocabulary.counts[(frequent.pairs >> 16) - 1]))
    return _weight(lost, mass)


def _finish(vocabulary: Vocabulary, keep: np.ndarray, weights: np.ndarray):
    """Scores of the texts of one unit."""
    log_keep = np.log10(keep[1:])
    log_texts = np.log10(max(vocabulary.texts, 1))

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        parts = [(k, _unpack(b.as_py())) for k, b in zip(table.column("kind").to_pylist(), table.column("block"), strict=True)]
        _, docs, held_out, sizes, known = next(p for k, p in parts if k == "texts")
        total, added = np.array(known, dtype=np.float64), np.zeros(len(docs))
        for kind, part in parts:
            if kind == "sums":
                for row, values in zip(total, part[1], strict=True):
                    row[part[0]] += values
                asking, asked, repeats = part[2:]
                added += np.bincount(asking, repeats * weights[asked.astype(np.int64) - 1], len(docs))
            elif kind == "added":
                added[part[0]] += part[1]
        score = total[-1] - log_texts + log_keep @ total[: CUTOFF + 1] + added
        columns = [
            pa.array(docs.tolist(), pa.int64()),
            pa.array(held_out),
            pa.array(sizes.astype(np.int64)),
            pa.array(total[CUTOFF + 1].astype(np.int64)),
            pa.array(np.full(len(docs), vocabulary.tokens, np.int64)),
            pa.array(total[CUTOFF + 2]),
            pa.array(score),
        ]
        return pa.Table.from_arrays(
            columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        )

    return run


def score_texts(docs: DataFrame, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """Log10 probability of every whole text.

    ``docs`` needs ``doc_id``, ``text`` (null: empty) and ``held_out``; the model
    learns from the rows where that is false.  Tokens are the text's words, A-Z as
    a-z, and one end.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (the sum
    under smoothed word frequencies) and ``score`` (under the model).
    ``bucket_words`` is about how many tokens one task rates at a time.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "held_out"
    )
    words = rows.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = count_vocabulary(stored(words, "word_counts"))
    n_buckets = max(1, round(vocabulary.tokens / bucket_words))
    # Above the cutoff a frequent bigram has no part in the count of counts.
    frequent = count_frequent_bigrams(rows, vocabulary, max(CUTOFF + 1, bucket_words // 4))
    sent = rows.mapInArrow(_send(vocabulary, frequent, n_buckets), _BLOCKS)
    rated = stored(sent.groupBy("place").applyInArrow(_rate(vocabulary, n_buckets), _BLOCKS), "bigram_ratings")
    times = sum(
        (_unpack(bytes(r.block))[0] for r in rated.where("kind = 'times'").select("block").toLocalIterator()),
        np.zeros(CUTOFF + 2, np.int64),
    )
    keep = good_turing(dict(enumerate(times.tolist())))
    contexts = rated.where("kind = 'contexts'").groupBy("place")
    backed = stored(contexts.applyInArrow(_back_off(vocabulary, keep), _BLOCKS), "backoff_weights")
    weights = _frequent_weights(backed, vocabulary, frequent, keep)
    by_text = rated.where("kind in ('texts', 'sums')").union(backed.where("kind = 'added'"))
    return by_text.groupBy("place").applyInArrow(
        _finish(vocabulary, keep, weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by a model of those outside fold 1 of 5."""
    return score_texts(read(spark, root, "documents").withColumn("held_out", fold_of(F.col("doc_id"), 5) == 1))
