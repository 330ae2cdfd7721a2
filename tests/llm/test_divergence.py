"""Comparison of sources against plain counting and exact fractions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from loglake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(docs, least, top):
    held, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        held[lang].update(set(terms))
        counts[lang][source].update(terms)
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def share(tf):
            total = sum(tf[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (tf[t] + 2) // total for t in kept}

        p = {s: share(tf) for s, tf in sources.items()}
        q = share(sum(sources.values(), Counter()))
        for s in sources:
            def f(a, b):
                return (a - b) ** 2 // (a + b)

            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def documents(rng):
    words = ["The", "the", "É", "don't", "x1y", *[f"{a}{b}" for a in "abcdefgh" for b in "klmnopq"]]
    docs = []
    for i in range(900):
        source = f"s{min(rng.randrange(12), rng.randrange(12))}"
        own = words[int(source[1:]) * 3 :]
        docs.append((rng.choice(["en", "en", "de", None]), source, " ".join(rng.choices(own, k=rng.randrange(9)))))
    return docs + [("en", None, "the the"), ("en", "quiet", None), ("fr", "a", "seul"), ("fr", "b", ""), ("", "s1", "ak ak")]


def test_equal_to_plain_counts(spark):
    docs = documents(random.Random(6))
    df = spark.createDataFrame(docs, "lang string, source string, text string").repartition(5)
    want = by_hand(docs, 10, 10)
    assert {r[2] for r in want} == {"pair", "term"}
    got = divergence.compare_sources(df).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    # Small blocks and tiles: most pairs of sources meet in several tasks.
    got = divergence.compare_sources(df, block_terms=8, tile_sources=3).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_odd_documents(spark, odd_docs, no_docs):
    docs = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    got = {tuple(r) for r in divergence.compare_sources(odd_docs, least_documents=2).collect()}
    assert got == by_hand(docs, 2, 10)
    assert divergence.compare_sources(no_docs).count() == 0


def test_runs_cover_every_place():
    rng = np.random.default_rng(4)
    for _ in range(200):
        size = int(rng.integers(1, 30))
        dense = rng.integers(0, 3, size) * rng.integers(0, 2, size)
        places = np.flatnonzero(dense)
        column = divergence.Column(places, dense[places], size, 100)
        assert (np.repeat(column.counts, np.diff(column.ends, prepend=0)) == dense).all()
        assert (column.counts[1:] != column.counts[:-1]).all()


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 10**12, 5 * 10**15])
    assert divergence.shares(counts, 10**16).tolist() == [1 + 10**9 * (int(c) + 2) // 10**16 for c in counts]
