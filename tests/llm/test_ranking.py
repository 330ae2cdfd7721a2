"""Reversed search against plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from loglake.llm import ranking
from loglake.llm.storage import text_blocks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    ascii_lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(ascii_lower)


def by_hand(docs, items, top):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(doc_id, tf) for doc_id, tf in counts if tf]
    n_docs, total = len(counts), sum(tf.total() for _, tf in counts)
    df = Counter(t for _, tf in counts for t in tf)
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, tf in counts:
            m = 100 - 25 + (25 * tf.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in terms_of(text) if tf[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scored)[:top], 1):
            out.add((item_id, rank, None if missing else doc_id, -score))
    return out


def test_scores_do_not_depend_on_how_the_work_is_cut(monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(9))) for _ in range(90)]
    index = ranking.QueryIndex([" ".join(rng.choices("abcdef", k=5)) for _ in range(7)])
    stats = ranking.Statistics(80, 400, np.arange(len(index.terms)) + 5)
    whole = np.concatenate([scores for _, scores in ranking._scores(index, stats, texts)])
    monkeypatch.setattr(ranking, "SCORES", 40)
    parts = list(ranking._scores(index, stats, texts))
    assert len(parts) == 18 and (np.concatenate([scores for _, scores in parts]) == whole).all()


def test_equal_to_plain_scoring(spark):
    rng = random.Random(3)
    words = ["The", "the", "É", "x1", "don't", "rare", *[f"w{i}" for i in range(60)]]
    docs = [(i, " ".join(rng.choices(words, range(66, 0, -1), k=rng.randrange(40)))) for i in range(300)]
    docs += [(400 + i, "the same w1 text") for i in range(50)] + [(500, None), (501, "?!"), (None, "rare x1"), (7, "rare")]
    docs.append((600, " ".join(["w3 w4 filler"] * 400_000)))
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)] + [(90, None), (91, "unheard of"), (92, "w1 same same")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    got = ranking.rank_documents(df, spark.createDataFrame(items, "item_id long, text string"), top=15)
    assert {tuple(r) for r in got.collect()} == by_hand(docs, items, 15)


def test_blocks_of_items_give_the_same(spark, odd_docs, no_docs, monkeypatch):
    items = spark.createDataFrame([(1, "quick fox"), (1, "river"), (1, "river"), (2, "one"), (None, "dog")], "item_id long, text string")
    whole = {tuple(r) for r in ranking.rank_documents(odd_docs, items).collect()}
    assert {r[0] for r in whole} == {1, 2, None}
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert whole == by_hand(docs, [(1, "quick fox\nriver"), (2, "one"), (None, "dog")], 20)
    monkeypatch.setattr(ranking, "QUERY_BLOCK", 1)
    assert len(list(text_blocks(items, 1))) == 3
    assert {tuple(r) for r in ranking.rank_documents(odd_docs, items).collect()} == whole
    assert ranking.rank_documents(no_docs, items).count() == 0
    assert ranking.rank_documents(odd_docs, items.where("false")).count() == 0
