import random

import numpy as np

from loglake.llm import words as w


def test_words_match_plain_splitting():
    rng = random.Random(3)
    for _ in range(300):
        texts = [
            None if rng.random() < 0.1 else "".join(rng.choice("aB é\n\t  ") for _ in range(rng.randrange(12)))
            for _ in range(rng.randrange(6))
        ]
        found = w.split_words(texts, fold_case=True)
        for i, text in enumerate(texts):
            plain = [w.hash_word(x.decode()) for x in (text or "").encode().lower().split()]
            assert found.hashes[found.first[i] : found.first[i + 1]].tolist() == plain


def test_words_longer_than_a_segment(monkeypatch):
    texts = ["abcdefghijklmnopqrstuvwxyz abc", "x y zz"]
    whole = w.split_words(texts).hashes
    monkeypatch.setattr(w, "SEGMENT", 7)
    assert np.array_equal(w.split_words(texts).hashes, whole)
