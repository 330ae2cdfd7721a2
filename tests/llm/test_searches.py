"""Licences, benchmark leaks and near-copies against brute force."""

import random

import numpy as np
import xxhash

from loglake.llm import leaks, licenses, simhash
from loglake.llm.components import connected_components
from loglake.llm.words import hash_word


def test_automaton_gives_the_longest_known_run():
    automaton = licenses.NoticeAutomaton({"a b c": "x", "b c": "y"}, {"a b a b c d a": "n", "c d a b": "m"}, 0.5)
    ids = [int(np.searchsorted(automaton.vocabulary, hash_word(w))) for w in "abcd"]
    rng = random.Random(5)
    for _ in range(500):
        words = [rng.choice(ids) for _ in range(rng.randrange(12))]
        for i, (_, length) in enumerate(automaton.statistics(words)):
            runs = (k for k in range(i + 2) if any(
                words[i + 1 - k : i + 1] == t[j : j + k] for t in automaton.templates for j in range(len(t) - k + 1)
            ))
            assert length == max(runs)
        phrases = sum(s.phrase for s in automaton.find([(0, words)]))
        assert phrases == sum(words[i : i + len(t)] == t for t in automaton.templates[:2] for i in range(len(words)))


def test_notices_in_texts(spark, odd_docs, no_docs):
    texts = ["Released UNDER the MIT-License.", "x\nlicensed under the GNU General Public License; version 3", "the mit", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.label, s.first_word, s.phrase) for s in r.spans] for r in licenses.find_notices(docs).collect()}
    assert got[0] == [("mit", 1, True)] and ("gpl-3", 1, False) in got[1] and got[2] == got[3] == []
    assert licenses.find_notices(odd_docs).count() == odd_docs.count()
    assert licenses.find_notices(no_docs).count() == 0


def test_deciding_words_tell_licences_apart(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or any later version."
    )
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    cases = [
        (header.format("program", "", "2"), {"gpl-2"}),
        (header.format("program", "", "3"), {"gpl-3"}),
        (header.format("library", "", "2"), {"gpl-2"}),
        (header.format("library", "Lesser ", "2.1"), {"lgpl"}),
        (header.format("library", "Library ", "2"), {"lgpl"}),
        (header.format("program", "Affero ", "3"), {"agpl"}),
        (commons.format(""), {"cc-by"}),
        (commons.format("-ShareAlike"), {"cc-by-sa"}),
        (commons.format("-NonCommercial"), {"cc-by-nc"}),
        (commons.format("-Non-Commercial"), {"cc-by-nc"}),
        (commons.format("-NoDerivatives"), {"cc-by-nd"}),
        (commons.format("-NonCommercial-ShareAlike"), {"cc-by-nc-sa"}),
        (commons.format("-NonCommercial-NoDerivatives"), {"cc-by-nc-nd"}),
        (commons.format("-NonCommercial") + " " + commons.format(""), {"cc-by-nc", "cc-by"}),
        ("Licensed under the GNU Lesser General Public License, version 3", {"lgpl"}),
        (next(n for n, label in licenses.NOTICES.items() if label == "apache-2").replace("Version ", ""), {"apache-2"}),
        *((notice, {label}) for notice, label in licenses.NOTICES.items()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: {s.label for s in r.spans} for r in licenses.find_notices(docs).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(cases)] == cases


def test_leaks_are_found_whole_and_edited(spark, odd_docs, no_docs):
    rng = random.Random(2)
    noise = [f"n{rng.randrange(500)}" for _ in range(5000)]
    item = [f"w{i}" for i in range(40)]
    edited = [*item[:38], "other", "end"]
    half = item[:20]
    docs = spark.createDataFrame(
        [(i, " ".join([*noise[:3000], *part, *noise[3000:]])) for i, part in enumerate([item, edited, half, []])],
        "doc_id long, text string",
    )
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in leaks.find_leaks(docs, bench).collect()}
    assert got == {(0, 7): 1.0, (1, 7): 34 / 36}
    # Items made up for the test: short ones, and one in a script without blanks.
    texts = ["So: what IS it? Nobody", "what it is", "昨日、日本の首都はどこですかと聞いた。", "日本の首都", None]
    short = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "What is it?"), (2, "日本の首都はどこですか"), (3, "首都"), (4, "it"), (4, "it")], bench.schema)
    found = sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(short, asked).collect())
    assert found == [(0, 1), (0, 4), (0, 4), (1, 4), (1, 4), (2, 2), (2, 3), (3, 3)]
    assert sorted(r.doc_id for r in leaks.drop_leaks(docs, bench).collect()) == [2, 3]
    assert leaks.drop_leaks(odd_docs, bench).count() == odd_docs.count()
    assert leaks.find_leaks(docs, no_docs.selectExpr("doc_id item_id", "text")).count() == 0


def test_every_contained_item_is_found():
    rng = random.Random(11)

    def words_of(n):
        return [rng.choice("abcdefghijkl") + str(rng.randrange(40)) for _ in range(n)]

    def shingles(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    items = [words_of(rng.choice([1, 2, 4, 5, 6, 12, 20, 21, 40, 90, 300])) for _ in range(120)]
    docs = []
    for _ in range(80):
        doc = words_of(rng.randrange(2000))
        for item in rng.sample(items, 4):
            part = list(item)
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = "edited"
            at = rng.randrange(len(doc) + 1)
            doc[at:at] = part
        docs.append(doc)
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            n = min(5, len(item))
            share = len(shingles(item, n) & shingles(doc, n)) / len(shingles(item, n))
            if share >= 0.8:
                want[d, i] = share
    got = leaks.LeakFinder([" ".join(i) for i in items]).find([" ".join(d) for d in docs])
    assert {(d, i): share for d, i, share in got} == want and len(want) > 300


def test_fingerprint_is_the_majority():
    text = "The quick\tBROWN fox jumps  over it"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:  # chains of values that differ in up to 4 bits
        for _ in range(5):
            for b in rng.sample(range(64), rng.randrange(5)):
                v ^= 1 << b
            values.append(v)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"))
    group = {v: v for v in signed}
    group |= {r.node: r.component for r in connected_components(links).collect()}
    want = {v: v for v in signed}
    close = [(a, b) for a, x in zip(signed, values, strict=True) for b, y in zip(signed, values, strict=True)
             if (x ^ y).bit_count() <= 3]
    before = None
    while before != want:
        before = dict(want)
        for a, b in close:
            want[a] = want[b] = min(want[a], want[b])
    assert group == want


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.schema.names == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count("one") == 1 and sum(t is None or not t.strip() for t in texts) == 1
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_identifiers_and_short_notices(spark):
    texts = {
        "# SPDX-License-Identifier: MIT": {"mit"},
        "// SPDX-License-Identifier: GPL-2.0-only\nint main;": {"gpl-2"},
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": {"lgpl"},
        "It is licensed under the terms of the MIT license, see below.": {"mit"},
        "Text under Creative Commons Attribution-ShareAlike 3.0, unless noted.": {"cc-by-sa"},
        "Photos: Creative Commons Attribution 2.0": {"cc-by"},
        "SPDX-License-Identifier: names a licence": set(),
        "licensed under the terms of the contract": set(),
        "Creative Commons Attribution is a family of licences": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {s.label for s in r.spans} for r in licenses.find_notices(docs).collect()}
    assert got == dict(enumerate(texts.values()))
