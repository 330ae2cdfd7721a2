"""Licence notices in texts, found with a suffix automaton of known notices.

One automaton holds every run of words of all templates.  Streaming a text
through it gives, at each word, the longest run ending there that some template
contains.  Long matches that follow each other in a text and in a template are
chained; a chain that covers enough of its template is a notice, if the words that
tell licences apart (such as "Lesser" or the version) are the template's.  Short
phrases are templates too, found wherever all their words stand consecutively.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import read
from loglake.llm.words import ALPHANUMERIC, hash_word, sliced, split_words

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of common notices.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to "
    "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
    "License": "apache-2",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "licensed under the GNU General Public License, version 2": "gpl-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation": "lgpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
    "General Public License as published by the Free Software Foundation": "lgpl",
    "licensed under the GNU Affero General Public License": "agpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
    "General Public License as published by the Free Software Foundation": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the terms of the MIT license": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
    "work": "cc0",
}

#: Identifiers that follow "SPDX-License-Identifier:" in source files.
IDENTIFIERS = {
    "MIT": "mit",
    "ISC": "isc",
    "Unlicense": "unlicense",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "MPL-2.0": "mpl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "AGPL-3.0": "agpl",
    "CC0-1.0": "cc0",
}
NOTICES |= {f"SPDX-License-Identifier: {name}": label for name, label in IDENTIFIERS.items()}

#: Creative Commons licences by the conditions in their names.
CONDITIONS = {
    "Attribution": "cc-by",
    "Attribution-ShareAlike": "cc-by-sa",
    "Attribution-NonCommercial": "cc-by-nc",
    "Attribution-NoDerivatives": "cc-by-nd",
    "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
}
NOTICES |= {f"Creative Commons {name} {v}": label for name, label in CONDITIONS.items() for v in ("2.0", "2.5", "3.0", "4.0")}


#: Words that make a licence another one, by what they say.
_DECIDING = {
    hash_word(word): term
    for term, words in {
        "lesser": ["lesser"],
        "affero": ["affero"],
        "noncommercial": ["noncommercial", "commercial"],
        "sharealike": ["sharealike", "alike"],
        "noderivatives": ["noderivatives", "noderivs", "derivatives", "derivs"],
    }.items()
    for word in words
}
_GNU, _LIBRARY, _VERSION = map(hash_word, ["gnu", "library", "version"])
_NUMBERS = {hash_word(str(n)) for n in range(1, 10)}


def _terms(words: list[int]) -> set[str]:
    """What the deciding words among these say; the Lesser licence was once
    called the GNU Library General Public License."""
    terms = {_DECIDING[w] for w in words if w in _DECIDING}
    return terms | {"lesser"} if (_GNU, _LIBRARY) in zip(words, words[1:], strict=False) else terms


def _versions(words: list[int]) -> set[int]:
    return {b for a, b in zip(words, words[1:], strict=False) if a == _VERSION and b in _NUMBERS}


class Span(NamedTuple):
    label: str
    first_word: int
    n_words: int
    coverage: float
    phrase: bool


_NO_WORDS = np.zeros(0, np.uint64)


class NoticeAutomaton:
    """Generalised suffix automaton over the words of phrases and notices."""

    def __init__(
        self, phrases: Mapping[str, str], notices: Mapping[str, str], coverage: float, min_match: int = 3, max_gap: int = 8
    ):
        texts = [*phrases, *notices]
        words = split_words(texts, ALPHANUMERIC, fold_case=True)
        self.vocabulary = np.unique(words.hashes)
        ids = np.searchsorted(self.vocabulary, words.hashes).tolist()
        self.templates = [ids[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
        self.labels = [*phrases.values(), *notices.values()]
        own = [words.hashes[a:b].tolist() for a, b in zip(words.first, words.first[1:], strict=False)]
        self.terms, self.versions = [_terms(w) for w in own], [_versions(w) for w in own]
        self.n_phrases, self.coverage, self.min_match, self.max_gap = len(phrases), coverage, min_match, max_gap
        self.shortest = min([min_match, *map(len, self.templates[: self.n_phrases])])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for template in self.templates:
            last = 0
            for word in template:
                last = self._extend(last, word)
        # Where the runs of each state end in notices, and the phrases that end them.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.next]
        self.phrases: list[list[int]] = [[] for _ in self.next]
        for t, template in enumerate(self.templates):
            state = 0
            for end, word in enumerate(template, 1):
                state = self.next[state][word]
                self.ends[state].add((t, end))
            if t < self.n_phrases:
                self.phrases[state].append(t)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in order:
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]
        for state in reversed(order):
            self.ends[self.link[state]] |= self.ends[state]

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that state ``last`` stands for."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, word, known)
        return state

    def _new(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        short = self._new(dict(self.next[known]), self.length[last] + 1)
        self.link[short], self.link[known] = self.link[known], short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def _decides(self, t: int, text: np.ndarray, first: int, last: int) -> bool:
        """Whether the deciding words from ``first`` to ``last`` are the template's.
        The version may also follow shortly after."""
        words = text[first:last].tolist()
        if self.terms[t] != _terms(words):
            return False
        stated = _versions(text[first : last + 1].tolist()) or _versions(text[first : last + self.max_gap].tolist())
        return not self.versions[t] or not self.versions[t].isdisjoint(stated or words)

    def find(self, runs: list[tuple[int, list[int]]], text: np.ndarray = _NO_WORDS) -> list[Span]:
        """Phrases and notices in a text, given its runs of known words as
        (position, words) and the hashes of all its words."""
        spans, chains = [], {}

        def close(t: int) -> None:
            first, last, covered, _ = chains.pop(t)
            share = covered / len(self.templates[t])
            if share >= self.coverage and self._decides(t, text, first, last):
                spans.append(Span(self.labels[t], first, last - first, share, False))

        for begin, words in runs:
            matches = list(self.statistics(words))
            for i, (state, length) in enumerate(matches):
                for t in self.phrases[state]:
                    size = len(self.templates[t])
                    if size <= length:
                        spans.append(Span(self.labels[t], begin + i + 1 - size, size, 1.0, True))
                if length < self.min_match or i + 1 < len(matches) and matches[i + 1][1] > length:
                    continue
                last = begin + i + 1
                for t, end in sorted(self.ends[state]):
                    if t < self.n_phrases:
                        continue
                    first, stop, covered, reached = chains.get(t, (0, 0, 0, 0))
                    new = min(length, end - reached)
                    # A match that covers as much alone starts anew: what stood before is another notice's.
                    if covered and new > 0 and last - new - stop <= self.max_gap and length < covered + new:
                        chains[t] = (first, last, covered + new, end)
                    elif not covered or last > stop:
                        if covered:
                            close(t)
                        chains[t] = (last - length, last, length, end)
        for t in list(chains):
            close(t)
        return spans


def find_notices(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    coverage: float = 0.8,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``spans``, the phrases
    and notices found in its whole text with their labels, first words, lengths
    and the share of the template they cover.  A null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = NoticeAutomaton(phrases, notices, coverage)
        for batch in sliced(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            ids = np.searchsorted(automaton.vocabulary, words.hashes)
            ids[ids == len(automaton.vocabulary)] = 0
            known = np.concatenate([[False], automaton.vocabulary[ids] == words.hashes, [False]])
            # Runs of known words, cut where a text begins.
            opens = known[1:] & ~known[:-1]
            opens[words.first[:-1]] = known[words.first[:-1] + 1]
            closes = known[:-1] & ~known[1:]
            closes[words.first[1:]] = known[words.first[1:]]
            begins, ends = np.flatnonzero(opens), np.flatnonzero(closes)
            long = ends - begins >= automaton.shortest
            begins, ends = begins[long], ends[long]
            bounds = np.searchsorted(begins, words.first)
            found: list[list[dict]] = []
            for doc, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                first, text = words.first[doc], words.hashes[words.first[doc] : words.first[doc + 1]]
                runs = [(int(s - first), ids[s:e].tolist()) for s, e in zip(begins[a:b], ends[a:b], strict=True)]
                found.append([s._asdict() for s in automaton.find(runs, text)] if runs else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(found, _SPANS)],
                ["doc_id", "n_words", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan,
        "doc_id long, n_words long, spans array<struct<label: string, first_word: long, n_words: long, "
        "coverage: double, phrase: boolean>>",
    )


_SPANS = pa.list_(
    pa.struct(
        {"label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64(), "coverage": pa.float64(), "phrase": pa.bool_()}
    )
)


def license_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences of all documents: places of the phrases, labels of the
    phrases alone and of all notices, and the best coverage as ``score``."""
    base = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(base, lambda s: s["first_word"])
    return find_notices(read(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
