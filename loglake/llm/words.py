"""Words of a batch of texts as 64-bit hashes, computed over the whole byte
buffer at once.

A word is a run of bytes of a given class.  Its hash is a polynomial over a
random value per byte, modulo 2**64, mixed at the end; it depends on the
word's bytes alone, so equal words have equal hashes in every task and run.
Work arrays cover ``SEGMENT`` bytes at a time, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 18
#: Bytes of text that a task works on at a time; a longer text comes alone.
SLICE = 1 << 22
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(SEGMENT + 1, _BASE, dtype=np.uint64)) * np.uint64(pow(_BASE, -1, 2**64))
_INVERSES = np.multiply.accumulate(
    np.full(SEGMENT + 1, pow(_BASE, -1, 2**64), dtype=np.uint64)
) * np.uint64(_BASE)

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[_UPPER] = _BYTE_VALUES[_UPPER + 32]

#: Bytes of a word: everything but the space and the control characters 9 to 13.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of a word: digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Hashes of all words in order; text ``i`` has those from ``first[i]`` to
    ``first[i + 1]``.  ``starts`` and ``ends`` are positions in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's offsets; null counts as empty."""
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` has about ``size`` bytes."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where a character begins, or has just ended, that stands for itself: Chinese and
    Japanese ones, and those of Thai, Lao, Burmese and Khmer, are written without blanks.
    All take three bytes."""
    second = np.append(data[1:], np.uint8(0))
    single = (data >= 0xE4) & (data <= 0xE9)  # U+4000 to U+9FFF
    single |= (data == 0xE3) & (second >= 0x81)  # U+3040 to U+3FFF
    single |= (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)  # U+0E00 to U+0EFF
    single |= (data == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))  # U+1000 to U+10BF, U+1780 to U+17FF
    found = np.flatnonzero(single)
    return np.union1d(found, found + 3)


def split_words(
    texts, word_bytes: np.ndarray = NOT_BLANK, fold_case: bool = False, single_characters: bool = False
) -> Words:
    """The words of every text; ``fold_case`` treats A-Z as a-z, and ``single_characters``
    makes each :func:`unspaced` character a word of its own."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = np.union1d(offsets[1:-1], unspaced(data)) if single_characters else offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = hash_runs(data, starts, ends, fold_case)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each run of bytes ``starts[i]:ends[i]``; runs are in order and
    do not overlap."""
    values = _FOLDED if fold_case else _BYTE_VALUES
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = int(np.searchsorted(ends, lo + SEGMENT, side="right"))
        if j <= i:
            hashes[i] = _long_run(data[lo : ends[i]], values)
            i += 1
            continue
        sums = np.zeros(ends[j - 1] - lo + 1, dtype=np.uint64)
        np.cumsum(values[data[lo : ends[j - 1]]] * _POWERS[: len(sums) - 1], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * _INVERSES[starts[i:j] - lo]
        i = j
    return mix(hashes)


def _long_run(data: np.ndarray, values: np.ndarray) -> int:
    total = 0
    for at in range(0, len(data), SEGMENT):
        part = data[at : at + SEGMENT]
        total += int((values[part] * _POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return total % 2**64


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` consecutive words, in order."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + count]) * np.uint64(_BASE)
    return out


def hash_word(word: str) -> int:
    """The hash that ``split_words`` gives this word."""
    return int(split_words([word], np.ones(256, dtype=bool)).hashes[0])
