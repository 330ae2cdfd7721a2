"""Texts as token ids of a byte-level BPE vocabulary, encoded piece by piece.

The vocabulary's split pattern never joins a space that is followed by a visible
character to what stands before it.  A text may therefore be cut before every
such space and its pieces encoded on their own: the ids are those of the whole
text.  Pieces repeat, so each distinct one is encoded once while it is remembered.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

from loglake.llm.words import hash_runs, text_bytes

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

#: First bytes of visible characters.  Those of non-ASCII characters that may be
#: blanks are left out: a text need not be cut there.
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class PieceEncoder:
    """Encodes texts with the tokenizer stored at ``path``, appending token
    ``end`` to each; remembers about ``memory`` pieces."""

    def __init__(self, path: str, end: int = 0, memory: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.end = np.array([end], self.dtype)
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        # Piece keys[i] has the ids pool[begins[i] : begins[i] + sizes[i]].
        self.keys = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.pool = self.end

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins in it
        (one more entry: the total).  A null text counts as empty."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[: len(data) - 1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]] if len(data) else False
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, example, which = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        self._learn(keys, data, starts[example], ends[example])
        at = np.searchsorted(self.keys, keys)
        # After the last piece of each text comes the end token, at pool[0].
        stops = np.searchsorted(starts, offsets[1:])
        begins = np.insert(self.begins[at][which], stops, 0)
        sizes = np.insert(self.sizes[at][which], stops, 1)
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.keys) + len(keys) > self.memory:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for own in encoded for i in own), self.dtype, int(sizes.sum()))
        begins = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, ids])
        merged = np.concatenate([self.keys, keys[new]])
        order = np.argsort(merged, kind="stable")
        self.keys = merged[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]


@cache
def encoder(path: str, end: int = 0) -> PieceEncoder:
    """One encoder per process, vocabulary and end token."""
    return PieceEncoder(path, end)
