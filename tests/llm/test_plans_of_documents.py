"""Sharding, packing and token sequences: laws, optimum and exact round trips."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglake.llm import packing, sequences, sharding, storage
from loglake.llm.tokens import encoder


def test_new_shard_only_takes_and_weights_count(spark):
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    rows = spark.range(20_000).select(
        sharding.shard_of(F.col("id"), weights).alias("a"),
        sharding.shard_of(F.col("id"), weights | {3: 1.0}).alias("b"),
    ).collect()
    assert all(r.b in (r.a, 3) for r in rows)
    shares = np.bincount([r.a for r in rows]) / len(rows)
    assert np.allclose(shares, [0.25, 0.25, 0.5], atol=0.02)
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), {0: 0.0})


def test_numbers_are_gapless_in_every_group(spark):
    rows = spark.range(0, 1000, 1, 7).select("id", (F.col("id") % 3).alias("g"))
    got = storage.numbered(rows, "g").collect()
    for g in range(3):
        assert sorted(r.slot for r in got if r.g == g) == list(range(sum(r.g == g for r in got)))


def test_boundaries_are_optimal():
    counts = {1: 5, 3: 2, 4: 7, 9: 1, 10: 4, 12: 2}

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in counts.items())

    for k in range(1, 7):
        best = min(padded([*c, 12]) for c in itertools.combinations([1, 3, 4, 9, 10], k - 1))
        assert padded(packing.best_boundaries(counts, k)) == best
    assert packing.best_boundaries({}, 3) == []


def test_packing_keeps_every_token_within_the_budget(odd_docs, no_docs):
    rows = packing.pack(odd_docs, F.octet_length("text") + 1, 100, 4, 256).collect()
    want = sum(len((r.text or "").encode()) + 1 for r in odd_docs.collect())
    assert sum(r.n_tokens for r in rows) == want
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_tokens
        batches.setdefault((r.bucket, r.batch), []).append(r.padded_tokens)
    assert max(map(sum, batches.values())) <= 256
    assert packing.pack_texts(no_docs).count() == 0


def test_packed_lengths_are_those_of_the_encoded_texts(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = encoder(path).tokenizer
    want = sorted(((r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1) for r in odd_docs.collect()), key=repr)
    assert sorted(map(tuple, packing.count_tokens(odd_docs, path).collect()), key=repr) == want
    packed = packing.pack_texts(odd_docs, path).groupBy().sum("n_tokens").first()[0]
    assert packed == sum(n for _, n in want)


def test_sequences_round_trip(odd_docs, no_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"file://{tmp_path}/odd"
    got = sequences.read_documents(sequences.write_sequences(odd_docs, folder, path, length=64), folder).collect()
    tokenizer = encoder(path).tokenizer
    want = []
    for r in odd_docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((r.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=repr) == sorted(want, key=repr)
    rows = []
    for file in sorted((tmp_path / "odd").iterdir()):
        n_rows = sum(pa.ipc.open_file(pa.memory_map(str(file))).get_batch(i).num_rows
                     for i in range(pa.ipc.open_file(pa.memory_map(str(file))).num_record_batches))
        rows.append(np.concatenate([ids[mask] for ids, mask in (sequences.read_sequence(str(file), i) for i in range(n_rows))]))
    rows = np.concatenate(rows).astype("<u4")
    assert all(zlib.crc32(rows[r.start : r.start + r.n_tokens].tobytes()) == r.ids_crc32 for r in got)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    empty = f"file://{tmp_path}/none"
    assert sequences.read_documents(sequences.write_sequences(no_docs, empty, path), empty).count() == 0
