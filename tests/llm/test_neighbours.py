"""Small-world search against looking at every vector."""

import math

import numpy as np

from loglake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score int"


def by_hand(rows, query_ids, k):
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    points = {i: np.array(v, np.float32).astype(np.float64) for i, v in usable.items()}
    out = {}
    for q in query_ids:
        if q in points:
            others = [(float(np.sqrt(((points[q] - p) ** 2).sum())), i) for i, p in points.items()
                      if i != q and len(p) == len(points[q])]
            out[q] = [(i, d) for d, i in sorted(others)[:k]]
    return out


def found_by(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def same(got, want):
    assert got.keys() == {q for q, hits in want.items() if hits}
    for q, hits in got.items():
        assert [i for i, _ in hits] == [i for i, _ in want[q]]
        assert np.allclose([d for _, d in hits], [d for _, d in want[q]], rtol=1e-12, atol=0)


def test_odd_vectors_copies_and_ties(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(0, 60, 2)]  # many copies
    rows += [(101, [3.0]), (103, [5.0]), (105, None), (107, []), (109, [0.0, 0.0]), (111, [1.0, None])]
    rows += [(113, [float("nan"), 1.0]), (115, [float("inf"), 1.0]), (None, [1.0, 1.0]), (117, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows + rows[:3]], SCHEMA)
    want = by_hand(rows, [i for i, _ in rows if i is not None], 10)
    same(found_by(neighbours.nearest(df, df)), want)
    same(found_by(neighbours.nearest(df, df, shard_vectors=2)), want)
    assert neighbours.nearest(df.where("false"), df).count() == 0
    assert neighbours.nearest(df, df.where("false")).count() == 0


def test_recall_and_blocks_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 24)) * 3
    points = centres[rng.integers(20, size=3000)] + rng.normal(size=(3000, 24))
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = df.where("vec_id % 15 = 0")
    want = by_hand(rows, range(0, 3000, 15), 10)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 70)
    got = found_by(neighbours.nearest(df, queries, shard_vectors=1200))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.97 * 10 * len(want)
    assert all(d == sorted(d) for d in ([d for _, d in hits] for hits in got.values()))


def test_links_lead_to_nearly_every_vector():
    graph = neighbours.SmallWorld(np.random.default_rng(2).normal(size=(2000, 8)))
    reached, ahead = set(range(graph.sizes[1])), list(range(graph.sizes[1]))
    while ahead:
        new = {int(i) for i in graph.links[0][ahead.pop()] if i >= 0} - reached
        reached |= new
        ahead += new
    assert len(reached) >= 1990
