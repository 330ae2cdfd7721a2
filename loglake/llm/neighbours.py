"""Nearest neighbours by navigable small-world graphs, one for each shard of vectors.

A graph has levels: all vectors lie on the lowest one, and each level above has a
sixteenth of them.  Every vector is linked to a few near ones in different directions.
A search starts on the highest level, which is small enough to look at whole, and follows
links towards the query, level by level.  The graphs are stored as flat arrays, a
row for each shard, and searched in parallel; the results of all shards are merged.

Many vectors are inserted, and many queries searched, at a time: each step moves all
of them along by one numpy operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import read, stored

#: Links of a vector on each level.
LINKS = 24
#: Each level has this part of the vectors of the level below.
FAN = 16
#: The highest level has at most so many vectors.
TOP_LEVEL = 64
#: Vectors kept in sight while looking for the links of a new one, and for neighbours.
BUILD_WIDTH, SEARCH_WIDTH = 64, 240
#: Vectors inserted or searched for at a time.
TOGETHER = 512
#: Different vectors of a shard: what one task holds.
SHARD_VECTORS = 10_000
#: Queries that meet a shard in one task.
QUERY_BLOCK = 20_000


def _distances(vectors: np.ndarray, queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its row of ``found`` vectors."""
    return np.square(vectors[found] - queries[:, None, :]).sum(axis=2)


def _diverse(vectors: np.ndarray, near: np.ndarray, far: np.ndarray, keep: int) -> np.ndarray:
    """For each row of candidates ``near`` (nearest first, ``far`` their distances,
    infinite for none) the ``keep`` best links, -1 for none.

    A candidate is passed over while one already chosen is nearer to it than the
    vector itself; free places then go to the nearest of those passed over.
    """
    rows, width = near.shape
    among = vectors[near]
    square = np.square(among).sum(axis=2)
    between = square[:, :, None] + square[:, None, :] - 2 * among @ among.transpose(0, 2, 1)
    chosen = np.zeros((rows, width), bool)
    count = np.zeros(rows, np.int64)
    for k in range(width):
        nearest = np.where(chosen, between[:, :, k], np.inf).min(axis=1)
        chosen[:, k] = (far[:, k] < np.inf) & (count < keep) & (far[:, k] < nearest)
        count += chosen[:, k]
    order = np.argsort(np.where(chosen, 0, 1) + np.where(far < np.inf, 0, 2), axis=1, kind="stable")[:, :keep]
    links = np.full((rows, keep), -1, np.int64)
    links[:, : order.shape[1]] = np.where(
        np.take_along_axis(far, order, axis=1) < np.inf, np.take_along_axis(near, order, axis=1), -1
    )
    return links


def _nearest_first(found: np.ndarray, far: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(far, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(found, order, axis=1), np.take_along_axis(far, order, axis=1)


class SmallWorld:
    """A graph over ``vectors`` (different, in random order).  Level ``l`` holds the
    first ``sizes[l]`` of them; ``links[l]`` has a row of neighbours for each, -1 for none."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.sizes = [len(vectors)]
        while self.sizes[-1] > TOP_LEVEL:
            self.sizes.append(-(-self.sizes[-1] // FAN))
        if links is None:
            self.links = [np.full((n, LINKS), -1, np.int32) for n in self.sizes]
            self._insert_all()
        else:
            self.links = links

    def _insert_all(self) -> None:
        done = self.sizes[-1]
        for level in range(len(self.sizes)):
            self._link(level, 0, done, np.zeros((done, 0), np.int64), np.zeros((done, 0), np.float32))
        while done < len(self.vectors):
            # Never more new vectors than the graph has, nor any of different levels.
            end = min([2 * done, done + TOGETHER, *[n for n in self.sizes if n > done]])
            new = self.vectors[done:end]
            seen, far = self._enter(new)
            for level in reversed(range(len(self.sizes) - 1)):
                width = BUILD_WIDTH if self.sizes[level] > done else 1
                seen, far = self._walk(level, new, seen, far, width)
                if self.sizes[level] > done:
                    self._link(level, done, end, seen, far)
            done = end

    def _enter(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.broadcast_to(np.arange(self.sizes[-1]), (len(queries), self.sizes[-1]))
        return _nearest_first(found, _distances(self.vectors, queries, found), self.sizes[-1])

    def _walk(
        self, level: int, queries: np.ndarray, found: np.ndarray, far: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of ``level`` from ``found`` until none of the ``width``
        nearest vectors of a query leads to a nearer one."""
        links = self.links[level]
        seen = np.zeros((len(queries), len(links)), bool)
        np.put_along_axis(seen, found, True, axis=1)
        found, far = found[:, :width], far[:, :width]
        if found.shape[1] < width:
            gap = ((0, 0), (0, width - found.shape[1]))
            found, far = np.pad(found, gap), np.pad(far, gap, constant_values=np.inf)
        found, far, left = found.copy(), far.copy(), far < np.inf
        active = np.flatnonzero(left.any(axis=1))
        steps = min(4, width)
        while len(active):
            # The nearest vectors whose links were not followed yet.
            ahead = np.argsort(np.where(left[active], far[active], np.inf), axis=1, kind="stable")[:, :steps]
            follow = np.take_along_axis(left[active], ahead, axis=1)
            left[active[:, None], ahead] = False
            next_ = links[found[active[:, None], ahead]]
            next_ = np.where(follow[:, :, None], next_, -1).reshape(len(active), -1)
            new = (next_ >= 0) & ~seen[active[:, None], next_]
            # Two vectors may lead to the same one: count it once.
            ranked = np.argsort(next_, axis=1, kind="stable")
            ordered = np.take_along_axis(next_, ranked, axis=1)
            again = np.zeros_like(new)
            np.put_along_axis(again, ranked[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
            new &= ~again
            row, column = np.nonzero(new)
            seen[active[row], next_[row, column]] = True
            away = np.full(next_.shape, np.inf, np.float32)
            away[row, column] = np.square(self.vectors[next_[row, column]] - queries[active[row]]).sum(axis=1)
            both = np.concatenate([far[active], away], axis=1)
            order = np.argsort(both, axis=1, kind="stable")[:, :width]
            far[active] = np.take_along_axis(both, order, axis=1)
            found[active] = np.take_along_axis(np.concatenate([found[active], next_], axis=1), order, axis=1)
            left[active] = np.take_along_axis(np.concatenate([left[active], new], axis=1), order, axis=1)
            left &= far < np.inf
            active = active[left[active].any(axis=1)]
        return found, far

    def _link(self, level: int, start: int, end: int, found: np.ndarray, far: np.ndarray) -> None:
        """Link the vectors from ``start`` to ``end`` with those found near them and
        with each other, in both directions."""
        new = self.vectors[start:end]
        own = np.arange(start, end)
        fellows = np.broadcast_to(own, (len(new), len(new)))
        between = np.square(new).sum(axis=1)
        between = np.maximum(between[:, None] + between[None, :] - 2 * new @ new.T, 0)
        np.fill_diagonal(between, np.inf)
        near, away = _nearest_first(fellows, between, BUILD_WIDTH)
        near, away = np.concatenate([found, near], axis=1), np.concatenate([far, away], axis=1)
        near, away = _nearest_first(near, away, BUILD_WIDTH)
        links = self.links[level]
        links[start:end] = _diverse(self.vectors, near, away, LINKS)
        # The way back: each vector chooses anew among its links and those who chose it.
        source, place = np.nonzero(links[start:end] >= 0)
        target = links[start + source, place]
        order = np.lexsort((np.square(new[source] - self.vectors[target]).sum(axis=1), target))
        source, target = source[order] + start, target[order]
        heads, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        for at in range(0, len(heads), TOGETHER):
            chosen = heads[at : at + TOGETHER]
            lo = first[at]
            hi = first[at + TOGETHER] if at + TOGETHER < len(heads) else len(target)
            back = np.full((len(chosen), LINKS), -1, np.int64)
            some = np.flatnonzero(rank[lo:hi] < LINKS) + lo
            back[np.searchsorted(chosen, target[some]), rank[some]] = source[some]
            back[(back[:, :, None] == links[chosen][:, None, :]).any(axis=2)] = -1
            near = np.concatenate([links[chosen], back], axis=1)
            away = np.where(near >= 0, _distances(self.vectors, self.vectors[chosen], near), np.inf)
            near, away = _nearest_first(near, away, 2 * LINKS)
            links[chosen] = _diverse(self.vectors, near, away, LINKS)

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Up to ``SEARCH_WIDTH`` near vectors of each query, -1 for none."""
        out = np.full((len(queries), max(SEARCH_WIDTH, TOP_LEVEL)), -1, np.int64)
        for at in range(0, len(queries), TOGETHER):
            part = queries[at : at + TOGETHER].astype(np.float32)
            found, far = self._enter(part)
            for level in reversed(range(len(self.sizes) - 1)):
                found, far = self._walk(level, part, found, far, SEARCH_WIDTH if level == 0 else TOP_LEVEL)
            out[at : at + len(part), : found.shape[1]] = np.where(far < np.inf, found, -1)
        return out


GRAPHS = "shard int, dims int, ids array<array<long>>, vectors array<double>, links array<int>"


def _build(rows: pa.Table) -> pa.Table:
    """The graph of one shard as a row of flat arrays."""
    dims = rows.column("dims")[0].as_py()
    order = np.random.default_rng(len(rows)).permutation(len(rows))
    rows = rows.sort_by("key").take(pa.array(order))
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
    graph = SmallWorld(vectors)
    flat = np.concatenate([level.ravel() for level in graph.links])
    return pa.table({
        "shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()),
        "dims": pa.array([dims], pa.int32()),
        "ids": pa.array([rows.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "vectors": pa.array([vectors.ravel()], pa.list_(pa.float64())),
        "links": pa.array([flat], pa.list_(pa.int32())),
    })


def _open(row: pa.Table) -> tuple[SmallWorld, np.ndarray, pa.ListArray]:
    """Graph, vectors and row ids of a stored shard."""
    flat = {c: row.column(c).combine_chunks().flatten() for c in ("ids", "vectors", "links")}
    vectors = flat["vectors"].to_numpy().reshape(-1, row.column("dims")[0].as_py())
    graph, links, at = SmallWorld(vectors, []), flat["links"].to_numpy(), 0
    for n in graph.sizes:
        graph.links.append(links[at : at + n * LINKS].reshape(n, LINKS))
        at += n * LINKS
    return graph, vectors, flat["ids"]


def index_vectors(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Stored graphs over ``vectors`` (``vec_id``, ``vector``).

    Rows with equal vectors are one vector of the graph, which carries the ``copies``
    smallest of their ids: a search for fewer neighbours can return no others.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    least = vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= copies)
    distinct = least.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(distinct.withColumn("key", F.xxhash64("vector")), "vectors")
    shards = max(1, -(-distinct.count() // shard_vectors))
    placed = distinct.select(
        F.pmod("key", F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("dims"), "key", "ids", "vector"
    )
    return stored(placed.groupBy("shard", "dims").applyInArrow(_build, GRAPHS), "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows of
    ``vectors`` found for each row of ``queries`` (both ``vec_id``, ``embedding``).

    The score is the Euclidean distance of the vectors as given; equal ones are ordered by
    ``vec_id``.  A query does not find rows with its own ``vec_id``.  Rows take no
    part if the id or the vector is null, or the vector is empty, zero or holds null or
    non-finite numbers.  Vectors meet only those of their own length.  Repeated rows count once.
    """
    graphs = index_vectors(_usable(vectors), k + 1, shard_vectors)
    asked = _usable(queries)
    # Every query meets every shard, in blocks that bound what a task holds.
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    shards = graphs.select(F.col("shard").alias("at"), F.col("dims").alias("length"))
    to_search = asked.select("vec_id", "vector", block).join(shards, F.size("vector") == F.col("length"))
    in_blocks = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(graph) and len(block):
            world, points, ids = _open(graph)
            wanted = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
            for query_id, query, found in zip(block.column("vec_id").to_pylist(), wanted, world.search(wanted), strict=True):
                found = found[found >= 0]
                exact = np.sqrt(np.square(points[found] - query).sum(axis=1))
                hits: list[tuple[float, int]] = []
                for i in np.argsort(exact, kind="stable").tolist():
                    if len(hits) >= k and exact[i] > hits[-1][0]:
                        break
                    hits += [(float(exact[i]), v) for v in ids[int(found[i])].as_py() if v != query_id]
                out += [(query_id, v, score) for score, v in sorted(hits)[:k]]
        query, vec, score = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({
            "query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())
        })

    met = in_blocks.groupBy("shard", "dims", "block").cogroup(to_search.groupBy("at", "length", "block"))
    found = met.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _usable(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest rows for every hundredth row of the embeddings."""
    rows = read(spark, root, "embeddings")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
