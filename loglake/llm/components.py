"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``: numbers) its ``node`` and
    ``component``, the smallest node it is connected to.

    Alternating star operations (Kiveris and others, 2014): every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it knows,
    until each component is a star around its smallest node.  The edges never
    grow in number, and no task gathers the neighbours of a node.
    """

    def star(links: DataFrame, larger: bool) -> DataFrame:
        # Rows (u, v) of neighbours; without ``larger`` only the smaller ones of u.
        ways = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            ways = ways.union(links.select("b", "a"))
        least = ways.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        joined = ways.join(least, "u")
        moved = joined.where("v > u") if larger else joined
        own = least.select(F.col("u").alias("a"), F.col("least").alias("b")).where("a > b")
        return moved.select(F.col("v").alias("a"), F.col("least").alias("b")).where("a > b").union(own).distinct()

    def state(links: DataFrame) -> tuple:
        mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
        return tuple(links.agg(F.count("*"), F.sum(mixed)).first())

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, "components")
    before, now = None, state(links)
    while now != before:
        links = stored(star(star(links, True), False), "components")
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of some links, as one link from each node to the smallest
    node of its component: never more links than nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        if (root == before).all() and (root[x] == root[y]).all():
            break
    others = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[others], nodes[root[others]]
