"""How far the sources of a language differ in their words, from run-length columns.

Each source has a column of term counts, one for every term of its language.  Terms are
placed so that those with equal counts lie together: first those led by the same source,
then those with the same count there, then those with the same counts everywhere.  Most
terms are rare, so a column is a few long runs of equal counts.  Two columns are compared
run by run: the difference is worked out once where their runs overlap and multiplied by
the length of the overlap.

Columns are cut into blocks of terms and sources into tiles, and a task compares the
sources of two tiles over one block, so no task holds a whole language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import numbered, read, stored
from loglake.llm.words import sliced, split_words

#: Bytes of a term: ASCII letters and every non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A term is kept if so many documents of its language hold it.
LEAST_DOCUMENTS = 10
SCALE = 1_000_000_000
#: Terms of a block and sources of a tile.
BLOCK_TERMS, TILE_SOURCES = 1 << 14, 128
#: The column of a whole language, in place of a source's number.
WHOLE = -1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents holding it, by group (``lang``,
    ``source``) within a few megabytes of text."""
    for batch in sliced(batches):
        groups = batch.select(["lang", "source"]).to_pylist()
        names = sorted({(g["lang"], g["source"]) for g in groups})
        number = {name: i for i, name in enumerate(names)}
        group = np.array([number[g["lang"], g["source"]] for g in groups])
        words = split_words(batch.column("text"), LETTERS, fold_case=True)
        text = np.repeat(np.arange(len(batch)), np.diff(words.first))
        _, example, term = np.unique(words.hashes, return_index=True, return_inverse=True)
        size = max(1, len(example))
        keys, which, n = np.unique(group[text] * size + term, return_inverse=True, return_counts=True)
        held = np.unique(text * size + term)
        docs = np.bincount(np.searchsorted(keys, group[held // size] * size + held % size), minlength=len(keys))
        raw = words.data.tobytes()
        spans = zip(words.starts[example].tolist(), words.ends[example].tolist(), strict=True)
        terms = pa.array([raw[a:b].lower() for a, b in spans], pa.binary()).cast(pa.string())
        lang, source = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        owner = pa.array(keys // size)
        yield pa.RecordBatch.from_arrays(
            [lang.take(owner), source.take(owner), terms.take(pa.array(keys % size)), pa.array(n), pa.array(docs)],
            ["lang", "source", "term", "n", "docs"],
        )


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Smoothed share of each count in billionths, rounded down, plus one.
    ``total`` holds all counts and twice the number of terms."""
    if not len(counts) or int(counts.max()) < 2**63 // SCALE - 2:
        return 1 + SCALE * (counts + 2) // total
    return np.array([1 + SCALE * (int(c) + 2) // total for c in counts], np.int64)


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of shares over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


class Column:
    """Runs of equal counts: run ``i`` ends before place ``ends[i]`` and has
    share ``shares[i]``."""

    def __init__(self, places: np.ndarray, counts: np.ndarray, size: int, total: int):
        # Places without a count form runs of zeros between the others.
        edges = np.unique(np.concatenate([[0], places, places + 1, [size]]))
        edges = edges[edges <= size]
        filled = np.zeros(len(edges) - 1, np.int64)
        filled[np.searchsorted(edges, places)] = counts
        last = np.flatnonzero(np.append(filled[1:] != filled[:-1], [True] * (len(filled) > 0)))
        self.ends = edges[1:][last]
        self.counts = filled[last]
        self.shares = shares(self.counts, total)


def overlaps(a: Column, b: Column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each overlap of runs ends, and the run of either column there."""
    ends = np.union1d(a.ends, b.ends)
    return ends, np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)


def divergence(a: Column, b: Column) -> int:
    """Sum of the differences of two columns over all terms."""
    ends, i, j = overlaps(a, b)
    return int((difference(a.shares[i], b.shares[j]) * np.diff(ends, prepend=0)).sum())


def _typical(own: Column, whole: Column, top: int) -> list[tuple[int, int, int]]:
    """(first place, last place, difference) of the overlaps that hold the ``top`` terms
    which a source has more often than its language, and all that tie with them."""
    ends, i, j = overlaps(own, whole)
    more = np.flatnonzero((own.counts[i] > 0) & (own.shares[i] > whole.shares[j]))
    values = difference(own.shares[i[more]], whole.shares[j[more]])
    starts = np.concatenate([[0], ends])[more]
    order = np.argsort(-values, kind="stable")
    reached = np.cumsum((ends[more] - starts)[order])
    if len(order):
        least = values[order[min(int(np.searchsorted(reached, top)), len(order) - 1)]]
        order = order[values[order] >= least]
    return [(int(starts[k]), int(ends[more[k]]) - 1, int(values[k])) for k in order]


COMPARED = "lang string, a long, b long, first long, last long, value long"


def _compare(top: int, block_terms: int, tile_sources: int):
    def run(rows: pa.Table) -> pa.Table:
        """Compare the sources of two tiles over one block of terms."""
        lang, start = rows.column("lang")[0].as_py(), rows.column("block")[0].as_py() * block_terms
        source, place, n, total, size = (rows.column(c).to_numpy() for c in ("source", "place", "n", "total", "size"))
        order = np.lexsort((place, source))
        source, place, n, total, size = (x[order] for x in (source, place, n, total, size))
        columns = {}
        for lo, hi in zip(*(np.searchsorted(source, np.unique(source), side=s) for s in ("left", "right")), strict=True):
            # The first row of a source, at place -1, has its total alone.
            columns[int(source[lo])] = Column(place[lo + 1 : hi], n[lo + 1 : hi], int(size[lo]), int(total[lo]))
        whole = columns.pop(WHOLE, None)
        tiles = sorted({s // tile_sources for s in columns})
        if whole is None:
            pairs = product(*([s for s in columns if s // tile_sources == t] for t in tiles)) if len(tiles) == 2 else ()
        else:
            pairs = combinations(columns, 2)
        out = [(a, b, None, None, divergence(columns[a], columns[b])) for a, b in pairs]
        if whole is not None:
            for a, own in columns.items():
                out += [(a, None, start + x, start + y, f) for x, y, f in _typical(own, whole, top)]
        found = list(zip(*out, strict=True)) if out else [()] * 5
        return pa.table([pa.array([lang] * len(out), pa.string()), *[pa.array(c, pa.int64()) for c in found]],
                        names=["lang", "a", "b", "first", "last", "value"])

    return run


def _placed_terms(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """``kept`` terms with their ``place`` in their language's columns."""
    lead = F.max(F.struct("n", "source"))
    looks = counts.groupBy("lang", "term").agg(lead.alias("lead"), F.bit_xor(F.xxhash64("source", "n")).alias("look"))
    order = ["lang", F.col("lead.source"), F.col("lead.n"), "look", "term"]
    terms = stored(kept.join(looks, ["lang", "term"]), "terms")
    ordered = terms.repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "term", "n")
    return stored(numbered(ordered, "lang", name="place"), "placed_terms")


def compare_sources(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top: int = 10,
    block_terms: int = BLOCK_TERMS,
    tile_sources: int = TILE_SOURCES,
) -> DataFrame:
    """How each source (``source``) of a language (``lang``) differs from the others.

    One row for every two sources (``part`` 'pair', ``item`` the other source) with the sum
    of their differences over the terms that at least ``least_documents`` documents of the
    language hold; and one for each of the ``top`` terms that mark a source most (``part``
    'term', ``item`` the term) with the term's difference from the language.  ``rank`` counts
    from 1 for each source and part, largest ``value`` first, equal ones by ``item``.

    Null texts, languages and sources count as empty texts.  Sources without any term are
    compared like others; repeated rows count each.  A language with no kept term has pairs
    of value 0 and no terms.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = numbered(rows.select("lang", "source").distinct(), "lang", name="number")
    names = stored(names, "sources")
    found = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    found = stored(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")

    common = found.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(common.where(F.col("docs") >= least_documents).select("lang", "term", "n"), "kept_terms")
    counts = found.join(kept.select("lang", "term"), ["lang", "term"]).join(names, ["lang", "source"])
    counts = stored(counts.select("lang", "term", F.col("number").alias("source"), "n"), "kept_counts")
    placed = _placed_terms(counts, kept)

    # Every column begins with a row that has its total, also columns without counts.
    languages = placed.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n"))
    heads = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    heads = names.select("lang", F.col("number").alias("source")).join(heads, ["lang", "source"], "left")
    heads = heads.union(names.select("lang", F.lit(WHOLE).cast("long"), F.lit(0).cast("long")).distinct())
    heads = heads.join(languages.select("lang", "terms", F.col("n").alias("all")), "lang", "left").na.fill(0)
    n = F.when(F.col("source") == WHOLE, F.col("all")).otherwise(F.col("n"))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("terms") / block_terms) - 1, F.lit(0))))
    heads = heads.select("lang", "source", "terms", (n + 2 * F.col("terms")).alias("total"), block.alias("block"))
    size = F.least(F.lit(block_terms), F.col("terms") - F.col("block") * block_terms)
    heads = heads.select("lang", "block", "source", F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("n"),
                         F.greatest("total", F.lit(1)).alias("total"), size.alias("size"))
    cells = counts.join(placed.select("lang", "term", "place"), ["lang", "term"]).select("lang", "source", "place", "n")
    cells = cells.union(placed.select("lang", F.lit(WHOLE).cast("long"), "place", "n"))
    zero = F.lit(0).cast("long")
    cells = cells.select("lang", F.floor(F.col("place") / block_terms).alias("block"), "source",
                         (F.col("place") % block_terms).alias("place"), "n", zero.alias("total"), zero.alias("size"))

    # Tile i meets every tile; the whole language meets each tile where that meets itself.
    tiles = names.groupBy("lang").agg((F.floor(F.max("number") / tile_sources)).alias("last_tile"))
    own, other = F.floor(F.col("source") / tile_sources), F.explode(F.sequence(zero, F.col("last_tile")))
    sent = heads.union(cells).join(tiles, "lang").withColumn("own", own).withColumn("other", other)
    sent = sent.withColumn("own", F.when(F.col("source") == WHOLE, F.col("other")).otherwise(F.col("own")))
    sent = sent.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    compared = stored(sent.groupBy("lang", "block", "low", "high").applyInArrow(_compare(top, block_terms, tile_sources), COMPARED), "compared")
    return _ranked(compared, names, placed, top)


def _ranked(compared: DataFrame, names: DataFrame, placed: DataFrame, top: int) -> DataFrame:
    sums = compared.where("b is not null").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "b", "a", "value"))
    other = names.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = both.join(other, ["lang", "b"]).select("lang", "a", F.lit("pair").alias("part"), "item", "value")
    spans = compared.where("b is null").select("lang", "a", F.explode(F.sequence("first", "last")).alias("place"), "value")
    terms = spans.join(placed, ["lang", "place"]).select("lang", "a", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "a", "part").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order)
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top)
    ranked = pairs.withColumn("rank", rank).union(terms)
    own = names.select("lang", F.col("number").alias("a"), "source")
    return ranked.join(own, ["lang", "a"]).select("lang", "source", "part", "item", "value", "rank")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sources of all documents compared within each language."""
    return compare_sources(read(spark, root, "documents"))
