"""Documents whose text statistics are unusual for their language and source.

Fixed base rules reject very short and very repetitive texts.  The others are
compared with their peers: for every (language, source) group the minimum
covariance determinant estimate gives the centre and covariance of the most
concentrated three quarters of the group, and a document too far from that
centre in Mahalanobis distance is rejected.

The estimate is searched from several starts.  Each step takes the rows nearest to
the last estimate; it goes on while the determinant falls, and the smallest one wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import read, stored
from loglake.llm.words import sequences, sliced, split_words

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct"]

#: The statistic vector, and the least standard deviation each part is given:
#: a statistic that is constant among peers must not reject on a trifle.
STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "ln(n_distinct / n_words)": 0.1,
    "ln(1 + n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
BINS_PER_UNIT = 16
#: A determinant that falls by less than this share has stopped falling.
LEAST_GAIN = 1e-6
ESTIMATE = ["lang", "source", "start", "centre", "inverse", "wide_inverse", "spread", "moving"]
_ESTIMATE_TYPES = ["string", "string", "int", *["array<double>"] * 3, "double", "boolean"]


def text_counts(text: str, hashes: np.ndarray) -> tuple[int, ...]:
    """``COUNTS`` of one text, given the hashes of its words."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = sequences(hashes, 3)
    repeated = 0
    if len(windows):
        _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
        inside = np.zeros(len(hashes), dtype=bool)
        for k in range(3):
            inside[k : k + len(windows)] |= sizes[group] > 1
        repeated = int(inside.sum())
    return (
        len(hashes),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(np.unique(hashes)),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = split_words(batch.column("text"))
        rows = [
            text_counts(text or "", words.hashes[words.first[i] : words.first[i + 1]])
            for i, text in enumerate(batch.column("text").to_pylist())
        ]
        counts = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS))
        kept = [batch.column(c) for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, counts.T)], ["doc_id", "lang", "source", *COUNTS])


def chi_square_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


def _estimate(share: float):
    """Next estimate of a group from its moments by distance: the nearest distances
    that hold ``share`` of its rows count.  ``moving`` tells whether the determinant,
    as its logarithm ``spread``, fell.  The least deviations widen the estimate that
    judges, ``wide_inverse``; in the search they would hide which rows lie closest."""
    size = len(STATISTICS)
    upper = np.triu_indices(size)
    floor = np.array(list(STATISTICS.values())) ** 2

    def update(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        total = bins.n.sum()
        reached = np.searchsorted(bins.n.cumsum().to_numpy(), share * total)
        near = bins.iloc[: reached + 1]
        n = near.n.sum()
        centre = np.array([near[f"s{i}"].sum() for i in range(size)]) / n
        cov = np.zeros((size, size))
        cov[upper] = [near[f"p{i}_{j}"].sum() / n - centre[i] * centre[j] for i, j in zip(*upper, strict=True)]
        cov = cov + np.triu(cov, 1).T
        # The nearest rows of a normal sample spread less than the whole of it.
        cut = chi_square_quantile(share, size)
        cov = cov * (share / chi_square_share(cut, size + 2)) + np.diag(floor) * 0.1
        wide = cov + np.diag(np.maximum(floor - np.diag(cov), 0))
        spread = np.linalg.slogdet(cov)[1]
        inverses = [np.linalg.inv(m)[upper] for m in (cov, wide)]
        row = [*near.iloc[0][["lang", "source", "start"]], centre, *inverses, spread]
        return pd.DataFrame([[*row, bool(spread < near.spread.iloc[0] - LEAST_GAIN)]], columns=ESTIMATE)

    return update


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution below ``x`` (inverse of the quantile)."""
    spread = 2 / (9 * degrees)
    return NormalDist().cdf(((x / degrees) ** (1 / 3) - 1 + spread) / spread**0.5)


def _distance():
    """Squared Mahalanobis distance of columns ``x0``.. from ``centre``."""
    size, total, k = len(STATISTICS), F.lit(0.0), 0
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(size)]
    for i in range(size):
        for j in range(i, size):
            total = total + off[i] * off[j] * F.col("inverse")[k] * (1.0 if i == j else 2.0)
            k += 1
    return F.greatest(total, F.lit(0.0))


def judge(
    docs: DataFrame,
    share: float = 0.75,
    confidence: float = 1 - 1e-7,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """One row per document: ``doc_id``, ``COUNTS``, ``base_failed``, squared
    ``distance`` from its peers (null if the base rules rejected it) and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; a null text is
    empty, and null languages or sources form groups of their own.  The estimate of
    each group starts from its medians, with least and with own deviations, and from
    its means.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    columns = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), F.col("lang").cast("string"), F.col("source").cast("string")
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    counts = stored(columns.mapInArrow(_count_batches, schema).withColumn("base_failed", failed), "text_counts")
    parts = {f"x{i}": F.when(F.col("n_words") > 0, F.expr(s)) for i, s in enumerate(STATISTICS)}
    peers = counts.where("not base_failed").select("lang", "source", *[c.alias(n) for n, c in parts.items()])
    same_group = ["lang", "source"]

    def joined(rows: DataFrame, groups: DataFrame, how: str = "left") -> DataFrame:
        groups = groups.withColumnsRenamed({"lang": "peer_lang", "source": "peer_source"})
        same = F.col("lang").eqNullSafe(F.col("peer_lang")) & F.col("source").eqNullSafe(F.col("peer_source"))
        return rows.join(groups, same, how).drop("peer_lang", "peer_source")

    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    values = [F.col(f"x{i}") for i in range(size)]
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000) for x in values]

    def start(number: int, centres: list, deviations: list):
        wide = [F.greatest(d, F.lit(least)) for d, least in zip(deviations, STATISTICS.values(), strict=True)]
        inverse = F.array(*[1 / wide[i] ** 2 if i == j else F.lit(0.0) for i, j in pairs])
        return F.struct(F.lit(number).alias("start"), F.array(*centres).alias("centre"), inverse.alias("inverse"))

    medians, none = [q[1] for q in quartiles], [F.lit(0.0)] * size
    starts = [
        start(0, medians, none),
        start(1, medians, [(q[2] - q[0]) / 1.349 for q in quartiles]),
        start(2, [F.avg(x) for x in values], [F.stddev_pop(x) for x in values]),
    ]
    first = peers.groupBy(*same_group).agg(F.array(*starts).alias("starts")).select(*same_group, F.inline("starts"))
    first = first.withColumns({"wide_inverse": F.col("inverse"), "spread": F.lit(float("inf")), "moving": F.lit(True)})
    groups = stored(first, "peer_starts")
    moments = [F.count("*").alias("n")]
    moments += [F.sum(f"x{i}").alias(f"s{i}") for i in range(size)]
    moments += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs]
    schema = ", ".join(map(" ".join, zip(ESTIMATE, _ESTIMATE_TYPES, strict=True)))
    found = None
    while not groups.where("moving").isEmpty():
        bins = F.floor(F.log1p(_distance()) * BINS_PER_UNIT).alias("bin")
        near = joined(peers, groups.where("moving"), "inner")
        by_distance = near.groupBy(*same_group, "start", "spread", bins).agg(*moments)
        # One row per start and distance bin: a few hundred rows a start at most.
        groups = stored(by_distance.groupBy(*same_group, "start").applyInPandas(_estimate(share), schema), "peer_estimates")
        found = groups if found is None else found.union(groups)
    found = groups if found is None else found
    best = F.min(F.struct("spread", "start", "centre", "wide_inverse")).alias("best")
    groups = found.groupBy(*same_group).agg(best).select(*same_group, "best.centre", F.col("best.wide_inverse").alias("inverse"))
    far = F.when(~F.col("base_failed"), _distance())
    judged = joined(counts.withColumns(parts), groups).withColumn("distance", far)
    limit = chi_square_quantile(confidence, size)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents judged by the base rules and against their peers."""
    return judge(read(spark, root, "documents"))
