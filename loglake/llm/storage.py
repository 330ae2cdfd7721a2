"""Shared steps of the corpus operators: reading tables, cutting lineage,
numbering rows, splitting labelled data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.session import run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the store at ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back: later steps neither repeat its work nor depend on the executors
    that did it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *groups: str, name: str = "slot") -> DataFrame:
    """``df`` with a gapless number from 0 for each row of its group, as column
    ``name``.

    Rows are numbered within the task that wrote them, after the rows that
    earlier tasks wrote for the same group, so no task holds a whole group.
    Group columns must not be null; ``df`` must not have columns ``task``,
    ``row``, ``here`` or ``before``.
    """
    marked = df.withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    rows = stored(marked, "numbering")
    keys = [*groups, "task"]
    earlier = Window.partitionBy(*groups).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("here"))
    offsets = sizes.select(*keys, F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("row")) - 1
    return (
        rows.withColumn("here", place)
        .join(offsets, keys)
        .select(*df.columns, (F.col("before") + F.col("here")).alias(name))
    )


def text_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int | None, str]]]:
    """The items (``item_id``, ``text``) in lists of about ``size`` characters, at least
    one list.  Different texts of one ``item_id`` are joined by line ends."""
    texts = F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), "\n")
    block, held, given = [], 0, False
    for row in items.groupBy(F.col("item_id").cast("long")).agg(texts).toLocalIterator():
        block.append(tuple(row))
        held += len(row[1])
        if held >= size:
            yield block
            block, held, given = [], 0, True
    if block or not given:
        yield block


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its key as text (null: empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int
) -> DataFrame:
    """Texts and labels to learn from: at most ``per_class`` documents of
    either class, none of the held-out fold, in the order of a hash of their
    ids.  Null labels and null ids are left out."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    known = known.where(fold_of(F.col("doc_id"), folds) != held_out)
    chosen = [
        known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)
    ]
    # At most 2 * per_class rows of two numbers: small whatever the corpus holds.
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
