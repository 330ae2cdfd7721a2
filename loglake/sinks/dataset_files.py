"""One Parquet file per small dataset, in the directories that Spark reads partitions from.

Spark's own writer asks the store several times for every file, and where files are
local starts a process each time.  With a dataset for each slice of each batch that takes
longer than all else, so tasks write these files themselves.

Listing very many directories is slow as well.  A writer can therefore keep a list of the
datasets beside them, and tasks share out the reading and the removal by that list.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.sinks.gzip_files import open_store

# Executors run this without the package installed: it travels with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDER = T.StructField("folder", T.StringType())
# Datasets are small: one task reads or removes about this many.
DATASETS_PER_TASK = 1000
# Rows of small datasets are handed to Spark together, about this many bytes at a time.
BATCH_BYTES = 8 << 20

# What Spark encodes in the names of partition directories.
_SPECIAL = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_directory(values: Mapping[str, object]) -> str:
    """``column=value/...`` as Spark names it."""
    parts = []
    for column, value in values.items():
        text = "" if value is None else str(value)
        named = _SPECIAL.sub(lambda m: f"%{ord(m[0]):02X}", text) or "__HIVE_DEFAULT_PARTITION__"
        parts.append(f"{column}={named}")
    return "/".join(parts)


def _written_datasets(rows: DataFrame, root: str, partition_cols: list[str], order: str) -> DataFrame:
    """Write the datasets when the result is computed: one row for each, with its
    ``partition_cols`` and its ``folder`` below ``root``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        current = writer = None

        def finish() -> list[dict]:
            if writer is None:
                return []
            writer.close()
            sink.close()
            store.move(draft, f"{base}/{folder}/part.parquet")
            return [{**current, "folder": folder}]

        for batch in batches:
            done = []
            listed = pa.schema([*[batch.schema.field(c) for c in partition_cols], pa.field("folder", pa.string())])
            keys = pa.table({c: batch.column(c) for c in partition_cols}).to_pylist()
            body = batch.select([c for c in batch.schema.names if c not in partition_cols])
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                if keys[start] != current:
                    done += finish()
                    current = keys[start]
                    folder = partition_directory(current)
                    draft = f"{base}/{folder}/_part.{uuid.uuid4().hex}"
                    store.create_dir(f"{base}/{folder}")
                    sink = store.open_output_stream(draft, compression=None)
                    writer = pq.ParquetWriter(sink, body.schema)
                writer.write_batch(body.slice(start, end - start))
            yield pa.RecordBatch.from_pylist(done, listed)
        if writer is not None:
            yield pa.RecordBatch.from_pylist(finish(), listed)

    store, base = open_store(root)
    store.create_dir(base)
    found = T.StructType([*[rows.schema[c] for c in partition_cols], FOLDER])
    return rows.sortWithinPartitions(*partition_cols, order).mapInArrow(write, found)


def write_datasets(rows: DataFrame, root: str, partition_cols: list[str], order: str = "pos") -> int:
    """Write the rows of each dataset, named by ``partition_cols``, to one file below
    ``root``, sorted by ``order``; return the number of files.

    All rows of a dataset must be in one partition of ``rows``.  A file appears when it is
    complete, and a task that runs again replaces its files whole.
    """
    return _written_datasets(rows, root, partition_cols, order).count()


def write_listed_datasets(
    rows: DataFrame, root: str, partition_cols: list[str], list_path: str, order: str = "pos"
) -> None:
    """Like :func:`write_datasets`, and add the datasets to the list at ``list_path``."""
    written = _written_datasets(rows, root, partition_cols, order)
    written.hint("rebalance").write.mode("append").parquet(list_path)


def _shared_out(listed: DataFrame, key: str) -> DataFrame:
    """``listed`` in as many partitions as its datasets are worth, not its few bytes."""
    tasks = -(-listed.count() // DATASETS_PER_TASK)
    return listed.repartition(max(tasks, listed.sparkSession.sparkContext.defaultParallelism), key)


def read_datasets(listed: DataFrame, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the ``listed`` datasets below ``root``.  Columns of ``schema`` that
    ``listed`` has come from there, the others from the files."""
    columns, named = schema.fieldNames(), [c for c in schema.fieldNames() if c in listed.columns]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        parts, size = [], 0
        for batch in batches:
            for dataset in batch.to_pylist():
                with store.open_input_file(f"{base}/{dataset['folder']}/part.parquet") as file:
                    for rows in pq.ParquetFile(file).iter_batches():
                        values = {c: pa.scalar(dataset[c], batch.schema.field(c).type) for c in named}
                        arrays = [pa.repeat(values[c], len(rows)) if c in values else rows.column(c) for c in columns]
                        parts.append(pa.RecordBatch.from_arrays(arrays, names=columns))
                        size += rows.nbytes
                        if size >= BATCH_BYTES:
                            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
                            parts, size = [], 0
        if parts:
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()

    return _shared_out(listed.select(*named, "folder"), "folder").mapInArrow(read, schema)


def remove_own_datasets(listed: DataFrame, root: str) -> None:
    """Remove the ``listed`` datasets below ``root``, which the calling job created earlier
    in the same run, with all that lies in their outermost directories."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for top in batch.column("top").to_pylist():
                if store.get_file_info(f"{base}/{top}").type != fs.FileType.NotFound:
                    store.delete_dir(f"{base}/{top}")
            yield batch

    tops = listed.select(F.substring_index("folder", "/", 1).alias("top"))
    _shared_out(tops, "top").distinct().mapInArrow(remove, "top string").count()
