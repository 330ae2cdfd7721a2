"""Gzip text files at paths of the caller's choice.

Spark's own writers name their files and partition directories themselves.  Archives
need names that other tools can work out, so tasks write them here, to any store that
pyarrow can open.
"""

from __future__ import annotations

import gzip
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors run this without the package installed: it travels with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a Hadoop URI and the path inside it."""
    scheme, found, rest = uri.partition(":")
    if found and scheme in ("s3a", "s3n"):
        return fs.FileSystem.from_uri(f"s3:{rest}")
    if found and scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def path_below(folder: str, file_path: Column | None = None) -> Column:
    """The path of a row's file from ``folder`` on, as its store knows it: Spark gives
    addresses, in which some characters are encoded."""
    address = F.col("_metadata.file_path") if file_path is None else file_path
    return F.regexp_extract(F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B"))), rf".*/({folder}.*)$", 1)


class _OpenFile:
    """A file that appears under its path only when it is complete."""

    def __init__(self, store: fs.FileSystem, base: str, path: str):
        self.store, self.path, self.target = store, path, f"{base}/{path}"
        folder, _, name = self.target.rpartition("/")
        self.draft = f"{folder}/_{name}.{uuid.uuid4().hex}"
        store.create_dir(folder)
        self.sink = store.open_output_stream(self.draft, compression=None)
        self.packed = gzip.GzipFile(filename="", mode="wb", fileobj=self.sink, mtime=0)

    def close(self) -> str:
        self.packed.close()
        self.sink.close()
        self.store.move(self.draft, self.target)
        return self.path


def write_gzip_lines(lines: DataFrame, root: str, order: str = "pos") -> DataFrame:
    """Write each ``line`` of ``lines`` to the file ``path`` below ``root``, sorted by
    column ``order``, and return the ``path`` of every file written.

    The files are written when the result is computed.  A file is written by one task,
    line by line; a task that runs again replaces its files whole.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        file = None
        for batch in batches:
            done = []
            for path, line in zip(batch.column("path").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if file is None or file.path != path:
                    done += [file.close()] if file else []
                    file = _OpenFile(store, base, path)
                file.packed.write(line.encode() + b"\n")
            yield pa.RecordBatch.from_pydict({"path": pa.array(done, pa.string())})
        if file:
            yield pa.RecordBatch.from_pydict({"path": [file.close()]})

    together = lines.select("path", F.col(order).alias("order"), "line").repartition("path")
    return together.sortWithinPartitions("path", "order").select("path", "line").mapInArrow(write, "path string")


def remove_own_files(paths: DataFrame, root: str) -> int:
    """Remove the files ``path`` below ``root``, which the calling job created earlier in the
    same run; return how many there were.  A file that is already gone counts too."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                if store.get_file_info(f"{base}/{path}").type != fs.FileType.NotFound:
                    store.delete_file(f"{base}/{path}")
            yield batch

    return paths.select("path").mapInArrow(remove, "path string").count()
