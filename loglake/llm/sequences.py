"""Token sequences of equal length in Arrow files.

All documents, in ascending order of their ids, form one stream of tokens that
is cut into rows of equal length.  A file has four columns: ``input_ids`` and
``attention_mask`` are fixed-size lists, so row ``i`` of a memory-mapped file is
found by its position and read without copying; ``doc_ids`` and ``doc_starts``
name the documents that begin in a row and where.  The last row of a file is
filled up with zeros that its mask leaves out.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.storage import read, stored
from loglake.llm.tokens import encoder
from loglake.llm.words import sliced
from loglake.session import run_folder
from loglake.sinks.gzip_files import open_store

ROWS_PER_BATCH = 64


def file_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_starts": pa.list_(pa.int32()),
        }
    )


class _RowWriter:
    """Cuts a stream of documents into rows and writes them batch by batch."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.schema = length, file_schema(length, dtype)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int]] = []  # id, start within self.ids
        self.waiting = self.written = 0

    def add(self, docs: list[int | None], ids: np.ndarray, offsets: np.ndarray) -> None:
        self.docs += zip(docs, (offsets[:-1] + self.waiting).tolist(), strict=True)
        self.ids.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.length * ROWS_PER_BATCH:
            # Full batches alone, so that the place of a row follows from its number.
            self._write(self.waiting // (self.length * ROWS_PER_BATCH) * ROWS_PER_BATCH)

    def close(self) -> int:
        """Write what is left; the tokens of the file."""
        self._write(-(-self.waiting // self.length))
        self.file.close()
        return self.written

    def _write(self, rows: int) -> None:
        stream = np.concatenate(self.ids) if self.ids else np.zeros(0, np.uint16)
        size = min(rows * self.length, len(stream))
        for at in range(0, size, ROWS_PER_BATCH * self.length):
            self._write_rows(stream[at : min(size, at + ROWS_PER_BATCH * self.length)], at)
        self.docs = [(d, start - size) for d, start in self.docs if start >= size]
        self.ids, self.waiting = [stream[size:]], len(stream) - size
        self.written += size

    def _write_rows(self, stream: np.ndarray, at: int) -> None:
        rows = -(-len(stream) // self.length)
        here = [(d, s - at) for d, s in self.docs if at <= s < at + len(stream)]
        bounds = np.searchsorted([s for _, s in here], np.arange(rows + 1) * self.length).astype(np.int32)
        starts = np.array([s % self.length for _, s in here], dtype=np.int32)
        mask = np.arange(rows * self.length) < len(stream)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(stream, (0, len(mask) - len(stream)))), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(bounds, pa.array([d for d, _ in here], pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array(starts)),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """Write all of ``docs`` (``doc_id``, ``text``) to Arrow files in ``folder``;
    return the list of files: ``part`` (their order), ``path``, ``n_tokens``.

    ``tokenizer`` is a tokenizer file that every executor can open; token ``end``
    closes each document, a null text counts as empty, and null ids come first.
    ``folder`` is any place that pyarrow can write to and all executors share.
    A task that runs again writes a file of its own, and only files of tasks that
    succeeded are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = open_store(folder)
        path = f"{base}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        encode = encoder(tokenizer, end)
        writer = None
        for batch in sliced(batches):
            if writer is None:
                store.create_dir(base)
                sink = store.open_output_stream(path)
                writer = _RowWriter(sink, length, encode.dtype)
            writer.add(batch.column("doc_id").to_pylist(), *encode.encode(batch.column("text")))
        if writer is not None:
            total = writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [total]})

    # The hash spreads rows that share one id, such as null.
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "sequence_files")


def read_sequence(path: str, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and mask of one row of a local file, found by its number.  The ids are a view
    of the mapped file: nothing else of it is read."""
    reader = pa.ipc.open_file(pa.memory_map(path))
    batch = reader.get_batch(row // ROWS_PER_BATCH)
    length = batch.schema.field("input_ids").type.list_size
    at = row % ROWS_PER_BATCH * length
    mask = batch.column("attention_mask").flatten().slice(at, length)
    return batch.column("input_ids").flatten().slice(at, length).to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as
    little-endian 32-bit integers)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, begin in zip(*(batch.column(c).to_pylist() for c in ("path", "begin")), strict=True):
                local = isinstance(store, fs.LocalFileSystem)
                with pa.memory_map(path) if local else store.open_input_file(path) as source:
                    yield from _documents(pa.ipc.open_file(source), begin)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    listed = files.withColumn("begin", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    spread = listed.select("path", "begin").repartition(max(1, files.count()))
    return spread.mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(reader: pa.ipc.RecordBatchFileReader, begin: int) -> Iterator[pa.RecordBatch]:
    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"]
        )

    at = begin
    current: tuple | None = None  # id, start and CRC so far of a document that may go on in the next batch
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        length = batch.schema.field("input_ids").type.list_size
        size = batch.column("attention_mask").flatten().true_count
        ids = batch.column("input_ids").flatten().to_numpy()[:size].astype("<u4")
        begins = batch.column("doc_starts")
        row = np.repeat(np.arange(len(batch)), np.diff(begins.offsets.to_numpy()))
        edges = [*(row * length + begins.flatten().to_numpy()).tolist(), size]
        if current:
            current = (*current[:2], zlib.crc32(ids[: edges[0]], current[2]))
        found = []
        for doc, here, there in zip(batch.column("doc_ids").flatten().to_pylist(), edges, edges[1:], strict=False):
            if current:
                found.append((current[0], current[1], at + here - current[1], current[2]))
            current = (doc, at + here, zlib.crc32(ids[here:there]))
        at += size
        if found:
            yield rows(found)
    if current:
        yield rows([(current[0], current[1], at - current[1], current[2])])


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as sequences of 2,048 tokens and read back, with the
    byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    folder = run_folder(spark, "sequences")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_sequences(read(spark, root, "documents"), folder, tokenizer), folder)
