"""Token ids as Arrow files of equal-length sequences, for random access without copying.

Each task writes one file in the Arrow IPC file format.  Its batches hold:

- ``ids``: fixed-size lists of token ids (16 bits wide where the vocabulary allows),
- ``mask``: fixed-size lists of booleans, false where the last sequence is padded,
- ``doc_ids`` and ``doc_starts``: the documents that begin in the sequence, and where.

As lists of one size have no offsets and nothing is compressed, a mapped file
gives sequence ``i`` as a view (:func:`open_sequences`).  Files follow each other in
``doc_id`` order.  Padding occurs only at the end of a file.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import saved, slices, table
from tripmart.llm.tokens import piece_encoder
from tripmart.session import work_dir


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it for a folder that Spark names by URI or by local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def file_schema(width: int, length: int) -> pa.Schema:
    ids = pa.uint16() if width == 2 else pa.uint32()
    return pa.schema(
        {
            "ids": pa.list_(ids, length),
            "mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_starts": pa.list_(pa.int32()),
        }
    )


class SequenceWriter:
    """Cuts a run of documents into sequences and writes them to one Arrow file, batch by batch."""

    def __init__(self, sink: pa.NativeFile, width: int, length: int) -> None:
        self.schema, self.length = file_schema(width, length), length
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids = np.zeros(0, f"<u{width}")
        self.docs, self.starts = pa.array([], pa.int64()), np.zeros(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        """Append documents; ``starts`` are their places in ``ids``."""
        self.docs = pa.concat_arrays([self.docs, doc_ids])
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self._write(len(self.ids) // self.length)

    def _write(self, rows: int, padding: int = 0) -> None:
        if not rows:
            return
        n = rows * self.length
        here = int(np.searchsorted(self.starts, n))
        cut = np.searchsorted(self.starts[:here], np.arange(rows + 1) * self.length).astype(np.int32)
        mask = np.ones(n, bool)
        mask[n - padding :] = False
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(self.ids[:n]), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(pa.array(cut), self.docs[:here]),
            pa.ListArray.from_arrays(pa.array(cut), pa.array((self.starts[:here] % self.length).astype(np.int32))),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.ids, self.docs, self.starts = self.ids[n:], self.docs[here:], self.starts[here:] - n

    def close(self) -> None:
        if len(self.ids):
            padding = self.length - len(self.ids)
            self.ids = np.concatenate([self.ids, np.zeros(padding, self.ids.dtype)])
            self._write(1, padding)
        self.file.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` in ``doc_id`` order into Arrow files below ``folder``; return one row for each file.

    ``folder`` must be reachable from all executors.  A task writes under a name of its own and renames the
    file when it is whole, so a repeated task leaves the same file.  Null texts count as empty and hold ``end_id``
    alone.  Rows with a null ``doc_id`` come first, ordered by a hash of their text.  No rows give no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer), TaskContext.get().partitionId()
        store, root = file_system(folder)
        name = f"part-{part:06d}.arrow"
        writer, draft, tokens = None, f"{root}/.{name}-{uuid.uuid4().hex}", 0
        for batch in slices(batches, "text", 4 << 20):
            if writer is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(draft)
                writer = SequenceWriter(sink, np.dtype(encoder.dtype).itemsize, length)
            ids, starts = encoder.encode(batch.column("text"), end_id)
            writer.add(batch.column("doc_id").cast(pa.int64()), ids, starts[:-1])
            tokens += len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "n_tokens": [tokens]})

    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]  # so that many null ids do not meet in one task
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.mapInArrow(write, "file string, n_tokens bigint"), "arrow-files")


def open_sequences(path: str) -> pa.Table:
    """The sequences of one local file, mapped into memory: columns are views, nothing is copied."""
    return pa.ipc.open_file(pa.memory_map(path)).read_all()


def read_documents(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (tokens of all documents before it), ``ids`` of each document.

    ``files`` is what :func:`write_sequences` returned; ``ids`` are little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as source:
                    yield from _documents(pa.ipc.open_file(source), base)

    spread = bases.repartition(max(1, files.count()), "file")  # a fixed number, or the few small rows would share one task
    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _documents(file: pa.ipc.RecordBatchFileReader, base: int) -> Iterator[pa.RecordBatch]:
    """The documents of a file; one that runs on into the next batch is held back."""
    ids, docs, starts = np.zeros(0, "<u4"), pa.array([], pa.int64()), np.zeros(0, np.int64)
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
        length = batch.schema.field("ids").type.list_size
        sequence = np.repeat(np.arange(batch.num_rows), batch.column("doc_ids").value_lengths().to_numpy())
        begins = sequence * length + batch.column("doc_starts").flatten().to_numpy()
        docs = pa.concat_arrays([docs, batch.column("doc_ids").flatten()])
        starts = np.concatenate([starts, begins + len(ids)])
        ids = np.concatenate([ids, batch.column("ids").flatten().to_numpy()[mask].astype("<u4")])
        last = k == file.num_record_batches - 1
        whole = len(docs) if last else len(docs) - 1
        ends = np.append(starts[1:], len(ids))[:whole]
        rows = [ids[a:b].tobytes() for a, b in zip(starts[:whole], ends, strict=True)]
        columns = [docs[:whole], pa.array(base + starts[:whole]), pa.array(rows, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
        if not last:
            used = int(starts[whole])
            ids, docs, starts, base = ids[used:], docs[whole:], starts[whole:] - used, base + used


def document_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as Arrow sequences, read them back and report each document's place and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "sequences")
    files = write_sequences(table(spark, sf_dir, "documents"), folder, tokenizer)
    return read_documents(spark, folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
