"""Packing of documents into token sequences of one length: concatenate and cut.

All documents are laid end to end and cut every ``length`` tokens, so that only
the last sequence needs padding.  Two passes give each document its place in
that row of tokens without bringing the tokens together:

1. Each task encodes its documents, notes where each begins within the task and
   writes the ids to a table.  The table also fixes the order for good.
2. Prefix sums over the tasks' totals (one row for each task) give every task its
   global offset.  Each document is then cut by itself at the multiples of
   ``length``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import binary_column, saved, slices, spans, table
from tripmart.llm.tokens import piece_encoder

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 4 << 20):
            ids, starts = encoder.encode(batch.column("text"), end_id)
            n = batch.num_rows
            columns = [
                pa.array(np.full(n, part, np.int32)),
                pa.array(before + starts[:-1]),
                batch.column("doc_id"),
                binary_column(ids.astype("<u4") if ids.itemsize == 4 else ids.astype("<u2"), starts),
                pa.array(np.full(n, ids.itemsize, np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "place", "doc_id", "ids", "width"])
            before += len(ids)

    return docs.mapInArrow(encode, "part int, place bigint, doc_id bigint, ids binary, width int")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the concatenated documents into sequences; one row for each piece of a document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``ids`` holds the piece's token
    ids as little-endian unsigned 32-bit integers, ``start`` counts the document's tokens before the piece,
    and ``offset`` is the piece's place in sequence ``sequence_id``.  ``end_id`` ends every document.

    A null or empty text gives one piece that holds ``end_id`` alone.  Repeated rows and rows with a null
    ``doc_id`` are packed like any other.  No rows give no pieces.
    """
    encoded = saved(_encoded(docs.select("doc_id", "text"), tokenizer, end_id), "packing")
    size = F.octet_length("ids").cast("long") / F.col("width")
    totals = encoded.groupBy("part").agg(F.sum(size.cast("long")).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 4 << 20):
            width = batch.column("width")[0].as_py()
            places = np.frombuffer(batch.column("ids").buffers()[1], np.int32)
            places = places[batch.column("ids").offset :][: batch.num_rows + 1].astype(np.int64)
            raw = np.frombuffer(batch.column("ids").buffers()[2], np.uint8)[places[0] : places[-1]]
            ids = raw.view(f"<u{width}").astype("<u4")
            sizes = np.diff(places) // width
            begin = batch.column("begin").to_numpy()
            first = begin // length
            n = (begin + sizes - 1) // length - first + 1
            doc = np.repeat(np.arange(batch.num_rows), n)
            sequence = spans(first, n)
            start = np.maximum(sequence * length, begin[doc]) - begin[doc]
            stop = np.minimum((sequence + 1) * length, (begin + sizes)[doc]) - begin[doc]
            columns = [
                batch.column("doc_id").take(pa.array(doc)),
                pa.array(start),
                pa.array(stop - start),
                pa.array(sizes[doc]),
                pa.array(sequence),
                pa.array(begin[doc] + start - sequence * length),
                binary_column(ids, np.concatenate([[0], np.cumsum(stop - start)])),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            )

    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("place")).alias("begin"), "ids", "width"
    )
    return placed.mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(table(spark, sf_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
