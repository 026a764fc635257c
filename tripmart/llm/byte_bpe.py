"""Byte-level BPE with ``tiktoken``: encoding to token ids and decoding to the original bytes.

The rank file is local, so no download takes place.  A long text is first cut by
a regular expression where the split pattern is sure to end a match: before a
space that stands between two ASCII letters.  The parts then encode exactly as
the whole would, and neither the pattern nor the merges run over a text at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import slices, table

#: Split pattern of the rank files: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SAFE_CUT = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its rank on each line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, limit: int) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters, cut only at safe places; longer where there are none."""
    start = 0
    while len(text) - start > limit:
        cut = _SAFE_CUT.search(text, start + limit)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(codec: tiktoken.Encoding, text: str, limit: int = 1 << 16) -> np.ndarray:
    ids = [codec.encode_to_numpy(part, disallowed_special=()) for part in parts(text, limit)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every text.

    Null and empty texts have no ids.  Repeated rows and null ``doc_id`` pass through; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(rank_file)
        for batch in slices(batches, "text", 4 << 20):
            texts = pc.fill_null(batch.column("text"), "").to_numpy(zero_copy_only=False)
            ids = [encode_text(codec, text).astype("<u4", copy=False).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded bytes as ``decoded``.

    The result is bytes, not text: a sequence of ids may begin or end inside a character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(rank_file)
        for batch in slices(batches, "ids", 8 << 20):
            ids = batch.column("ids").to_numpy(zero_copy_only=False)
            decoded = [codec.decode_bytes(np.frombuffer(row or b"", "<u4").tolist()) for row in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def token_digests(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report token counts and digests of both directions."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    done = decode(encode(table(spark, sf_dir, "documents"), rank_file), rank_file)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
