"""Encoding and decoding with a SentencePiece BPE model.

BPE merges the best-scored neighbours first.  Its result is the one sequence of pieces in which every two
neighbours stand the test of merging: if their characters are merged anew, the same two pieces come out.  So
a text can be encoded from left to right.  An Aho-Corasick automaton gives the longest piece at each place; if
it is not compatible with the piece before it, shorter ones are tried, and if none is left, the piece before is
taken back.  A bit for each place marks where no encoding can go on, so no place is tried twice and the time
stays in proportion to the text, even for a text without blanks.

Texts are first cut between characters that stand side by side in no piece, such as a letter and the blank
after it.  Most parts are then words that return again and again, and each worker encodes them once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm.common import slices, spans, table, text_buffer


class PieceCodec:
    """Encodes texts by the pieces of a BPE model with byte fallback and without user-defined pieces."""

    def __init__(self, model_file: str, keep: int = 200_000) -> None:
        self.model = model = SentencePieceProcessor(model_file=model_file)
        plain = [
            i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError(f"{model_file} has no piece for each byte")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        #: For each piece, the length of the longest other piece that it begins with.
        self.shorter = {p: next((n for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), 0) for p in self.ids}
        #: Whether two bytes follow each other in a piece, or within a character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in map(str.encode, self.ids):
            self.joined[list(piece[:-1]), list(piece[1:])] = True
        self.compatible = lru_cache(maxsize=1 << 18)(self._compatible)
        self.word_ids = lru_cache(maxsize=keep)(self._word_ids)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging neighbours: the best score first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def split(self, text: str) -> list[str]:
        """The pieces of a normalised text; a character that no piece covers stands alone."""
        longest = [0] * (len(text) + 1)
        for end, length in self.automaton.iter(text):
            longest[end - length + 1] = length
        failed, some_failed = bytearray(len(text) // 8 + 1), False
        shorter, compatible = self.shorter, self.compatible
        found: list[str] = []
        start, length, before = 0, longest[0], None
        while start < len(text):
            while length:
                end = start + length
                piece = text[start:end]
                if not (some_failed and failed[end >> 3] >> (end & 7) & 1) and (before is None or compatible(before, piece)):
                    break
                length = shorter[piece]
            if length:
                before = piece
            elif not longest[start]:
                end, piece, before = start + 1, text[start], None
            else:
                failed[start >> 3] |= 1 << (start & 7)
                some_failed = True
                piece = found.pop()
                start -= len(piece)
                length = shorter[piece]
                before = found[-1] if found and found[-1] in shorter else None
                continue
            found.append(piece)
            start, length = end, longest[end]
        return found

    def _word_ids(self, word: str) -> np.ndarray:
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return np.array(ids, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for a null or empty text."""
        normal = self.model.normalize(pc.fill_null(texts, "").to_pylist())
        data, offsets = text_buffer(pa.array(normal, pa.string()))
        begins = np.ones(len(data), bool)
        begins[1:] = ~self.joined[data[:-1], data[1:]]
        begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        begins = np.flatnonzero(begins)
        places = np.append(begins, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data)))
        distinct = words.dictionary_encode()
        codes = distinct.indices.to_numpy()
        ids = [self.word_ids(word) for word in distinct.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        lengths = sizes[codes]
        pool = np.concatenate([np.zeros(0, np.int32), *ids])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = ends[np.searchsorted(begins, offsets)].astype(np.int32)
        return pa.ListArray.from_arrays(starts, pool[spans((np.cumsum(sizes) - sizes)[codes], lengths)])


def decoded_texts(model: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    offsets, values = ids.offsets.to_pylist(), ids.values.to_numpy()
    return [model.decode(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    """The codec of this worker process for a model file."""
    return PieceCodec(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, without begin and end ids.

    Null and empty texts have no ids.  Repeated rows and null ``doc_id`` pass through; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), codec.encode(batch.column("text"))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the text that the ids stand for as ``decoded``.

    Null ids count as none.  Bytes that form no character become U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = pa.array(decoded_texts(model, part.column("ids")), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report token counts and digests of both directions."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = decode(encode(table(spark, sf_dir, "documents"), model_file), model_file)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
