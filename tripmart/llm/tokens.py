"""Encoding of text columns with the ``tokenizers`` library, each distinct piece once.

The tokenizers used here never merge across the matches of their split
pattern.  So a text may be cut wherever the pattern is sure to end a match, and
the ids of the pieces, one after the other, are the ids of the whole text.  Most
pieces are words that return again and again: each is encoded once per worker
and its ids are then copied.

A cut lies before a space, a line feed or an ASCII punctuation mark, or after a
line feed, and only where the characters around it are known (ASCII, or the
letters U+00C0 to U+00FF).  Everything else stays inside a piece.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripmart.llm.common import spans, text_buffer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

_OTHER, _SPACE, _LINE, _LETTER, _DIGIT, _MARK, _LEAD, _TAIL = range(8)


def _classes() -> bytes:
    kind = np.full(256, _OTHER, np.uint8)
    for code in range(0x21, 0x7F):
        kind[code] = _LETTER if chr(code).isalpha() else _DIGIT if chr(code).isdigit() else _MARK
    kind[0x20], kind[0x0A], kind[0xC3] = _SPACE, _LINE, _LEAD
    return kind.tobytes()


def _cut_rule() -> np.ndarray:
    """Whether a text may be cut before the middle one of three characters, by their classes."""
    ends = {_LETTER, _DIGIT, _MARK, _TAIL}
    starts = {_LETTER, _DIGIT, _MARK, _LEAD}
    rule = np.zeros(512, bool)
    for a in range(8):
        for b in range(8):
            for c in range(8):
                blank = b in (_SPACE, _LINE) and a in ends and c in starts
                mark = b == _MARK and a in (_LETTER, _TAIL)
                rule[a * 64 + b * 8 + c] = blank or mark
    return rule


_KIND, _CUT = _classes(), _cut_rule()


def cuts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether the text may be cut before it."""
    may = np.zeros(len(data), bool)
    if len(data) < 3:
        return may
    kind = np.frombuffer(data.tobytes().translate(_KIND), np.uint8).copy()
    lead = np.flatnonzero(data[:-1] == 0xC3)
    # The signs U+00D7 and U+00F7 are no letters; what follows them stays with them.
    kind[lead + 1] = np.where((data[lead + 1] == 0x97) | (data[lead + 1] == 0xB7), _OTHER, _TAIL)
    triple = kind[:-2].astype(np.uint16) * 64
    triple += kind[1:-1] * np.uint8(8)
    triple += kind[2:]
    may[1:-1] = _CUT[triple]
    may[1:] |= may[:-1] & (kind[:-1] == _LINE)
    return may


class PieceEncoder:
    """Encodes string columns; keeps the ids of up to ``2 * keep`` recent pieces."""

    def __init__(self, path: str, keep: int = 300_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text in a document
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.keep = keep
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, pieces: np.ndarray) -> list[bytes]:
        recent, older = self.recent, self.older
        found = [recent.get(p) or older.get(p) for p in pieces]
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            made = self.tokenizer.encode_batch_fast([pieces[i] for i in missing], add_special_tokens=False)
            for i, e in zip(missing, made, strict=True):
                found[i] = np.array(e.ids, self.dtype).tobytes()
        if len(recent) + len(pieces) > self.keep:
            self.older, self.recent = recent, {}
        self.recent.update(zip(pieces, found, strict=True))
        return found

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the offset of each text in them.

        A null text counts as empty.  ``end_id`` is appended to each text.
        """
        data, offsets = text_buffer(column)
        may = cuts(data)
        may[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        begins = np.flatnonzero(may)
        places = np.append(begins, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data)))
        distinct = pieces.dictionary_encode()
        codes = distinct.indices.to_numpy()
        ids = self._ids(distinct.dictionary.to_numpy(zero_copy_only=False))
        pool = np.frombuffer(b"".join(ids), self.dtype)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(self.dtype).itemsize
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        out = pool[spans((np.cumsum(sizes) - sizes)[codes], lengths)]
        starts = ends[np.searchsorted(begins, offsets)]
        if end_id is not None:
            out = np.insert(out, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
        return out, starts


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return PieceEncoder(path)
