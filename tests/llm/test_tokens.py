"""Tokenising, packing and sequence files against the plain libraries, on texts that are hard to cut."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm import arrow_sequences, byte_bpe, packing
from tripmart.llm.tokens import PieceEncoder

# Made-up texts: marks, blanks of all kinds, joined characters, other scripts, special tokens as plain text.
TEXTS = ["", None, "a", "  x  y\n\nz", "don't I'LL 'twas", "a b c　d", "é è\n Ü×÷ x÷, y×.", "<|endoftext|> a",
         "ΑΣ, ΑΣ b", "é, ≠ a≠", "a.\nB c.\n D\n\tE", "12,3 4a ½.", "İstanbul", "x" * 5000, "日本語 テスト。", "word " * 3000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return PieceEncoder(path(request.param))


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab \n'.,é÷Σ́ \t1%st", max_size=30), max_size=6))
def test_pieces_encode_like_whole_texts(encoder, texts):
    ids, starts = encoder.encode(pa.array([*TEXTS, *texts], pa.string()), end_id=7)
    for k, text in enumerate([*TEXTS, *texts]):
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[starts[k] : starts[k + 1]].tolist() == [*whole, 7]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(50 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start int").repartition(3)


def whole_ids(name, end_id):
    tokenizer = PieceEncoder(path(name)).tokenizer
    return {50 - i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in enumerate(TEXTS)}


def test_packing_keeps_every_token_once(docs):
    pieces = packing.pack(docs, path("word_bpe_49k.json"), length=64).collect()
    ids, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = np.frombuffer(p.ids, "<u4").tolist()
        assert len(part) == p.length and p.start == len(ids.get(p.doc_id, []))
        ids.setdefault(p.doc_id, []).extend(part)
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ids == whole_ids("word_bpe_49k.json", 1)
    ends = {k: sum(n for _, n in v) for k, v in filled.items()}
    assert all(sorted(v)[0][0] == 0 for v in filled.values()) and all(ends[k] == 64 for k in range(max(ends)))


def test_sequence_files_give_documents_back(spark, docs, tmp_path):
    files = arrow_sequences.write_sequences(docs, str(tmp_path / "s"), path("byte_bpe_50k.json"), length=32)
    found = sorted(arrow_sequences.read_documents(spark, str(tmp_path / "s"), files).collect())
    wanted, start = whole_ids("byte_bpe_50k.json", 2), 0
    for row in found:
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, wanted[row.doc_id])
        start += len(wanted[row.doc_id])
    assert [r.doc_id for r in found] == sorted(wanted)
    sequences = arrow_sequences.open_sequences(str(tmp_path / "s" / files.first().file))
    assert sequences.schema.field("ids").type == pa.list_(pa.uint16(), 32)


def test_sequences_begin_with_documents_without_id(spark, tmp_path):
    texts = [(None, f"no id {i} " * 9) for i in range(40)] + [(None, None), (-5, "first id"), (7, "last id")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    files = arrow_sequences.write_sequences(docs, str(tmp_path / "s"), path("byte_bpe_50k.json"), length=32)
    found = sorted(arrow_sequences.read_documents(spark, str(tmp_path / "s"), files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None] * 41 + [-5, 7]
    tokenizer = PieceEncoder(path("byte_bpe_50k.json")).tokenizer
    assert sorted(tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in found) == sorted(t or "" for _, t in texts)


def test_byte_bpe_round_trip(docs):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.encoding(ranks)
    texts = {50 - i: t or "" for i, t in enumerate(TEXTS)}
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert np.frombuffer(r.ids, "<u4").tolist() == codec.encode_ordinary(texts[r.doc_id])
    long = "some words, and more\n " * 50
    assert byte_bpe.encode_text(codec, long, limit=20).tolist() == codec.encode_ordinary(long)


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(none, path("word_bpe_49k.json")).count() == 0
    files = arrow_sequences.write_sequences(none, str(tmp_path / "none"), path("byte_bpe_50k.json"))
    assert arrow_sequences.read_documents(spark, str(tmp_path / "none"), files).count() == 0
