"""SentencePiece encoding, spelling variants and collocations against plain versions, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm import collocations, piece_bpe, spelling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

# Made-up texts: runs of blanks, the blank sign itself, names of control pieces, characters without a piece, no blanks.
TEXTS = ["", None, " ", "a", " a  b ", "▁a▁▁b", "<s> <0x41> </s>", "\0a\0", "a\n\t b", "🎉é́", "日本語テスト" * 30, "x" * 5000,
         *(" " * n + "the" for n in range(40)), *(" " * n for n in range(2, 60)), "the cat " * 2000]


@pytest.fixture(scope="module")
def codec():
    return piece_bpe.PieceCodec(MODEL)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet="abcdehinotrs  .,▁\n1é語🎉", max_size=40), max_size=5))
def test_pieces_like_the_library(codec, texts):
    texts = [*TEXTS, *texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [codec.model.encode(t or "") for t in texts]
    assert piece_bpe.decoded_texts(codec.model, ids) == [codec.model.decode(row) for row in ids.to_pylist()]


def test_pieces_of_a_table(spark, codec):
    rows = [(None if i == 3 else i % 40, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = piece_bpe.decode(piece_bpe.encode(docs, MODEL), MODEL).collect()
    expected = [(i, codec.model.encode(t or ""), codec.model.decode(codec.model.encode(t or ""))) for i, t, _ in rows]
    key = lambda row: (row[0] is None, row[0], row[1])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert piece_bpe.encode(docs.limit(0), MODEL).count() == 0


def plain_variants(counts, times=2):
    """Near words by comparing each word with all texts that one change makes of it."""
    letters = {c for w in counts for c in w}
    near = {}
    for w in counts:
        made = {w[:i] + w[i + 1 :] for i in range(len(w))}
        made |= {w[:i] + c + w[j:] for i in range(len(w) + 1) for j in (i, i + 1) for c in letters}
        near[w] = (made - {w}) & counts.keys()
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("block", [7, 50_000])
def test_spelling_variants_like_all_changes(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(block)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(250)} | {"z" * 300, "z" * 301, "a", "aa", "aaa", "😀b"}
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 50, 50, 200]) for w in sorted(words)}
    rows = [*counts.items(), ("", 9), (None, 4)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == plain_variants(counts)


def test_spelling_of_odd_tables(spark):
    none = spark.createDataFrame([], "word string, n bigint")
    assert spelling.spelling_variants(none).count() == 0
    twice = spark.createDataFrame([("letter", 3), ("letter", 3), ("leter", 2), ("alone", None)], "word string, n bigint")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(twice).collect()}
    assert found == {"letter": (None, "letter", 6, 1, None), "leter": ("letter", "letter", 2, 1, 6), "alone": (None, "alone", 0, 0, None)}


def test_word_counts(spark):
    texts = ["Éa ÉA éa, don't x1y", None, "", "ΑΣa b-b\nb", "÷×", "Éa ÉA éa, don't x1y"] + ["long " * 30_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    expected = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected


def plain_collocations(rows, least, top, longest=4):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and 100 * b >= 80 * c[q[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows(seed, n=400):
    rng = random.Random(seed)
    words = ["the", "The", "of", "ñu", "New", "York", "x", "日本", "a b", "-"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", " ; ", "\r\n"]
    make = lambda: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 40)))
    rows = [(rng.choice(["en", "es", None]), make()) for _ in range(n)]
    return [*rows, ("en", None), ("en", ""), ("fr", " . "), ("en", "new york city " * 3000), *rows[:50]]


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_like_plain_counts(spark, top):
    rows = made_up_rows(top)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    found = collocations.collocations(docs, least=12, top=top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 12, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_equal_fingerprints_of_different_phrases(monkeypatch):
    rows = made_up_rows(3, 30)
    batch = pa.table({"lang": [r[0] or "und" for r in rows], "text": [r[1] for r in rows]}).to_batches()
    known = np.full(1, np.uint64(2**64 - 1))

    def counts():
        total = Counter()
        for found in collocations._phrase_reader(3, known)(iter(batch)):
            for r in found.to_pylist():
                total[r["lang"], r["phrase"], r["words"]] += r["n"]
        return total

    expected = counts()
    monkeypatch.setattr(collocations, "mixed", lambda h: h % np.uint64(5))
    assert counts() == expected


def test_fingerprints_travel_in_few_bytes():
    """Phrases that occur once make up most of what is counted: each takes little more than four bytes, and none gets lost."""
    once = np.random.default_rng(1).integers(0, 1 << 63, 500_000, np.uint64)
    rows = collocations.packed(np.concatenate([once, np.repeat(once[:2], [2, 40])]), 3)
    assert rows.nbytes < 4.2 * len(once)
    found = [f for group in rows.to_pylist() for f in collocations._frequent_in(3)(pa.table({"prints": [group["prints"]]})).to_pylist()]
    bits = [int(f) & (collocations.MAP_BITS - 1) for f in once[:2]]
    assert sorted(f["place"] * 64 + (f["bits"] & (2**64 - 1)).bit_length() - 1 for f in found) == sorted(bits)
