"""Near duplicates, repeated passages, near vectors and components against brute force on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tripmart.llm import graph_search, near_duplicates, near_vectors, repeated_passages
from tripmart.llm.components import components


def roots(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, a family of edited copies, exact copies, short, empty and missing texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    draw = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = draw(150).split(), draw(40)
    rows = [draw(rng.randint(5, 80)) for _ in range(60)]
    for edits in [0, 0, 0, *(rng.randint(1, 6) for _ in range(80))]:
        copy = list(base)
        for place in rng.sample(range(len(copy)), edits):
            copy[place] = rng.choice(words)
        rows.append("\n".join([" ".join(copy)]))
    rows += [f"{draw(9)} {passage} {draw(9)}" for _ in range(12)]
    rows += ["", None, "Two words", "two  WORDS", "é" * 300, "é" * 300, " \t ", "x" * 99, "x" * 99, "x" * 250]
    order = rng.sample(range(1000), len(rows))
    return dict(zip(order, rows, strict=True))


def docs_of(spark, texts):
    # A column that has the name of a result must not get in the way.
    return spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id bigint, text string, component_id string")


@pytest.mark.parametrize("block", [1000, 20])
def test_near_duplicates_match_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates.in_blocks, "__defaults__", (block,))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(spark, texts)).collect()}
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = roots(sets, links)
    assert len(links) > 100
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in sets}


@pytest.mark.parametrize("group", [10_000, 5])
def test_repeated_passages_match_brute_force(spark, texts, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs_of(spark, texts)).collect()}
    seen = set()
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans, bytes(found[k].kept)) == (len(data), sum(gone), runs, kept)


def test_anchors_do_not_depend_on_how_long_texts_are_divided():
    data = np.random.default_rng(1).integers(97, 101, 5000).astype(np.uint8)
    offsets = np.array([0, 50, 3000, 3000, 5000])
    whole, parts = repeated_passages.anchors(data, offsets), repeated_passages.anchors(data, offsets, 333)
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True)) and len(whole[0]) > 50


def test_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    near = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert near == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert sorted(r.doc_id or 0 for r in repeated_passages.remove_repeated_passages(docs).collect()) == [0, 1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert near_vectors.near_vectors(vectors).count() == 0
    assert graph_search.nearest(vectors, vectors.vec_id % 2 == 0).count() == 0


def test_components_of_a_long_chain(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(500), 200)
    links = [*zip(nodes[:150], nodes[1:150]), *zip(nodes[150:], nodes[151:]), (nodes[0], nodes[0])]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {n: r for n, r in roots(nodes, links).items() if n != r}


@pytest.fixture(scope="module")
def vectors():
    """Spread vectors, a dense group, equal and scaled ones, and all kinds that take no part."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 16))
    x[:90] = x[0] + 0.15 * rng.standard_normal((90, 16))
    x[100:110], x[110] = x[99], 3 * x[99]
    rows = [(i, [float(c) for c in np.float32(v)]) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def test_near_vectors_match_brute_force(spark, vectors, monkeypatch):
    for name, value in (("CELL", 60), ("OWN", 25), ("PRESENT", 40)):
        monkeypatch.setattr(near_vectors, name, value)
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    x = np.array([v for i, v in vectors if i < 1000])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    root = roots(range(1005), zip(*map(list, np.nonzero(near)), strict=True))
    count = [*(near.sum(axis=1) - 1), 0, 0, 0, 0, 0]
    assert found == {i: (count[k], root[i], root[i] == i) for k, (i, _) in enumerate(vectors)}


def test_graph_search_finds_the_nearest(spark, vectors, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 150)
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    rows = graph_search.nearest(df, df.vec_id % 5 == 0, k=10).collect()
    x = np.array([v for i, v in vectors if i < 1000])
    hits = total = 0
    for q in range(0, 400, 5):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:10]
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]])
        hits, total = hits + len({r.vec_id for r in mine} & set(best)), total + 10
    assert hits / total >= 0.95
