"""Toxicity, licence and revisit operators, and the pipeline."""

from __future__ import annotations

import datetime as dt
import random
import textwrap

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import license_scan, revisits, toxicity
from tripmart.llm.license_texts import LICENSE_TEXTS


def made_up_texts(n, seed):
    """Random words; every third text holds a few forms of two stems that stand for insults."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "ti"], k=rng.randint(1, 4)))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(["grobx", "vlek"]) + word()
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    return texts, np.array(toxic)


def test_held_out_toxicity():
    network = toxicity.train(*made_up_texts(400, 1))
    texts, toxic = made_up_texts(200, 2)
    score = network.score(pa.array(texts))
    assert ((score >= toxicity.TOXIC) == toxic).mean() >= 0.95
    odd = network.score(pa.array(["", None, "...", texts[0], "é" * 50_000]))
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] == odd[2] and np.isclose(odd[3], score[0])


def test_slopes_match_differences():
    texts, toxic = made_up_texts(60, 3)
    words = toxicity.split_words(pa.array(texts))
    network = toxicity.train(texts, toxic, rounds=1)
    owner, start, length = toxicity.windows(words.offsets)
    some = np.arange(12)
    steps = np.arange(toxicity.WINDOW)[:, None]
    mask = steps < length[some]
    codes = words.codes[np.where(mask, start[some] + steps, 0)]
    labels = toxic[owner[some]]
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}

    def loss():
        vectors, _ = network.vectors(words)
        gates = vectors[codes] @ network.p["in"] + network.p["bias"]
        n = 3 * toxicity.HIDDEN
        states = np.concatenate([network.read(gates[:, :, s * n : s * n + n], mask, s) for s in (0, 1)], axis=2)
        p = toxicity.sigmoid(network.pool(states, mask)[0])
        return -np.mean(np.where(labels, np.log(p), np.log(1 - p)))

    slopes = network.slopes(words, codes, mask, labels)
    for name in ("in", "own", "bias", "attend", "out", "level"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        value, step = network.p[name][place], 1e-2
        network.p[name][place] = value + step
        above = loss()
        network.p[name][place] = value - step
        below = loss()
        network.p[name][place] = value
        assert np.isclose((above - below) / (2 * step), slopes[name][place], rtol=0.05, atol=1e-4), name


def test_licenses_in_any_dress(spark):
    mit = LICENSE_TEXTS["MIT"]
    rows = [(1, mit.upper()), (2, "(c) 2020 Someone\n" + mit.replace("<year> <copyright holders>", "1999 A. Person")), (3, " ".join(mit.split("\n")[2:])),
            (4, mit + "\nAnd one more condition."), (5, ""), (6, None), (7, LICENSE_TEXTS["ISC"]), (None, LICENSE_TEXTS["BSD-3-Clause"])]
    found = {r.doc_id: r.license for r in license_scan.known_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: "MIT", 4: None, 5: None, 6: None, 7: "ISC", None: "BSD-3-Clause"}


def test_licenses_in_any_layout(spark):
    # Made-up owners, and a made-up condition that makes the text another licence.
    rows, wanted = [], []
    for name, text in LICENSE_TEXTS.items():
        for owner in ("Jane Doe", "Foo, Inc. and its contributors. All rights reserved."):
            parts = [" ".join(p.split()) for p in text.replace("<year>", "2021").replace("<owner>", owner).replace("<copyright holders>", owner).split("\n\n")]
            whole = " ".join(parts)
            rows += [text, text.replace("\n", "\r\n"), text.replace("\n", "\n  ")]
            if len(text) < 4000:  # long ones quote sample notices, which may break anywhere
                rows += [whole, *("\n\n".join(textwrap.fill(p, n) for p in parts) for n in range(40, 100)), *(textwrap.fill(whole, n) for n in range(40, 100))]
            wanted += [name] * (len(rows) - len(wanted))
    grant = LICENSE_TEXTS["MIT"].partition("holders>")[2].strip()
    for head in ("(c) 2020 Jane Doe. ", "MIT License (c) 2020 Jane Doe ", "Copyright The Foo Authors.\n"):
        rows += [head + grant, f"{head}Non-commercial use only. {grant}", f"{head}\nNon-commercial use only.\n{grant}"]
        wanted += ["MIT", None, None]
    extra = "Each copy costs ten dollars payable to the author"
    for name, text in LICENSE_TEXTS.items():
        head, _, rest = text.partition("\n\n")
        for text in (f"{head}\n{extra}\n{rest}", f"{head}\n\n{extra}.\n\n{rest}", f"{head}. {extra}. {rest}", f"{extra}.\n{text}",
                     f"{text}\n{extra}.", f"Copyright 2020 Jane Doe\n{extra}\n{rest}", f"(c) 2020 Jane Doe. {extra}. {rest}"):
            rows += [text, " ".join(text.split()), text.upper().replace("EACH COPY", "Each copy")]
            wanted += [None] * 3
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: r.license for r in license_scan.known_licenses(docs).collect()}
    assert [(rows[k][:170], found[k], wanted[k]) for k in found if found[k] != wanted[k]][:5] == []


def test_revisits(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    full = lambda tag: {"ETag": tag, "Content-Length": "9", "Server": "a"}
    rows = [
        (1, "http://WWW.Example.test/a/", at(1), "response", 200, full('"x"'), "old"),
        (2, "https://example.test/a#part", at(5), "response", 200, full('"y"'), "new"),
        (3, "https://example.test:443/a", at(5), "revisit", 304, {"etag": 'W/"x"', "Content-Length": "0", "server": "b"}, None),
        (4, "https://example.test/a?utm_source=z", at(6), "revisit", 304, {"ETag": '"y"'}, None),
        (5, "https://example.test/a", at(7), "revisit", 304, {"ETag": '"z"'}, None),
        (6, "https://example.test/b", at(7), "revisit", 304, None, None),
        (7, None, at(7), "revisit", 304, None, None),
        (8, "https://example.test/a", at(9), "response", 500, None, "error"),
        (9, "https://example.test/a", at(10), "revisit", 304, None, None),
    ]
    schema = "record_id bigint, url string, captured_at timestamp, kind string, status int, headers map<string,string>, body string"
    log = spark.createDataFrame(rows, schema)
    found = {r.record_id: (r.outcome, r.response_id, r.body) for r in revisits.resolve_revisits(log).collect()}
    assert found == {3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None), 6: ("missing", None, None),
                     7: ("missing", None, None), 9: ("resolved", 2, "new")}
    merged = revisits.resolve_revisits(log).where("record_id = 3").first().headers
    assert merged == {"etag": 'W/"x"', "content-length": "9", "server": "b"}
    assert revisits.resolve_revisits(log.where("false")).count() == 0


def numbers(low, high):
    return " ".join(map(str, range(low, high)))


def test_near_copies_share_four_fifths(spark):
    # Of 110 shingles, the first two texts share 90 (82 per cent); the third shares 76 of 124 with the first (61 per cent).
    rows = [(1, numbers(0, 104)), (2, numbers(10, 114)), (3, numbers(-24, 80))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(1, numbers(0, 104)), (2, numbers(0, 105)), (2, numbers(500, 600)), (3, numbers(500, 560) + " end"), (3, "short"), (None, "none")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars int")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept == {*rows} - {rows[1]}
    cut = {(r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    rest = {(2, " 104", 4), (3, "end", 3)}
    assert cut == {(i, t, len(t)) for i, t in rows if (i, t) not in (rows[1], rows[3])} | rest


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        assert name == "packing" or out.dtypes == docs.dtypes
        assert 0 < out.count()
        docs = out
    ends = docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert all(r.n == 2048 for r in ends[:-1])
