"""Retrieval against a brute-force reference, and the completion jobs."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tripmart.operators import retrieval as operators
from tripmart.operators.retrieval import term_vectors, top_k_documents
from tripmart.plans import retrieval, retrieval_sql

from compare import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_top_k_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(retrieval.retrieve_top_k(spark, path), duck_for(path), retrieval_sql.RETRIEVE_TOP_K_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_search_index(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    spark.createDataFrame([("gone", 1)], "term string, doc_id bigint").write.parquet(str(tmp_path / "index"))
    assert_same_rows(retrieval.search_index(spark, path, str(tmp_path / "index")), duck_for(path), retrieval_sql.SEARCH_INDEX_SQL)


def test_grounded_prompts(spark, sf_dir, duck):
    assert_same_rows(retrieval.grounded_prompts(spark, sf_dir), duck, retrieval_sql.GROUNDED_PROMPTS_SQL)


def test_blocks_of_any_size_give_the_same_result(spark, sf_dir):
    from tripmart.sources.tables import read_source

    docs = term_vectors(read_source(spark, sf_dir, "knowledge_docs"), "doc_id", "body")
    qs = term_vectors(read_source(spark, sf_dir, "chat_prompts"), "prompt_id", "question")
    a = top_k_documents(qs, docs, 3, block=37)
    b = top_k_documents(qs, docs, 3, block=100000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_blocks_that_cannot_win_are_skipped(spark, tmp_path, monkeypatch):
    # Made-up notes on ten subjects, eight notes each, that also share common words; one question on each subject.
    notes = [(i, f"the notes of subject{i % 10} " + f"subject{i % 10} " * (i // 10)) for i in range(80)]
    docs = spark.createDataFrame(notes, "doc_id long, body string")
    asked = [(s, f"what do the notes of subject{s} say") for s in range(10)] + [(10, "the"), (11, "nothing shared"), (12, "")]
    vectors = term_vectors(docs, "doc_id", "body")
    qs = term_vectors(spark.createDataFrame(asked, "prompt_id long, question string"), "prompt_id", "question")
    compared, compare = [], operators.compare_blocks

    def counted(pairs, *rest):
        compared.append(pairs.where("prompt_id < 10").count())
        return compare(pairs, *rest)

    monkeypatch.setattr(operators, "compare_blocks", counted)
    whole = top_k_documents(qs, vectors, 3).collect()
    assert compared.pop() == 10
    retrieval.build_search_index(docs).write.parquet(str(tmp_path / "postings"))
    postings = spark.read.parquet(str(tmp_path / "postings"))
    index = postings.join(postings.groupBy("term").agg(F.count("*").alias("documents")), "term")
    for given in (None, index):
        compared.clear()
        assert sorted(top_k_documents(qs, vectors, 3, block=8, index=given).collect()) == sorted(whole)
        assert compared[0] == 10 and sum(compared) <= 50  # of 100 pairs of a question and a block


def test_equal_questions_are_compared_once(spark, monkeypatch):
    # Made-up notes and questions for the test.
    docs = spark.createDataFrame([(i, f"fare rule {i}") for i in range(5)], "doc_id long, body string")
    qs = spark.createDataFrame([(i, ["Fare 3?", "fare, 3", "rule 4"][i % 3]) for i in range(30)], "prompt_id long, question string")
    compared, compare = [], operators.compare_blocks

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(operators, "compare_blocks", counted)
    out = top_k_documents(term_vectors(qs, "prompt_id", "question"), term_vectors(docs, "doc_id", "body"), 1).collect()
    assert sorted((r.prompt_id, r.doc_id) for r in out) == [(i, [3, 3, 4][i % 3]) for i in range(30)]
    assert compared == [2]


def test_thousands_of_notes_meet_each_question_once(spark, monkeypatch):
    # Made-up notes: each holds two of 70 words, and longer ones repeat the first.
    notes = [(i, f"word{i % 70} " * (1 + i // 2500) + f"word{i * 7 % 67}") for i in range(5000)]
    docs = spark.createDataFrame(notes, "doc_id long, body string")
    qs = spark.createDataFrame([(i, f"word{i} word{i + 1} word{i}") for i in range(60)], "prompt_id long, question string")
    compared, compare = [], operators.compare_blocks

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(operators, "compare_blocks", counted)
    questions, vectors = term_vectors(qs, "prompt_id", "question"), term_vectors(docs, "doc_id", "body")
    whole = top_k_documents(questions, vectors, 4).collect()
    assert compared == [60]
    monkeypatch.setattr(operators, "ENTRIES_AT_ONCE", 3000)  # the same notes in blocks of few entries
    assert sorted(top_k_documents(questions, vectors, 4).collect()) == sorted(whole) and len(compared) == 3


def test_no_documents_give_no_rows(spark):
    docs = term_vectors(spark.createDataFrame([], "doc_id long, body string"), "doc_id", "body")
    qs = term_vectors(spark.createDataFrame([(1, "a fare")], "prompt_id long, question string"), "prompt_id", "question")
    assert top_k_documents(qs, docs).count() == 0


def test_few_documents_and_termless_questions(spark):
    # Made-up notes and questions for the test.
    docs = spark.createDataFrame([(7, "Río y mar"), (3, "...")], "doc_id long, body string")
    qs = spark.createDataFrame([(1, "¿El RÍO?"), (2, "!!")], "prompt_id long, question string")
    out = top_k_documents(term_vectors(qs, "prompt_id", "question"), term_vectors(docs, "doc_id", "body"), 3)
    got = sorted((r.prompt_id, r.rank, r.doc_id, round(r.score, 6)) for r in out.collect())
    assert got == [(1, 1, 7, round(1 / (6 ** 0.5), 6)), (1, 2, 3, 0.0), (2, 1, 3, 0.0), (2, 2, 7, 0.0)]


def test_answers_persist_and_are_not_asked_again(spark, small_dir, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def counting(prompts):
        calls.add(len(prompts))
        return ["ok"] * len(prompts)

    target = str(tmp_path / "answers")
    first = retrieval.batch_completion(spark, small_dir, completer=counting, answers=target).count()
    asked = calls.value
    again = retrieval.batch_completion(spark, small_dir, completer=counting, answers=target).count()
    assert first == again == asked and calls.value == asked


def test_grounded_completion_answers_every_question(spark, small_dir, tmp_path):
    out = retrieval.grounded_completion(spark, small_dir, answers=str(tmp_path / "a"))
    from tripmart.sources.tables import read_source

    assert out.count() == read_source(spark, small_dir, "chat_prompts").count()
