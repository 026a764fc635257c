"""Retrieval and completion jobs over the reference notes and the asked questions.

* :func:`embed_documents` turns every note into a sparse term-count vector and
  replaces the index with them;
* :func:`search_index` stores which terms occur in which notes, and how strongly;
* :func:`retrieve_top_k` finds each question's three most similar notes;
* :func:`grounded_prompts` assembles system message, retrieved context and
  question into one prompt per question;
* :func:`grounded_completion` and :func:`batch_completion` send prompts to a
  chat model supplied by the caller and persist the answers, so a re-run (or
  a retried task) does not ask again for questions already answered.

The chat model is a Python callable ``(list of prompts) -> list of answers``
called once per Arrow batch inside ``mapInPandas``.  Without one, an
extractive stand-in answers with the context paragraph that shares the most
terms with the question.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.retrieval import term_vectors, terms_of, top_k_documents
from tripmart.session import work_dir
from tripmart.sinks.tables import append_rows, overwrite_table, read_table, single_writer
from tripmart.sources.tables import read_source

DEFAULT_SYSTEM_MESSAGE = "You answer questions using only the provided context. If it is not there, say so."
CONTEXT_SEPARATOR = "\n\n---\n\n"

Completer = Callable[[Sequence[str]], Sequence[str]]


def document_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return term_vectors(read_source(spark, sf_dir, "knowledge_docs"), "doc_id", "body")


def embed_documents(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """Embed every note as a term-count vector; the index's previous contents are replaced."""
    path = index or work_dir(spark, "note_index")
    overwrite_table(document_vectors(spark, sf_dir), path)
    return spark.read.parquet(path)


def build_search_index(documents: DataFrame) -> DataFrame:
    """One row per term and document of ``documents`` (``doc_id``, ``body``): how strongly the term stands for it.

    ``weight`` is the term's share of the document's vector, so the cosine of two documents is the sum of the products
    of their weights.  ``documents`` counts those that hold the term, and no weight of the term exceeds ``max_weight``.
    """
    counts = documents.select("doc_id", F.explode(terms_of(F.col("body"))).alias("term"))
    counts = counts.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    lengths = counts.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("occurrences") * F.col("occurrences"))).alias("length"))
    return counts.join(lengths, "doc_id").select("term", "doc_id", "occurrences", (F.col("occurrences") / F.col("length")).alias("weight"))


def search_index(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """Store the index of all notes, replacing the earlier one: postings by term, each with the term's statistics.

    The postings are stored first, so texts are read once; a term in very many notes is counted in parts.
    """
    path = work_dir(spark, "postings")
    build_search_index(read_source(spark, sf_dir, "knowledge_docs")).write.parquet(path)
    postings = spark.read.parquet(path)
    terms = postings.groupBy("term").agg(F.count(F.lit(1)).alias("documents"), F.max("weight").alias("max_weight"))
    path = index or work_dir(spark, "search_index")
    # Sorted by term, so that a search for some terms skips most row groups.
    overwrite_table(postings.join(terms, "term").sort("term", "doc_id"), path)
    return spark.read.parquet(path)


def retrieve_top_k(
    spark: SparkSession, sf_dir: str, k: int = 3, vectors: str | None = None, index: str | None = None
) -> DataFrame:
    """Each question's ``k`` most similar notes by cosine of term counts, ties by lower doc_id.

    ``vectors`` and ``index`` may name what :func:`embed_documents` and :func:`search_index` stored for the same notes.
    """
    documents = spark.read.parquet(vectors) if vectors else document_vectors(spark, sf_dir)
    questions = term_vectors(read_source(spark, sf_dir, "chat_prompts"), "prompt_id", "question")
    return top_k_documents(questions, documents, k, index=spark.read.parquet(index) if index else None)


def assemble_prompts(prompts: DataFrame, retrieved: DataFrame, docs: DataFrame, default_system: str) -> DataFrame:
    """System message, context bodies in rank order and the question, per prompt."""
    ctx = retrieved.join(docs.select("doc_id", "body"), "doc_id").groupBy("prompt_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id", "body"))).alias("ctx")
    )
    system = F.coalesce(F.col("system_message"), F.lit(default_system))
    joined = prompts.join(ctx, "prompt_id", "left").withColumn(
        "ctx", F.coalesce("ctx", F.array().cast("array<struct<rank:int,doc_id:bigint,body:string>>"))
    )
    return joined.select(
        "prompt_id",
        system.alias("system_message"),
        F.col("ctx.doc_id").alias("context_doc_ids"),
        "question",
        F.concat(
            system,
            F.lit("\n\nContext:\n"),
            F.array_join(F.col("ctx.body"), CONTEXT_SEPARATOR),
            F.lit("\n\nQuestion: "),
            F.col("question"),
        ).alias("prompt"),
    )


def grounded_prompts(
    spark: SparkSession, sf_dir: str, default_system: str = DEFAULT_SYSTEM_MESSAGE, k: int = 3
) -> DataFrame:
    """One completion-ready prompt per question, grounded in its retrieved notes."""
    prompts = read_source(spark, sf_dir, "chat_prompts")
    retrieved = retrieve_top_k(spark, sf_dir, k)
    return assemble_prompts(prompts, retrieved, read_source(spark, sf_dir, "knowledge_docs"), default_system)


_WORD = re.compile(r"[^\W_]+")


def extractive_stand_in(prompts: Sequence[str]) -> list[str]:
    """A stand-in chat model: the context paragraph sharing the most terms with the question."""
    answers = []
    for prompt in prompts:
        head, _, question = prompt.rpartition("\n\nQuestion: ")
        _, _, context = head.partition("\n\nContext:\n")
        wanted = set(_WORD.findall(question.lower()))
        best, best_hits = "", 0
        for part in re.split(r"\n\s*\n", context):
            hits = len(wanted & set(_WORD.findall(part.lower())))
            if hits > best_hits:
                best, best_hits = part.strip(), hits
        answers.append(best or "The context does not say.")
    return answers


def restating_stand_in(prompts: Sequence[str]) -> list[str]:
    """A stand-in chat model for prompts without context: it names what it was asked about."""
    questions = [prompt.rpartition("\n\nQuestion: ")[2] for prompt in prompts]
    return ["I have no notes about: " + ", ".join(dict.fromkeys(_WORD.findall(q.lower()))) for q in questions]


def complete(prompts: DataFrame, completer: Completer) -> DataFrame:
    """(prompt_id, answer) for each (prompt_id, prompt) row, one model call per Arrow batch."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = list(completer(batch["prompt"].tolist()))
            yield pd.DataFrame({"prompt_id": batch["prompt_id"], "answer": answers})

    return prompts.select("prompt_id", "prompt").mapInPandas(call, "prompt_id long, answer string")


def persist_answers(prompts: DataFrame, completer: Completer, answers: str) -> DataFrame:
    """Answer the prompts not yet in the ``answers`` table and append them; returns all answers."""
    spark = prompts.sparkSession
    with single_writer(answers):
        done = read_table(spark, answers)
        todo = prompts if done is None else prompts.join(done.select("prompt_id"), "prompt_id", "left_anti")
        append_rows(complete(todo, completer), answers)
    return spark.read.parquet(answers)


def grounded_completion(
    spark: SparkSession, sf_dir: str, completer: Completer = extractive_stand_in, answers: str | None = None
) -> DataFrame:
    """Answer each question from its system message, retrieved notes and question; answers persist."""
    return persist_answers(grounded_prompts(spark, sf_dir), completer, answers or work_dir(spark, "answers_grounded"))


def batch_completion(
    spark: SparkSession,
    sf_dir: str,
    completer: Completer = restating_stand_in,
    answers: str | None = None,
    default_system: str = DEFAULT_SYSTEM_MESSAGE,
) -> DataFrame:
    """Answer each question without retrieved context; answers persist."""
    prompts = read_source(spark, sf_dir, "chat_prompts")
    system = F.coalesce(F.col("system_message"), F.lit(default_system))
    plain = prompts.select("prompt_id", F.concat(system, F.lit("\n\nQuestion: "), F.col("question")).alias("prompt"))
    return persist_answers(plain, completer, answers or work_dir(spark, "answers_plain"))
