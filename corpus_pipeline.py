"""From raw documents to packed training sequences, in stages that each write a table.

Toxic documents go first, then near copies, then passages that occurred before; what
remains is packed.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import near_duplicates, packing, repeated_passages, toxicity
from tripmart.llm.common import saved, table
from tripmart.operators.indexing import with_row_index

#: Per cent of all their distinct shingles that near copies share at least.
NEAR_COPY = 80

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a network that learns from the labelled ones."""
    network = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, network, toxicity.TOXIC)


def decide(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[str]]:
    """What ``operator`` finds for each document, and the columns that name the document.

    These are ``doc_id``, and ``text_hash`` where ids repeat.  The operator then gets a number for each different
    text in place of its id, in the same order, so that texts which share an id are judged one by one.
    """
    some = docs.where("doc_id is not null")
    if some.groupBy("doc_id").count().where("count > 1").isEmpty():
        return operator(docs), ["doc_id"]
    names = ["doc_id", "text_hash"]
    numbers = with_row_index(hashed(some).select(names).distinct(), names, "number")
    texts = hashed(some).select(*names, "text").dropDuplicates(names).join(numbers, names)
    found = operator(texts.select(F.col("number").alias("doc_id"), "text")).withColumnRenamed("doc_id", "number")
    return found.join(numbers, "number"), names


def hashed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found, names = decide(docs, lambda texts: near_duplicates.near_duplicates(texts, NEAR_COPY))
    return hashed(docs).join(found.where("not kept").select(names), names, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages seen earlier; ``n_chars`` follows the text.

    A character that a cut has split is replaced by U+FFFD.
    """
    found, names = decide(docs, repeated_passages.remove_repeated_passages)
    rest = found.where("n_removed > 0").select(*names, F.make_valid_utf8(F.col("kept").cast("string")).alias("rest"))
    joined = hashed(docs).join(rest, names, "left").withColumn("text", F.coalesce("rest", "text"))
    n_chars = F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest"))
    return joined.withColumn("n_chars", n_chars).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each works on what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
