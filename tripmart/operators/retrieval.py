"""Exact top-k retrieval by cosine similarity of term counts.

Terms are maximal runs of Unicode letters or digits, lower-cased.  A text's
vector holds its term counts; the score of a question and a document is the
cosine of their vectors (0 when either has no terms).

Common words make nearly every question share a term with nearly every
document, so joining on terms would shuffle almost all pairs.  Instead documents
on like subjects are put into one block, and the largest weight of each term in a
block bounds what any document in it can score.  Each question is first compared
with its most promising block, then only with blocks that can still reach its k-th
best score.  A task compares a large group of questions with one large block of documents, term by term.
Questions with the same term counts are compared once.

Ties rank by lower document ID, also among documents with score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import work_dir

TERM_PATTERN = r"[\p{L}\p{N}]+"
# Documents in a block and questions in a group, which one task compares: together they bound its memory.  Questions are
# sent once for each block and documents once for each group, so large ones keep the shuffled data small.
BLOCK = 32768
QUESTIONS_AT_ONCE = 262144
# Entries of the vectors in one block or group, so that long texts make more of them.
ENTRIES_AT_ONCE = 8_000_000
# A term in at least one of so many documents of a block is kept as a count for every document, which is faster to add.
COMMON = 4


def terms_of(text: Column) -> Column:
    """The text's terms: maximal runs of letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.lower)


def term_vectors(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sparse term-count vectors: one row per text with ``vector`` (term -> count) and ``norm``."""
    counts = (
        df.select(F.col(id_col).alias("id"), F.explode(terms_of(F.col(text_col))).alias("term"))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    vectors = counts.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("vector"),
        F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm"),
    )
    return df.select(F.col(id_col).alias("id")).join(vectors, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("vector", F.create_map().cast("map<string,bigint>")).alias("vector"),
        F.coalesce("norm", F.lit(0.0)).alias("norm"),
    )


def _block_search(k: int):
    """Best ``k`` documents of one block for each question of one group."""

    def search(questions: pa.Table, documents: pa.Table) -> pa.Table:
        documents = documents.sort_by("doc_id")
        asked, numbers, counts = _entries(questions)
        vocabulary = numbers.dictionary
        terms, held = numbers.indices.to_numpy(), Postings(documents, vocabulary)
        first = np.searchsorted(asked, np.arange(len(questions) + 1))
        norms, lengths = _lengths(questions), _lengths(documents)
        best = np.zeros((len(questions), min(k, len(documents))), dtype=np.int64)
        scores = np.zeros(best.shape)
        for row, norm in enumerate(norms):
            of_row = slice(first[row], first[row + 1])
            found = held.products(terms[of_row], counts[of_row]) / (norm * lengths)
            for place in range(best.shape[1]):
                best[row, place] = top = found.argmax()  # the first of equals, so ties stay in doc_id order
                scores[row, place], found[top] = found[top], -1.0
        ids = documents["doc_id"].to_numpy()
        prompts = np.repeat(questions["prompt_id"].to_numpy(), best.shape[1])
        return pa.table({"prompt_id": prompts, "doc_id": ids[best.ravel()], "score": scores.ravel()})

    return search


def _entries(vectors: pa.Table) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Row number, term and count of every entry of the vectors."""
    terms, counts = vectors["terms"].combine_chunks(), vectors["counts"].combine_chunks()
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    return rows, terms.flatten().dictionary_encode(), counts.flatten().to_numpy(zero_copy_only=False)


def _lengths(vectors: pa.Table) -> np.ndarray:
    """The norms, 1 for a vector without terms, whose products are all 0."""
    norms = vectors["norm"].to_numpy()
    return np.where(norms > 0, norms, 1.0)


class Postings:
    """The documents of a block that hold each term of ``vocabulary``."""

    def __init__(self, documents: pa.Table, vocabulary: pa.Array) -> None:
        rows, terms, counts = _entries(documents)
        known = pc.index_in(terms.dictionary, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        numbers = known[terms.indices.to_numpy()]
        order = np.argsort(numbers, kind="stable")
        order = order[np.searchsorted(numbers[order], 0) :]  # without the terms that no question has
        self.rows, self.counts, self.documents = rows[order], counts[order].astype(float), len(documents)
        self.first = np.searchsorted(numbers[order], np.arange(len(vocabulary) + 1))
        self.common: dict[int, np.ndarray] = {}

    def products(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The inner product of one question with every document: whole numbers, so the order of adding does not matter."""
        dots = np.zeros(self.documents)
        for term, count in zip(terms.tolist(), counts.tolist()):
            held = slice(self.first[term], self.first[term + 1])
            if (held.stop - held.start) * COMMON < self.documents:
                dots[self.rows[held]] += count * self.counts[held]
                continue
            if term not in self.common:
                self.common[term] = np.zeros(self.documents)
                self.common[term][self.rows[held]] = self.counts[held]
            dots += self.common[term] if count == 1 else count * self.common[term]
        return dots


def postings_of(documents: DataFrame) -> DataFrame:
    """``term``, ``doc_id``, ``weight`` (share of the vector) and ``documents`` (how many hold the term)."""
    postings = documents.select("doc_id", "norm", F.explode("vector").alias("term", "tf"))
    postings = postings.select("term", "doc_id", (F.col("tf") / F.col("norm")).alias("weight")).distinct()
    return postings.join(postings.groupBy("term").agg(F.count(F.lit(1)).alias("documents")), "term")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_subject(documents: DataFrame, index: DataFrame, blocks: int, total: int) -> DataFrame:
    """The documents with a ``d_block``: those that share their most telling term stand together."""
    telling = F.col("weight") * F.log(F.lit(float(total + 1)) / F.col("documents"))
    subjects = index.groupBy("doc_id").agg(F.max_by("term", telling).alias("subject"))
    ordered = documents.join(subjects, "doc_id", "left").repartitionByRange(blocks, "subject", "doc_id")
    return ordered.drop("subject").withColumn("d_block", F.spark_partition_id())


def block_bounds(questions: DataFrame, documents: DataFrame, index: DataFrame) -> DataFrame:
    """``prompt_id``, ``d_block`` and ``bound``, which no score in the block exceeds; blocks without a common term are absent."""
    places = documents.select("doc_id", "d_block").distinct()
    peaks = index.join(places, "doc_id").groupBy("d_block", "term").agg(F.max("weight").alias("peak"))
    terms = questions.select("prompt_id", "norm", F.explode("vector").alias("term", "tf"))
    shares = terms.select("prompt_id", "term", (F.col("tf") / F.col("norm")).alias("share")).distinct()
    reach = F.sum(F.col("share") * F.col("peak")) * (1 + 1e-9)  # above any error of rounding
    return shares.join(peaks, "term").groupBy("prompt_id", "d_block").agg(reach.alias("bound"))


def parts_of(vectors: DataFrame, most: int) -> int:
    """How many parts of at most ``most`` vectors, and of few enough entries, ``vectors`` make on average."""
    rows, entries = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    return max(1, -(-rows // most), -(-entries // ENTRIES_AT_ONCE))


def same_question(questions: DataFrame) -> DataFrame:
    """``prompt_id`` and ``asked_by``, the lowest id among the questions with the same term counts."""
    worded = questions.select("prompt_id", F.array_sort(F.map_entries("vector")).alias("entries"))
    first = worded.groupBy("entries").agg(F.min("prompt_id").alias("asked_by"))
    return worded.join(first, "entries").select("prompt_id", "asked_by")


def compare_blocks(pairs: DataFrame, questions: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents with a common term in each block that ``pairs`` (``prompt_id``, ``d_block``) names."""
    columns = [F.map_keys("vector").alias("terms"), F.map_values("vector").alias("counts")]
    q = questions.join(pairs, "prompt_id").select("prompt_id", "norm", "q_block", "d_block", *columns)
    wanted = q.select(F.col("q_block").alias("asking"), F.col("d_block").alias("place")).distinct()
    d = documents.join(wanted, F.col("d_block") == F.col("place")).select("doc_id", "norm", "asking", "place", *columns)
    groups = q.groupBy("q_block", "d_block").cogroup(d.groupBy("asking", "place"))
    return groups.applyInArrow(_block_search(k), "prompt_id long, doc_id long, score double").where("score > 0")


def top_k_documents(
    questions: DataFrame, documents: DataFrame, k: int = 3, block: int = BLOCK, index: DataFrame | None = None
) -> DataFrame:
    """For each question vector, its ``k`` best documents: (prompt_id, rank, doc_id, score).

    ``questions`` has (prompt_id, vector, norm); ``documents`` (doc_id, vector, norm).  ``block`` is the most
    vectors in a block on average; it changes the size of the tasks, never the result.  ``index`` may give the documents' postings
    (``term``, ``doc_id``, ``weight``, ``documents``), which are computed otherwise.
    """
    # Later steps need the vectors more than once; writing them keeps texts from being tokenised again.
    path = work_dir(questions.sparkSession, "retrieval")
    everyone, documents = _stored(questions, f"{path}/everyone"), _stored(documents, f"{path}/documents")
    askers = _stored(same_question(everyone), f"{path}/askers")
    questions = _stored(everyone.join(askers.select(F.col("asked_by").alias("prompt_id")).distinct(), "prompt_id"), f"{path}/questions")
    blocks = parts_of(documents, block)
    q_block = F.pmod(F.xxhash64("prompt_id"), F.lit(parts_of(questions, QUESTIONS_AT_ONCE))).cast("int")
    questions = questions.withColumn("q_block", q_block)
    if blocks == 1:
        pairs = questions.select("prompt_id", F.lit(0).alias("d_block")).distinct()
        found = compare_blocks(pairs, questions, documents.withColumn("d_block", F.lit(0)), k)
    else:
        index = _stored(postings_of(documents), f"{path}/postings") if index is None else index
        documents = _stored(by_subject(documents, index, blocks, documents.count()), f"{path}/blocks")
        bounds = _stored(block_bounds(questions, documents, index), f"{path}/bounds")
        first = bounds.groupBy("prompt_id").agg(F.max_by("d_block", F.struct("bound", "d_block")).alias("d_block"))
        found = _stored(compare_blocks(first, questions, documents, k), f"{path}/first")
        reached = found.groupBy("prompt_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("reached"))
        others = bounds.join(first, ["prompt_id", "d_block"], "left_anti").join(reached, "prompt_id", "left")
        others = others.where(F.col("bound") >= F.coalesce("reached", F.lit(0.0))).select("prompt_id", "d_block")
        found = found.union(compare_blocks(others, questions, documents, k))
    found = _stored(found, f"{path}/found")
    # Where fewer than k documents share a term, those with the lowest ids follow with score 0.
    lowest = [r.doc_id for r in documents.select("doc_id").orderBy("doc_id").limit(k).collect()]
    rest = questions.select("prompt_id", F.explode(F.lit(lowest).cast("array<bigint>")).alias("doc_id"))
    rest = rest.join(found, ["prompt_id", "doc_id"], "left_anti").withColumn("score", F.lit(0.0))
    best = Window.partitionBy("prompt_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = found.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ranked = ranked.select(F.col("prompt_id").alias("asked_by"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")
    return askers.join(ranked, "asked_by").select("prompt_id", "rank", "doc_id", "score")
