"""Groups of spelling variants: words that differ by one inserted, deleted or replaced letter.

Each beginning and each ending of a word is a node of a trie, one trie of the words and one of the reversed
words.  Nodes are numbered, so the pair (node before, node after) names what surrounds a place in a word.

- Words that share the pair around one letter differ in this letter only.
- A word whose pair around one letter is the pair at a gap of another word has just this letter more.

So a join of integer pairs gives exactly the near words, and no candidate has to be checked.  At most one word
for each letter of the alphabet shares a pair, so no group grows with the table, and a task reports the best
word of a group to each member, not all pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import run_starts, saved, slices, text_buffer, whole_groups
from tripmart.operators.indexing import with_row_index

#: Runs of Latin letters (A-Z in lower case and U+00C0 to U+00FF) in UTF-8.
RUN = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")
#: Words of one task of the numbering.
BLOCK = 50_000
#: Different words that a task counts before it passes them on.
_HELD = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in all of ``text``.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is brought to lower case.  Null and empty
    texts have none.  Repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        full = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            lower = data.tobytes().lower()
            for start, end in zip(offsets, offsets[1:]):
                counts.update(RUN.findall(lower, start, end))
            if len(counts) > _HELD:
                yield full()
                counts.clear()
        yield full()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def paths(words: Sequence[str], places: Sequence[int], width: int, first: list[int] | None = None,
          following: tuple[str, list[int]] = ("", [])) -> list[list[int]]:
    """The trie nodes of all beginnings of each word, from the empty one to the whole word; words come in order.

    A node's number is made of its depth and the place of the first word below it.  Where ``words`` is a part of a
    longer list, ``first`` has the nodes of its first word, and ``following`` the first word of the next part and its
    nodes.  Nodes that reach over the border then have the same number on both sides.
    """
    found: list[list[int]] = []
    before, nodes = "", [0]
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for word, place in zip(words, places):
        if first is not None and not found:
            nodes = first
        else:
            nodes = nodes[: shared(before, word) + 1]
            nodes = nodes + following[1][len(nodes) : shared(word, following[0]) + 1]
            nodes = nodes + [place * width + depth for depth in range(len(nodes), len(word) + 1)]
        found.append(nodes)
        before = word
    return found


def trie_nodes(words: DataFrame, width: int) -> DataFrame:
    """``id`` and ``nodes`` (see ``paths``) of each row of ``id``, ``word``, ``place`` (its rank by ``word``)."""
    # One word in BLOCK; they tie the parts together.
    heads = sorted(words.where(F.col("place") % BLOCK == 0).select("place", "word").collect())
    texts = [row.word for row in heads]
    head_paths = paths(texts, [row.place for row in heads], width)

    def number(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        block = part["place"][0].as_py() // BLOCK
        following = (texts[block + 1], head_paths[block + 1]) if block + 1 < len(texts) else ("", [])
        nodes = paths(part["word"].to_pylist(), part["place"].to_pylist(), width, head_paths[block], following)
        return pa.table({"id": part["id"], "nodes": pa.array(nodes, pa.list_(pa.int64()))})

    block = F.floor(F.col("place") / BLOCK).alias("block")
    return words.groupBy(block).applyInArrow(number, "id bigint, nodes array<bigint>")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pair (node before, node after) around each letter (``gap`` false) and at each gap of each word.

    ``alone`` is false for a letter that follows the same letter: without either, the word reads the same.
    """
    for batch in batches:
        before, after = (batch.column(c).flatten().to_numpy() for c in ("before", "after"))
        letters = np.frombuffer("".join(batch.column("word").to_pylist()).encode("utf-32-le"), np.uint32)
        sizes = np.diff(batch.column("before").offsets.to_numpy()).astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(before)) - firsts[word]
        mirror = firsts[word] + sizes[word] - 1 - at
        inside = at < sizes[word] - 1  # there is one gap more than letters
        fresh = np.ones(len(letters), bool)
        fresh[1:] = letters[1:] != letters[:-1]
        fresh |= at[inside] == 0
        rows = np.concatenate([word, word[inside]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([before, before[inside]])),
                pa.array(np.concatenate([after[mirror], after[mirror[inside] - 1]])),
                pa.array(np.arange(len(rows)) < len(word)),
                pa.array(np.concatenate([np.ones(len(word), bool), fresh])),
                batch.column("id").take(pa.array(rows)),
                batch.column("n").take(pa.array(rows)),
            ],
            ["head", "tail", "gap", "alone", "id", "n"],
        )


def _best_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each pair: how many near words it meets there, and the most frequent one."""
    for table in whole_groups(batches, ["head", "tail"]):
        head, tail, gap, alone, ids, n = (table[c].to_numpy() for c in ("head", "tail", "gap", "alone", "id", "n"))
        starts = run_starts(head, tail)
        sizes = np.diff(np.append(starts, len(head)))
        group = np.repeat(np.arange(len(starts)), sizes)
        some = np.flatnonzero(sizes[group] > 1)
        some = some[np.lexsort((ids[some], -n[some], group[some]))]
        group, gap, alone, ids, n = group[some], gap[some], alone[some], ids[some], n[some]
        found = []

        # Words with another letter at this place: the first of the group, or the second for the first itself.
        letter = np.flatnonzero(~gap)
        starts = run_starts(group[letter])
        sizes = np.diff(np.append(starts, len(letter)))
        best = np.repeat(starts, sizes)
        best[starts] += 1
        shared = np.repeat(sizes, sizes) > 1
        found.append((letter[shared], np.repeat(sizes, sizes)[shared] - 1, letter[best[shared]]))

        # The one word without a letter here, and those with one more.
        longer, shorter = np.flatnonzero(~gap & alone), np.flatnonzero(gap)
        at = np.searchsorted(group[shorter], group[longer])
        met = at < len(shorter)
        met[met] = group[shorter[at[met]]] == group[longer[met]]
        longer, at = longer[met], at[met]
        found.append((longer, np.ones(len(longer), np.int64), shorter[at]))
        starts = run_starts(at)
        found.append((shorter[at[starts]], np.diff(np.append(starts, len(at))), longer[starts]))

        own, near, other = (np.concatenate(c) for c in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[own]), pa.array(near), pa.array(n[other]), pa.array(ids[other])], ["id", "n_near", "form_n", "form_id"]
        )


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root_id``, the end of the chain of forms; each round doubles the steps that are covered."""
    roots = forms.select("id", F.col("form_id").alias("root_id"))
    while True:
        roots = saved(roots, "roots")
        ahead = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        if roots.join(ahead, "root_id", "left_semi").isEmpty():
            return roots
        roots = roots.join(ahead, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """For each ``word`` with ``n`` occurrences, the more usual spelling that it is likely a variant of.

    Two words are near if one inserted, deleted or replaced letter makes them equal.  ``form`` is the near word with
    the largest ``n`` (of equal ones, the first in order), if that is at least ``times`` the word's own; else null.
    ``form_n`` is its ``n``, ``n_near`` the number of near words, and ``root`` the end of the chain of forms, or the
    word itself.  Repeated words are added up; null and empty words are left out, and a null ``n`` counts as 0.
    """
    words = words.where("word != ''").groupBy("word").agg(F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("n"))
    words = saved(with_row_index(words, ["word"], "id"), "words")
    width = (words.agg(F.max(F.length("word"))).first()[0] or 0) + 1
    backward = with_row_index(words.select("id", F.reverse("word").alias("word")), ["word"], "place")
    before = trie_nodes(words.withColumn("place", F.col("id")), width).withColumnRenamed("nodes", "before")
    after = trie_nodes(backward, width).withColumnRenamed("nodes", "after")

    pairs = words.join(before, "id").join(after, "id").select("id", "word", "n", "before", "after")
    pairs = pairs.mapInArrow(_surroundings, "head bigint, tail bigint, gap boolean, alone boolean, id bigint, n bigint")
    met = pairs.repartition("head", "tail").sortWithinPartitions("head", "tail")
    met = met.mapInArrow(_best_others, "id bigint, n_near bigint, form_n bigint, form_id bigint")
    best = F.max(F.struct("form_n", (-F.col("form_id")).alias("order")))
    near = met.groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    near = saved(near.select("id", "n_near", "best.form_n", (-F.col("best.order")).alias("form_id")), "near_words")

    forms = words.join(near, "id").where(F.col("form_n") >= times * F.col("n")).select("id", "form_id", "form_n")
    named = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    forms = forms.join(_roots(forms), "id").join(named, "form_id").join(ends, "root_id").select("id", "form", "root", "form_n")
    return (
        words.join(near.select("id", "n_near"), "id", "left")
        .join(forms, "id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def frequent_words(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """The words of ``word_counts`` with at least ``letters`` letters and ``least`` occurrences."""
    return word_counts(docs).where((F.length("word") >= letters) & (F.col("n") >= least))
