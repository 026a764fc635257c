"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Every phrase gets a Rabin-Karp fingerprint: polynomial sums over the text give the hash of any stretch of it
as a difference.  Only fingerprints are counted across tasks, not phrases.  They are counted by length, since a
phrase cannot be frequent unless the shorter ones within it are.  Most phrases occur once, so fingerprints make up
nearly all of what is shuffled.  They are cut to 44 bits and travel many to a row: 12 bits name the row's group, the
others take four bytes each.  What is frequent so far is kept as a map of bits with a fixed size.  A bit that is set
by chance, or two phrases with one fingerprint, only let a phrase through to the next count.

A last pass reads the phrases that are left where they stand in the text.  Each occurrence is compared with the
first one of its fingerprint, and the texts are counted, so equal fingerprints of different phrases do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import mixed, powers, run_starts, saved, slices, spans, table, text_buffer

#: Bits of the map of frequent fingerprints: 8 MB, whatever the size of the corpus.
MAP_BITS = 1 << 26

#: Groups that fingerprints are dealt into, and how many of them a task collects before it passes them on.
GROUPS = 1 << 12
AT_ONCE = 1 << 22

_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0xD1342543DE82EF95
_SPACE, _BREAK = 0x20, 0x0A
#: A-Z in lower case, one kind of blank within a piece and one mark between pieces.
_PLAIN = bytes.maketrans(
    bytes(range(0x41, 0x5B)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(0x61, 0x7B)) + b" " + b"\n" * 9
)


class Words(NamedTuple):
    """Texts as bytes with single blanks, and where their words begin and end."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    doc: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_buffer(pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.string()), "\n", ""))
    data = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
    apart = (data == _SPACE) | (data == _BREAK)
    keep = np.ones(len(data), bool)
    keep[1:] = ~((data[1:] == _SPACE) & apart[:-1])
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data, apart = data[keep], apart[keep]
    inside = np.concatenate([[False], ~apart, [False]])
    start = np.flatnonzero(inside[1:] & ~inside[:-1])
    end = np.flatnonzero(inside[:-1] & ~inside[1:])
    return Words(data, start, end, np.cumsum(data == _BREAK)[start], np.searchsorted(offsets, start, side="right") - 1)


@lru_cache(maxsize=4)
def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, n), powers(pow(_BASE, -1, 1 << 64), n)


def fingerprints(words: Words, salt: np.ndarray, size: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin (as places in ``words``), and their fingerprints."""
    last = np.arange(size - 1, len(words.start))
    first = last - (size - 1)
    first = first[words.piece[first] == words.piece[last]]
    start, end = words.start[first], words.end[first + size - 1]
    scale = _scales(1 << int(len(words.data)).bit_length())[1]
    return first, mixed((sums[end] - sums[start]) * scale[start] + salt[words.doc[first]])


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of all beginnings of ``data``, modulo 2**64."""
    scale = _scales(1 << int(len(data)).bit_length())[0]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * scale[: len(data)])])


def in_map(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
    return (bits[(found >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (found & np.uint64(63)) & np.uint64(1)).astype(bool)


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for the language of each text, so that each language has fingerprints of its own."""
    distinct = langs.dictionary_encode()
    numbers = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in distinct.dictionary.to_pylist()]
    return np.array(numbers, np.uint64)[distinct.indices.to_numpy()]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray, np.ndarray]]:
    for batch in slices(batches, "text", 2 << 20):
        words, langs = split_words(batch.column("text")), batch.column("lang")
        yield langs, words, _salts(langs), prefix_sums(words.data)


def packed(found: np.ndarray, least: int) -> pa.RecordBatch:
    """The fingerprints by ``part``, sorted, with the lower 32 bits of each in ``prints``.

    One that occurs more than ``least`` times stands there ``least`` times, which is enough to tell that it is frequent.
    """
    found, n = np.unique(found & np.uint64((GROUPS << 32) - 1), return_counts=True)
    found = np.repeat(found, np.minimum(n, least))
    part = (found >> np.uint64(32)).astype(np.int32)
    first = run_starts(part)
    places = np.append(first, len(found)).astype(np.int32) * 4
    prints = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(places), pa.py_buffer(found.astype("<u4"))])
    return pa.RecordBatch.from_arrays([pa.array(part[first]), prints], ["part", "prints"])


def _frequent_in(least: int) -> Callable:
    """The places and bits, in the map, of the fingerprints in one group that occur at least ``least`` times."""

    def find(group: pa.Table) -> pa.Table:
        found = np.sort(np.frombuffer(b"".join(group["prints"].to_pylist()), "<u4"))
        first = run_starts(found)
        often = found[first[np.diff(np.append(first, len(found))) >= least]].astype(np.int64)
        return pa.table({"place": (often >> 6) & (MAP_BITS // 64 - 1), "bits": np.int64(1) << (often & 63)})

    return find


def _counter(size: int, shorter: np.ndarray | None, least: int) -> Callable:
    """Collects the fingerprints of phrases of ``size`` words, ``packed``.

    Given the map of frequent phrases that are one word ``shorter``, only phrases are counted that begin and end with one.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, words, salt, sums in _read(batches):
            first, found = fingerprints(words, salt, size, sums)
            if shorter is not None:
                places, parts = fingerprints(words, salt, size - 1, sums)
                good = np.zeros(len(words.start), bool)
                good[places] = in_map(shorter, parts)
                found = found[good[first] & good[first + 1]]
            yield found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for found in collect(batches):
            waiting.append(found)
            held += len(found)
            if held >= AT_ONCE:
                yield packed(np.concatenate(waiting), least)
                waiting, held = [], 0
        if held:
            yield packed(np.concatenate(waiting), least)

    return count


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    places = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(places), pa.py_buffer(data[spans(start, end - start)]))


def same_text(data: np.ndarray, start: np.ndarray, end: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each stretch of ``data`` reads like the stretch with the number in ``other``."""
    length = end - start
    same = length == length[other]
    some = np.flatnonzero(same & (other != np.arange(len(other))))
    differs = data[spans(start[some], length[some])] != data[spans(start[other[some]], length[some])]
    same[some[np.searchsorted(np.cumsum(length[some]), np.flatnonzero(differs), side="right")]] = False
    return same


def _phrase_reader(longest: int, known: np.ndarray) -> Callable:
    """``lang``, ``phrase``, its number of words and occurrences, for all phrases in ``known``.

    A row with no words has the number of all words.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, salt, sums in _read(batches):
            totals = np.bincount(words.doc, minlength=len(langs))
            yield _rows(langs, pa.array([""] * len(langs)), 0, totals)
            for size in range(1, longest + 1):
                first, found = fingerprints(words, salt, size, sums)
                some = in_map(known, found)
                first, found = first[some], found[some]
                order = np.argsort(found, kind="stable")
                first, found = first[order], found[order]
                runs = run_starts(found)
                lengths = np.diff(np.append(runs, len(found)))
                start, end, doc = words.start[first], words.end[first + size - 1], words.doc[first]
                same = same_text(words.data, start, end, np.repeat(runs, lengths))
                n = np.add.reduceat(same, runs, dtype=np.int64) if len(runs) else lengths
                rows, n = np.append(runs, np.flatnonzero(~same)), np.append(n, np.ones((~same).sum(), np.int64))
                yield _rows(langs.take(pa.array(doc[rows])), _texts(words.data, start[rows], end[rows]), size, n)

    return read


def _rows(lang: pa.Array, phrase: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(lang), size, np.int32))
    return pa.RecordBatch.from_arrays([lang, phrase, sizes, pa.array(n.astype(np.int64))], ["lang", "phrase", "words", "n"])


def _frequent(docs: DataFrame, least: int, count: Callable) -> np.ndarray:
    """The map of the fingerprints that were counted at least ``least`` times."""
    groups = docs.mapInArrow(count, "part int, prints binary").groupBy("part")
    found = groups.applyInArrow(_frequent_in(least), "place bigint, bits bigint")
    rows = found.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(docs: DataFrame, least: int, longest: int = 4) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of phrases with at least ``least`` occurrences in a language.

    The row with no words has the number of all words of the language.  See ``collocations`` for what a phrase is.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known, shorter = np.zeros(MAP_BITS // 64, np.uint64), None
    for size in range(1, longest + 1):
        shorter = _frequent(docs, least, _counter(size, shorter, least))
        known |= shorter
    found = docs.mapInArrow(_phrase_reader(longest, known), "lang string, phrase string, words int, n bigint")
    counts = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("words") == 0))


def _part(phrase: str, first: Column, words: Column) -> Column:
    """``words`` words of a phrase, from the one numbered ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` whose words belong together most.

    Texts are split at line ends and the marks ``. , ; : ! ?``, and the pieces at blanks and tabs; A-Z is read in lower
    case.  A phrase has 2 to ``longest`` words of one piece and occurs ``a >= least`` times.  Cut in two, its parts
    occur ``l`` and ``r`` times, and its score is twice ``a`` in millionths of ``l + r``, rounded down, at the cut where
    this is lowest (the first of equal ones).  A phrase that stands inside a longer one in ``percent`` or more of its
    occurrences is left out.  ``n`` counts all words of the language.  Ties go to the larger ``a``, then by phrase.

    A null ``lang`` counts as ``und``, a null text as empty.  Repeated rows count each time; other columns are ignored.
    """
    counts = saved(phrase_counts(docs, least, longest), "phrase_counts")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("*", cut)
    cuts = cuts.withColumn("first", _part("phrase", F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("rest", _part("phrase", F.col("cut") + 1, F.col("words")))
    known = counts.where("words > 0")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("twice", wide("a") * 2_000_000).withColumn("parts", wide("l") + wide("r"))
    cuts = cuts.withColumn("score", F.expr("twice div parts"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = phrases.where("words > 2").select("lang", "phrase", "words", "a", size)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    inner = inner.select("lang", _part("phrase", F.col("first"), F.col("size")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    dropped = wide("inside") * 100 >= wide("a") * percent
    whole = lowest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(dropped, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = whole.select("lang", "phrase", "a", "lowest.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return collocations(table(spark, sf_dir, "documents"))
