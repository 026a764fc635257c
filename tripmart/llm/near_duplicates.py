"""Near-duplicate documents by MinHash: texts whose sets of word shingles overlap almost wholly.

1. Each text becomes a set of hashed shingles and a signature: the least value of
   the set under each of many universal hash functions.
2. Texts with the same set form a class at once; only its smallest id goes on.
3. Bands of the signature put likely pairs in one bucket.  Within a bucket, whole
   signatures are compared, which drops pairs that merely share a passage.
   What stays linked is a family.
4. The full shingle sets of each family are compared, which decides every link.
5. Large-star and small-star steps join the links to components.

A bucket or family of any size is dealt out in blocks of bounded size, and every two
blocks meet in one task.  Tasks return no pairs but the fewest links that connect
the same texts, so thousands of copies yield thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import (
    binary_column,
    mixed,
    powers,
    run_starts,
    saved,
    slices,
    table,
    text_buffer,
    whole_groups,
)
from tripmart.llm.components import components

BANDS, ROWS = 20, 5
WORDS = 5
#: Texts in a block; a task compares two blocks at most.
BLOCK = 1000

_SEED = np.random.default_rng(20)
_FACTORS = _SEED.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _SEED.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
_BYTE = _SEED.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _SEED.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of all texts, sorted within each text, and each text's offset in them."""
    data, offsets = text_buffer(column)
    solid = ~_BLANK[data]
    begin = solid.copy()
    begin[1:] &= ~solid[:-1]
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    begin[first] = solid[first]
    end = solid.copy()
    end[:-1] &= ~solid[1:] | begin[1:]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers(_BASE, len(data)))])
    back = powers(pow(_BASE, -1, 1 << 64), len(data))
    words = mixed((sums[ends] - sums[starts]) * back[starts])
    del sums, back, solid, begin, end

    place = np.searchsorted(starts, offsets)
    counts = np.diff(place)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        shingles += padded[k : k + len(words)] * _PLACE[k]
    few = np.flatnonzero((counts > 0) & (counts < WORDS))
    short = np.zeros(len(few), np.uint64)  # the whole sequence is the only shingle
    for k in range(WORDS - 1):
        short += np.where(counts[few] > k, padded[place[few] + k] * _PLACE[k], np.uint64(0))
    shingles[place[few]] = short + counts[few].astype(np.uint64)
    shingles = mixed(shingles)

    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    fresh = np.zeros(len(words), bool)
    for start, n in zip(place[:-1].tolist(), sizes.tolist(), strict=True):
        if n:
            part = shingles[start : start + n]
            part.sort()
            fresh[start] = True
            np.not_equal(part[1:], part[:-1], out=fresh[start + 1 : start + n])
    before = np.concatenate([[0], np.cumsum(fresh)])
    return shingles[fresh], before[place]


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Of each set, the least value under each hash function (one row for each set; none may be empty)."""
    out = np.empty((len(offsets) - 1, BANDS * ROWS), np.uint32)
    keys = hashes >> np.uint64(32)
    row = 0
    while row < len(out):  # so many sets at a time that the work stays in the processor's cache
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 30_000, side="right")) - 1)
        part, begins = keys[offsets[row] : offsets[stop]], offsets[row:stop] - offsets[row]
        for k in range(BANDS * ROWS):
            out[row:stop, k] = np.minimum.reduceat(part * _FACTORS[k] + _TERMS[k], begins) >> np.uint64(32)
        row = stop
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        some = np.flatnonzero(sizes)
        digest, signature = np.zeros((len(sizes), 2), np.uint64), np.zeros((len(sizes), BANDS * ROWS), np.uint32)
        if len(some):
            digest[some, 0] = np.add.reduceat(hashes, offsets[some])
            digest[some, 1] = np.add.reduceat(mixed(hashes + np.uint64(1)), offsets[some])
            signature[some] = signatures(hashes, np.append(offsets[some], len(hashes)))
        row = np.arange(len(sizes) + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), binary_column(digest.ravel(), row * 2),
             binary_column(signature.ravel(), row * signature.shape[1])],
            ["doc_id", "n_shingles", "digest", "signature"],
        )


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From a symmetric matrix of links, each node but the first of its component, and that first node."""
    least = np.arange(len(linked))
    while True:
        new = np.minimum(least, np.where(linked, least, len(least)).min(axis=1))
        new = new[new]
        if (new == least).all():
            nodes = np.flatnonzero(least != np.arange(len(least)))
            return nodes, least[nodes]
        least = new


def in_blocks(members: DataFrame, group: Column, block: int = BLOCK) -> DataFrame:
    """Deal the ``id`` of each group out in blocks; ``task`` then names two blocks that have to meet.

    A group of ``block`` rows or fewer stays whole.  In a larger one, each row goes to as many tasks as there are blocks.
    """
    members = members.withColumn("group", group)
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.hash("id"), F.col("blocks"))
    pair = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    dealt = members.join(sizes, "group").select("*", own.alias("own"), pair)
    task = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("task", task).drop("own", "other", "blocks")


def links_within(tasks: DataFrame, column: str, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that connect what ``linked`` finds among the rows of each ``task``.

    ``linked`` takes the items of the binary ``column`` and their offsets and returns a matrix.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["task"]):
            rows = rows.combine_chunks()
            begins = run_starts(rows["task"].to_numpy())
            ids, raw = rows["id"].to_numpy(), rows[column].to_numpy()
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, stop in zip(begins, [*begins[1:], len(ids)], strict=True):
                if stop - start > 1:
                    sizes = np.fromiter(map(len, raw[start:stop]), np.int64, stop - start)
                    nodes, roots = forest(linked(b"".join(raw[start:stop]), np.concatenate([[0], np.cumsum(sizes)])))
                    a.append(ids[start:stop][nodes])
                    b.append(ids[start:stop][roots])
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    dealt = tasks.select("task", "id", column).repartition("task").sortWithinPartitions("task")
    return dealt.mapInArrow(compare, "a bigint, b bigint")


def like_signatures(least: float) -> Callable[[bytes, np.ndarray], np.ndarray]:
    """Links signatures that agree in a share of at least ``least`` of their values."""

    def linked(raw: bytes, offsets: np.ndarray) -> np.ndarray:
        rows = np.frombuffer(raw, np.uint32).reshape(len(offsets) - 1, -1)
        same = np.zeros((len(rows), len(rows)), np.uint8)
        for values in rows.T:
            same += values[:, None] == values[None, :]
        return same >= least * rows.shape[1]

    return linked


def overlaps(raw: bytes, offsets: np.ndarray) -> np.ndarray:
    """How many items each two sets have in common (sets of 64-bit items, by byte offset)."""
    items, sizes = np.frombuffer(raw, np.uint64), np.diff(offsets) // 8
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    new = np.ones(len(items), bool)
    new[1:] = items[1:] != items[:-1]
    code = np.cumsum(new) - 1
    shared = np.bincount(code) > 1
    keep = shared[code]
    code, owner = (np.cumsum(shared) - 1)[code[keep]], owner[keep]
    both = np.zeros((len(sizes), len(sizes)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):  # code is sorted
        lo, hi = np.searchsorted(code, [start, start + width])
        marks = np.zeros((len(sizes), min(width, int(shared.sum()) - start)), np.float32)
        marks[owner[lo:hi], code[lo:hi] - start] = 1
        both += marks @ marks.T
    return both


def alike(percent: int) -> Callable[[bytes, np.ndarray], np.ndarray]:
    """Links sets whose intersection is at least ``percent`` per cent of their union."""

    def linked(raw: bytes, offsets: np.ndarray) -> np.ndarray:
        both, sizes = overlaps(raw, offsets).astype(np.int64), np.diff(offsets) // 8
        return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)

    return linked


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        columns = [batch.column("id"), batch.column("family"), binary_column(hashes, offsets)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "family", "hashes"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if they share at least ``percent`` per cent of all their distinct shingles of five words
    (white space separates words, and A-Z count as a-z).  A text of fewer words has its whole sequence as
    one shingle.  ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept`` marks that document.

    Null and empty texts have no shingles and no links, so they are kept.  A row with a null ``doc_id`` has no links
    either: its ``component_id`` is null and it is kept.  Rows that repeat a ``doc_id`` share a component.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, digest binary, signature binary"), "signatures")
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = saved(some.groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    firsts = some.join(classes, [F.col("doc_id") == F.col("id"), some["digest"] == classes["digest"]])
    firsts = firsts.select("id", "signature").dropDuplicates(["id"])

    band = F.expr(f"transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, substring(signature, k * {4 * ROWS} + 1, {4 * ROWS})))")
    buckets = firsts.select("id", F.explode(band).alias("bucket"))
    full = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = saved(buckets.join(full, "bucket"), "buckets")
    dealt = in_blocks(members, F.col("bucket")).join(firsts, "id")
    # Signatures of texts that are alike enough agree in nearly that share of values; four deviations are allowed.
    share = percent / 100
    least = share - 4.2 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5
    families = components(links_within(dealt, "signature", like_signatures(least)), "families")

    of_family = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    of_family = of_family.union(families.select("component", "component").distinct())
    texts = docs.join(of_family, F.col("doc_id") == F.col("id")).dropDuplicates(["id"]).select("id", "family", "text")
    sets = saved(texts.mapInArrow(_sets, "id bigint, family bigint, hashes binary"), "shingles")
    blocks = in_blocks(sets.select("id", "family"), F.col("family")).join(sets.select("id", "hashes"), "id")
    linked = components(links_within(blocks, "hashes", alike(percent)), "near-duplicates")

    roots = classes.join(linked, F.col("id") == F.col("node"), "left")
    roots = roots.select("digest", F.coalesce("component", "id").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    found = signed.join(roots, "digest", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
    kept = F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat one another almost word for word, and which of each group stays."""
    return near_duplicates(table(spark, sf_dir, "documents"))
