"""Removal of passages that occurred before, by a depth-limited radix sort of suffixes.

A passage of 100 bytes repeats exactly if two suffixes agree in their first 100
bytes.  So suffixes are ordered only to that depth, most significant digits
first, and whatever stands alone after a pass is done with.

1. First digit: 24 bytes.  Not every suffix takes part, but those at anchors: the
   place in each 100-byte window whose 24 bytes have the least hash.  Equal windows
   have equal anchors, so a window can only repeat where its anchor does.  About
   one suffix in forty is left to sort.
2. Second digit: all bytes that windows around the anchor can reach.  A suffix that
   equals an earlier one here repeats in full, and needs no further pass.
3. Last digits: where only the first digit is shared, the windows around the anchor
   are ordered one by one, to their full depth.

The second and third passes find the ends of shared passages to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import (
    binary_column,
    mixed,
    powers,
    run_starts,
    saved,
    slices,
    spans,
    table,
    text_buffer,
    unique_documents,
    whole_groups,
)

DEPTH = 100
DIGIT = 24
#: Windows that can have one anchor, and so the bytes before an anchor that they reach.
REACH = DEPTH - DIGIT + 1
#: Suffixes with one first digit that a single task may order; more are ordered by Spark.
GROUP = 10_000

_SEED = np.random.default_rng(10)
_BYTE = _SEED.integers(1, 1 << 63, 256, np.uint64)
_BASE = 0xD1342543DE82EF95
_INDEX = np.uint64((1 << 23) - 1)
#: Digits that together cover everything within reach of an anchor.
_AROUND = [*range(1 - REACH, DEPTH - DIGIT, DIGIT), DEPTH - DIGIT]
_WEIGHT = _SEED.integers(0, 1 << 63, len(_AROUND) + 2, np.uint64) * np.uint64(2) + np.uint64(1)


def digits(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each place on."""
    step = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    h = _BYTE[data]
    for n in (1, 2, 4):
        h = h[:-n] * step(n) + h[n:]
    eight = h
    h = h[:-8] * step(8) + h[8:]
    return mixed(h[:-8] * step(8) + eight[16:])


def anchors(data: np.ndarray, offsets: np.ndarray, part: int = 1 << 20) -> tuple[np.ndarray, ...]:
    """The anchors of all windows within texts: document, place, bytes in reach on both sides, both digits."""
    found = []
    for start in range(0, max(0, len(data) - DEPTH + 1), part):
        low, high = max(0, start - REACH), min(len(data), start + part + 2 * DEPTH)
        h = digits(data[low:high])
        key = (h & ~_INDEX) | np.arange(len(h), dtype=np.uint64)
        for n in (1, 2, 4, 8, 16, 32):
            key = np.minimum(key[:-n], key[n:])
        key = np.minimum(key[: len(key) - (REACH - 64)], key[REACH - 64 :])
        window = np.arange(start, min(start + part, low + len(key)))
        doc = np.searchsorted(offsets, window, side="right") - 1
        window = window[window + DEPTH <= offsets[doc + 1]]
        at = (key[window - low] & _INDEX).astype(np.int64)
        at = at[run_starts(at)] if len(at) else at
        doc = np.searchsorted(offsets, at + low, side="right") - 1
        first, last = offsets[doc] - low, offsets[doc + 1] - low
        left, right = np.minimum(at - first, REACH - 1), np.minimum(last - at, DEPTH)
        around = left.astype(np.uint64) * _WEIGHT[-1] + right.astype(np.uint64) * _WEIGHT[-2]
        for place, weight in zip(_AROUND, _WEIGHT, strict=False):
            around += h[np.clip(at + place, at - left, at + right - DIGIT)] * weight
        found.append((doc, at - first, left, right, h[at], mixed(around)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    keep = run_starts(columns[0], columns[1])  # neighbouring parts share anchors
    return tuple(c[keep] for c in columns)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each anchor.  Later repeats within a batch are known already and need not meet the others."""
    for batch in slices(batches, "text"):
        data, offsets = text_buffer(batch.column("text"))
        doc, at, left, right, digit, around = anchors(data, offsets)
        ids = batch.column("doc_id").to_numpy()[doc]
        order = np.lexsort((at, ids, around, digit))
        again = np.ones(len(order), bool)
        again[run_starts(digit[order], around[order])] = False
        known = np.zeros(len(order), bool)
        known[order] = again
        digit = np.where(known, mixed(ids.astype(np.uint64) * np.uint64(977) + at.astype(np.uint64)), digit)
        place = ((at * 128 + left) * 128 + right) * 2 + known
        yield pa.RecordBatch.from_arrays(
            [pa.array(digit.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids), pa.array(place)],
            ["digit", "around", "doc_id", "place"],
        )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From suffixes in order: those that repeat in full (``open`` false), and those left for the last pass."""
    held = None  # the first suffix of a digit, until it is clear whether others share that digit
    last = None
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("digit", "around", "doc_id", "place")]
        if held is not None:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows, strict=True)]
        digit, around, ids, place = rows
        if not len(digit):
            continue
        known = place & 1 == 1
        new_digit, new_around = np.ones(len(digit), bool), np.ones(len(digit), bool)
        new_digit[1:] = digit[1:] != digit[:-1]
        new_around[1:] = new_digit[1:] | (around[1:] != around[:-1])
        if last is not None and held is None:
            new_digit[0] = digit[0] != last[0]
            new_around[0] = new_digit[0] or around[0] != last[1]
        full = ~new_around | known
        # A suffix that is the first with its surroundings stays open if its digit has other surroundings.
        group = np.cumsum(new_digit)
        kinds = np.bincount(group, weights=new_around)[group]
        opened = ~full & ((kinds > 1) | ~new_digit)
        n = len(digit)
        held = None
        tail = n - 1 if new_digit[n - 1] else int(np.flatnonzero(new_digit)[-1]) if new_digit.any() else n
        if tail < n and kinds[n - 1] == 1 and not known[tail]:
            # Only one kind so far: hold its first suffix, let its repeats go.
            held = [c[tail : tail + 1] for c in rows]
            full[tail] = opened[tail] = False
        last = (digit[-1], around[-1])
        out = np.flatnonzero(full | opened)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[out]) for c in (digit, ids, place >> 1, opened)], ["digit", "doc_id", "place", "open"]
        )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes in reach of each open anchor of a document."""
    for batch in slices(batches, "text"):
        data, offsets = text_buffer(batch.column("text"))
        counts = batch.column("places").value_lengths().to_numpy()
        place = batch.column("places").flatten()
        digit, place = place.field("digit"), place.field("place").to_numpy()
        doc = np.repeat(np.arange(batch.num_rows), counts)
        at, left, right = place >> 14, place >> 7 & 127, place & 127
        around = data[spans(offsets[doc] + at - left, left + right)]
        yield pa.RecordBatch.from_arrays(
            [digit, batch.column("doc_id").take(pa.array(doc)), pa.array(at), pa.array(left),
             binary_column(around, np.concatenate([[0], np.cumsum(left + right)]))],
            ["digit", "doc_id", "at", "left", "around"],
        )


def window_hashes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, a hash of each window around its anchor, and whether the text has that window."""
    raw = rows["around"].to_numpy()
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    first = REACH - 1 - rows["left"].to_numpy()
    width = REACH - 1 + DEPTH
    block = np.zeros(len(raw) * width, np.uint8)
    block[spans(np.arange(len(raw)) * width + first, sizes)] = np.frombuffer(b"".join(raw), np.uint8)
    terms = _BYTE[block.reshape(len(raw), width)] * powers(_BASE, width)
    sums = np.concatenate([np.zeros((len(raw), 1), np.uint64), np.cumsum(terms, axis=1)], axis=1)
    hashes = (sums[:, DEPTH:] - sums[:, :REACH]) * powers(pow(_BASE, -1, 1 << 64), REACH)
    shift = np.arange(REACH)
    return mixed(hashes), (shift >= first[:, None]) & (shift + DEPTH <= (first + sizes)[:, None])


def _order_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans covered by windows that an earlier suffix with the same first digit has too."""
    for whole in whole_groups(batches, ["digit"]):
        whole = whole.combine_chunks()
        digit = whole["digit"].to_numpy()
        begins = np.append(run_starts(digit), len(digit))
        start = 0
        while start < len(digit):  # whole groups, about 5,000 suffixes at a time
            stop = int(begins[max(np.searchsorted(begins, start + 5_000, side="right") - 1, np.searchsorted(begins, start) + 1)])
            rows = whole.slice(start, stop - start)
            start = stop
            hashes, exists = window_hashes(rows)
            hashes ^= mixed(rows["digit"].to_numpy().view(np.uint64))[:, None]
            repeated = np.zeros((len(hashes), REACH + 2), np.int8)
            for k in range(REACH):
                own = np.flatnonzero(exists[:, k])
                order = np.argsort(hashes[own, k], kind="stable")  # the earliest suffix stays first
                ordered = hashes[own[order], k]
                repeated[own[order[1:][ordered[1:] == ordered[:-1]]], k + 1] = 1
            change = np.diff(repeated, axis=1)
            (row, low), high = np.nonzero(change == 1), np.nonzero(change == -1)[1]
            at = rows["at"].to_numpy()[row] - (REACH - 1)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].combine_chunks().take(pa.array(row)), pa.array(at + low), pa.array(at + high - 1 + DEPTH)],
                ["doc_id", "low", "high"],
            )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            rows = pa.Table.from_batches([batch.slice(start, 2000)])
            hashes, exists = window_hashes(rows)
            row, shift = np.nonzero(exists)
            low = rows["at"].to_numpy()[row] - (REACH - 1) + shift
            yield pa.RecordBatch.from_arrays(
                [rows["digit"].combine_chunks().take(pa.array(row)), pa.array(hashes[row, shift].view(np.int64)),
                 rows["doc_id"].combine_chunks().take(pa.array(row)), pa.array(low)],
                ["digit", "window", "doc_id", "low"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the byte spans ``low`` to ``high`` that 100-byte windows seen earlier cover; spans may overlap.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one.
    """
    suffixes = docs.where("doc_id is not null").mapInArrow(_suffixes, "digit bigint, around bigint, doc_id bigint, place bigint")
    ordered = suffixes.repartition("digit").sortWithinPartitions("digit", "around", "doc_id", "place")
    judged = saved(ordered.mapInArrow(_judge, "digit bigint, doc_id bigint, place bigint, open boolean"), "suffixes")
    at, left, right = F.shiftright("place", 14), F.expr("shiftright(place, 7) & 127"), F.expr("place & 127")
    full = judged.where("not open").select("doc_id", (at - left).alias("low"), (at + right).alias("high"))

    places = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("digit", "place")).alias("places"))
    texts = docs.join(places, "doc_id").select("doc_id", "text", "places")
    contexts = saved(
        texts.mapInArrow(_contexts, "digit bigint, doc_id bigint, at bigint, left bigint, around binary"), "contexts"
    )
    sizes = contexts.groupBy("digit").count()
    large = saved(sizes.where(F.col("count") > GROUP).select("digit"), "large-groups")
    small = contexts.join(large, "digit", "left_anti").repartition("digit").sortWithinPartitions("digit", "doc_id", "at")
    ends = small.mapInArrow(_order_windows, "doc_id bigint, low bigint, high bigint")
    if large.isEmpty():
        return full.union(ends)
    windows = contexts.join(large, "digit", "left_semi").mapInArrow(
        _single_windows, "digit bigint, window bigint, doc_id bigint, low bigint"
    )
    first = windows.groupBy("digit", "window").agg(F.min(F.struct("doc_id", "low")).alias("first"))
    later = windows.join(first, ["digit", "window"]).where(F.struct("doc_id", "low") != F.col("first"))
    return full.union(ends).union(later.select("doc_id", "low", (F.col("low") + DEPTH).alias("high")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = text_buffer(batch.column("text"))
        counts = batch.column("spans").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        found = batch.column("spans").flatten()
        base = np.repeat(offsets[:-1], counts)
        n = len(data) + 1
        depth = np.bincount(base + found.field("low").to_numpy(), minlength=n)
        depth -= np.bincount(base + found.field("high").to_numpy(), minlength=n)
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = offsets[:-1][offsets[1:] > offsets[:-1]]
        begins[first] = gone[first]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        removed = total(gone)
        kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(total(begins)),
             binary_column(data[~gone], kept)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each text without the bytes that belong to a 100-byte passage seen earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes.
    Texts count as UTF-8; ``kept`` may begin or end inside a character.  Passages never cross documents, and are
    judged on the texts as given, not on what is left of them.

    Null texts count as empty.  Texts of under 100 bytes stay whole.  A row with a null ``doc_id`` has no place in the
    order and stays whole.  Of rows that repeat a ``doc_id``, only the one whose text sorts first is returned.
    """
    docs = unique_documents(docs)
    found = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    joined = docs.join(found, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what remains."""
    cut = remove_repeated_passages(table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
