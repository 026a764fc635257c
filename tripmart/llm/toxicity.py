"""Toxicity scores from a small recurrent network over words and their letters.

A word enters the network as two vectors: one for the word itself, and the mean
of those for its four-letter parts, so that unseen forms of a known stem still
count.  Two gated recurrent layers read a window of words, one in each direction,
and attention pools their states into one score.  A text gets the highest score of
its windows, which overlap and cover it from end to end.

The network is trained here, in numpy, on a bounded sample of labelled texts.  Only
whole texts have labels, so the window with the most telling words stands for a
toxic text.  How telling a word or part is comes from how often toxic and other
texts hold it, which also sets the first value of its vector before training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import mixed, powers, slices, spans, table, text_buffer

WINDOW, STRIDE = 32, 24
HIDDEN, WIDTH = 8, 4
PARTS = 1 << 16
#: Labelled texts of each class that training reads at most, and the characters of all of them together.
SAMPLE, SAMPLE_CHARS = 1500, 20_000_000
#: From this score on, a text counts as toxic.
TOXIC = 0.3

_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of some texts: codes into a list of distinct words, and what those consist of."""

    codes: np.ndarray
    offsets: np.ndarray  # of each text in ``codes``
    hashes: np.ndarray  # of each distinct word
    parts: np.ndarray  # four-letter parts of all distinct words
    part_offsets: np.ndarray


def split_words(column: pa.Array) -> Words:
    """Lower-cased runs of letters; every character beyond ASCII counts as one."""
    data, offsets = text_buffer(column)
    kind = np.zeros(256, bool)
    kind[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = kind[data]
    begin = letter.copy()
    begin[1:] &= ~letter[:-1]
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    begin[first] = letter[first]
    text = lower[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    text[capital] += 32
    before = np.concatenate([[0], np.cumsum(letter)])
    starts = np.flatnonzero(begin)
    places = np.append(before[starts], before[-1]).astype(np.int32)
    letters = np.ascontiguousarray(text[letter])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    coded = words.dictionary_encode()

    distinct = coded.dictionary
    ends = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct) + 1].astype(np.int64)
    own = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[: ends[-1]].astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((own + np.uint64(7)) * powers(_BASE, len(own)))])
    hashes = mixed((sums[ends[1:]] - sums[ends[:-1]]) * powers(pow(_BASE, -1, 1 << 64), len(own) + 1)[ends[:-1]])
    padded = np.concatenate([np.zeros(1, np.uint64), own, np.zeros(2, np.uint64)])
    word = np.repeat(np.arange(len(distinct)), np.diff(ends))
    place = np.arange(len(own))
    part = own << np.uint64(16)
    part |= np.where(place > ends[:-1][word], padded[: len(own)], np.uint64(0)) << np.uint64(24)
    part |= np.where(place + 1 < ends[1:][word], padded[2 : len(own) + 2], np.uint64(0)) << np.uint64(8)
    part |= np.where(place + 2 < ends[1:][word], padded[3:], np.uint64(0))
    return Words(coded.indices.to_numpy(), np.searchsorted(starts, offsets), hashes, mixed(part) % np.uint64(PARTS), ends)


def some_words(words: Words, used: np.ndarray) -> Words:
    """The distinct words ``used`` alone; the texts are left out."""
    counts = np.diff(words.part_offsets)[used]
    parts = words.parts[spans(words.part_offsets[used], counts)]
    return Words(words.codes[:0], words.offsets[:0], words.hashes[used], parts, np.concatenate([[0], np.cumsum(counts)]))


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window.  A text without words has one, which is empty."""
    sizes = np.diff(offsets)
    n = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), n)
    start = spans(np.zeros(len(n), np.int64), n) * STRIDE
    return text, offsets[text] + start, np.minimum(WINDOW, sizes[text] - start)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Vectors of words and parts, two recurrent layers, attention and output."""

    def __init__(self, known: np.ndarray, word_weight: np.ndarray, part_weight: np.ndarray) -> None:
        rng = np.random.default_rng(2)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.known = known  # sorted hashes of the words that have a vector; others share the last one
        told = part_weight != 0  # parts that tell nothing share an empty vector, so that none is learnt by heart
        self.part_row = np.where(told, np.cumsum(told), 0)
        self.p = {
            "word": 0.1 * draw(len(known) + 1, WIDTH),
            "part": 0.1 * draw(int(told.sum()) + 1, WIDTH),
            "in": draw(2 * WIDTH, 6 * HIDDEN),
            "own": np.stack([draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN)]),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "attend": draw(2 * HIDDEN),
            "out": draw(2 * HIDDEN),
            "level": np.full(1, -2, np.float32),
        }
        self.p["word"][:-1, 0], self.p["word"][-1] = word_weight, 0
        self.p["part"][1:, 0], self.p["part"][0] = part_weight[told], 0

    def vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The input vector of each distinct word, and its row in the table of words."""
        row = np.searchsorted(self.known, words.hashes)
        row[row == len(self.known)] = 0
        row = np.where(self.known[row] == words.hashes, row, len(self.known)) if len(self.known) else row * 0
        if not len(words.hashes):
            return np.zeros((0, 2 * WIDTH), np.float32), row
        parts = np.add.reduceat(self.p["part"][self.part_row[words.parts]], words.part_offsets[:-1], axis=0)
        parts /= np.diff(words.part_offsets)[:, None]
        return np.concatenate([self.p["word"][row], parts], axis=1), row

    def read(self, gates: np.ndarray, mask: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """States of one recurrent layer for ``gates`` (time, window, gate); ``keep`` gathers what training needs."""
        own, h = self.p["own"][side], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(len(gates)) if side == 0 else reversed(range(len(gates))):
            inner = h @ own
            zr = sigmoid(gates[t, :, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(gates[t, :, 2 * HIDDEN :] + r * inner[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, c, inner[:, 2 * HIDDEN :]))
            h = np.where(mask[t][:, None], c + z * (h - c), h)
            states[t] = h
        return states

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit, attention and pooled state of each window."""
        score = np.where(mask, states @ self.p["attend"], -1e9)
        share = np.exp(score - score.max(axis=0)) * mask
        share /= np.maximum(share.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", share, states)
        return pooled @ self.p["out"] + self.p["level"], share, pooled

    def score(self, column: pa.Array, at_once: int = 1024) -> np.ndarray:
        """The highest window score of each text."""
        words = split_words(column)
        vectors, _ = self.vectors(words)
        gates = np.concatenate([vectors @ self.p["in"] + self.p["bias"], np.zeros((1, 6 * HIDDEN), np.float32)])
        codes = np.append(words.codes, len(gates) - 1)
        text, start, length = windows(words.offsets)
        logits = np.empty(len(text), np.float32)
        for k in range(0, len(text), at_once):
            s, n = start[k : k + at_once], length[k : k + at_once]
            steps = np.arange(max(1, int(n.max())))[:, None]
            mask = steps < n
            x = gates[codes[np.where(mask, s + steps, len(codes) - 1)]]
            states = [self.read(x[:, :, side * 3 * HIDDEN :][:, :, : 3 * HIDDEN], mask, side) for side in (0, 1)]
            logits[k : k + at_once] = self.pool(np.concatenate(states, axis=2), mask)[0]
        return sigmoid(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(column)))).astype(np.float64))

    def slopes(self, words: Words, codes: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean cross-entropy over some windows."""
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        used = np.bincount(codes[mask], minlength=len(words.hashes)) > 0
        used[0] = True  # stands where a window has ended
        codes, words = (np.cumsum(used) - 1)[codes], some_words(words, np.flatnonzero(used))
        vectors, row = self.vectors(words)
        x = vectors[codes]
        gates = x @ p["in"] + p["bias"]
        kept: tuple[list, list] = [], []
        states = np.concatenate(
            [self.read(gates[:, :, side * 3 * HIDDEN :][:, :, : 3 * HIDDEN], mask, side, kept[side]) for side in (0, 1)], axis=2
        )
        logit, share, pooled = self.pool(states, mask)
        d = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g["level"][0], g["out"] = d.sum(), d @ pooled
        d_pooled = d[:, None] * p["out"]
        d_share = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
        d_gates = np.zeros_like(gates)
        for side in (0, 1):
            own, later = p["own"][side], np.zeros((len(labels), HIDDEN), np.float32)
            for t, h, z, r, c, inner in reversed(kept[side]):
                dh = d_states[t, :, side * HIDDEN :][:, :HIDDEN] + later
                new = dh * mask[t][:, None]
                dc = new * (1 - z) * (1 - c * c)
                dz, dr = new * (h - c) * z * (1 - z), dc * inner * r * (1 - r)
                d_gates[t, :, side * 3 * HIDDEN :][:, : 3 * HIDDEN] = np.concatenate([dz, dr, dc], axis=1)
                d_inner = np.concatenate([dz, dr, dc * r], axis=1)
                g["own"][side] += h.T @ d_inner
                later = dh - new + new * z + d_inner @ own.T
        flat = d_gates.reshape(-1, 6 * HIDDEN)
        g["bias"], g["in"] = flat.sum(axis=0), x.reshape(-1, 2 * WIDTH).T @ flat
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, codes[mask], (d_gates @ p["in"].T)[mask])
        np.add.at(g["word"], row, d_vectors[:, :WIDTH])
        counts, row = np.diff(words.part_offsets), self.part_row[words.parts]
        told, word = np.flatnonzero(row), np.repeat(np.arange(len(counts)), counts)
        np.add.at(g["part"], row[told], d_vectors[word[told], WIDTH:] / counts[word[told], None])
        g["word"][-1] = 0
        return g


def telling(text: np.ndarray, item: np.ndarray, n: int, toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold each of ``n`` items than others do: a logarithm, 0 without clear evidence.

    Evidence is a likelihood ratio above what chance gives for one of a hundred thousand items.
    """
    pair = np.sort(text.astype(np.int64) * n + item.astype(np.int64))
    pair = pair[np.concatenate([[True], pair[1:] != pair[:-1]])] if len(pair) else pair
    held = np.bincount(pair % n, minlength=n)
    bad = np.bincount((pair % n)[toxic[pair // n]], minlength=n)
    share = np.clip(toxic.mean(), 0.01, 0.99)
    weight = np.log((bad + 10 * share) / (held - bad + 10 * (1 - share)) * (1 - share) / share)
    term = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    evidence = 2 * (term(bad, held * share) + term(held - bad, held * (1 - share)))
    return np.where(evidence > 20, weight, 0).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, rounds: int = 12, batch: int = 256, rate: float = 0.01) -> Network:
    """Fit the network to texts and their labels (true: toxic).  Without texts of both kinds it keeps its start values."""
    words, toxic = split_words(pa.array(texts, pa.string())), np.asarray(labels, bool)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    word_weight = telling(text, words.codes, len(words.hashes), toxic) if len(text) else np.zeros(0, np.float32)
    counts = np.diff(words.part_offsets)[words.codes]
    parts = words.parts[spans(words.part_offsets[:-1][words.codes], counts)]
    part_weight = telling(np.repeat(text, counts), parts, PARTS, toxic) if len(text) else np.zeros(PARTS, np.float32)
    order = np.argsort(words.hashes)
    order = order[word_weight[order] != 0]
    net = Network(words.hashes[order], word_weight[order], part_weight)
    if toxic.all() or not toxic.any() or not len(text):
        return net

    # The window with the most telling word stands for its text; other texts add one more, drawn at random.
    owner, start, length = windows(words.offsets)
    best_part = np.maximum.reduceat(part_weight[words.parts], words.part_offsets[:-1])
    peak = np.append((word_weight + best_part)[words.codes], -np.inf)
    at = np.minimum(start[:, None] + np.arange(WINDOW), len(words.codes))
    top = np.where(np.arange(WINDOW) < length[:, None], peak[at], -9).max(axis=1)
    rng = np.random.default_rng(3)
    ranked = np.lexsort((-top, owner))
    first = ranked[np.concatenate([[True], owner[ranked][1:] != owner[ranked][:-1]])]
    extra = rng.permutation(np.flatnonzero(~toxic[owner]))[: 2 * len(texts)]
    chosen = np.concatenate([first, extra])
    chosen = chosen[length[chosen] > 0]

    mean, spread, step = {k: 0 * v for k, v in net.p.items()}, {k: 0 * v for k, v in net.p.items()}, 0
    for _ in range(rounds):
        rng.shuffle(chosen)
        for k in range(0, len(chosen), batch):
            own = chosen[k : k + batch]
            steps = np.arange(WINDOW)[:, None]
            mask = steps < length[own]
            codes = words.codes[np.where(mask, start[own] + steps, 0)]
            slopes, step = net.slopes(words, codes, mask, toxic[owner[own]]), step + 1
            for name, g in slopes.items():
                mean[name] += 0.1 * (g - mean[name])
                spread[name] += 0.001 * (g * g - spread[name])
                scale = rate * (0.1 if name in ("word", "part") else 1)
                net.p[name] -= scale * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on up to ``sample`` texts of each class from ``labels`` (``doc_id``, ``toxic``), drawn by a hash of the id.

    Rows with a null id, label or text are left out, and equal texts count once.  A text longer than a
    thousandth of ``SAMPLE_CHARS`` is left out of training, which bounds what reaches the driver.
    """
    drawn = None
    for kind in (0, 1):
        part = labels.where((F.col("toxic") == kind) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS // 1000)
    rows = texts.join(F.broadcast(drawn), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).orderBy("text").collect()
    return train([r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def with_scores(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` of every row, whole texts; null and empty ones get the score of an empty window."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, network: Network, threshold: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(shared.value.score(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, sf_dir: str, threshold: float = TOXIC) -> DataFrame:
    """Score all documents with a network trained on the labelled ones that are not held out."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    scores = with_scores(docs, fit(docs, labels.where(~held_out())))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
