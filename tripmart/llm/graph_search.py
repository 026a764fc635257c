"""Approximate nearest neighbours by a directed graph whose edges are pruned for diversity.

The vectors are dealt out to shards of bounded size.  Within a shard, each vector
is inserted by a greedy search for its own surroundings: what the search meets is
proposed as neighbours, and a candidate stays only if no neighbour chosen before
is closer to it by a margin.  So each vector keeps a few edges in many directions,
and a search from one entry point reaches any region in few steps.  A query runs a
beam search in every shard, and the best of all shards are merged.

Nearness is the inner product.  One more component gives all vectors the same
length, so that the largest inner product is also the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import run_starts, saved, table
from tripmart.llm.vectors import matrix, sound, with_class

SHARD = 4000
DEGREE, BEAM, MARGIN, ENTRIES = 32, 64, 1.2, 500


class Graph:
    """The vectors of a shard and the neighbours of each (its own number where there are fewer)."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, margin: float = MARGIN) -> None:
        squares = (vectors * vectors).sum(axis=1)
        self.longest = squares.max()
        rest = np.sqrt(np.maximum(0, self.longest - squares))
        self.x = np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)
        self.margin, self.beam = margin, beam
        n, rng = len(vectors), np.random.default_rng(7)
        self.entries = rng.permutation(n)[:ENTRIES]
        self.edges = rng.integers(0, n, (n, min(degree, max(1, n - 1))))
        order = rng.permutation(n)
        for k in range(0, n, 500):
            self._insert(order[k : k + 500])

    def search(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors met on the way for each query, nearest first, and their inner products (-inf: none)."""
        q, beam, n = len(queries), beam or self.beam, len(self.x)
        row = np.arange(q)[:, None]
        seen = np.zeros((q, n), bool)
        first = queries @ self.x[self.entries].T
        best = np.argsort(-first, axis=1)[:, :beam]
        near, score = np.zeros((q, beam), np.int64), np.full((q, beam), -np.inf, np.float32)
        near[:, : best.shape[1]] = self.entries[best]
        score[:, : best.shape[1]] = np.take_along_axis(first, best, axis=1)
        seen[:, self.entries] = True
        done = np.zeros((q, beam), bool)
        while True:
            waiting = np.where(done, -np.inf, score)
            best = np.argpartition(-waiting, min(3, beam - 1), axis=1)[:, :4]  # the four best of those not yet visited
            useful = np.take_along_axis(waiting, best, axis=1) > -np.inf
            if not useful.any():
                break
            np.put_along_axis(done, best, True, axis=1)
            new = self.edges[near[row, best]]
            new = np.where(useful[:, :, None], new, self.entries[0]).reshape(q, -1)
            new.sort(axis=1)
            fresh = ~seen[row, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[row, new] = True
            r, c = np.nonzero(fresh)
            value = np.full(new.shape, -np.inf, np.float32)
            value[r, c] = np.einsum("ij,ij->i", queries[r], self.x[new[r, c]])
            near, score = np.concatenate([near, new], axis=1), np.concatenate([score, value], axis=1)
            done = np.concatenate([done, np.zeros(new.shape, bool)], axis=1)
            keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            near, score, done = (np.take_along_axis(a, keep, axis=1) for a in (near, score, done))
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)

    def _prune(self, nodes: np.ndarray, near: np.ndarray, score: np.ndarray) -> None:
        """Choose the neighbours of ``nodes`` among candidates: near ones, but none that a chosen one stands in for.

        Places that stay free go to the nearest of the rest, which keeps dense groups well connected.
        """
        order = np.argsort(-score, axis=1, kind="stable")
        near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
        open_, row = score > -np.inf, np.arange(len(nodes))
        far = np.sqrt(np.maximum(0, 2 * self.longest - 2 * np.where(open_, score, 0)))
        vectors = self.x[near]
        degree = self.edges.shape[1]
        turn = np.where(open_, degree + np.arange(near.shape[1]), 1 << 30)  # the order in which candidates get a place
        for k in range(degree):
            some = open_.any(axis=1)
            if not some.any():
                break
            first = open_.argmax(axis=1)
            turn[row[some], first[some]] = k
            between = np.einsum("ncd,nd->nc", vectors, vectors[row, first])
            between = np.sqrt(np.maximum(0, 2 * self.longest - 2 * between))
            open_ &= self.margin * between > far
            open_[row, first] = False
        place = np.argsort(turn, axis=1)[:, :degree]
        real = np.take_along_axis(turn, place, axis=1) < 1 << 30
        self.edges[nodes] = np.where(real, np.take_along_axis(near, place, axis=1), nodes[:, None])

    def _candidates(self, nodes: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.sort(near, axis=1)
        score = np.einsum("nd,ncd->nc", self.x[nodes], self.x[near])
        score[near == nodes[:, None]] = -np.inf
        score[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
        return near, score

    def _insert(self, nodes: np.ndarray) -> None:
        near, _ = self.search(self.x[nodes])
        self._prune(nodes, *self._candidates(nodes, np.concatenate([near, self.edges[nodes]], axis=1)))
        # Each new edge also leads back; of many that lead to one vector, the nearest are proposed to it.
        to, by = self.edges[nodes].ravel(), np.repeat(nodes, self.edges.shape[1])
        score = np.einsum("ij,ij->i", self.x[to], self.x[by])
        order = np.lexsort((-score, to))
        order = order[to[order] != by[order]]
        to, by = to[order], by[order]
        begins = run_starts(to)
        rank = np.arange(len(to)) - np.repeat(begins, np.diff(np.append(begins, len(to))))
        few = rank < self.edges.shape[1]
        targets, place = np.unique(to[few], return_inverse=True)
        back = np.repeat(targets[:, None], self.edges.shape[1], axis=1)
        back[place, rank[few]] = by[few]
        for k in range(0, len(targets), 500):
            part = targets[k : k + 500]
            self._prune(part, *self._candidates(part, np.concatenate([self.edges[part], back[k : k + 500]], axis=1)))


def _search_shards(k: int):
    """From rows sorted by shard, first its vectors and then the queries: the ``k`` nearest found in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph, ids = None, [], None, None
        for batch in batches:
            begins = run_starts(batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False))
            for start, stop in zip(begins, [*begins[1:], batch.num_rows], strict=True):
                part = batch.slice(start, stop - start)
                if part.column("shard")[0].as_py() != shard:
                    shard, held, graph = part.column("shard")[0].as_py(), [], None
                if not part.column("asks")[0].as_py():
                    held.append(part)
                    continue
                if graph is None:
                    if not held:
                        continue
                    ids = np.concatenate([b.column("id").to_numpy() for b in held])
                    graph = Graph(np.concatenate([matrix(b.column("embedding")) for b in held]))
                for low in range(0, part.num_rows, 500):
                    some = part.slice(low, 500)
                    q = matrix(some.column("embedding"))
                    near, score = graph.search(np.concatenate([q, np.zeros((len(q), 1))], axis=1).astype(np.float32), max(BEAM, 2 * k))
                    row, at = np.nonzero(score[:, : k + 1] > -np.inf)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id").take(pa.array(row)), pa.array(ids[near[row, at]]), pa.array(score[row, at].astype(np.float64))],
                        ["query_id", "id", "near"],
                    )

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision.  A query
    never finds itself.  Ties go to the smaller ``vec_id``.  If there are fewer candidates, all are returned.

    Rows whose ``vec_id`` is null, and vectors that are null, all zero, or hold null or non-finite components take no
    part.  Equal vectors take one place in the graph and are told apart in the result.
    """
    asks = F.coalesce(queries, F.lit(False)).alias("asks")
    rows = vectors.select("vec_id", "embedding", asks).where(sound() & F.col("vec_id").isNotNull())
    rows = saved(with_class(rows), "vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among a query's nearest.
    place = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("vec_id"))
    members = saved(rows.withColumn("place", place).where(F.col("place") <= k + 1), "vector-members")
    points = members.where("place = 1").select(F.col("vec_id").alias("id"), "embedding")
    shards = max(1, -(-points.count() // SHARD))
    asked = rows.where("asks").select(F.col("vec_id").alias("id"), "embedding")
    dealt = points.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "embedding")
    dealt = dealt.union(asked.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")), F.lit(True), "id", "embedding"))
    kind = "query_id bigint, id bigint, near double"
    found = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(_search_shards(k), kind)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("near"), "id"))
    found = saved(found.withColumn("best", best).where(F.col("best") <= k + 5).drop("best"), "found")

    same = members.select("h1", "h2", "vec_id", "embedding")
    first = members.where("place = 1").select(F.col("vec_id").alias("id"), "h1", "h2")
    pairs = found.join(first, "id").join(same, ["h1", "h2"]).where("vec_id != query_id")
    pairs = pairs.join(asked.select(F.col("id").alias("query_id"), F.col("embedding").alias("query")), "query_id")
    product = F.aggregate(
        F.zip_with("query", "embedding", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, x: s + x
    )
    scored = pairs.select("query_id", "vec_id", product.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
