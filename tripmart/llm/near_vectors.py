"""Near-duplicate embeddings by an exact metric range join.

On unit vectors, a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``.  Each vector belongs to the cell of its nearest pivot.  If two
vectors within ``r`` of each other lie in different cells, then by the triangle
inequality neither is further than ``r`` from the plane between the two pivots.  So
each vector also visits, as a guest, the cells whose plane is that close, and
every cell finds all links of its own vectors by itself.

Cells of any size are dealt out in blocks: a block of a cell's own vectors meets
each block of those present.  Tasks return a count for each vector and the fewest
links that connect the same vectors, never all pairs.

Planes separate well when vectors form many directions that are clearly apart.
Vectors spread evenly over many dimensions are close to most planes and visit most
cells; the result is the same, but the work then grows with the square of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import saved, table, whole_groups
from tripmart.llm.components import components
from tripmart.llm.vectors import matrix, sound, with_class

#: Vectors in a cell on average, until there are as many pivots as allowed.
CELL, PIVOTS = 8000, 64
#: A cell's own vectors and vectors present that meet in one task.
OWN, PRESENT = 2000, 4000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_of(unit: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of each vector, and a matrix of all cells that it is present in."""
    near = unit @ pivots.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(pivots[:, None, :] - pivots[None, :, :], axis=2)[home]
    plane = (near[np.arange(len(unit)), home][:, None] - near) / np.maximum(apart, 1e-12)
    present = plane <= radius + 1e-9
    present[np.arange(len(unit)), home] = True
    return home, present


def _deal(rows: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, present = cells_of(_unit(matrix(batch.column("embedding"))), pivots, radius)
                row, cell = np.nonzero(present)
                at = pa.array(row)
                columns = [pa.array(cell), pa.array(home[row] == cell), *(batch.column(c).take(at) for c in ("id", "copies", "embedding"))]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "own", "id", "copies", "embedding"])

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(run, f"cell bigint, own boolean, id bigint, copies bigint, embedding {kind}")


def connect(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links between ids that connect what a matrix of links between ``rows`` and ``columns`` does."""
    ids, place = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    r, c = np.nonzero(linked)
    a, b = place[: len(rows)][r], place[len(rows) :][c]
    least = np.arange(len(ids))
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if (new == least).all():
            nodes = np.flatnonzero(least != np.arange(len(ids)))
            return ids[nodes], ids[least[nodes]]
        least = new


def _join(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, ["task"]):
            whole = whole.combine_chunks()
            task = whole["task"].to_numpy()
            for key in np.unique(task):
                start, stop = np.searchsorted(task, [key, key + 1]) if key < np.iinfo(np.int64).max else (np.searchsorted(task, key), len(task))
                part = whole.slice(start, stop - start)
                unit = _unit(matrix(part["embedding"].combine_chunks()))
                ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
                asks = part["asks"].to_numpy(zero_copy_only=False)
                own, there = ids[asks], ids[~asks]
                linked = unit[asks] @ unit[~asks].T >= cosine
                linked |= own[:, None] == there[None, :]
                found = linked @ copies[~asks]
                a, b = connect(linked, own, there)
                yield pa.RecordBatch.from_pydict(
                    {"a": np.concatenate([own, a]), "b": np.concatenate([own, b]), "n": np.concatenate([found, 0 * a])}
                )

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.  ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` marks that vector.  All sound vectors need the same length.

    Vectors that are null, all zero, or hold null or non-finite components have no links and are kept, as are rows with a
    null ``vec_id``.  Equal vectors are linked; they are compared with the others only once.
    """
    rows = saved(with_class(vectors.select("vec_id", "embedding").withColumn("sound", sound() & F.col("vec_id").isNotNull())), "vectors")
    good = rows.where("sound")
    classes = good.groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding"))
    classes = saved(classes, "vector-classes")
    count = min(PIVOTS, max(1, -(-classes.count() // CELL)))
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(count).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(chosen):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    dealt = saved(_deal(classes.select("id", "copies", "embedding"), _unit(matrix(chosen)), (2 - 2 * cosine) ** 0.5), "cells")
    sizes = dealt.groupBy("cell").agg(
        F.ceil(F.count_if("own") / OWN).cast("int").alias("own_blocks"), F.ceil(F.count(F.lit(1)) / PRESENT).cast("int").alias("blocks")
    )
    sized = dealt.join(F.broadcast(sizes), "cell")  # a row for each pivot
    own_block, block = F.pmod(F.hash("id"), F.col("own_blocks")), F.pmod(F.hash("id", F.lit(1)), F.col("blocks"))
    asking = sized.where("own").select("*", F.lit(True).alias("asks"), own_block.alias("i"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("j"))
    asked = sized.where("own_blocks > 0").select("*", F.lit(False).alias("asks"), F.explode(F.expr("sequence(0, own_blocks - 1)")).alias("i"), block.alias("j"))
    tasks = asking.unionByName(asked).select(F.xxhash64("cell", "i", "j").alias("task"), "asks", "id", "copies", "embedding")
    met = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_join(cosine), "a bigint, b bigint, n bigint")
    met = saved(met, "vector-links")

    counts = met.where("a = b").groupBy("a").agg((F.sum("n") - 1).alias("n_links"))
    linked = components(met.where("a != b").select("a", "b"), "vector-components")
    of_class = classes.join(counts, F.col("id") == F.col("a")).join(linked, F.col("id") == F.col("node"), "left")
    of_class = of_class.select("h1", "h2", "n_links", F.coalesce("component", "id").alias("root"), F.lit(True).alias("sound"))
    found = rows.join(of_class, ["h1", "h2", "sound"], "left")
    root = F.coalesce("root", "vec_id")
    kept = F.coalesce(root == F.col("vec_id"), F.lit(True))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), root.alias("component_id"), kept.alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings repeat one another almost exactly, and which of each group stays."""
    return near_vectors(table(spark, sf_dir, "embeddings"))
