"""Connected components of a graph by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does so for the smaller neighbours and the node
itself.  In turn they reach one star for each component, around its smallest node,
in few rounds.  Each step is a grouped minimum, which Spark combines before the
shuffle, and a join with one row for each node, so a node with very many links
never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, directly or not) from links ``a``, ``b``.

    Only nodes with a link to another node are returned, the smallest ones of each component excepted.
    Links of a node with itself, repeated links and links with a null end have no effect.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars, before = saved(stars, name), None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark[0] == 0 or mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        stars, before = saved(_small_star(_large_star(stars)), name), mark
