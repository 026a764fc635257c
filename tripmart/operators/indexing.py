"""A running 0-based row index over an ordering, without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import work_root


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "index") -> DataFrame:
    """Number the rows of ``df`` from 0 in ``order``.

    The rows are range-partitioned and sorted, and each row gets its position
    inside its partition.  That result is checkpointed to the session's shared
    checkpoint folder so positions cannot change if a stage is recomputed;
    then the per-partition row counts (one small row per partition) are
    turned into offsets and broadcast.  No step gathers the rows of the table
    into one task.
    """
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ordered = (
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    indexed = ordered.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    index = (F.col("__offset") + F.col("__mono") - F.col("__first")).cast("bigint")
    return indexed.withColumn(name, index).drop("__pid", "__mono", "__first", "__offset")
