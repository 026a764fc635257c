"""The fact stream over a few made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import StructType

from tripmart.operators.merge import SteadyMerge


def test_small_batches_leave_one_file_of_ids_each(spark, tmp_path):
    """A merge looks up what earlier batches added in one file for each of them, not in one for each day."""
    table, schema = str(tmp_path / "table"), StructType.fromDDL("id string, day int")
    spark.createDataFrame([("old", 1), ("undated", None)], schema).write.partitionBy("day").parquet(table)
    merge = SteadyMerge(spark, table, schema, "id", "day", lambda batch: None)
    for rows in ([("a", 1), ("a", 1), ("b", 2), ("old", 1)], [("b", 2), ("c", 3), ("undated", None), ("d", None)]):
        merge.merge(spark.createDataFrame(rows, schema).repartition(3), len(rows))
    ids = sorted(r.id for r in spark.read.schema(schema).parquet(table).collect())
    assert ids == ["a", "a", "b", "c", "d", "old", "undated"]
    assert len(spark.read.parquet(merge.added).inputFiles()) == 2
