"""Replacing a database table through JDBC: the table is recreated from the rows' schema, then filled.

Each partition writes over its own connection in batches of ``batchsize``
rows, so the load is parallel and bounded in memory; ``num_partitions`` caps
the number of concurrent connections the database sees.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def jdbc_replace_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    batchsize: int = 100_000,
    num_partitions: int | None = None,
) -> None:
    """Drop and recreate ``table`` from ``df``'s schema, then append all rows."""
    props = dict(properties)
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=props)
    rows = df if num_partitions is None else df.coalesce(num_partitions)
    rows.write.option("batchsize", str(batchsize)).jdbc(url, table, mode="append", properties=props)
