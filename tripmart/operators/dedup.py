"""Deduplication: keep the first row of each key, and list what was discarded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (nulls group together): the first by ``order``.

    ``row_number() = 1`` over the key is planned as a window group limit, so
    each task keeps only its best row per key before the shuffle; a key that
    holds a large share of the rows therefore costs no more than a small one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def discarded_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], kept: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that :func:`first_row_per_key` leaves out, repeats included.

    The chosen row's ``kept`` columns come with each of them, prefixed ``kept_``.  Rows travel once, by their key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    first = {f"kept_{c}": F.first(c).over(w) for c in kept}
    return df.withColumns({"__rn": F.row_number().over(w), **first}).where(F.col("__rn") > 1).drop("__rn")
