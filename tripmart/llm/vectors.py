"""Preparation of embedding columns: which vectors count, and which are equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sound(vector: str = "embedding") -> Column:
    """Whether a vector is present, has no null or non-finite component, and is not all zeros."""
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~odd & F.exists(v, lambda x: x != 0), F.lit(False))


def with_class(vectors: DataFrame) -> DataFrame:
    """Add ``h1``, ``h2``: 128 bits that are the same for equal vectors only."""
    return vectors.withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64("embedding", F.lit(7))})


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an array column in double precision, one in each row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)
