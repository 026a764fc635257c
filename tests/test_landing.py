"""Jobs over landed CSV lines against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest


def test_row_index_is_dense_and_ordered(spark):
    from tripmart.operators.indexing import with_row_index

    df = spark.range(0, 5000, 1, 7).selectExpr("id", "cast(rand(3) * 1000 as int) AS k")
    out = with_row_index(df, ["k", "id"]).orderBy("index").collect()
    assert [r["index"] for r in out] == list(range(5000))
    keys = [(r.k, r.id) for r in out]
    assert keys == sorted(keys)
