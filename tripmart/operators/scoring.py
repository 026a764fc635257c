"""Batch scoring of trips: the seven model features and a per-row prediction column.

Any model works that takes a pandas DataFrame of feature rows and returns one
prediction per row, either a number or a list whose first element is the
number.  Scoring runs in an iterator pandas UDF: rows travel to Python in
Arrow batches, each row is scored on its own (no matching by position across
requests), and rows with a null feature get a null prediction without being
sent to the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

FEATURES = [
    "passenger_count",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tolls_amount",
    "trip_distance",
]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
NUMERIC = ["passenger_count", "fare_amount", "tolls_amount", "trip_distance"]

Model = Callable[[pd.DataFrame], Sequence]


def feature_columns() -> list[Column]:
    """The seven features: passenger count as double, locations and payment code as text."""
    return [
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
    ]


def select_features(df: DataFrame) -> DataFrame:
    return df.select(*feature_columns())


def all_features_present() -> Column:
    present = F.lit(True)
    for c in feature_columns():
        present = present & c.isNotNull()
    return present


def _first(value):
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        seq = list(value)
        return float(seq[0]) if seq and seq[0] is not None else None
    return None if value is None else float(value)


def predictor(model: Model) -> Callable[[Column], Column]:
    """Wrap ``model`` as a column function over a struct of the seven features."""

    @pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype="float64", index=batch.index)
            ready = batch.notna().all(axis=1)
            if ready.any():
                preds = model(batch[ready].reset_index(drop=True))
                out[ready] = [_first(p) for p in preds]
            yield out

    return predict


def score(df: DataFrame, model: Model, out: str = "predicted_tip_amount") -> DataFrame:
    """All columns of ``df`` plus the model's prediction (null when a feature is null)."""
    return df.withColumn(out, predictor(model)(F.struct(*feature_columns())))


def linear_stand_in(features: pd.DataFrame) -> list[list[float]]:
    """A fixed stand-in tip model: 0.2 x fare + 0.1 x tolls, returned as one-element lists."""
    values = 0.2 * features["fare_amount"] + 0.1 * features["tolls_amount"]
    return [[v] for v in values.tolist()]
