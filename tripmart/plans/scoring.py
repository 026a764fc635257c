"""Scoring jobs: features, end-to-end CSV scoring, and a trained tip model.

:func:`fit_tip_model` trains an MLlib pipeline (string indexing and one-hot
encoding of the locations and payment code, then linear regression) on
yellow credit-card trips, reports holdout error against a mean baseline and
saves the model.  :func:`score_trips_csv` applies a saved or freshly trained
model to landed green deliveries inside the JVM; :func:`score_trips_stand_in`
runs the same flow with a caller-style Python model through a pandas UDF.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.dates import file_month
from tripmart.operators.scoring import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    Model,
    all_features_present,
    feature_columns,
    linear_stand_in,
    score,
)
from tripmart.operators.scoring import select_features as features_of
from tripmart.plans.landing import SCORING_SCAN_TYPES, scan_green_for_scoring
from tripmart.session import work_dir
from tripmart.sources.tables import raw_trips

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = ("2024-10", "2024-12")


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seven scoring features of every green trip row."""
    return features_of(raw_trips(spark, sf_dir, "green"))


def write_scored_csv(scored: DataFrame, path: str) -> None:
    """Write scored rows as CSV with a header; timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    (
        scored.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_scored_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


_SCORED_SCHEMA = ", ".join(
    ["path string", "line_no bigint", *[f"{n} {t}" for n, t in SCORING_SCAN_TYPES.items()], "predicted_tip_amount double"]
)


def score_trips_stand_in(
    spark: SparkSession, sf_dir: str, model: Model = linear_stand_in, output: str | None = None
) -> DataFrame:
    """Scan landed green CSV, build features, append a predicted tip, write CSV; returns what was written."""
    scored = score(scan_green_for_scoring(spark, sf_dir), model)
    path = output or work_dir(spark, "scored_trips")
    write_scored_csv(scored, path)
    return read_scored_csv(spark, path, _SCORED_SCHEMA)


def tip_training_rows(yellow: DataFrame) -> DataFrame:
    """Credit-card trips with a positive fare and all features and the tip present."""
    rows = yellow.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    rows = rows.select(*feature_columns(), F.col("tip_amount").cast("double").alias("tip_amount"), "filename")
    return rows.where(all_features_present() & F.col("tip_amount").isNotNull())


def tip_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, *encoded], outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="tip_amount", predictionCol="prediction"),
        ]
    )


def _rmse(df: DataFrame, prediction) -> float:
    return df.agg(F.sqrt(F.avg((prediction - F.col("tip_amount")) ** 2)).alias("r")).first()["r"]


def fit_tip_model(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the tip regression, save it, and report holdout RMSE of the model and of the mean."""
    rows = tip_training_rows(raw_trips(spark, sf_dir, "yellow"))
    month = file_month("filename")
    holdout_rows = rows.where(month.between(*HOLDOUT_MONTHS))
    train = rows.where(~month.between(*HOLDOUT_MONTHS))
    model = tip_pipeline().fit(train)
    path = model_path or work_dir(spark, "tip_model")
    model.write().overwrite().save(path)
    mean_tip = train.agg(F.avg("tip_amount")).first()[0]
    scored = model.transform(holdout_rows)
    metrics = [
        ("rmse_model", _rmse(scored, F.col("prediction"))),
        ("rmse_baseline", _rmse(holdout_rows, F.lit(mean_tip))),
    ]
    log.warning("tip model saved to %s: %s", path, metrics)
    return spark.createDataFrame(metrics, "metric string, value double")


def apply_tip_model(model: PipelineModel, rows: DataFrame, out: str = "predicted_tip_amount") -> DataFrame:
    """All columns of ``rows`` plus the model's prediction; null when any feature is null."""
    feats = rows.select("*", *[c.alias(f"__f_{n}") for n, c in zip(FEATURES, feature_columns())])
    renamed = feats
    for n in FEATURES:
        renamed = renamed.withColumnRenamed(n, f"__orig_{n}").withColumnRenamed(f"__f_{n}", n)
    scored = model.transform(renamed)
    present = F.lit(True)
    for n in FEATURES:
        present = present & F.col(n).isNotNull()
    scored = scored.withColumn(out, F.when(present, F.col("prediction")))
    for n in FEATURES:
        scored = scored.drop(n).withColumnRenamed(f"__orig_{n}", n)
    return scored.select(*rows.columns, out)


def score_trips_csv(
    spark: SparkSession, sf_dir: str, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Score landed green trips with the tip model (trained here unless a saved one is given)."""
    if model_path is None:
        model_path = work_dir(spark, "tip_model")
        fit_tip_model(spark, sf_dir, model_path)
    model = PipelineModel.load(model_path)
    scored = apply_tip_model(model, scan_green_for_scoring(spark, sf_dir))
    path = output or work_dir(spark, "scored_trips_model")
    write_scored_csv(scored, path)
    return read_scored_csv(spark, path, _SCORED_SCHEMA)
