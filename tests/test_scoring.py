"""Scoring jobs: features and stand-in scoring against reference SQL, the trained model's error."""

from __future__ import annotations

import pandas as pd

from tripmart.operators.scoring import score
from tripmart.plans import scoring, scoring_sql

from compare import assert_same_rows


def test_select_features(spark, sf_dir, duck):
    assert_same_rows(scoring.select_features(spark, sf_dir), duck, scoring_sql.SELECT_FEATURES_SQL)


def test_stand_in_scoring_round_trips_through_csv(spark, sf_dir, duck, tmp_path):
    out = scoring.score_trips_stand_in(spark, sf_dir, output=str(tmp_path / "csv"))
    assert_same_rows(out, duck, scoring_sql.SCORE_TRIPS_STAND_IN_SQL)


def test_stand_in_scoring_on_odd_rows(spark, odd_dir, duck_odd, tmp_path):
    out = scoring.score_trips_stand_in(spark, odd_dir, output=str(tmp_path / "csv"))
    assert_same_rows(out, duck_odd, scoring_sql.SCORE_TRIPS_STAND_IN_SQL)


def test_scalar_and_list_predictions_are_the_same(spark, sf_dir):
    rows = scoring.select_features(spark, sf_dir).limit(50)

    def as_list(df: pd.DataFrame):
        return [[1.5] for _ in range(len(df))]

    def as_scalar(df: pd.DataFrame):
        return [1.5] * len(df)

    a = {r.predicted_tip_amount for r in score(rows, as_list).collect()}
    b = {r.predicted_tip_amount for r in score(rows, as_scalar).collect()}
    assert a == b and a <= {1.5, None}


def test_tip_model_beats_the_mean(spark, sf_dir, tmp_path):
    metrics = {r.metric: r.value for r in scoring.fit_tip_model(spark, sf_dir, str(tmp_path / "m")).collect()}
    assert metrics["rmse_model"] <= 0.8 * metrics["rmse_baseline"]
