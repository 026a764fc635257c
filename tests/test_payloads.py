"""Jobs over fetched JSON responses against their reference SQL, plus hand-made bodies."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripmart.plans import payloads, payloads_sql

from compare import assert_same_rows

CASES = [
    ("validate_payloads", payloads.validate_payloads, payloads_sql.VALIDATE_PAYLOADS_SQL),
    ("project_products_json", payloads.project_products_json, payloads_sql.PROJECT_PRODUCTS_JSON_SQL),
    ("brand_price_report", payloads.brand_price_report, payloads_sql.BRAND_PRICE_REPORT_SQL),
    ("repo_pull_count", payloads.repo_pull_count, payloads_sql.REPO_PULL_COUNT_SQL),
    ("crew_roster_sentences", payloads.crew_roster_sentences, payloads_sql.CREW_ROSTER_SENTENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def _responses(spark, bodies):
    # Made-up fetched responses for the test: (feed, status, body).
    rows = [(i, feed, f"https://example.test/{i}", status, body) for i, (feed, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, feed string, url string, status_code int, body string")


def test_absent_null_and_present_keys(spark):
    resp = _responses(
        spark,
        [("products", 200, '{"products": [{"price": 3}, {"brand": null, "price": 4.5}, {"brand": "Acme", "price": 5}]}')],
    )
    got = payloads.project_records(payloads.product_records(resp), ["brand", "price"]).orderBy("position").collect()
    assert [(r.brand, r.price) for r in got] == [("N/A", "3"), (None, "4.5"), ("Acme", "5")]


def test_numbers_stay_as_written(spark):
    body = '{"products": [{"price": 2.00}, 7, {"price":\n1e2, "brand": "a\\n\\u00e9{"}, "x", null, {"price": -0.50, "brand": [1.0, 2]}]}'
    resp = _responses(spark, [("products", 200, body), ("products", 200, '{"products": 5}'), ("products", 200, "{}")])
    found = payloads.project_records(payloads.exact_product_records(resp), ["brand", "price"]).orderBy("position").collect()
    none = ("N/A", "N/A")  # what is no object has no fields
    assert [(r.brand, r.price) for r in found] == [("N/A", "2.00"), none, ("a\né{", "1e2"), none, none, ("[1.0, 2]", "-0.50")]


def test_unusable_responses_are_classified(spark):
    resp = _responses(
        spark,
        [("crew", 503, None), ("crew", 200, None), ("crew", 200, '{"people": ['), ("crew", 200, "[1]"),
         ("crew", 200, '{"people": []}')],
    )
    got = [(r.ok, r.reason) for r in payloads.classify_responses(resp).orderBy("response_id").collect()]
    assert got == [(False, "status"), (False, "no_body"), (False, "invalid_json"), (False, "invalid_json"), (True, None)]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3), (Decimal("0"), 0)],
        "total decimal(20,2), n long",
    ).select((F.col("total") * 10**9).cast("decimal(38,0)").alias("units"), "n")
    got = [r[0] for r in df.select(payloads.exact_mean_2dp("units", "n", 9)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), None]
