"""Values, lines and bodies at the edge of what the formats allow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions.json import allow_repeated_keys, is_json_object, parse_body
from tripmart.functions.text import plain_number_text
from tripmart.operators.merge import high_water_filter
from tripmart.operators.quality import infer_column_types
from tripmart.operators.retrieval import terms_of
from tripmart.plans.payloads import brand_price_groups, product_records, project_records, rank_brands
from tripmart.sinks.tables import overwrite_table


def test_plain_numbers_at_any_magnitude(spark):
    wanted = {
        1e20: "1" + "0" * 20, 1e-19: "0." + "0" * 18 + "1", 1.2345678901234568e-5: "0.000012345678901234568",
        -1.25e8: "-125000000", 12345678.5: "12345678.5", 7.0: "7", 0.5: "0.5", 0.0: "0", 1.5e300: "15" + "0" * 299,
    }
    df = spark.createDataFrame([(x,) for x in wanted], "x double")
    assert {r.x: r.text for r in df.select("x", plain_number_text("x").alias("text")).collect()} == wanted


def test_mark_does_not_depend_on_the_time_zone(spark):
    df = spark.sql("SELECT explode(array(TIMESTAMP_NTZ '2024-01-01 10:00:00', TIMESTAMP_NTZ '2024-01-01 10:00:01')) AS pickup_datetime")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            later = high_water_filter(df, dt.datetime(2024, 1, 1, 10)).collect()
            assert [r.pickup_datetime for r in later] == [dt.datetime(2024, 1, 1, 10, 0, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_body_is_one_json_object(spark):
    allow_repeated_keys(spark)
    bodies = {'{"a":1}': True, '{"a":1} {"b":2}': False, '{"a":1,"a":2}': True, '{"a":1}]': False, '{"a":1},{"b":2}': False,
              "[1]": False, '{"a":': False, "": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in df.select("body", is_json_object(parse_body("body")).alias("ok")).collect()} == bodies


def test_text_among_products_and_large_prices(spark):
    allow_repeated_keys(spark)
    body = '{"products": [{"brand":"a","price":1000000000000}, "note", {"brand":"a","price":2.5}]}'
    pages = spark.createDataFrame([(1, "products", 200, body)], "response_id bigint, feed string, status_code int, body string")
    records = project_records(product_records(pages), ["brand", "price"])
    assert [(r.position, r.brand, r.price) for r in records.orderBy("position").collect()] == [
        (0, "a", "1000000000000"), (1, "N/A", "N/A"), (2, "a", "2.5")]
    report = {r.brand: r.avg_price for r in rank_brands(brand_price_groups(records)).collect()}
    assert str(report["a"]) == "500000000001.25"


def test_absent_and_null_prices_differ(spark):
    page = '{"products": [{"price": 2.5}, {"price": null}, {}]}'
    df = spark.createDataFrame([(1, "products", 200, page)], "response_id bigint, feed string, status_code int, body string")
    records = project_records(product_records(df), ["price"]).orderBy("position")
    assert [r.price for r in records.collect()] == ["2.5", None, "N/A"]


def test_terms_are_cut_before_lower_casing(spark):
    row = spark.createDataFrame([("İstanbul Ab-3",)], "t string").select(terms_of(F.col("t"))).first()
    assert len(row[0]) == 3


def test_column_without_values_stays_text(spark):
    df = spark.createDataFrame([("1", None), ("2", None)], "a string, b string")
    assert [t for _, t in infer_column_types(df).dtypes] == ["bigint", "string"]


def test_failed_rebuild_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
