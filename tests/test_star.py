"""Star-schema jobs against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tripmart.plans import star, star_sql
from tripmart.schemas import FCT_TRIPS_COLUMNS, INT_TRIPS_COLUMNS, STAGED_COLUMNS

from compare import assert_same_rows

CASES = [
    ("stg_yellow_tripdata", star.stg_yellow_tripdata, star_sql.STG_YELLOW_TRIPDATA_SQL),
    ("stg_green_tripdata", star.stg_green_tripdata, star_sql.STG_GREEN_TRIPDATA_SQL),
    ("int_trips_union", star.int_trips_union, star_sql.INT_TRIPS_UNION_SQL),
    ("int_trips", star.int_trips, star_sql.INT_TRIPS_SQL),
    ("dim_zones", star.dim_zones, star_sql.DIM_ZONES_SQL),
    ("dim_vendors", star.dim_vendors, star_sql.DIM_VENDORS_SQL),
    ("fct_trips", star.fct_trips_plan, star_sql.FCT_TRIPS_SQL),
    ("fare_amount_test", star.fare_amount_test, star_sql.FARE_AMOUNT_TEST_SQL),
    ("high_water_mark", star.high_water_mark, star_sql.HIGH_WATER_MARK_SQL),
    ("unmatched_zones", star.unmatched_zones, star_sql.UNMATCHED_ZONES_SQL),
    ("missing_vendor_dimension", star.missing_vendor_dimension, star_sql.MISSING_VENDOR_DIMENSION_SQL),
    ("dedup_dropped_rows", star.dedup_dropped_rows, star_sql.DEDUP_DROPPED_ROWS_SQL),
    ("monthly_service_summary", star.monthly_service_summary, star_sql.MONTHLY_SERVICE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert assert_same_rows(job(spark, sf_dir), duck, sql) >= 0


@pytest.mark.parametrize("name,job,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_column_orders(spark, small_dir):
    assert star.stg_yellow_tripdata(spark, small_dir).columns == STAGED_COLUMNS
    assert star.int_trips(spark, small_dir).columns == INT_TRIPS_COLUMNS
    assert star.fct_trips_plan(spark, small_dir).columns == FCT_TRIPS_COLUMNS


def test_trip_id_unique_in_int_trips(spark, sf_dir):
    t = star.int_trips(spark, sf_dir)
    assert t.count() == t.select("trip_id").distinct().count()


def test_written_fact_equals_plan(spark, small_dir, tmp_path):
    written = star.fct_trips(spark, small_dir, target=str(tmp_path / "fct"))
    plan = star.fct_trips_plan(spark, small_dir)
    assert written.exceptAll(plan).count() == 0 and plan.exceptAll(written).count() == 0
    # Writing again replaces the earlier table instead of adding to it.
    again = star.fct_trips(spark, small_dir, target=str(tmp_path / "fct"))
    assert again.count() == plan.count()


def test_dedup_plan_limits_rows_before_the_shuffle(spark, small_dir, capsys):
    star.int_trips(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan


def test_published_views_answer_sql(spark, small_dir):
    names = star.publish_views(spark, small_dir)
    assert "fct_trips" in names
    via_sql = spark.sql("SELECT service_type, count(*) AS n FROM fct_trips GROUP BY service_type")
    via_df = star.fct_trips_plan(spark, small_dir).groupBy("service_type").count()
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, via_df.collect()))
