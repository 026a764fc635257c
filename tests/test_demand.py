"""Forecast of zone demand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for
from tripmart.plans.demand import forecast_zone_demand
from tripmart.plans.star_sql import INT_TRIPS_SQL

# The columns that are counted, not forecast.
COUNTED_SQL = f"""
WITH c AS (SELECT pickup_locationid AS id, CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM ({INT_TRIPS_SQL}) GROUP BY ALL),
d AS (SELECT DISTINCT CAST(LocationID AS INTEGER) AS id, i FROM taxi_zones, range(14) r(i))
SELECT d.id AS pickup_locationid, DATE '2024-12-18' + CAST(i AS INTEGER) AS day, coalesce(a.n, 0) AS actual, coalesce(b.n, 0) AS last_week
FROM d LEFT JOIN c a ON a.id = d.id AND a.day = DATE '2024-12-18' + CAST(i AS INTEGER)
LEFT JOIN c b ON b.id = d.id AND b.day = DATE '2024-12-11' + CAST(i % 7 AS INTEGER)
"""


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir"])
def test_forecast_beats_last_week(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = forecast_zone_demand(spark, path)
    assert_same_rows(rows, duck_for(path), COUNTED_SQL)
    assert rows.where("forecast IS NULL OR forecast < 0").count() == 0
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2))
    ours, repeated = rows.agg(error("forecast"), error("last_week")).first()
    assert ours <= 0.85 * repeated


def test_later_trips_change_no_forecast(spark, small_dir, tmp_path):
    first = dt.date(2024, 12, 18)
    for name in ("yellow_trips", "green_trips"):
        trips = spark.read.parquet(f"{small_dir}/{name}.parquet")
        pickup = next(c for c in trips.columns if c.endswith("pickup_datetime"))
        trips.where(F.to_date(pickup) < F.lit(first)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("payment_types", "taxi_zones"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    columns = ["pickup_locationid", "day", "last_week", "forecast"]
    cut, full = (forecast_zone_demand(spark, p, first).select(columns) for p in (str(tmp_path), small_dir))
    assert {tuple(r) for r in cut.collect()} == {tuple(r) for r in full.collect()}
    assert cut.agg(F.sum("forecast")).first()[0] > 0
