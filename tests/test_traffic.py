"""Trips under way and revenue by zone, borough and city."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duck_for
from tripmart.plans import traffic, traffic_sql

FOLDERS = pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])


@FOLDERS
def test_trips_under_way(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(traffic.trips_under_way(spark, path), duck_for(path), traffic_sql.TRIPS_UNDER_WAY_SQL)


@FOLDERS
def test_zone_revenue_rollup(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(traffic.zone_revenue_rollup(spark, path), duck_for(path), traffic_sql.ZONE_REVENUE_ROLLUP_SQL)


def test_long_trips_count_on_every_day(spark):
    # Made-up trips: one over three midnights, one that ends at midnight, two that touch but never overlap.
    trips = [("2024-01-01 22:00", "2024-01-04 01:00"), ("2024-01-01 23:00", "2024-01-02 00:00"),
             ("2024-01-04 05:00", "2024-01-04 06:00"), ("2024-01-04 06:00", "2024-01-04 07:00"),
             ("2024-01-05 08:00", "2024-01-05 08:00"), ("2024-01-05 09:00", None)]
    df = spark.createDataFrame(trips, "p string, d string").selectExpr(
        "'Green' AS service_type", "p::timestamp_ntz AS pickup_datetime", "d::timestamp_ntz AS dropoff_datetime")
    got = {r.day.day: (r.trips, r.peak_trips, r.peak_at) for r in traffic.service_peaks(df).collect()}
    assert got == {
        1: (2, 2, dt.datetime(2024, 1, 1, 23)), 2: (1, 1, dt.datetime(2024, 1, 2)), 3: (1, 1, dt.datetime(2024, 1, 3)),
        4: (3, 1, dt.datetime(2024, 1, 4)),
    }
