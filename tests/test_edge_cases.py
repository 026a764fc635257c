"""Hand-made rows through the operators: the edge cases the models must keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions.dates import duration_minutes
from tripmart.functions.decoders import payment_type_description, vendor_description, vendor_name
from tripmart.functions.fingerprints import SURROGATE_NULL, surrogate_trip_id
from tripmart.operators.lookups import role_playing_join
from tripmart.operators.star import DEDUP_ORDER, TRIP_KEY, deduplicate_trips, failing_fares
from tripmart.schemas import INT_TRIPS_COLUMNS


def test_minutes_are_boundaries_crossed(spark):
    rows = [("2024-01-01 10:00:59", "2024-01-01 10:01:01"), ("2024-01-01 10:01:01", "2024-01-01 10:00:59"),
            (None, "2024-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "p string, d string").select(
        F.to_timestamp_ntz("p").alias("p"), F.to_timestamp_ntz("d").alias("d"))
    assert [r[0] for r in df.select(duration_minutes("p", "d")).collect()] == [1, -1, None]


def test_minutes_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 01:50:59", "2019-03-10 02:10:01")], "p string, d string").select(
            F.to_timestamp_ntz("p").alias("p"), F.to_timestamp_ntz("d").alias("d"))
        assert df.select(duration_minutes("p", "d")).first()[0] == 20
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_surrogate_key_hashes_the_null_sentinel(spark):
    import hashlib

    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 8, 0), None, "Yellow")],
                               "v int, p timestamp_ntz, l int, s string")
    got = df.select(surrogate_trip_id("v", "p", "l", "s")).first()[0]
    expected = hashlib.md5(f"1-2024-01-01 08:00:00-{SURROGATE_NULL}-Yellow".encode()).hexdigest()
    assert got == expected


def test_decoders(spark):
    df = spark.createDataFrame([(None,), (1,), (4,), (7,)], "c int")
    got = df.select(payment_type_description("c"), vendor_description("c"), vendor_name("c")).collect()
    assert [tuple(r) for r in got] == [
        ("EMPTY", None, None),
        ("Credit card", "Creative Mobile Technologies", "Creative Mobile Technologies, LLC"),
        ("Dispute", "Unknown/Other", None),
        ("EMPTY", None, None),
    ]


def _trips(spark, rows):
    # Made-up staged trips: (service, vendor, pickup, pickup location, dropoff, fare).
    base = spark.createDataFrame(rows, "service_type string, vendorid int, p string, pickup_locationid int, "
                                       "d string, fare_amount decimal(18,4)")
    cols = {c: F.lit(None) for c in INT_TRIPS_COLUMNS}
    cols.update({
        "trip_id": F.md5(F.concat_ws("-", "service_type", "vendorid", "p", F.coalesce(F.col("pickup_locationid").cast("string"), F.lit("n")))),
        "vendorid": F.col("vendorid"), "service_type": F.col("service_type"),
        "pickup_locationid": F.col("pickup_locationid"),
        "pickup_datetime": F.to_timestamp_ntz("p"), "dropoff_datetime": F.to_timestamp_ntz("d"),
        "fare_amount": F.col("fare_amount"), "payment_type": F.lit(1),
    })
    return base.select(*[cols[c].alias(c) for c in INT_TRIPS_COLUMNS if c != "payment_type_description"])


def test_dedup_prefers_a_dropoff_and_keeps_services_apart(spark):
    rows = [
        ("Yellow", 1, "2024-01-01 08:00:00", 5, None, 9.0),
        ("Yellow", 1, "2024-01-01 08:00:00", 5, "2024-01-01 08:20:00", 9.0),
        ("Green", 1, "2024-01-01 08:00:00", 5, "2024-01-01 08:30:00", 9.0),
        ("Yellow", 1, "2024-01-01 09:00:00", None, "2024-01-01 09:10:00", 8.0),
        ("Yellow", 1, "2024-01-01 09:00:00", None, "2024-01-01 09:10:00", 7.0),
    ]
    from decimal import Decimal

    trips = _trips(spark, [r[:5] + (Decimal(str(r[5])),) for r in rows])
    kept = {(r.service_type, str(r.pickup_datetime)): (str(r.dropoff_datetime), float(r.fare_amount))
            for r in deduplicate_trips(trips).collect()}
    assert kept == {
        ("Yellow", "2024-01-01 08:00:00"): ("2024-01-01 08:20:00", 9.0),
        ("Green", "2024-01-01 08:00:00"): ("2024-01-01 08:30:00", 9.0),
        ("Yellow", "2024-01-01 09:00:00"): ("2024-01-01 09:10:00", 7.0),
    }
    assert TRIP_KEY[0] == "vendorid" and DEDUP_ORDER[:2] == ["dropoff_datetime", "fare_amount"]


def test_unmatched_location_keeps_the_row_and_a_repeated_zone_doubles_it(spark):
    fact = spark.createDataFrame([(1, 103), (2, 999)], "trip int, pickup_locationid int")
    zones = spark.createDataFrame([(103, "A", "x"), (103, "A", "x annex")], "location_id int, borough string, zone string")
    out = role_playing_join(fact, zones, "location_id", {"pickup": "pickup_locationid"}, ["borough", "zone"])
    got = sorted((r.trip, r.pickup_zone) for r in out.collect())
    assert got == [(1, "x"), (1, "x annex"), (2, None)]


def test_fare_test_fails_zero_and_negative_only(spark):
    from decimal import Decimal

    fact = spark.createDataFrame([("a", Decimal("-1")), ("b", Decimal("0")), ("c", None), ("d", Decimal("5"))],
                                 "trip_id string, fare_amount decimal(18,4)")
    assert sorted(r.trip_id for r in failing_fares(fact).collect()) == ["a", "b"]


def test_high_water_mark_helpers(spark, tmp_path):
    from tripmart.operators.merge import high_water_filter, high_water_mark, table_mark

    rows = spark.createDataFrame(
        [(dt.datetime(2024, 1, 9),), (dt.datetime(2024, 1, 10),), (dt.datetime(2024, 1, 11),), (None,)],
        "pickup_datetime timestamp_ntz",
    )
    mark = dt.datetime(2024, 1, 10)
    assert [r[0] for r in high_water_filter(rows, mark).collect()] == [dt.datetime(2024, 1, 11)]
    assert high_water_filter(rows, None).count() == 4
    assert high_water_mark(rows) == dt.datetime(2024, 1, 11)
    assert table_mark(spark, str(tmp_path / "absent")) is None
    rows.write.parquet(str(tmp_path / "t"))
    assert table_mark(spark, str(tmp_path / "t")) == dt.datetime(2024, 1, 11)
