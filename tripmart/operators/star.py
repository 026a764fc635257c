"""The star schema models as DataFrame functions: int_trips, dimensions, fact, data test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import duration_minutes
from tripmart.functions.decoders import vendor_name
from tripmart.functions.fingerprints import surrogate_trip_id
from tripmart.operators.dedup import ascending_nulls_last, first_row_per_key
from tripmart.operators.lookups import lookup_with_default, role_playing_join
from tripmart.schemas import FCT_TRIPS_COLUMNS, INT_TRIPS_COLUMNS

# One trip per vendor, pickup time, pickup location and service.
TRIP_KEY = ["vendorid", "pickup_datetime", "pickup_locationid", "service_type"]

# Columns after the earliest dropoff and the lower fare that break remaining ties.  The
# payment label is left out: it follows from the payment code, which is already there.
_TIE_BREAK = [
    c
    for c in INT_TRIPS_COLUMNS
    if c not in {*TRIP_KEY, "trip_id", "dropoff_datetime", "fare_amount", "payment_type_description"}
]
DEDUP_ORDER = ["dropoff_datetime", "fare_amount", *_TIE_BREAK]


def with_trip_id(union: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the coalesced payment code (null -> 0) to unioned staged trips."""
    return union.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0))).withColumn(
        "trip_id", surrogate_trip_id("vendorid", "pickup_datetime", "pickup_locationid", "service_type")
    )


def deduplicate_trips(keyed: DataFrame) -> DataFrame:
    """One row per trip key: earliest dropoff (nulls last), then lower fare, then the other columns."""
    return first_row_per_key(keyed, TRIP_KEY, ascending_nulls_last(DEDUP_ORDER))


def build_int_trips(union: DataFrame, payment_types: DataFrame) -> DataFrame:
    """int_trips: surrogate key, payment lookup with defaults, earliest-dropoff deduplication.

    Deduplication runs before the lookup: the lookup is unique per code, so
    joining fewer rows gives the same result.  So does the surrogate key, which
    would only widen the rows that are sorted.
    """
    paid = union.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    deduped = with_trip_id(deduplicate_trips(paid.drop("payment_type_description")))
    enriched = lookup_with_default(
        deduped,
        payment_types,
        code_col="payment_type",
        lookup_code="payment_type",
        lookup_value="description",
        out_col="payment_type_description",
    )
    return enriched.select(*INT_TRIPS_COLUMNS)


def build_dim_zones(taxi_zones: DataFrame) -> DataFrame:
    """dim_zones: the zone lookup with its four columns renamed; repeats kept."""
    return taxi_zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def build_dim_vendors(stg_green: DataFrame) -> DataFrame:
    """dim_vendors: distinct vendor IDs of green trips with their company names."""
    return stg_green.select("vendorid").distinct().withColumn("vendor_name", vendor_name("vendorid"))


def build_fct_trips(int_trips: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """fct_trips: int_trips with pickup and dropoff zones and the duration in minutes."""
    zoned = role_playing_join(
        int_trips,
        dim_zones,
        dim_key="location_id",
        roles={"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        attributes=["borough", "zone"],
    )
    return zoned.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    ).select(*FCT_TRIPS_COLUMNS)


def failing_fares(fct: DataFrame) -> DataFrame:
    """The fare data test: one row per fact row with a zero or negative fare (null fares pass)."""
    return fct.where(F.col("fare_amount") <= 0).select("trip_id", "fare_amount")
