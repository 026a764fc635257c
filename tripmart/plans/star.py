"""Star-schema jobs over the raw trip tables: staging, int_trips, dimensions and the fact.

Every function takes the session and the folder holding the input tables;
jobs that persist a table take an optional target path (default: a new folder
below the session's shared work folder) and return the table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.fingerprints import surrogate_trip_id
from tripmart.operators.staging import stage_trips, union_services
from tripmart.operators.star import (
    TRIP_KEY,
    build_dim_vendors,
    build_dim_zones,
    build_fct_trips,
    build_int_trips,
    failing_fares,
)
from tripmart.operators.dedup import ascending_nulls_last, discarded_rows
from tripmart.schemas import FCT_TRIPS_COLUMNS, GREEN, YELLOW
from tripmart.session import work_dir
from tripmart.sinks.tables import overwrite_table
from tripmart.sources.tables import raw_trips, read_source

log = logging.getLogger(__name__)


def staged_yellow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage_trips(raw_trips(spark, sf_dir, "yellow"), YELLOW)


def staged_green(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage_trips(raw_trips(spark, sf_dir, "green"), GREEN)


def stg_yellow_tripdata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow raw rows staged into the 20 shared columns."""
    return staged_yellow(spark, sf_dir)


def stg_green_tripdata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Green raw rows staged into the 20 shared columns."""
    return staged_green(spark, sf_dir)


def int_trips_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged green and yellow trips, repeats kept, tagged with their service."""
    return union_services(staged_green(spark, sf_dir), staged_yellow(spark, sf_dir))


def int_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One enriched row per trip across both services."""
    return build_int_trips(int_trips_union(spark, sf_dir), read_source(spark, sf_dir, "payment_types"))


def dim_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The zone dimension."""
    return build_dim_zones(read_source(spark, sf_dir, "taxi_zones"))


def dim_vendors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vendor dimension, from green trips only."""
    return build_dim_vendors(staged_green(spark, sf_dir))


def fct_trips_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full fact as a lazy plan (nothing written)."""
    return build_fct_trips(int_trips(spark, sf_dir), dim_zones(spark, sf_dir))


def fct_trips(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Full build of the 27-column fact, written over any earlier table at ``target``."""
    path = target or work_dir(spark, "fct_trips")
    overwrite_table(fct_trips_plan(spark, sf_dir), path)
    return spark.read.parquet(path).select(*FCT_TRIPS_COLUMNS)


def fare_amount_test(spark: SparkSession, sf_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with a zero or negative fare; the test passes when there are none.

    The pass/fail verdict and the failing row count are logged; the failing
    rows are stored once and returned.
    """
    fact = fact if fact is not None else fct_trips_plan(spark, sf_dir)
    path = work_dir(spark, "failing_fares")
    overwrite_table(failing_fares(fact), path)
    failing = spark.read.parquet(path)
    count = failing.count()
    log.warning("fare_amount test %s: %d failing rows", "passed" if count == 0 else "failed", count)
    return failing


def high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest pickup per service in the full fact, with the service's fact row count."""
    return (
        fct_trips_plan(spark, sf_dir)
        .groupBy("service_type")
        .agg(F.max("pickup_datetime").alias("high_water_mark"), F.count(F.lit(1)).alias("rows"))
    )


def unmatched_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated trips per service, role and location ID that no zone matches."""
    trips = int_trips(spark, sf_dir)
    zones = dim_zones(spark, sf_dir).select("location_id").distinct()
    roles = trips.select(
        "service_type",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_locationid").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_locationid").alias("location_id")),
            )
        ).alias("r"),
    ).select("service_type", "r.role", "r.location_id")
    # Counting first shrinks the rows to one per (service, role, location) before the anti join.
    counted = roles.groupBy("service_type", "role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    return counted.join(zones, "location_id", "left_anti").select("service_type", "role", "location_id", "trips")


def missing_vendor_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows per service and vendor whose vendor is absent from the green-only dimension."""
    counted = (
        fct_trips_plan(spark, sf_dir).groupBy("service_type", "vendorid").agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.join(dim_vendors(spark, sf_dir).select("vendorid"), "vendorid", "left_anti").select(
        "service_type", "vendorid", "rows"
    )


def dedup_dropped_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the trip deduplication discarded, with the dropoff and fare of the row it kept.

    Rows that are equal in both have equal results here whichever of them is kept, so no further column is compared.
    """
    compared = ["dropoff_datetime", "fare_amount"]
    trips = int_trips_union(spark, sf_dir).select(*TRIP_KEY, *compared)
    dropped = discarded_rows(trips, TRIP_KEY, ascending_nulls_last(compared), compared)
    return dropped.select(
        surrogate_trip_id(*TRIP_KEY).alias("trip_id"),
        "service_type",
        *compared,
        *[f"kept_{c}" for c in compared],
    )


MODEL_VIEWS = {
    "stg_yellow_tripdata": stg_yellow_tripdata,
    "stg_green_tripdata": stg_green_tripdata,
    "int_trips_union": int_trips_union,
    "int_trips": int_trips,
    "dim_zones": dim_zones,
    "dim_vendors": dim_vendors,
    "fct_trips": fct_trips_plan,
}


def publish_views(spark: SparkSession, sf_dir: str) -> list[str]:
    """Register every model as a temporary view, so later SQL can query them by name."""
    for name, build in MODEL_VIEWS.items():
        build(spark, sf_dir).createOrReplaceTempView(name)
    return list(MODEL_VIEWS)


SEEDS = {"payment_type_lookup": "payment_types", "taxi_zone_lookup": "taxi_zones"}


def build_star_schema(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Publish all seeds and models by name, test the published fact, and report each node's rows and status.

    Every relation becomes a temporary view.  The deduplicated trips and the fact are stored below ``target``,
    replacing earlier tables; the fact is built from the stored trips, so deduplication runs once.  A failed test
    changes nothing: it only shows in the report.
    """
    base = target or work_dir(spark, "star_schema")
    relations = {seed: read_source(spark, sf_dir, source) for seed, source in SEEDS.items()}
    for name in ("stg_green_tripdata", "stg_yellow_tripdata", "int_trips_union", "dim_zones", "dim_vendors"):
        relations[name] = MODEL_VIEWS[name](spark, sf_dir)
    overwrite_table(int_trips(spark, sf_dir), f"{base}/int_trips")
    relations["int_trips"] = spark.read.parquet(f"{base}/int_trips")
    overwrite_table(build_fct_trips(relations["int_trips"], relations["dim_zones"]), f"{base}/fct_trips")
    relations["fct_trips"] = spark.read.parquet(f"{base}/fct_trips")
    report = []
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
        report.append((name, "seed" if name in SEEDS else "model", spark.table(name).count(), "success"))
    fact = spark.table("fct_trips")
    tests = {
        "t_fare_amount": failing_fares(fact),
        "unique_trip_id": fact.groupBy("trip_id").count().where("count > 1"),
    }
    for name, failing in tests.items():
        rows = failing.count()
        report.append((name, "test", rows, "pass" if rows == 0 else "fail"))
    return spark.createDataFrame(report, "node string, kind string, rows bigint, status string")


def monthly_service_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per service and pickup month of the full fact: trips, revenue, mean duration, card share.

    ``total_amount`` sums exactly as decimals; the mean duration and the share
    of credit-card trips are doubles.  Rows without a pickup form their own
    month (null).
    """
    fact = fct_trips_plan(spark, sf_dir)
    month = F.substring(F.col("pickup_datetime").cast("string"), 1, 7)
    return fact.groupBy("service_type", month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        (F.count_if(F.col("payment_type") == 1) / F.count(F.lit(1))).alias("card_share"),
    )
