"""Typical travel times and fares between taxi zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import duration_minutes
from tripmart.plans.star import int_trips

PAIR = ["pickup_locationid", "dropoff_locationid"]


def _reached(counts: DataFrame, value: str, shares: dict[str, int]) -> DataFrame:
    """Per zone pair, the smallest ``value`` that each share (per cent) of the trips does not exceed.

    ``counts`` has a row for each pair and distinct value, so a busy pair is small by the time it is sorted.
    """
    pair = Window.partitionBy(*PAIR)
    upto, all_ = F.sum("n").over(pair.orderBy(value)), F.sum("n").over(pair)
    ranked = counts.withColumns({"upto": upto, "all": all_})
    least: list[Column] = [
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * share, F.col(value))).alias(name) for name, share in shares.items()
    ]
    return ranked.groupBy(*PAIR).agg(*least)


def zone_pair_travel_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips, median and 90th-percentile minutes, and median fare between every two zones, from trips that end after they start.

    All figures are values that occurred, never interpolated.  A missing zone forms a group of its own.
    """
    trips = int_trips(spark, sf_dir).where("dropoff_datetime > pickup_datetime")
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime").alias("minutes")
    counts = trips.select(*PAIR, minutes, "fare_amount").groupBy(*PAIR, "minutes", "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    times = counts.groupBy(*PAIR, "minutes").agg(F.sum("n").alias("n"))
    fares = counts.where("fare_amount is not null").groupBy(*PAIR, "fare_amount").agg(F.sum("n").alias("n"))
    sizes = times.groupBy(*PAIR).agg(F.sum("n").alias("trips"))
    out = sizes.alias("s")
    for name, part in (
        ("t", _reached(times, "minutes", {"median_minutes": 50, "p90_minutes": 90})),
        ("f", _reached(fares, "fare_amount", {"median_fare": 50})),
    ):
        same = [F.col(f"s.{c}").eqNullSafe(F.col(f"{name}.{c}")) for c in PAIR]
        out = out.join(part.alias(name), same, "left")
    return out.select(*[f"s.{c}" for c in PAIR], "trips", "median_minutes", "p90_minutes", "median_fare")
