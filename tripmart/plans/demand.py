"""Forecast of the daily pickups of every taxi zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.star import int_trips
from tripmart.sources.tables import read_source

# Eight weeks hold each weekday eight times, so chance matters less than in last week's single day.
HISTORY_DAYS = 56


def expected_demand(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each zone's recent pickups, and the share of them to expect on one day of each weekday.

    ``counts`` has the pickups of each zone and day of the last weeks.  The shares come from all zones together, as
    single zones have too few trips to tell weekdays apart.
    """
    everything = Window.partitionBy(F.lit(1))  # over seven rows
    weekdays = counts.groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum("pickups").alias("pickups"), F.count_distinct("day").alias("days"))
    total = F.sum("pickups").over(everything)
    # A weekday's mean in all zones, as a share of all pickups; times a zone's pickups, it is the zone's own mean.
    shares = weekdays.select("weekday", (F.col("pickups") / F.col("days") / total).alias("share"))
    return counts.groupBy("pickup_locationid").agg(F.sum("pickups").alias("recent")), shares


def forecast_zone_demand(
    spark: SparkSession, sf_dir: str, first_day: dt.date = dt.date(2024, 12, 18), days: int = 14
) -> DataFrame:
    """Pickups of every zone on each of ``days`` days, as forecast from earlier trips, beside last week's and the real ones.

    A forecast spreads the zone's pickups of the last eight weeks over the days as those of all zones together fall on
    weekdays.  A zone without pickups in that time gets 0, as does a weekday that no zone had any on.
    """
    start, end = first_day - dt.timedelta(HISTORY_DAYS), first_day + dt.timedelta(days)
    day = F.to_date("pickup_datetime")
    trips = int_trips(spark, sf_dir).where((day >= F.lit(start)) & (day < F.lit(end)) & F.col("pickup_locationid").isNotNull())
    counts = trips.groupBy("pickup_locationid", day.alias("day")).agg(F.count(F.lit(1)).alias("pickups"))
    recent, shares = expected_demand(counts.where(F.col("day") < F.lit(first_day)))
    zones = read_source(spark, sf_dir, "taxi_zones").select(F.col("LocationID").cast("int").alias("pickup_locationid")).distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    rows = zones.select("pickup_locationid", ahead.alias("ahead")).select(
        "pickup_locationid",
        F.date_add(F.lit(first_day), F.col("ahead")).alias("day"),
        F.date_add(F.lit(first_day), F.col("ahead") % 7 - 7).alias("week_before"),
    ).withColumn("weekday", F.weekday("day"))
    before = counts.select("pickup_locationid", F.col("day").alias("week_before"), F.col("pickups").alias("earlier"))
    joined = rows.join(counts, ["pickup_locationid", "day"], "left").join(before, ["pickup_locationid", "week_before"], "left")
    joined = joined.join(recent, "pickup_locationid", "left").join(shares, "weekday", "left")
    return joined.select(
        "pickup_locationid",
        "day",
        F.coalesce("pickups", F.lit(0)).alias("actual"),
        F.coalesce("earlier", F.lit(0)).alias("last_week"),
        F.coalesce(F.col("recent") * F.col("share"), F.lit(0.0)).alias("forecast"),
    )
