"""Trips under way at once, and revenue by zone, borough and city beside the year before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import month_text
from tripmart.operators.dedup import ascending_nulls_last, first_row_per_key
from tripmart.plans.star import int_trips
from tripmart.sources.tables import read_source

SERVICE_DAY = ["service_type", "day"]


def day_start(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def service_peaks(trips: DataFrame) -> DataFrame:
    """Per service and calendar day: trips under way, the most at one moment, and when that was first reached.

    A trip is under way from its pickup up to, but not including, its dropoff.  Starts and ends of one moment are
    summed before any order is made, so a day has at most 86,400 rows for each service (times being whole seconds), however many trips it has.
    Trips that run past midnight are carried over by running sums over days, not by a row for each of their days.
    """
    real = trips.where("dropoff_datetime > pickup_datetime").select("service_type", "pickup_datetime", "dropoff_datetime")
    ends = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step")),
    )
    events = real.select("service_type", F.explode(ends).alias("e")).groupBy("service_type", "e.at").agg(
        F.sum("e.step").alias("change"), F.count_if(F.col("e.step") == 1).alias("started"))
    events = events.withColumn("day", F.to_date("at"))
    # What happens at midnight belongs to the count that the day begins with.
    at_midnight = F.col("at") == day_start(F.col("day"))
    days = events.groupBy(*SERVICE_DAY).agg(
        F.sum("change").alias("change"),
        F.coalesce(F.sum(F.when(at_midnight, F.col("change"))), F.lit(0)).alias("midnight"),
        F.coalesce(F.sum(F.when(~at_midnight, F.col("started"))), F.lit(0)).alias("started"),
    )
    in_order = Window.partitionBy("service_type").orderBy("day")
    days = days.withColumns({
        "before": F.sum("change").over(in_order) - F.col("change"),
        "next_day": F.lead("day").over(in_order),
    }).withColumn("opening", F.col("before") + F.col("midnight"))
    within = Window.partitionBy(*SERVICE_DAY).orderBy("at")
    moments = events.where(~at_midnight).withColumn("running", F.sum("change").over(within))
    # The largest count, then the earliest moment.
    best = moments.groupBy(*SERVICE_DAY).agg(F.max("running").alias("rise"), F.max_by("at", F.struct(
        "running", (-seconds_of_day(F.col("at"))).alias("earliest"))).alias("rise_at"))
    busy = days.join(best, SERVICE_DAY, "left")
    rises = F.coalesce(F.col("rise") > 0, F.lit(False))
    busy = busy.select(
        *SERVICE_DAY,
        (F.col("opening") + F.col("started")).alias("trips"),
        (F.col("opening") + F.when(rises, F.col("rise")).otherwise(0)).alias("peak_trips"),
        F.when(rises, F.col("rise_at")).otherwise(day_start(F.col("day"))).alias("peak_at"),
    )
    # Days without any start or end, in the middle of long trips.
    carried = F.col("before") + F.col("change")
    quiet = days.where((carried > 0) & (F.datediff("next_day", "day") > 1)).select(
        "service_type", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"), carried.alias("trips"))
    quiet = quiet.select(*SERVICE_DAY, "trips", F.col("trips").alias("peak_trips"), day_start(F.col("day")).alias("peak_at"))
    return busy.where("trips > 0").unionByName(quiet)


def trips_under_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily peak of simultaneous trips of each service, and when it was first reached."""
    return service_peaks(int_trips(spark, sf_dir))


def zone_revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips and revenue per pickup month by zone, borough and city, each beside its revenue a year earlier.

    A location listed more than once takes its first borough and zone in alphabetical order.  Trips without a month,
    or from an unlisted location, form groups of their own, so each level adds up to the next.
    """
    zones = first_row_per_key(
        read_source(spark, sf_dir, "taxi_zones").select(F.col("LocationID").cast("int").alias("id"), "Borough", "Zone"),
        ["id"], ascending_nulls_last(["Borough", "Zone"]))
    by_zone = int_trips(spark, sf_dir).groupBy(month_text("pickup_datetime").alias("pickup_month"), "pickup_locationid").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,4)").alias("revenue"))
    named = by_zone.join(zones, by_zone.pickup_locationid == zones.id, "left").select(
        "pickup_month", F.col("Borough").alias("borough"), "pickup_locationid", F.col("Zone").alias("zone"), "trips", "revenue")
    # One row for each month and zone is left, so the levels above cost little.
    levels = F.when(F.grouping("pickup_locationid") == 0, "zone").when(F.grouping("borough") == 0, "borough").otherwise("city")
    sums = [levels.alias("level"), F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(28,4)").alias("revenue")]
    month, borough, place, zone = (F.col(c) for c in ("pickup_month", "borough", "pickup_locationid", "zone"))
    rolled = named.groupingSets([[month, borough, place, zone], [month, borough], [month]], month, borough, place, zone).agg(*sums)
    year = F.substring("pickup_month", 1, 4).cast("int") + 1
    earlier = rolled.where("pickup_month is not null").select(
        F.col("level").alias("l"), F.concat(F.lpad(year.cast("string"), 4, "0"), F.substring("pickup_month", 5, 3)).alias("m"),
        F.col("borough").alias("b"), F.col("pickup_locationid").alias("p"), F.col("revenue").alias("revenue_year_ago"))
    same = (F.col("level") == F.col("l")) & (F.col("pickup_month") == F.col("m"))
    same = same & F.col("borough").eqNullSafe(F.col("b")) & F.col("pickup_locationid").eqNullSafe(F.col("p"))
    return rolled.join(earlier, same, "left").select(
        "level", "pickup_month", "borough", "pickup_locationid", "zone", "trips", "revenue", "revenue_year_ago")
