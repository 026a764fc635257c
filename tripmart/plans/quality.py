"""Quality reports, profiles and simple table writes over the raw trip tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.casts import strict_int
from tripmart.functions.dates import file_month, month_text
from tripmart.functions.decoders import vendor_description
from tripmart.operators.quality import infer_column_types, parquet_profile, table_ddl
from tripmart.schemas import LAYOUTS, YELLOW
from tripmart.session import work_dir
from tripmart.sinks.tables import overwrite_partitions, replace_table
from tripmart.sources.tables import raw_trips, read_source, source_path

log = logging.getLogger(__name__)


def trip_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per service and monthly file: counts of the dirty-row kinds the loads and models meet."""
    out = []
    for s, lay in LAYOUTS.items():
        raw = raw_trips(spark, sf_dir, s)
        pickup, dropoff = F.col(lay.pickup), F.col(lay.dropoff)
        outside = pickup.isNull() | (month_text(pickup) != file_month("filename"))
        kinds = raw.groupBy("filename").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("VendorID").isNull()).alias("null_vendor"),
            F.count_if(F.col("fare_amount") <= 0).alias("nonpositive_fare"),
            F.count_if(dropoff < pickup).alias("negative_duration"),
            F.count_if(outside).alias("outside_month"),
        )
        # Distinct rows per file: group by every column (nulls equal), then count groups.
        distinct = (
            raw.groupBy(*raw.columns).agg(F.lit(1).alias("one"))
            .groupBy("filename")
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
        )
        out.append(
            kinds.join(distinct, "filename").select(
                F.lit(s).alias("service"),
                "filename",
                "rows",
                "null_vendor",
                "nonpositive_fare",
                "negative_duration",
                "outside_month",
                (F.col("rows") - F.col("distinct_rows")).alias("twin_rows"),
            )
        )
    return out[0].unionByName(out[1])


def vendor_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vendor code seen in raw trips, with the vendor macro's description and its row count."""
    out = []
    for s in LAYOUTS:
        counted = raw_trips(spark, sf_dir, s).groupBy("VendorID").agg(F.count(F.lit(1)).alias("rows"))
        vendorid = strict_int("VendorID", "VendorID")
        out.append(
            counted.select(
                F.lit(s).alias("service"),
                vendorid.alias("vendorid"),
                vendor_description(vendorid).alias("description"),
                "rows",
            )
        )
    return out[0].unionByName(out[1])


def table_profile(spark: SparkSession, sf_dir: str, table: str = "yellow_trips") -> DataFrame:
    """Column names, positions, types and non-null counts of a table; its DDL is logged."""
    log.warning("DDL of %s: %s", table, table_ddl(read_source(spark, sf_dir, table).schema))
    return parquet_profile(spark, source_path(sf_dir, table))


def month_parquet_sink(
    spark: SparkSession, sf_dir: str, target: str | None = None, rewrite_period: str | None = None
) -> DataFrame:
    """Write yellow rows partitioned by their file's month; rewriting a month replaces only that month.

    All periods are written, then ``rewrite_period`` (default: the first) is
    written again; each period ends up holding its rows exactly once.
    """
    path = target or work_dir(spark, "yellow_by_month")
    rows = raw_trips(spark, sf_dir, "yellow")
    rows = rows.select(*YELLOW.names, "filename", file_month("filename").alias("period"))
    # Dealt out by period, so that a task sorts the rows of few files and each period gets few files.
    overwrite_partitions(rows.hint("rebalance", "period"), path, ["period"])
    again = rewrite_period or rows.agg(F.min("period")).first()[0]
    if again is not None:
        overwrite_partitions(rows.where(F.col("period") == again).hint("rebalance", "period"), path, ["period"])
    back = spark.read.parquet(path)
    return back.select(*YELLOW.names, "filename", F.col("period").cast("string").alias("period"))


def zone_lookup_ingest(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Replace a table with the zone lookup, each column retyped from its values."""
    path = target or work_dir(spark, "zones")
    replace_table(infer_column_types(read_source(spark, sf_dir, "taxi_zones")), path)
    return spark.read.parquet(path)
