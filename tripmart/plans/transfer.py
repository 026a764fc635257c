"""Moving data in and out: the period manifest, landing monthly files, fetching payloads.

* :func:`period_manifest` derives file and table names for every service and
  month of a range (``yyyy-MM`` in file names, ``yyyy_MM`` in table names);
* :func:`land_files` copies compressed source files to storage, decompressed, and
  reports what landed; :func:`mirror_files` keeps such copies up to date as files are
  delivered anew;
* :func:`fetch_payloads` fetches the pages of a table of URLs, substituting a
  feed's fixed payload when a fetch fails.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators import copying
from tripmart.schemas import LAYOUTS
from tripmart.session import work_dir
from tripmart.sinks.tables import append_rows, create_table_if_absent, single_writer
from tripmart.sources import fetch
from tripmart.sources.tables import raw_trips

log = logging.getLogger(__name__)

# Body used when a products page cannot be fetched: an empty page.
FALLBACK_PRODUCTS = '{"products": [], "total": 0, "skip": 0, "limit": 30}'
FALLBACKS = {"products": FALLBACK_PRODUCTS}


def period_manifest(spark: SparkSession, first_month: str, last_month: str, services=tuple(LAYOUTS)) -> DataFrame:
    """(service, month, file_name, table_name) for every service and month in the range."""
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")), F.expr("INTERVAL 1 MONTH"))
        ).alias("d")
    )
    both = months.select(F.explode(F.array(*[F.lit(s) for s in services])).alias("service"), "d")
    return both.select(
        "service",
        F.date_format("d", "yyyy-MM").alias("month"),
        F.format_string("%s_tripdata_%s.csv", F.col("service"), F.date_format("d", "yyyy-MM")).alias("file_name"),
        F.format_string("%s_tripdata_%s", F.col("service"), F.date_format("d", "yyyy_MM")).alias("table_name"),
    )


def checked_manifest(
    spark: SparkSession, sf_dir: str, first_month: str = "2023-01", last_month: str = "2025-02", services=tuple(LAYOUTS)
) -> DataFrame:
    """The manifest with the archive to download and the rows that the raw tables hold of each file."""
    names = period_manifest(spark, first_month, last_month, services)
    held = None
    for s in services:
        counts = raw_trips(spark, sf_dir, s).groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(s).alias("service"), F.col("filename").alias("file_name"), "rows")
        held = counts if held is None else held.union(counts)
    rows = F.coalesce("rows", F.lit(0))
    return names.join(held, ["service", "file_name"], "left").select(
        "service", F.col("month").alias("period"), "file_name", F.concat("file_name", F.lit(".gz")).alias("archive_name"),
        "table_name", (rows > 0).alias("present"), rows.alias("rows"),
    )


def mirror_files(
    deliveries: DataFrame, target: str, copies: str, opener: copying.Opener = copying.open_archive, backoff_s: float = 1.0
) -> DataFrame:
    """Keep decompressed copies of delivered archives below ``target``; one row per file.

    ``deliveries`` has ``file`` (the name of the copy), ``arrived_at`` and ``source`` (the archive).  Each is taken once:
    the table at ``copies`` records it, and a later run goes on with what is new or has failed.  A delivery that
    equals the stored copy is not written again.  Null files and sources are left out.
    """
    spark = deliveries.sparkSession
    with single_writer(copies):
        done = create_table_if_absent(spark, copies, StructType.fromDDL(copying.COPY_SCHEMA)).where("error is null")
        wanted = deliveries.where("file is not null and source is not null").select("file", "arrived_at", "source").distinct()
        new = wanted.join(done.select("file", "arrived_at"), ["file", "arrived_at"], "left_anti")
        stored = done.where("written").groupBy("file").agg(F.max_by("md5", "arrived_at").alias("stored_md5"))
        append_rows(copying.copy_deliveries(new.join(stored, "file", "left"), target, opener, backoff_s=backoff_s), copies)
    failed = failed_copies(spark, copies).count()
    if failed:
        log.warning("%d deliveries could not be copied; see failed_copies", failed)
    good = spark.read.parquet(copies).where("error is null")
    last = F.max(F.when(F.col("written"), F.struct("arrived_at", "bytes", "md5")))
    found = good.groupBy("file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("written").alias("writes"), last.alias("last")
    )
    return found.select("file", "deliveries", "writes", F.col("last.arrived_at").alias("changed_at"), "last.bytes", "last.md5")


def failed_copies(spark: SparkSession, copies: str) -> DataFrame:
    """Deliveries that no run has copied so far: ``file``, ``arrived_at``, the runs that tried and the latest ``error``."""
    tried = spark.read.parquet(copies).groupBy("file", "arrived_at")
    tried = tried.agg(F.count("error").alias("runs"), F.max("error").alias("error"), F.count_if(F.col("error").isNull()).alias("good"))
    return tried.where("good = 0").drop("good")


def land_files(archives: DataFrame, target: str, opener: copying.Opener = copying.open_archive, backoff_s: float = 1.0) -> DataFrame:
    """Copy each archive of ``archives`` (``file``, ``source``) decompressed to ``target``; one row per file with its status.

    Files are replaced whatever ``target`` holds.  The copies are made once, and the report is read from their record.
    """
    rows = archives.select("file", "source", F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(None).cast("string").alias("stored_md5"))
    report = work_dir(archives.sparkSession, "landed_files")
    copying.copy_deliveries(rows, target, opener, backoff_s=backoff_s).write.parquet(report)
    status = F.when(F.col("error").isNull(), "landed").otherwise("failed").alias("status")
    return archives.sparkSession.read.parquet(report).select("file", "bytes", "md5", "attempts", status, "error")


def fetch_payloads(
    urls: DataFrame,
    fetcher: fetch.Fetcher = fetch.open_url,
    fallbacks: Mapping[str, str] = FALLBACKS,
    attempts: int = 2,
    backoff_s: float = 0.5,
) -> DataFrame:
    """Fetch every distinct (feed, url); a page that cannot be fetched gets its feed's fallback body, if there is one.

    ``error`` tells why a fetch failed and is null for pages that arrived.
    """
    pages = urls.select("feed", "url").distinct()
    fetched = fetch.fetch_payloads(pages.select("url").distinct(), fetcher, attempts=attempts, backoff_s=backoff_s)
    fallback = F.lit(None).cast("string")
    for feed, body in fallbacks.items():
        fallback = F.when(F.col("feed") == feed, F.lit(body)).otherwise(fallback)
    body = F.when(F.col("error").isNotNull(), fallback).otherwise(F.col("body"))
    return pages.join(fetched, "url").withColumn("body", body)
