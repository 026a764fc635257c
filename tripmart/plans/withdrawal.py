"""Withdrawal of a wrongly delivered monthly file from a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.dates import month_text
from tripmart.operators.merge import first_file_rows
from tripmart.plans.loads import described_schema, with_hex_fingerprint
from tripmart.schemas import Layout, layout
from tripmart.session import work_dir
from tripmart.sinks.tables import overwrite_partitions, overwrite_table, read_table, single_writer
from tripmart.sources.tables import raw_trips

STATE = "filename string, months array<string>, swapping boolean"


def withdraw_file(raw: DataFrame, lay: Layout, target: str, filename: str) -> DataFrame:
    """Take ``filename`` out of the raw table and put back the rows of later files that it had blocked.

    ``raw`` holds the rows of all files that were loaded.  Returns the rows taken out and put back.

    Only the pickup months of the file are rewritten.  Their new rows are first stored in full at
    ``{target}-withdrawal``, where they stay until the next withdrawal.  If a run stops while they replace the old
    ones, the next run finishes that from the stored rows, so no other row is lost.
    """
    spark, base = raw.sparkSession, f"{target.rstrip('/')}-withdrawal"
    with single_writer(target):
        keyed = with_hex_fingerprint(raw, lay).withColumn("pickup_month", month_text(lay.pickup))
        schema = described_schema(keyed, lay)
        columns = ["change", *[c for c in keyed.columns if c != "pickup_month"]]
        state = read_table(spark, f"{base}/state", STATE)
        stopped = None if state is None else state.where("swapping").first()
        if stopped:
            replace_months(spark, schema, target, base, stopped.filename, stopped.months)
            if stopped.filename == filename:
                return spark.read.parquet(f"{base}/changes").select(*columns)
        table = spark.read.schema(schema).parquet(target)
        removed = table.where(F.col("filename") == filename)
        others = keyed.where(F.col("filename") != filename)
        # Stored, as finding these few rows takes a pass over all files.
        path = work_dir(spark, "blocked_rows")
        others.join(removed.select("unique_row_id").distinct(), "unique_row_id", "left_semi").write.parquet(path)
        blocked = spark.read.schema(keyed.schema).parquet(path)
        restored = first_file_rows(blocked, "unique_row_id").select(*keyed.columns)
        changes = removed.select(F.lit("removed").alias("change"), *keyed.columns).unionByName(
            restored.select(F.lit("restored").alias("change"), *keyed.columns))
        overwrite_table(changes, f"{base}/changes")
        changes = spark.read.parquet(f"{base}/changes")
        months = [r.pickup_month for r in changes.select("pickup_month").distinct().collect()]  # calendar months
        if months:
            touched = F.col("pickup_month").isin([m for m in months if m is not None])
            touched = touched | F.col("pickup_month").isNull() if None in months else touched
            kept = table.where(touched & (F.col("filename") != filename)).select(*keyed.columns)
            overwrite_table(kept.unionByName(changes.where("change = 'restored'").drop("change")), f"{base}/rows")
            replace_months(spark, schema, target, base, filename, months)
        return changes.select(*columns)


def replace_months(
    spark: SparkSession, schema: StructType, target: str, base: str, filename: str, months: list[str | None]
) -> None:
    """Replace ``months`` of the table by the rows stored at ``{base}/rows``; doing so again changes nothing."""

    def note(swapping: bool) -> None:
        overwrite_table(spark.createDataFrame([(filename, months, swapping)], STATE), f"{base}/state")

    note(True)
    rows = spark.read.schema(schema).parquet(f"{base}/rows")
    overwrite_partitions(rows.hint("rebalance", "pickup_month"), target, ["pickup_month"])
    left = {r.pickup_month for r in rows.select("pickup_month").distinct().collect()}
    for month in set(months) - left:
        # Replacing partitions passes over those without any row.
        folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        rows.limit(0).drop("pickup_month").write.mode("overwrite").parquet(f"{target}/pickup_month={folder}")
    spark.catalog.refreshByPath(target)
    note(False)


def withdraw_month(
    spark: SparkSession, sf_dir: str, service: str = "yellow", month: str = "2024-03", target: str | None = None
) -> DataFrame:
    """Withdraw a service's file of ``month`` from its raw table; returns the rows taken out and put back.

    Without ``target``, the table is built first, in one pass, with the rows that the monthly loads give.
    """
    lay, raw = layout(service), raw_trips(spark, sf_dir, service)
    if target is None:
        target = work_dir(spark, f"{lay.service}_tripdata")
        loaded = first_file_rows(with_hex_fingerprint(raw, lay), "unique_row_id")
        overwrite_table(loaded.withColumn("pickup_month", month_text(lay.pickup)), target, ["pickup_month"])
    return withdraw_file(raw, lay, target, f"{lay.service}_tripdata_{month}.csv")
