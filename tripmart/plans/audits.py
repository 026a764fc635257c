"""Audits of what the loads and the star schema did with the raw trips.

* :func:`revenue_reconciliation` accounts for every row and dollar between the monthly files and the trip fact;
* :func:`missed_corrections` finds re-sent trips whose changed values an insert-only load skipped;
* :func:`trip_ddl_report` describes the day-partitioned raw tables as they are stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tripmart.functions.casts import exact_decimal
from tripmart.functions.dates import month_text
from tripmart.operators.star import build_fct_trips
from tripmart.plans import star
from tripmart.plans.loads import described_schema, load_months_partitioned, monthly_files, with_binary_digest
from tripmart.schemas import CLOUD_DECIMAL, LAYOUTS, STAGED_DECIMAL, Layout
from tripmart.session import work_dir
from tripmart.sinks.tables import overwrite_table, read_table
from tripmart.sources.tables import raw_trips

# --- from the files to the fact -------------------------------------------------------------

MONEY = "decimal(28,4)"
MEASURES = ["raw", "no_vendor", "duplicate", "zone_copy", "fact"]


def measured(rows: DataFrame, measure: str, service: Column, pickup: str, total: Column) -> DataFrame:
    """Rows and money of one measure per service and pickup month."""
    groups = rows.groupBy(service.alias("service_type"), month_text(pickup).alias("pickup_month"))
    return groups.agg(
        F.lit(measure).alias("measure"), F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(total), F.lit(0)).cast(MONEY).alias("total")
    )


def balance_sheet(measures: DataFrame) -> DataFrame:
    """One row per service and month from the rows of :func:`measured`; a group that does not balance fails the job.

    ``measures`` holds raw, no_vendor, staged, trip and fact.  What staging kept and the deduplication did not is a
    duplicate; what the fact has beyond the deduplicated trips is a zone copy.
    """

    def of(measure: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col(value))), F.lit(0))

    names = ["raw", "no_vendor", "staged", "trip", "fact"]
    wide = measures.groupBy("service_type", "pickup_month").agg(
        *[of(m, v).alias(f"{m}_{v}") for v in ("rows", "total") for m in names]
    )
    for v in ("rows", "total"):
        wide = wide.withColumn(f"duplicate_{v}", F.col(f"staged_{v}") - F.col(f"trip_{v}"))
        wide = wide.withColumn(f"zone_copy_{v}", F.col(f"fact_{v}") - F.col(f"trip_{v}"))
    balanced = F.lit(True)
    for v in ("rows", "total"):
        rest = F.col(f"raw_{v}") - F.col(f"no_vendor_{v}") - F.col(f"duplicate_{v}") + F.col(f"zone_copy_{v}")
        balanced &= rest == F.col(f"fact_{v}")
    balanced &= (F.col("duplicate_rows") >= 0) & (F.col("zone_copy_rows") >= 0)
    group = F.concat_ws(" ", "service_type", "pickup_month")
    checked = wide.where(F.assert_true(balanced, F.concat(F.lit("trips do not balance: "), group)).isNull())
    return checked.select(
        "service_type", "pickup_month",
        *[f"{m}_rows" for m in MEASURES],
        *[F.col(f"{m}_total").cast(MONEY).alias(f"{m}_total") for m in MEASURES],
    )


def revenue_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per service and pickup month: rows and money of the raw files, of each cause of loss or doubling, and of the fact.

    The deduplicated trips are computed once and stored, since both they and the fact built from them are counted.
    """
    path = work_dir(spark, "reconciled_trips")
    overwrite_table(star.int_trips(spark, sf_dir), path)
    trips = spark.read.parquet(path)
    parts = []
    for lay in LAYOUTS.values():
        raw = raw_trips(spark, sf_dir, lay.service)
        total, service = exact_decimal("total_amount", STAGED_DECIMAL), F.lit(lay.service_type)
        parts.append(measured(raw, "raw", service, lay.pickup, total))
        parts.append(measured(raw.where("VendorID IS NULL"), "no_vendor", service, lay.pickup, total))
    models = {
        "staged": star.int_trips_union(spark, sf_dir),
        "trip": trips,
        "fact": build_fct_trips(trips, star.dim_zones(spark, sf_dir)),
    }
    for measure, rows in models.items():
        parts.append(measured(rows, measure, F.col("service_type"), "pickup_datetime", F.col("total_amount")))
    measures = parts[0]
    for part in parts[1:]:
        measures = measures.unionByName(part)
    return balance_sheet(measures)


# --- re-sent trips --------------------------------------------------------------------------


def skipped_changes(shaped: DataFrame, lay: Layout) -> DataFrame:
    """Rows an insert-only load skips although no loaded row with their ``unique_row_id`` holds the same values.

    Only the few identities that occur in several files are compared, each skipped row with distinct loaded values.
    Their rows are stored first, as finding them takes a pass over all rows.
    """
    spark, path = shaped.sparkSession, work_dir(shaped.sparkSession, f"{lay.service}_resent")
    files = shaped.groupBy("unique_row_id").agg(F.min("filename").alias("loaded_filename"), F.max("filename").alias("last"))
    resent = files.where(F.col("last") > F.col("loaded_filename")).drop("last")
    shaped.join(resent, "unique_row_id").write.parquet(path)
    rows = spark.read.parquet(path)
    loaded = rows.where(F.col("filename") == F.col("loaded_filename"))
    skipped = rows.where(F.col("filename") > F.col("loaded_filename"))

    def same(columns: list[str]) -> Column:
        match = F.col("s.unique_row_id") == F.col("l.unique_row_id")
        for c in columns:
            match &= F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
        return match

    values = loaded.select("unique_row_id", *lay.names).distinct()
    changed = skipped.alias("s").join(values.alias("l"), same(lay.names), "left_anti")
    trip = ["VendorID", lay.pickup, lay.dropoff, "PULocationID", "DOLocationID"]
    trips = loaded.select("unique_row_id", *trip).distinct().withColumn("known", F.lit(True))
    reasons = changed.alias("s").join(trips.alias("l"), same(trip), "left").select("s.*", "l.known")
    totals = loaded.groupBy("unique_row_id").agg(F.max("total_amount").alias("loaded_total_amount"))
    return reasons.join(totals, "unique_row_id").select(
        F.lit(lay.service).alias("service"),
        "unique_row_id",
        "filename",
        "loaded_filename",
        F.when(F.col("known"), "correction").otherwise("collision").alias("reason"),
        "total_amount",
        "loaded_total_amount",
        (F.col("total_amount") - F.col("loaded_total_amount")).cast(CLOUD_DECIMAL).alias("difference"),
    )


def missed_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-sent trips of both services whose changed values the day-partitioned load skipped, and their worth.

    ``reason`` tells a correction of a loaded trip from a collision: another trip whose joined text is alike.
    """
    parts = [
        skipped_changes(with_binary_digest(raw_trips(spark, sf_dir, s), lay, pickup_date=False), lay)
        for s, lay in LAYOUTS.items()
    ]
    return parts[0].unionByName(parts[1])


# --- stored tables --------------------------------------------------------------------------


def create_statement(name: str, schema: StructType, partition: str) -> str:
    """A statement that creates an empty table with the columns, descriptions and partition of ``schema``."""
    columns = []
    for f in schema:
        text = f.metadata.get("comment")
        comment = " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if text else ""
        columns.append(f"  `{f.name}` {f.dataType.simpleString()}{comment}")
    return f"CREATE TABLE `{name}` (\n" + ",\n".join(columns) + f"\n)\nUSING parquet\nPARTITIONED BY (`{partition}`)"


def stored_schema(spark: SparkSession, sf_dir: str, lay: Layout, path: str | None) -> StructType:
    """The schema in the files of the table at ``path``; without a path, of a table that one monthly file creates."""
    raw = raw_trips(spark, sf_dir, lay.service)
    if path is None:
        path = work_dir(spark, f"{lay.service}_tripdata_partitioned")
        months = work_dir(spark, f"{lay.service}_month_tables")
        load_months_partitioned(spark, raw, lay, path, months, monthly_files(raw)[:1])
    table = read_table(spark, path)
    return described_schema(with_binary_digest(raw, lay), lay) if table is None else table.schema


def trip_ddl_report(spark: SparkSession, sf_dir: str, targets: Mapping[str, str] | None = None) -> DataFrame:
    """Columns, types, descriptions and DDL of the day-partitioned raw table of each service.

    ``targets`` gives the tables' paths by service.  A table without any file has the schema that a load would give it.
    """
    rows = []
    for s, lay in LAYOUTS.items():
        schema = stored_schema(spark, sf_dir, lay, (targets or {}).get(s))
        schema["pickup_date"].dataType = DateType()  # folder names alone do not tell when all pickups are null
        ddl = create_statement(f"{s}_tripdata", schema, "pickup_date")
        for i, f in enumerate(schema, start=1):
            kind = f.dataType.simpleString()
            rows.append((s, i, f.name, kind, f.name == "pickup_date", f.metadata.get("comment"), ddl))
    return spark.createDataFrame(
        rows,
        "service string, position int, column_name string, data_type string, is_partition boolean, description string, ddl string",
    )
