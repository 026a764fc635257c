"""Monthly loads into raw tables, and reports over the row identities they use.

Two load flavours exist:

* the *database load* (:func:`load_month`): rows keep their file types and get
  a seven-field hex fingerprint; each file is staged, stamped with its file
  name and merged insert-only into one raw table;
* the *cloud load* (:func:`load_month_partitioned`): rows are read through an
  external table over the month's CSV files and get a five-field binary
  digest, decimal amounts and a ``pickup_date``; each file becomes a per-month
  table that is merged insert-only into a day-partitioned table.

Files are processed one at a time in file-name order because a row is new
only relative to earlier files.  :func:`backfill_months` computes the same
final table in a single job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart.functions.casts import strict_int
from tripmart.functions.dates import calendar_date, file_month, month_text
from tripmart.functions.fingerprints import row_digest_binary, row_fingerprint_hex, surrogate_trip_id
from tripmart.operators.merge import first_file_rows, flag_first_file_rows, insert_only_merge
from tripmart.schemas import CLOUD_DECIMAL, DECIMAL, LAYOUTS, Layout, layout
from tripmart.session import work_dir
from tripmart.sinks.tables import create_table_if_absent, overwrite_table, with_comments
from tripmart.sources.files import MONTHLY_CSV, external_csv_table, write_monthly_csv
from tripmart.sources.tables import raw_trips

log = logging.getLogger(__name__)

FILES_AT_ONCE = 4

LINEAGE_COMMENTS = {
    "unique_row_id": "Fingerprint of the row's identifying fields; the insert-only merge key",
    "filename": "Name of the monthly file the row was loaded from",
    "pickup_date": "Calendar day of the pickup; the table's partition",
    "pickup_month": "Month of the pickup (yyyy-MM); the table's partition",
}


# --- row shapes ---------------------------------------------------------------------------


def hex_columns(lay: Layout) -> list[Column]:
    """``unique_row_id`` (seven-field hex MD5), ``filename``, then the file columns unchanged."""
    return [row_fingerprint_hex(lay).alias("unique_row_id"), *map(F.col, ["filename", *lay.names])]


def with_hex_fingerprint(rows: DataFrame, lay: Layout) -> DataFrame:
    return rows.select(*hex_columns(lay))


def cloud_column(lay: Layout, name: str) -> Column:
    """A file column typed as in the cloud load: decimals for money, bigint for counts and codes."""
    c = lay.column(name)
    if c.kind == DECIMAL:
        return F.col(name).cast(CLOUD_DECIMAL).alias(name)
    if c.raw_type == "int":
        # The green trip type is text in the cloud layout; other integer columns widen to bigint.
        return F.col(name).cast("string" if name == "trip_type" else "bigint").alias(name)
    return F.col(name)


def digest_columns(lay: Layout, pickup_date: bool = True) -> list[Column]:
    """``unique_row_id`` (five-field binary MD5), ``filename``, cloud-typed columns, ``pickup_date``."""
    cols = [row_digest_binary(lay).alias("unique_row_id"), F.col("filename")]
    cols += [cloud_column(lay, n) for n in lay.names]
    if pickup_date:
        cols.append(calendar_date(lay.pickup).alias("pickup_date"))
    return cols


def with_binary_digest(rows: DataFrame, lay: Layout, pickup_date: bool = True) -> DataFrame:
    return rows.select(*digest_columns(lay, pickup_date))


def _comments(lay: Layout) -> dict[str, str]:
    return {**LINEAGE_COMMENTS, **{c.name: c.comment for c in lay.columns}}


def described_schema(df: DataFrame, lay: Layout) -> StructType:
    """``df``'s schema with each column's description as its comment."""
    comments = _comments(lay)
    return StructType(
        [StructField(f.name, f.dataType, True, {"comment": comments[f.name]} if f.name in comments else {}) for f in df.schema]
    )


def monthly_files(raw: DataFrame, first_month: str | None = None, last_month: str | None = None) -> list[str]:
    """File names present in ``raw`` in load order, optionally limited to a month range (inclusive)."""
    months = raw.select("filename").distinct().withColumn("m", file_month("filename"))
    if first_month:
        months = months.where(F.col("m") >= first_month)
    if last_month:
        months = months.where(F.col("m") <= last_month)
    return sorted(r.filename for r in months.collect())


# --- database load ----------------------------------------------------------------------


def month_pruning_filter(batch: DataFrame, column: str = "pickup_month") -> Column | None:
    """Target rows that can share a fingerprint with ``batch``: its pickup months and the null month.

    Equal fingerprints with non-null pickups mean equal pickup text (the
    timestamp text has a fixed width after a numeric vendor code), so only the
    batch's months and the null month are compared; a batch holding a null
    pickup compares everything.
    """
    months = [r[column] for r in batch.select(column).distinct().collect()]  # at most one per calendar month
    if any(m is None for m in months):
        return None
    return F.col(column).isin(months) | F.col(column).isNull()


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out to all cores: one monthly file fills a small part of the raw table, which few tasks read."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *rows.columns)


def load_file(rows: DataFrame, lay: Layout, target: str, staging: str) -> int:
    """Stage one file's rows (replacing the previous staging), fingerprint them, merge insert-only; returns the rows added."""
    spark = rows.sparkSession
    shaped = with_hex_fingerprint(spread(rows), lay).withColumn("pickup_month", month_text(lay.pickup))
    shaped.write.mode("overwrite").parquet(staging)  # never read again, so it needs no draft
    batch = spark.read.schema(shaped.schema).parquet(staging)
    added = insert_only_merge(
        batch,
        target,
        "unique_row_id",
        partition_by=["pickup_month"],
        target_filter=month_pruning_filter(batch),
        filter_ids=True,
    )
    log.info("%s: %d rows added", target, added)
    return added


def load_months(
    spark: SparkSession, raw: DataFrame, lay: Layout, target: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Load ``raw``'s monthly files one at a time in name order into the raw table at ``target``.

    The table is stored partitioned by pickup month so each merge reads only
    the months the file touches; the returned rows carry the file columns only.
    """
    shaped = with_hex_fingerprint(raw, lay).withColumn("pickup_month", month_text(lay.pickup))
    schema = described_schema(shaped, lay)
    create_table_if_absent(spark, target, schema, partition_by=["pickup_month"])
    staging = work_dir(spark, f"{lay.service}_staging")
    for name in files if files is not None else monthly_files(raw):
        load_file(raw.where(F.col("filename") == name), lay, target, staging)
    return spark.read.schema(schema).parquet(target).select(*[n for n in schema.fieldNames() if n != "pickup_month"])


def load_month(spark: SparkSession, sf_dir: str, service: str = "yellow", target: str | None = None) -> DataFrame:
    """Idempotent monthly load of one service: every file in name order, insert-only on the fingerprint."""
    lay = layout(service)
    path = target or work_dir(spark, f"{lay.service}_tripdata")
    return load_months(spark, raw_trips(spark, sf_dir, lay.service), lay, path)


# --- cloud load -------------------------------------------------------------------------


def month_table_name(lay: Layout, filename: str) -> str:
    month = filename.rsplit("_", 1)[-1].split(".")[0]  # yyyy-MM
    return f"{lay.service}_tripdata_{month.replace('-', '_')}"


def pruning_filter(batch: DataFrame) -> Column | None:
    """Target rows that can share a digest with ``batch``: its pickup days and the null day.

    The digest text starts with the vendor code followed by the fixed-width
    pickup text, so equal digests with non-null pickups mean equal pickups.
    A target row without a pickup could still collide, so the null partition
    is always compared; a batch holding a null pickup compares everything.
    """
    days = [r.pickup_date for r in batch.select("pickup_date").distinct().collect()]
    if any(d is None for d in days):
        return None
    return F.col("pickup_date").isin(days) | F.col("pickup_date").isNull()


def replace_month_table(rows: DataFrame, lay: Layout, base: str, filename: str) -> str:
    """Create or replace the per-month table of one file; returns its path.

    The file is laid out as CSV and read through an external table, which exists only while it is read.
    """
    spark, table = rows.sparkSession, month_table_name(lay, filename)
    files = work_dir(spark, f"{table}_csv")
    write_monthly_csv(rows.select(*lay.names), files)
    external = files.rsplit("/", 1)[-1].replace("-", "_")
    month = external_csv_table(spark, external, files, lay, **MONTHLY_CSV).withColumn("filename", F.lit(filename))
    path = f"{base}/{table}"
    overwrite_table(with_comments(with_binary_digest(month, lay, pickup_date=False), _comments(lay)), path)
    spark.sql(f"DROP TABLE `{external}`")
    return path


def replace_month_tables(raw: DataFrame, lay: Layout, base: str, files: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Replace the tables of ``files``; yields each file's name and its table's path, in the order of ``files``.

    Few tasks work on one file, so several files are read side by side.
    """
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        paths = [pool.submit(replace_month_table, raw.where(F.col("filename") == n), lay, base, n) for n in files]
        try:
            for name, path in zip(files, paths):
                yield name, path.result()
        finally:
            pool.shutdown(cancel_futures=True)


def load_months_partitioned(
    spark: SparkSession,
    raw: DataFrame,
    lay: Layout,
    target: str,
    month_base: str,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Cloud load of ``raw``'s files in name order into the day-partitioned table at ``target``."""
    shaped = with_binary_digest(raw, lay)
    schema = described_schema(shaped, lay)
    create_table_if_absent(spark, target, schema, partition_by=["pickup_date"])
    for name, month_path in replace_month_tables(raw, lay, month_base, monthly_files(raw) if files is None else files):
        batch = spark.read.parquet(month_path).withColumn("pickup_date", calendar_date(lay.pickup))
        batch = with_comments(batch, _comments(lay))
        added = insert_only_merge(
            batch,
            target,
            "unique_row_id",
            partition_by=["pickup_date"],
            target_filter=pruning_filter(batch),
            filter_ids=True,
        )
        log.info("%s: %d rows added to %s", name, added, target)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def load_month_partitioned(
    spark: SparkSession,
    sf_dir: str,
    service: str = "yellow",
    target: str | None = None,
    month_base: str | None = None,
) -> DataFrame:
    """Cloud-style monthly load: per-month tables merged into a day-partitioned raw table."""
    lay = layout(service)
    path = target or work_dir(spark, f"{lay.service}_tripdata_partitioned")
    months = month_base or work_dir(spark, f"{lay.service}_month_tables")
    return load_months_partitioned(spark, raw_trips(spark, sf_dir, lay.service), lay, path, months)


def month_tables(spark: SparkSession, sf_dir: str, service: str = "yellow", base: str | None = None) -> DataFrame:
    """Every per-month table of the cloud load (created or replaced per file), read back with its name."""
    lay = layout(service)
    folder = base or work_dir(spark, f"{lay.service}_month_tables")
    raw = raw_trips(spark, sf_dir, lay.service)
    for name, path in replace_month_tables(raw, lay, folder, monthly_files(raw)):
        log.info("%s: stored at %s", name, path)
    back = spark.read.parquet(f"{folder}/{lay.service}_tripdata_*")
    # The folder that holds the file; a pattern over the whole path takes longer than reading the row.
    table = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1)
    return back.select(table.alias("table_name"), *back.columns)


# --- single-pass equivalents and reports --------------------------------------------------


def backfill_months(
    spark: SparkSession,
    sf_dir: str,
    service: str = "yellow",
    first_month: str | None = None,
    last_month: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Replay the monthly load over a month range in one job (equal to loading month by month)."""
    lay = layout(service)
    raw = raw_trips(spark, sf_dir, lay.service)
    months = file_month("filename")
    if first_month:
        raw = raw.where(months >= first_month)
    if last_month:
        raw = raw.where(months <= last_month)
    rows = first_file_rows(with_hex_fingerprint(raw, lay), "unique_row_id")
    path = target or work_dir(spark, f"{lay.service}_backfill")
    overwrite_table(rows, path)
    return spark.read.parquet(path)


def load_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per service and monthly file: rows read, rows the insert-only load keeps, rows it skips."""
    out = []
    for s, lay in LAYOUTS.items():
        keyed = raw_trips(spark, sf_dir, s).select("filename", row_fingerprint_hex(lay).alias("unique_row_id"))
        flagged = flag_first_file_rows(keyed, "unique_row_id")
        out.append(
            flagged.groupBy("filename")
            .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("inserted").alias("rows_inserted"))
            .select(F.lit(s).alias("service"), "filename", "rows_read", "rows_inserted")
        )
    counts = out[0].unionByName(out[1])
    return counts.withColumn("rows_skipped", F.col("rows_read") - F.col("rows_inserted"))


def raw_trip_id(lay: Layout) -> Column:
    """trip_id of a raw row: vendor and pickup location cast to integer, nulls as the sentinel."""
    return surrogate_trip_id(
        strict_int("VendorID", "VendorID"),
        F.col(lay.pickup),
        strict_int("PULocationID", "PULocationID"),
        F.lit(lay.service_type),
    )


def trip_fingerprints(spark: SparkSession, sf_dir: str, service: str = "yellow") -> DataFrame:
    """The three identities of every raw row: hex fingerprint, binary digest, trip_id."""
    lay = layout(service)
    return raw_trips(spark, sf_dir, lay.service).select(
        "filename",
        row_fingerprint_hex(lay).alias("row_hex"),
        row_digest_binary(lay).alias("row_binary"),
        raw_trip_id(lay).alias("trip_id"),
    )


def row_identity_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per service and file: rows and distinct counts of the three row identities."""
    out = []
    for s in LAYOUTS:
        ids = trip_fingerprints(spark, sf_dir, s)
        out.append(
            ids.groupBy("filename")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("row_hex").alias("distinct_hex"),
                F.count_distinct("row_binary").alias("distinct_binary"),
                F.count_distinct("trip_id").alias("distinct_trip_id"),
            )
            .select(F.lit(s).alias("service"), "*")
        )
    return out[0].unionByName(out[1])


_HASHED_RAW = ["VendorID", "__pickup", "__dropoff", "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]


def fingerprint_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints shared by rows whose hashed raw values differ (fields are joined without separator)."""
    out = []
    for s, lay in LAYOUTS.items():
        rows = raw_trips(spark, sf_dir, s).select(
            row_fingerprint_hex(lay).alias("unique_row_id"),
            "VendorID",
            F.col(lay.pickup).alias("__pickup"),
            F.col(lay.dropoff).alias("__dropoff"),
            "PULocationID",
            "DOLocationID",
            "fare_amount",
            "trip_distance",
        )
        # Two map-side combined aggregations: rows per distinct tuple, then tuples per fingerprint.
        tuples = rows.groupBy("unique_row_id", *_HASHED_RAW).agg(F.count(F.lit(1)).alias("n"))
        per_id = tuples.groupBy("unique_row_id").agg(
            F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
        )
        out.append(per_id.where(F.col("variants") >= 2).select(F.lit(s).alias("service"), "*"))
    return out[0].unionByName(out[1])


def pickup_day_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per pickup-day partition of the day-partitioned raw table, per service.

    The final table of the cloud load holds, for each digest, the rows of the
    earliest file carrying it; that is computed here in one pass.
    """
    out = []
    for s, lay in LAYOUTS.items():
        final = first_file_rows(with_binary_digest(raw_trips(spark, sf_dir, s), lay), "unique_row_id")
        out.append(
            final.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(s).alias("service"), "pickup_date", "rows"
            )
        )
    return out[0].unionByName(out[1])
