"""Monthly loads and row-identity reports against their reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tripmart.operators.merge import first_file_rows, insert_only_merge
from tripmart.operators.quality import parquet_profile
from tripmart.plans import loads, loads_sql, quality, quality_sql
from tripmart.schemas import YELLOW

from compare import assert_same_rows, duck_for

ONE_PASS = [
    ("backfill_months", loads.backfill_months, loads_sql.BACKFILL_MONTHS_SQL),
    ("load_row_counts", loads.load_row_counts, loads_sql.LOAD_ROW_COUNTS_SQL),
    ("trip_fingerprints", loads.trip_fingerprints, loads_sql.TRIP_FINGERPRINTS_SQL),
    ("row_identity_counts", loads.row_identity_counts, loads_sql.ROW_IDENTITY_COUNTS_SQL),
    ("fingerprint_collisions", loads.fingerprint_collisions, loads_sql.FINGERPRINT_COLLISIONS_SQL),
    ("pickup_day_partitions", loads.pickup_day_partitions, loads_sql.PICKUP_DAY_PARTITIONS_SQL),
    ("trip_quality_summary", quality.trip_quality_summary, quality_sql.TRIP_QUALITY_SUMMARY_SQL),
    ("vendor_descriptions", quality.vendor_descriptions, quality_sql.VENDOR_DESCRIPTIONS_SQL),
    ("table_profile", quality.table_profile, quality_sql.TABLE_PROFILE_SQL),
    ("month_parquet_sink", quality.month_parquet_sink, quality_sql.MONTH_PARQUET_SINK_SQL),
    ("zone_lookup_ingest", quality.zone_lookup_ingest, quality_sql.ZONE_LOOKUP_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", ONE_PASS, ids=[c[0] for c in ONE_PASS])
def test_one_pass_jobs(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", ONE_PASS[:7], ids=[c[0] for c in ONE_PASS[:7]])
def test_one_pass_jobs_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_load_month_equals_closed_form(spark, small_dir):
    out = loads.load_month(spark, small_dir)
    assert_same_rows(out, duck_for(small_dir), loads_sql.LOAD_MONTH_SQL)


def test_load_month_green_keeps_twenty_columns(spark, small_dir):
    out = loads.load_month(spark, small_dir, "green")
    assert len(out.columns) == 22
    assert_same_rows(out, duck_for(small_dir), loads_sql.load_month_sql(loads.layout("green")))


def test_load_month_partitioned_equals_closed_form(spark, small_dir, tmp_path):
    out = loads.load_month_partitioned(spark, small_dir, target=str(tmp_path / "t"), month_base=str(tmp_path / "m"))
    assert_same_rows(out, duck_for(small_dir), loads_sql.LOAD_MONTH_PARTITIONED_SQL)
    # Column descriptions survive in the stored schema.
    meta = {f.name: f.metadata for f in spark.read.parquet(str(tmp_path / "t")).schema.fields}
    assert "comment" in meta["fare_amount"]
    # Day partitions exist on storage, with a folder per pickup day.
    assert any(p.name.startswith("pickup_date=") for p in (tmp_path / "t").iterdir())


def test_month_tables(spark, small_dir):
    assert_same_rows(loads.month_tables(spark, small_dir), duck_for(small_dir), loads_sql.MONTH_TABLES_SQL)


def test_loading_a_file_again_adds_nothing(spark, small_dir, tmp_path):
    target = str(tmp_path / "raw")
    raw = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    first = sorted(r.filename for r in raw.select("filename").distinct().collect())[:2]
    loads.load_months(spark, raw, YELLOW, target, files=first)
    n = spark.read.parquet(target).count()
    loads.load_months(spark, raw, YELLOW, target, files=first)
    assert spark.read.parquet(target).count() == n


def test_one_file_is_worked_on_by_several_tasks(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    name = loads.monthly_files(raw)[0]
    rows = raw.where(F.col("filename") == name).coalesce(1)
    assert loads.load_file(rows, YELLOW, str(tmp_path / "raw"), str(tmp_path / "staging")) == rows.count()
    assert len(list((tmp_path / "staging").glob("part-*.parquet"))) > 1


def test_twins_in_one_file_both_land_and_resends_are_skipped(spark, tmp_path):
    # Made-up rows: two identical rows in January and the same row re-sent in February.
    row = ("1", "2024-01-05 10:00:00", "2024-01-05 10:10:00", 1, 1.5, "1", "N", "1", "23", 1, 7.0)
    cols = ["VendorID", "p", "d", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
            "PULocationID", "DOLocationID", "payment_type", "fare_amount"]
    base = spark.createDataFrame(
        [("yellow_tripdata_2024-01.csv", *row), ("yellow_tripdata_2024-01.csv", *row),
         ("yellow_tripdata_2024-02.csv", *row)],
        ["filename", *cols],
    )
    raw = base.select(
        "filename", "VendorID",
        F.to_timestamp_ntz("p").alias("tpep_pickup_datetime"), F.to_timestamp_ntz("d").alias("tpep_dropoff_datetime"),
        F.col("passenger_count").cast("int"), "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
        "DOLocationID", F.col("payment_type").cast("int"), "fare_amount",
        *[F.lit(0.0).alias(c) for c in ["extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                                        "total_amount", "congestion_surcharge"]],
    )
    out = loads.load_months(spark, raw, YELLOW, str(tmp_path / "raw"))
    assert [r.filename for r in out.collect()] == ["yellow_tripdata_2024-01.csv"] * 2


def test_fingerprint_renders_numbers_plainly(spark):
    from tripmart.functions.text import plain_number_text

    df = spark.createDataFrame([(7.0,), (70.0,), (0.5,), (1e7,), (1e-4,), (-0.0,), (None,), (12.25,)], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    assert got == ["7", "70", "0.5", "10000000", "0.0001", "-0", None, "12.25"]


def test_locations_collide_without_separator(spark):
    from tripmart.functions.fingerprints import row_fingerprint_hex

    df = spark.createDataFrame(
        [("1", "1", "23"), ("1", "12", "3")], "VendorID string, PULocationID string, DOLocationID string"
    ).select(
        "*",
        F.lit(None).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(5.0).alias("fare_amount"),
        F.lit(1.0).alias("trip_distance"),
    )
    ids = {r[0] for r in df.select(row_fingerprint_hex(YELLOW)).collect()}
    assert len(ids) == 1
    ids_sep = {r[0] for r in df.select(row_fingerprint_hex(YELLOW, separator="|")).collect()}
    assert len(ids_sep) == 2


def test_merges_count_what_they_add(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, name string")
    target = str(tmp_path / "target")
    assert insert_only_merge(rows, target, "id") == 3
    assert insert_only_merge(rows, target, "id") == 0
    assert insert_only_merge(rows.union(spark.createDataFrame([(3, "c")], rows.schema)), target, "id") == 1
    assert insert_only_merge(rows.limit(0), target, "id") == 0


def test_profile_reads_footers_or_scans_where_they_hold_no_counts(spark, tmp_path):
    table = pa.table({"a": [1, None, 3], "B c": ["x", None, None]})
    expected = [("a", 1, "bigint", 2, 3), ("B c", 2, "string", 1, 3)]
    for name, statistics in (("with", True), ("without", False)):
        pq.write_table(table, tmp_path / f"{name}.parquet", write_statistics=statistics)
        before = spark.conf.get("spark.sql.sources.useV1SourceList")
        assert [tuple(r) for r in parquet_profile(spark, str(tmp_path / f"{name}.parquet")).collect()] == expected
        assert spark.conf.get("spark.sql.sources.useV1SourceList") == before


def test_few_resent_keys_cause_no_shuffle_of_rows(spark):
    rows = spark.createDataFrame([("x", "1"), ("x", "1"), ("x", "2"), ("y", "2"), (None, "1")], "id string, filename string")
    first = first_file_rows(rows, "id")
    assert sorted(map(tuple, first.collect())) == [("x", "1"), ("x", "1"), ("y", "2")]
    assert "hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()


def test_each_period_gets_one_file_however_the_rows_are_split(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/yellow_trips.parquet").repartition(3).write.parquet(f"{tmp_path}/yellow_trips.parquet")
    quality.month_parquet_sink(spark, str(tmp_path), str(tmp_path / "sink"))
    assert {len(list(p.glob("*.parquet"))) for p in (tmp_path / "sink").glob("period=*")} == {1}
