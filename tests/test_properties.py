"""Properties of the jobs: independence from time zone and partitioning, and the plans they produce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans import loads, star
from tripmart.schemas import YELLOW


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_fact_does_not_depend_on_the_session_time_zone(spark, small_dir):
    utc = star.fct_trips_plan(spark, small_dir).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = star.fct_trips_plan(spark, small_dir).collect()
        ids = loads.trip_fingerprints(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, utc)) == sorted(map(tuple, ny))
    assert sorted(map(tuple, ids)) == sorted(map(tuple, loads.trip_fingerprints(spark, small_dir).collect()))


def test_dedup_does_not_depend_on_partitioning(spark, small_dir):
    base = sorted(map(tuple, star.int_trips(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, star.int_trips(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_star_plans_broadcast_lookups_and_stay_in_the_jvm(spark, small_dir, capsys):
    plan = _plan(star.fct_trips_plan(spark, small_dir), capsys)
    assert plan.count("BroadcastHashJoin") >= 3  # payment lookup, pickup zones, dropoff zones
    assert "PushedFilters: [IsNotNull(VendorID)]" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_partitioned_merge_reads_only_the_batch_days(spark, small_dir, tmp_path, capsys):
    raw = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    target, months = str(tmp_path / "t"), str(tmp_path / "m")
    files = loads.monthly_files(raw)
    loads.load_months_partitioned(spark, raw, YELLOW, target, months, files=files[:1])
    batch = loads.with_binary_digest(raw.where(F.col("filename") == files[1]), YELLOW)
    pruning = loads.pruning_filter(batch)
    if pruning is not None:
        plan = _plan(spark.read.parquet(target).where(pruning).select("unique_row_id"), capsys)
        assert "PartitionFilters" in plan and "pickup_date" in plan.split("PartitionFilters")[1][:300]
