"""Audits of loads and fact, the star build, the product catalogue and the compaction of day partitions."""

from __future__ import annotations

import json
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.plans import audits, loads, payloads, star
from tripmart.schemas import GREEN


@pytest.fixture(scope="module")
def two_months(spark, small_dir, tmp_path_factory):
    """A day-partitioned green table after two monthly loads, and its schema."""
    base = tmp_path_factory.mktemp("green")
    raw = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    path = str(base / "table")
    # The second load re-sends the first file's rows under another name with a new vendor, so days gain a second file.
    first = loads.monthly_files(raw)[0]
    again = raw.where(F.col("filename") == first)
    again = again.withColumn("VendorID", F.lit("9")).withColumn("filename", F.lit("green_tripdata_2030-01.csv"))
    rows = raw.where(F.col("filename") == first).unionByName(again)
    loads.load_months_partitioned(spark, rows, GREEN, path, str(base / "months"))
    return path, loads.described_schema(loads.with_binary_digest(raw, GREEN), GREEN)


def files(path):
    from pathlib import Path

    found = defaultdict(set)
    for p in Path(path).glob("pickup_date=*/*.parquet"):
        found[p.parent.name].add(p.name)
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_skipped_changes_match_a_row_by_row_search(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    expected = []
    for service, lay in loads.LAYOUTS.items():
        shaped = loads.with_binary_digest(loads.raw_trips(spark, sf_dir, service), lay, pickup_date=False)
        groups = defaultdict(list)
        for r in shaped.collect():
            groups[bytes(r.unique_row_id)].append(r)
        trip = ["VendorID", lay.pickup, lay.dropoff, "PULocationID", "DOLocationID"]
        for key, rows in groups.items():
            first = min(r.filename for r in rows)
            loaded = [r for r in rows if r.filename == first]
            for r in rows:
                if r.filename > first and not any(all(r[c] == o[c] for c in lay.names) for o in loaded):
                    known = any(all(r[c] == o[c] for c in trip) for o in loaded)
                    totals = [o.total_amount for o in loaded if o.total_amount is not None]
                    expected.append((service, key, r.filename, "correction" if known else "collision",
                                     r.total_amount, max(totals, default=None)))
    got = [(r.service, bytes(r.unique_row_id), r.filename, r.reason, r.total_amount, r.loaded_total_amount)
           for r in audits.missed_corrections(spark, sf_dir).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected)) and got


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_money_balances(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    groups = audits.revenue_reconciliation(spark, sf_dir).collect()
    dropped = star.dedup_dropped_rows(spark, sf_dir).count()
    assert sum(g.duplicate_rows for g in groups) == dropped
    assert sum(g.fact_rows for g in groups) == star.fct_trips_plan(spark, sf_dir).count()
    for g in groups:
        assert g.raw_total - g.no_vendor_total - g.duplicate_total + g.zone_copy_total == g.fact_total


def test_a_group_that_does_not_balance_fails(spark):
    # Made-up figures: staging lost one of two rows.
    rows = [("Green", "2024-01", m, n, 1) for m, n in [("raw", 2), ("staged", 1), ("trip", 1), ("fact", 1)]]
    measures = spark.createDataFrame(rows, "service_type string, pickup_month string, measure string, rows long, total long")
    with pytest.raises(Exception, match="do not balance: Green 2024-01"):
        audits.balance_sheet(measures).select("service_type").collect()


def test_ddl_creates_an_equal_table(spark, small_dir, tmp_path):
    report = audits.trip_ddl_report(spark, small_dir).collect()
    for service in ("green", "yellow"):
        rows = sorted((r for r in report if r.service == service), key=lambda r: r.position)
        ddl = rows[0].ddl.replace(f"`{service}_tripdata`", "ddl_check", 1) + f"\nLOCATION '{tmp_path}/{service}'"
        spark.sql(ddl)
        try:
            stored = spark.catalog.listColumns("ddl_check")
        finally:
            spark.sql("DROP TABLE ddl_check")
        assert [(c.name, c.dataType, c.isPartition, c.description) for c in stored] == [
            (r.column_name, r.data_type, r.is_partition, r.description) for r in rows]


def test_star_build_reports_every_node(spark, small_dir, tmp_path):
    first = star.build_star_schema(spark, small_dir, str(tmp_path / "star")).collect()
    assert len(first) == 11
    for r in first:
        if r.kind == "model":
            assert spark.table(r.node).exceptAll(star.MODEL_VIEWS[r.node](spark, small_dir)).isEmpty()
    assert star.build_star_schema(spark, small_dir, str(tmp_path / "star")).collect() == first


def test_catalogue_takes_the_latest_record(spark, tmp_path):
    # Made-up product pages with odd elements.
    pages = [
        (1, "2024-01-01 00:00:00.000001", [{"id": 1, "title": " A ", "brand": "x", "price": 5}, "text", {"title": "no id"}]),
        (2, "2024-01-02 00:00:00", [{"id": "1", "title": "B", "brand": None, "price": "7.50"}, {"id": 1.5}, None, 4]),
        (3, "2024-01-02 00:00:00", [{"id": 2, "price": "n/a"}, {"id": 1, "title": "C", "price": "NaN"}]),
    ]
    rows = [(i, "products", "u", t, 200, json.dumps({"products": p}, indent=1)) for i, t, p in pages]
    rows += [(4, "products", "u", "2025-01-01 00:00:00", 200, "{"), (5, "crew", "u", "2025-01-01 00:00:00", 200, rows[0][5])]
    log = spark.createDataFrame(rows, "response_id long, feed string, url string, at string, status_code int, body string")
    log.withColumn("fetched_at", F.col("at").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/api_responses.parquet")
    one, two = payloads.product_catalog(spark, str(tmp_path)).orderBy("product_id").collect()
    assert (one.title, one.brand, one.price, one.lowest_price, one.highest_price) == ("C", None, None, 5.0, 7.5)
    assert str(one.first_seen) == "2024-01-01 00:00:00.000001" and str(one.last_seen) == "2024-01-02 00:00:00"
    assert (two.product_id, two.title, two.price, two.lowest_price) == (2, None, None, None)


def test_discarded_trips_travel_once(spark, small_dir):
    plan = star.dedup_dropped_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_resent_rows_are_sought_once(spark, small_dir):
    assert not [f for f in audits.missed_corrections(spark, small_dir).inputFiles() if "_trips.parquet" in f]
