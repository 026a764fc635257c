"""Withdrawal of a monthly file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for
from tripmart.functions.dates import month_text
from tripmart.operators.merge import first_file_rows
from tripmart.plans import loads, loads_sql, withdrawal, withdrawal_sql
from tripmart.schemas import YELLOW

MARCH = "yellow_tripdata_2024-03.csv"


@pytest.mark.parametrize("stops", [False, True])
def test_withdrawn_file_leaves_the_table_of_the_others(spark, odd_dir, tmp_path, monkeypatch, stops):
    raw, target = spark.read.parquet(f"{odd_dir}/yellow_trips.parquet"), str(tmp_path / "raw")
    loaded = first_file_rows(loads.with_hex_fingerprint(raw, YELLOW), "unique_row_id")
    loaded.withColumn("pickup_month", month_text(YELLOW.pickup)).write.partitionBy("pickup_month").parquet(target)
    if stops:
        # The run stops after the old rows of one month are gone and before the new ones arrive.
        def stop(rows, path, partition_by):
            rows.limit(0).drop("pickup_month").write.mode("overwrite").parquet(f"{path}/pickup_month=2024-03")
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(withdrawal, "overwrite_partitions", stop)
            withdrawal.withdraw_month(spark, odd_dir, target=target)
    con = duck_for(odd_dir)
    changes = withdrawal.withdraw_month(spark, odd_dir, target=target)
    assert_same_rows(changes, con, withdrawal_sql.WITHDRAW_MONTH_SQL)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"removed", "restored"}
    con.execute(f"CREATE VIEW others AS SELECT * FROM yellow_trips WHERE filename <> '{MARCH}'")
    others = loads_sql.LOAD_MONTH_SQL.replace("yellow_trips", "others")
    assert_same_rows(spark.read.parquet(target).drop("pickup_month"), con, others)
    assert withdrawal.withdraw_month(spark, odd_dir, target=target).count() == 0
    assert_same_rows(spark.read.parquet(target).drop("pickup_month"), con, others)


def test_month_without_other_rows_is_emptied(spark, small_dir, tmp_path):
    raw, target = spark.read.parquet(f"{small_dir}/yellow_trips.parquet"), str(tmp_path / "raw")
    raw = raw.where(F.col("filename") == MARCH)
    loads.load_months(spark, raw, YELLOW, target)
    assert withdrawal.withdraw_file(raw, YELLOW, target, MARCH).count() == raw.count()
    assert spark.read.parquet(target).count() == 0
    # The file may come again.
    assert loads.load_months(spark, raw, YELLOW, target).count() == raw.count()
