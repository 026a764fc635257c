"""Zone-pair travel times and the checked manifest."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for
from tripmart.plans import transfer, travel, travel_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_zone_pair_travel_times(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(travel.zone_pair_travel_times(spark, path), duck_for(path), travel_sql.ZONE_PAIR_TRAVEL_TIMES_SQL)


def test_checked_manifest_covers_the_range(spark, small_dir):
    rows = transfer.checked_manifest(spark, small_dir).collect()
    assert len(rows) == 2 * 26
    assert sum(r.rows for r in rows) == sum(spark.read.parquet(f"{small_dir}/{s}_trips.parquet").count() for s in ("yellow", "green"))
    assert all(r.present == (r.rows > 0) for r in rows)
