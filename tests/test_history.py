"""The versions of each trip."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_for
from tripmart.plans import history, history_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_trip_history(spark, request, tmp_path, folder):
    path, target = request.getfixturevalue(folder), str(tmp_path / "history")
    rows = history.trip_history(spark, path, target)
    assert_same_rows(rows, duck_for(path), history_sql.TRIP_HISTORY_SQL)
    assert rows.where("version > 1").count() > 0
    # Loading the latest month again changes nothing.
    assert_same_rows(history.trip_history(spark, path, target), duck_for(path), history_sql.TRIP_HISTORY_SQL)
