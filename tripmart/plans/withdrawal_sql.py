"""DuckDB SQL that states the rows which a withdrawn file takes out of the raw table, and those it lets back in."""

from tripmart.plans.loads_sql import hex_sql
from tripmart.schemas import YELLOW, Layout


def withdraw_month_sql(lay: Layout = YELLOW, month: str = "2024-03") -> str:
    file = f"'{lay.service}_tripdata_{month}.csv'"
    return f"""
WITH k AS (SELECT {hex_sql(lay)} AS unique_row_id, filename, {", ".join(lay.names)} FROM {lay.service}_trips),
f AS (
  SELECT unique_row_id, min(filename) AS first_file, min(filename) FILTER (WHERE filename <> {file}) AS next_file
  FROM k GROUP BY unique_row_id)
SELECT CASE WHEN k.filename = {file} THEN 'removed' ELSE 'restored' END AS change, k.*
FROM k JOIN f USING (unique_row_id) WHERE first_file = {file} AND k.filename IN ({file}, next_file)
"""


WITHDRAW_MONTH_SQL = withdraw_month_sql()
