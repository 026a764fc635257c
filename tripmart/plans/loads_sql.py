"""Reference SQL (DuckDB dialect) for the loads and the row-identity reports.

The load statements give the closed form of a month-by-month insert-only
load: for each row identity, all rows of the earliest file that holds it.
"""

from __future__ import annotations

from tripmart.schemas import DECIMAL, GREEN, YELLOW, Layout

_TS = "'%Y-%m-%d %H:%M:%S'"


def _num(c: str) -> str:
    return rf"regexp_replace(CAST({c} AS VARCHAR), '\.0$', '')"


def hex_sql(lay: Layout) -> str:
    parts = [
        "VendorID",
        f"strftime({lay.pickup}, {_TS})",
        f"strftime({lay.dropoff}, {_TS})",
        "PULocationID",
        "DOLocationID",
        _num("fare_amount"),
        _num("trip_distance"),
    ]
    return "md5(concat(" + ", ".join(f"coalesce({p}, '')" for p in parts) + "))"


def binary_sql(lay: Layout) -> str:
    parts = [
        "VendorID",
        f"strftime({lay.pickup}, {_TS}) || '+00'",
        f"strftime({lay.dropoff}, {_TS}) || '+00'",
        "PULocationID",
        "DOLocationID",
    ]
    return "unhex(md5(concat(" + ", ".join(f"coalesce({p}, '')" for p in parts) + ")))"


def trip_id_sql(lay: Layout) -> str:
    s = "'_dbt_utils_surrogate_key_null_'"
    return (
        "md5(concat_ws('-', "
        f"coalesce(CAST(CAST(trim(VendorID) AS INTEGER) AS VARCHAR), {s}), "
        f"coalesce(strftime({lay.pickup}, {_TS}), {s}), "
        f"coalesce(CAST(CAST(trim(PULocationID) AS INTEGER) AS VARCHAR), {s}), "
        f"'{lay.service_type}'))"
    )


def cloud_cols_sql(lay: Layout) -> str:
    cols = []
    for c in lay.columns:
        if c.kind == DECIMAL:
            cols.append(f"CAST({c.name} AS DECIMAL(38,9)) AS {c.name}")
        elif c.raw_type == "int":
            t = "VARCHAR" if c.name == "trip_type" else "BIGINT"
            cols.append(f"CAST({c.name} AS {t}) AS {c.name}")
        else:
            cols.append(c.name)
    return ", ".join(cols)


def _table(lay: Layout) -> str:
    return f"{lay.service}_trips"


def load_month_sql(lay: Layout = YELLOW) -> str:
    return f"""
WITH k AS (SELECT {hex_sql(lay)} AS unique_row_id, filename, {", ".join(lay.names)} FROM {_table(lay)}),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM k GROUP BY unique_row_id)
SELECT k.* FROM k JOIN f ON k.unique_row_id = f.unique_row_id AND k.filename = f.first_file
"""


def load_month_partitioned_sql(lay: Layout = YELLOW) -> str:
    return f"""
WITH k AS (
  SELECT {binary_sql(lay)} AS unique_row_id, filename, {cloud_cols_sql(lay)},
    CAST({lay.pickup} AS DATE) AS pickup_date
  FROM {_table(lay)}),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM k GROUP BY unique_row_id)
SELECT k.* FROM k JOIN f ON k.unique_row_id = f.unique_row_id AND k.filename = f.first_file
"""


def month_tables_sql(lay: Layout = YELLOW) -> str:
    return f"""
SELECT '{lay.service}_tripdata_' || replace(regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1), '-', '_')
    AS table_name,
  {binary_sql(lay)} AS unique_row_id, filename, {cloud_cols_sql(lay)}
FROM {_table(lay)}
"""


def _per_service(build) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({build(lay)})" for lay in (GREEN, YELLOW))


LOAD_MONTH_SQL = load_month_sql(YELLOW)
BACKFILL_MONTHS_SQL = load_month_sql(YELLOW)
LOAD_MONTH_PARTITIONED_SQL = load_month_partitioned_sql(YELLOW)
MONTH_TABLES_SQL = month_tables_sql(YELLOW)

LOAD_ROW_COUNTS_SQL = _per_service(
    lambda lay: f"""
WITH k AS (SELECT filename, {hex_sql(lay)} AS uid FROM {_table(lay)}),
f AS (SELECT uid, min(filename) AS first_file FROM k GROUP BY uid)
SELECT '{lay.service}' AS service, k.filename, count(*) AS rows_read,
  count(*) FILTER (WHERE k.filename = f.first_file) AS rows_inserted,
  count(*) FILTER (WHERE k.filename <> f.first_file) AS rows_skipped
FROM k JOIN f USING (uid) GROUP BY k.filename
"""
)

TRIP_FINGERPRINTS_SQL = f"""
SELECT filename, {hex_sql(YELLOW)} AS row_hex, {binary_sql(YELLOW)} AS row_binary,
  {trip_id_sql(YELLOW)} AS trip_id
FROM yellow_trips
"""

ROW_IDENTITY_COUNTS_SQL = _per_service(
    lambda lay: f"""
SELECT '{lay.service}' AS service, filename, count(*) AS rows,
  count(DISTINCT {hex_sql(lay)}) AS distinct_hex,
  count(DISTINCT {binary_sql(lay)}) AS distinct_binary,
  count(DISTINCT {trip_id_sql(lay)}) AS distinct_trip_id
FROM {_table(lay)} GROUP BY filename
"""
)

FINGERPRINT_COLLISIONS_SQL = _per_service(
    lambda lay: f"""
WITH t AS (
  SELECT {hex_sql(lay)} AS unique_row_id, VendorID, {lay.pickup} AS p, {lay.dropoff} AS d,
    PULocationID, DOLocationID, fare_amount, trip_distance, count(*) AS n
  FROM {_table(lay)} GROUP BY ALL)
SELECT '{lay.service}' AS service, unique_row_id, count(*) AS variants, sum(n)::BIGINT AS rows
FROM t GROUP BY unique_row_id HAVING count(*) >= 2
"""
)

PICKUP_DAY_PARTITIONS_SQL = _per_service(
    lambda lay: f"""
SELECT '{lay.service}' AS service, pickup_date, count(*) AS rows
FROM ({load_month_partitioned_sql(lay)}) GROUP BY pickup_date
"""
)
