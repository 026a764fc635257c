"""DuckDB SQL that states the versions of each trip."""

from tripmart.plans.star_sql import stg_green_sql, stg_yellow_sql
from tripmart.schemas import INT_TRIPS_COLUMNS

_SENTINEL = "'_dbt_utils_surrogate_key_null_'"
_MONTH = ", regexp_extract(filename, '(\\d{4}-\\d{2})', 1) AS month"
_KEY = ["vendorid", "pickup_datetime", "pickup_locationid", "service_type"]
_REST = [c for c in INT_TRIPS_COLUMNS if c not in {*_KEY, "trip_id", "dropoff_datetime", "fare_amount", "payment_type_description"}]
_ORDER = ", ".join(f"{c} NULLS LAST" for c in ["dropoff_datetime", "fare_amount", *_REST])
_STATE = ", ".join(INT_TRIPS_COLUMNS)

TRIP_HISTORY_SQL = f"""
WITH staged AS (
  SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type), 'Green' AS service_type FROM ({stg_green_sql(_MONTH)})
  UNION ALL
  SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type), 'Yellow' AS service_type FROM ({stg_yellow_sql(_MONTH)})),
firsts AS (
  SELECT * EXCLUDE (payment_type_description), md5(concat_ws('-', coalesce(CAST(vendorid AS VARCHAR), {_SENTINEL}),
    coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), {_SENTINEL}),
    coalesce(CAST(pickup_locationid AS VARCHAR), {_SENTINEL}), service_type)) AS trip_id
  FROM staged QUALIFY row_number() OVER (PARTITION BY month, {", ".join(_KEY)} ORDER BY {_ORDER}) = 1),
states AS (
  SELECT f.*, coalesce(p.description, 'Unknown') AS payment_type_description
  FROM firsts f LEFT JOIN payment_types p ON f.payment_type = p.payment_type),
texts AS (SELECT *, CAST(row({_STATE}) AS VARCHAR) AS state FROM states),
changes AS (
  SELECT * FROM texts QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY trip_id ORDER BY month))
SELECT {_STATE}, CAST(row_number() OVER w AS INTEGER) AS version, month AS valid_from, lead(month) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY trip_id ORDER BY month)
"""
