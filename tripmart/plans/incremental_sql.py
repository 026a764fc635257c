"""Reference SQL (DuckDB dialect) for the incrementally maintained fact, in closed form.

Monthly runs with a high-water mark can be stated without a loop:

* the mark before month m is the latest staged pickup in files of earlier
  months (runs only ever add pickups, and a replaced row keeps its pickup);
* a trip first appears in the candidates of m0, the earliest file month among
  its rows, and is taken in every run m >= m0 with pickup > mark(m) - L (all
  rows in the first run); being monotone in m, that is a prefix m0..m1;
* the version left in the target is the deduplication winner among the
  trip's rows in files up to m1.

L is 0 for the strict mark and the lookback otherwise.
"""

from __future__ import annotations

from tripmart.plans.star_sql import _SENTINEL, stg_green_sql, stg_yellow_sql

_MONTH = r"regexp_extract(filename, '(\d{4}-\d{2})', 1)"

def _keyed(month_expr: str = _MONTH) -> str:
    """Staged rows of both services with trip_id and their run (file month by default)."""
    return f"""
SELECT
  md5(concat_ws('-',
    coalesce(CAST(vendorid AS VARCHAR), {_SENTINEL}),
    coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), {_SENTINEL}),
    coalesce(CAST(pickup_locationid AS VARCHAR), {_SENTINEL}),
    coalesce(service_type, {_SENTINEL}))) AS trip_id,
  vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
  trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, coalesce(payment_type, 0) AS payment_type, file_month
FROM (
  SELECT *, 'Green' AS service_type FROM ({stg_green_sql(f", {month_expr} AS file_month")})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({stg_yellow_sql(f", {month_expr} AS file_month")})
)
"""

_ORDER = """
  ORDER BY dropoff_datetime NULLS LAST, fare_amount NULLS LAST, ratecodeid NULLS LAST,
    dropoff_locationid NULLS LAST, store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST,
    trip_distance NULLS LAST, trip_type NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
    tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
    improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST
"""


def _fact(int_trips: str) -> str:
    return f"""
SELECT t.trip_id, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
  t.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type,
  CAST(date_diff('minute', t.pickup_datetime, t.dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
  t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
  t.improvement_surcharge, t.total_amount, t.payment_type,
  coalesce(pt.description, 'Unknown') AS payment_type_description
FROM ({int_trips}) t
LEFT JOIN payment_types pt ON t.payment_type = pt.payment_type
LEFT JOIN taxi_zones pz ON t.pickup_locationid = pz.LocationID
LEFT JOIN taxi_zones dz ON t.dropoff_locationid = dz.LocationID
"""


def _common(lookback_days: float, month_expr: str = _MONTH) -> str:
    return f"""
keyed AS ({_keyed(month_expr)}),
runs AS (
  SELECT DISTINCT {month_expr} AS m FROM yellow_trips
  UNION SELECT DISTINCT {month_expr} AS m FROM green_trips),
marks AS (
  SELECT r.m,
    (SELECT max(k.pickup_datetime) FROM keyed k WHERE k.file_month < r.m) AS mark_before,
    r.m = (SELECT min(file_month) FROM keyed) AS first_run
  FROM runs r),
trips AS (
  SELECT trip_id, min(file_month) AS m0, any_value(pickup_datetime) AS p FROM keyed GROUP BY trip_id),
taken AS (
  SELECT t.trip_id, max(mk.m) AS m1
  FROM trips t JOIN marks mk ON mk.m >= t.m0
  WHERE mk.first_run
    OR (t.p IS NOT NULL AND t.p > mk.mark_before - INTERVAL ({lookback_days} * 86400000000) MICROSECONDS)
  GROUP BY t.trip_id),
versions AS (
  SELECT k.*, row_number() OVER (
    PARTITION BY k.vendorid, k.pickup_datetime, k.pickup_locationid, k.service_type {_ORDER}) AS rn
  FROM keyed k JOIN taken USING (trip_id)
  WHERE k.file_month <= taken.m1)
"""


def maintained_fact_sql(lookback_days: float, month_expr: str = _MONTH) -> str:
    """The maintained fact; ``month_expr`` orders the runs (the file month by default)."""
    return f"""
WITH {_common(lookback_days, month_expr)}
{_fact("SELECT * FROM versions WHERE rn = 1")}
"""


FCT_TRIPS_INCREMENTAL_SQL = maintained_fact_sql(0)
FCT_TRIPS_LOOKBACK_SQL = maintained_fact_sql(3)

LATE_ROWS_REPORT_SQL = f"""
WITH {_common(0)},
full_trips AS (SELECT DISTINCT trip_id, service_type, pickup_datetime FROM keyed)
SELECT f.trip_id, f.service_type, f.pickup_datetime, t.m0 AS first_month, mk.mark_before AS mark,
  CASE WHEN f.pickup_datetime IS NULL THEN 'null_pickup' ELSE 'not_after_mark' END AS reason
FROM full_trips f
JOIN trips t USING (trip_id)
JOIN marks mk ON mk.m = t.m0
WHERE f.trip_id NOT IN (SELECT trip_id FROM taken)
"""
