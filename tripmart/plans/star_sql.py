"""Reference SQL (DuckDB dialect) for the star-schema jobs, used by the tests as an oracle.

Each constant is a complete statement over the raw tables registered as views
under their own names (yellow_trips, green_trips, payment_types, taxi_zones).
"""

from __future__ import annotations

_AMOUNTS_DEC = """
  CAST(fare_amount AS DECIMAL(18,4)) AS fare_amount,
  CAST(extra AS DECIMAL(18,4)) AS extra,
  CAST(mta_tax AS DECIMAL(18,4)) AS mta_tax,
  CAST(tip_amount AS DECIMAL(18,4)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(18,4)) AS tolls_amount,
  {ehail} AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(18,4)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(18,4)) AS total_amount,
  CAST(payment_type AS INTEGER) AS payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
    AS payment_type_description
"""

def stg_yellow_sql(extra: str = "") -> str:
    """Staged yellow trips; ``extra`` adds select items (each starting with a comma)."""
    return f"""
SELECT
  CAST(trim(VendorID) AS INTEGER) AS vendorid,
  CAST(trim(RatecodeID) AS INTEGER) AS ratecodeid,
  CAST(trim(PULocationID) AS INTEGER) AS pickup_locationid,
  CAST(trim(DOLocationID) AS INTEGER) AS dropoff_locationid,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance,
  CAST(1 AS INTEGER) AS trip_type,
  {_AMOUNTS_DEC.format(ehail="CAST(0 AS DECIMAL(18,4))")} {extra}
FROM yellow_trips
WHERE VendorID IS NOT NULL
"""


def stg_green_sql(extra: str = "") -> str:
    """Staged green trips; ``extra`` adds select items (each starting with a comma)."""
    return f"""

SELECT
  CAST(trim(VendorID) AS INTEGER) AS vendorid,
  CAST(trim(RatecodeID) AS INTEGER) AS ratecodeid,
  CAST(trim(PULocationID) AS INTEGER) AS pickup_locationid,
  CAST(trim(DOLocationID) AS INTEGER) AS dropoff_locationid,
  lpep_pickup_datetime AS pickup_datetime,
  lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance,
  CAST(trip_type AS INTEGER) AS trip_type,
  {_AMOUNTS_DEC.format(ehail="CAST(ehail_fee AS DECIMAL(18,4))")} {extra}
FROM green_trips
WHERE VendorID IS NOT NULL
"""


STG_YELLOW_TRIPDATA_SQL = stg_yellow_sql()
STG_GREEN_TRIPDATA_SQL = stg_green_sql()

INT_TRIPS_UNION_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STG_GREEN_TRIPDATA_SQL})
UNION ALL
SELECT *, 'Yellow' AS service_type FROM ({STG_YELLOW_TRIPDATA_SQL})
"""

_SENTINEL = "'_dbt_utils_surrogate_key_null_'"

# int_trips_union with the coalesced payment code and trip_id; the input of deduplication.
_KEYED_UNION = f"""
SELECT
  md5(concat_ws('-',
    coalesce(CAST(vendorid AS VARCHAR), {_SENTINEL}),
    coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), {_SENTINEL}),
    coalesce(CAST(pickup_locationid AS VARCHAR), {_SENTINEL}),
    coalesce(service_type, {_SENTINEL}))) AS trip_id,
  vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
  trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, coalesce(payment_type, 0) AS payment_type
FROM ({INT_TRIPS_UNION_SQL})
"""

_RANKED = f"""
SELECT *, row_number() OVER (
  PARTITION BY vendorid, pickup_datetime, pickup_locationid, service_type
  ORDER BY dropoff_datetime NULLS LAST, fare_amount NULLS LAST, ratecodeid NULLS LAST,
    dropoff_locationid NULLS LAST, store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST,
    trip_distance NULLS LAST, trip_type NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
    tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
    improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST) AS rn
FROM ({_KEYED_UNION})
"""

INT_TRIPS_SQL = f"""
SELECT u.trip_id, u.vendorid, u.service_type, u.ratecodeid, u.pickup_locationid,
  u.dropoff_locationid, u.pickup_datetime, u.dropoff_datetime, u.store_and_fwd_flag,
  u.passenger_count, u.trip_distance, u.trip_type, u.fare_amount, u.extra, u.mta_tax,
  u.tip_amount, u.tolls_amount, u.ehail_fee, u.improvement_surcharge, u.total_amount,
  u.payment_type, coalesce(pt.description, 'Unknown') AS payment_type_description
FROM ({_RANKED}) u
LEFT JOIN payment_types pt ON u.payment_type = pt.payment_type
WHERE u.rn = 1
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendorid,
  CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' END
    AS vendor_name
FROM ({STG_GREEN_TRIPDATA_SQL})
"""

FCT_TRIPS_SQL = f"""
SELECT t.trip_id, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type,
  CAST(date_diff('minute', t.pickup_datetime, t.dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
  t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
  t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
FROM ({INT_TRIPS_SQL}) t
LEFT JOIN ({DIM_ZONES_SQL}) pz ON t.pickup_locationid = pz.location_id
LEFT JOIN ({DIM_ZONES_SQL}) dz ON t.dropoff_locationid = dz.location_id
"""

FARE_AMOUNT_TEST_SQL = f"""
SELECT trip_id, fare_amount FROM ({FCT_TRIPS_SQL}) WHERE fare_amount <= 0
"""

HIGH_WATER_MARK_SQL = f"""
SELECT service_type, max(pickup_datetime) AS high_water_mark, count(*) AS rows
FROM ({FCT_TRIPS_SQL}) GROUP BY service_type
"""

UNMATCHED_ZONES_SQL = f"""
WITH t AS ({INT_TRIPS_SQL}),
roles AS (
  SELECT service_type, 'pickup' AS role, pickup_locationid AS location_id FROM t
  UNION ALL
  SELECT service_type, 'dropoff' AS role, dropoff_locationid AS location_id FROM t
)
SELECT service_type, role, location_id, count(*) AS trips
FROM roles
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY service_type, role, location_id
"""

MISSING_VENDOR_DIMENSION_SQL = f"""
SELECT service_type, vendorid, count(*) AS rows
FROM ({FCT_TRIPS_SQL})
WHERE vendorid NOT IN (SELECT vendorid FROM ({DIM_VENDORS_SQL}))
GROUP BY service_type, vendorid
"""

DEDUP_DROPPED_ROWS_SQL = f"""
WITH r AS ({_RANKED}),
kept AS (SELECT trip_id, dropoff_datetime, fare_amount FROM r WHERE rn = 1)
SELECT r.trip_id, r.service_type, r.dropoff_datetime, r.fare_amount,
  kept.dropoff_datetime AS kept_dropoff_datetime, kept.fare_amount AS kept_fare_amount
FROM r JOIN kept ON r.trip_id = kept.trip_id
WHERE r.rn > 1
"""

MONTHLY_SERVICE_SUMMARY_SQL = f"""
SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
  sum(total_amount) AS total_amount, avg(trip_duration_minutes) AS avg_duration_minutes,
  count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share
FROM ({FCT_TRIPS_SQL}) GROUP BY ALL
"""
