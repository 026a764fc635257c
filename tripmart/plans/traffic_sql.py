"""DuckDB SQL that states the trips under way and the revenue by zone, borough and city."""

from tripmart.plans.star_sql import INT_TRIPS_SQL

# Each trip is repeated for each of its days; the count at every start is then looked up directly.
TRIPS_UNDER_WAY_SQL = f"""
WITH t AS MATERIALIZED (
  SELECT row_number() OVER () AS id, service_type, pickup_datetime AS p, dropoff_datetime AS d
  FROM ({INT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime),
days AS MATERIALIZED (
  SELECT id, service_type, CAST(day AS DATE) AS day, greatest(p, day) AS s, least(d, day + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t)),
moments AS (SELECT DISTINCT service_type, day, s FROM days),
counts AS (
  SELECT m.service_type, m.day, m.s, count(*) AS n
  FROM moments m JOIN days x ON x.service_type = m.service_type AND x.day = m.day AND x.s <= m.s AND x.e > m.s
  GROUP BY ALL),
peaks AS (
  SELECT service_type, day, n AS peak_trips, s AS peak_at FROM counts
  QUALIFY row_number() OVER (PARTITION BY service_type, day ORDER BY n DESC, s) = 1)
SELECT service_type, day, trips, peak_trips, CAST(peak_at AS TIMESTAMP) AS peak_at
FROM peaks JOIN (SELECT service_type, day, count(*) AS trips FROM days GROUP BY ALL) USING (service_type, day)
"""

ZONE_REVENUE_ROLLUP_SQL = f"""
WITH z AS (
  SELECT LocationID, Borough AS borough, Zone AS zone FROM taxi_zones
  QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY Borough NULLS LAST, Zone NULLS LAST) = 1),
t AS MATERIALIZED (
  SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, borough, pickup_locationid, zone, coalesce(total_amount, 0) AS amount
  FROM ({INT_TRIPS_SQL}) LEFT JOIN z ON pickup_locationid = LocationID),
r AS MATERIALIZED (
  SELECT 'zone' AS level, pickup_month, borough, pickup_locationid, zone, count(*) AS trips, sum(amount) AS revenue FROM t GROUP BY ALL
  UNION ALL
  SELECT 'borough', pickup_month, borough, NULL, NULL, count(*), sum(amount) FROM t GROUP BY ALL
  UNION ALL
  SELECT 'city', pickup_month, NULL, NULL, NULL, count(*), sum(amount) FROM t GROUP BY ALL)
SELECT r.*, y.revenue AS revenue_year_ago
FROM r LEFT JOIN r y ON y.level = r.level AND y.borough IS NOT DISTINCT FROM r.borough
  AND y.pickup_locationid IS NOT DISTINCT FROM r.pickup_locationid
  AND strptime(y.pickup_month, '%Y-%m') + INTERVAL 1 YEAR = strptime(r.pickup_month, '%Y-%m')
"""
