"""DuckDB SQL that states the zone-pair travel times."""

from tripmart.plans.star_sql import INT_TRIPS_SQL

ZONE_PAIR_TRAVEL_TIMES_SQL = f"""
SELECT pickup_locationid, dropoff_locationid, count(*) AS trips,
  quantile_disc(minutes, 0.5) AS median_minutes, quantile_disc(minutes, 0.9) AS p90_minutes,
  quantile_disc(fare_amount, 0.5) AS median_fare
FROM (SELECT *, date_diff('minute', pickup_datetime, dropoff_datetime) AS minutes FROM ({INT_TRIPS_SQL}))
WHERE dropoff_datetime > pickup_datetime
GROUP BY pickup_locationid, dropoff_locationid
"""
