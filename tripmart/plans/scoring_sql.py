"""Reference SQL (DuckDB dialect) for the scoring jobs."""

from __future__ import annotations

from tripmart.plans.landing_sql import SCAN_GREEN_FOR_SCORING_SQL

SELECT_FEATURES_SQL = """
SELECT CAST(passenger_count AS DOUBLE) AS passenger_count, PULocationID, DOLocationID,
  CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, trip_distance
FROM green_trips
"""

SCORE_TRIPS_STAND_IN_SQL = f"""
SELECT *,
  CASE WHEN passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND payment_type IS NOT NULL AND fare_amount IS NOT NULL AND tolls_amount IS NOT NULL
    AND trip_distance IS NOT NULL
  THEN 0.2 * fare_amount + 0.1 * tolls_amount END AS predicted_tip_amount
FROM ({SCAN_GREEN_FOR_SCORING_SQL})
"""
