"""Reference SQL (DuckDB dialect) for the quality reports and simple sinks."""

from __future__ import annotations

from tripmart.schemas import GREEN, YELLOW, Layout


def _quality(lay: Layout) -> str:
    cols = ", ".join(["filename", *lay.names])
    return f"""
WITH k AS (
  SELECT filename, count(*) AS rows,
    count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
    count(*) FILTER (WHERE fare_amount <= 0) AS nonpositive_fare,
    count(*) FILTER (WHERE {lay.dropoff} < {lay.pickup}) AS negative_duration,
    count(*) FILTER (WHERE {lay.pickup} IS NULL
      OR strftime({lay.pickup}, '%Y-%m') <> regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1)) AS outside_month
  FROM {lay.service}_trips GROUP BY filename),
d AS (SELECT filename, count(*) AS distinct_rows FROM (SELECT DISTINCT {cols} FROM {lay.service}_trips)
      GROUP BY filename)
SELECT '{lay.service}' AS service, k.filename, rows, null_vendor, nonpositive_fare, negative_duration,
  outside_month, rows - distinct_rows AS twin_rows
FROM k JOIN d USING (filename)
"""


TRIP_QUALITY_SUMMARY_SQL = f"SELECT * FROM ({_quality(GREEN)}) UNION ALL SELECT * FROM ({_quality(YELLOW)})"


def _vendors(lay: Layout) -> str:
    return f"""
SELECT '{lay.service}' AS service, CAST(trim(VendorID) AS INTEGER) AS vendorid,
  CASE CAST(trim(VendorID) AS INTEGER) WHEN 1 THEN 'Creative Mobile Technologies'
    WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown/Other' END AS description,
  count(*) AS rows
FROM {lay.service}_trips GROUP BY VendorID
"""


VENDOR_DESCRIPTIONS_SQL = f"SELECT * FROM ({_vendors(GREEN)}) UNION ALL SELECT * FROM ({_vendors(YELLOW)})"

_YELLOW_TYPES = {
    "VendorID": "string",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "RatecodeID": "string",
    "store_and_fwd_flag": "string",
    "PULocationID": "string",
    "DOLocationID": "string",
    "payment_type": "int",
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i} AS position, "
    f"'{_YELLOW_TYPES.get(name, 'double') if name != 'filename' else 'string'}' AS data_type, "
    f"count({name}) AS non_null, count(*) AS rows FROM yellow_trips"
    for i, name in enumerate(["filename", *YELLOW.names], start=1)
)

MONTH_PARQUET_SINK_SQL = f"""
SELECT {", ".join(YELLOW.names)}, filename, regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) AS period
FROM yellow_trips
"""

ZONE_LOOKUP_INGEST_SQL = """
SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
"""
