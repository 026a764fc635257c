"""Reference SQL (DuckDB dialect) for the jobs over fetched JSON responses."""

from __future__ import annotations

_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'"


def _usable(feed: str) -> str:
    return f"SELECT * FROM api_responses WHERE feed = '{feed}' AND status_code = 200 AND coalesce({_OBJECT}, false)"


def _text(doc: str, key: str, default: str) -> str:
    default_sql = "NULL" if default is None else f"'{default}'"
    path = f"'$.{key}'"
    return (
        f"CASE WHEN json_extract({doc}, {path}) IS NULL THEN {default_sql} "
        f"WHEN json_type({doc}, {path}) = 'NULL' THEN NULL "
        f"WHEN json_type({doc}, {path}) = 'VARCHAR' THEN json_extract_string({doc}, {path}) "
        f"ELSE CAST(json_extract({doc}, {path}) AS VARCHAR) END"
    )


VALIDATE_PAYLOADS_SQL = f"""
SELECT response_id, feed,
  (status_code = 200 AND body IS NOT NULL AND coalesce({_OBJECT}, false)) AS ok,
  CASE WHEN status_code <> 200 THEN 'status' WHEN body IS NULL THEN 'no_body'
    WHEN NOT coalesce({_OBJECT}, false) THEN 'invalid_json' END AS reason
FROM api_responses
"""

_RECORDS = f"""
SELECT response_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS rec
FROM (SELECT response_id, json_extract(body, '$.products[*]') AS arr FROM ({_usable("products")}))
"""

PROJECT_PRODUCTS_JSON_SQL = f"""
SELECT response_id, position, {_text("rec", "brand", "N/A")} AS brand, {_text("rec", "price", "N/A")} AS price
FROM ({_RECORDS})
"""

BRAND_PRICE_REPORT_SQL = f"""
WITH p AS (SELECT brand, TRY_CAST(price AS DECIMAL(38,9)) AS price FROM ({PROJECT_PRODUCTS_JSON_SQL})),
g AS (
  SELECT brand, sum(CAST(price * 1000000000 AS HUGEINT)) AS units, count(price) AS n
  FROM p GROUP BY brand)
SELECT brand,
  CASE WHEN n > 0 THEN CAST(CAST(((abs(units) * 2 + n * 10000000) // (n * 20000000)) * sign(units)
    AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_price
FROM g
"""

REPO_PULL_COUNT_SQL = f"""
SELECT response_id, fetched_at, {_text("body", "pull_count", "Not available")} AS pull_count
FROM ({_usable("repo_stats")})
"""

CREW_ROSTER_SENTENCES_SQL = f"""
WITH r AS (
  SELECT response_id, TRY_CAST(json_extract(body, '$.number') AS BIGINT) AS number,
    json_extract(body, '$.people[*]') AS arr
  FROM ({_usable("crew")})),
p AS (
  SELECT response_id, number, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS person
  FROM r)
SELECT response_id, position, json_extract_string(person, '$.name') AS name,
  json_extract_string(person, '$.craft') AS craft, number,
  json_extract_string(person, '$.name') || ' is currently in space flying on the '
    || json_extract_string(person, '$.craft') || '! Hello! :)' AS sentence
FROM p
"""
