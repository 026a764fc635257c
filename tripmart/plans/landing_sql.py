"""Reference SQL (DuckDB dialect) for the jobs over landed CSV lines."""

from __future__ import annotations

from tripmart.plans.landing import BULK_INGEST_TYPES, SCORING_SCAN_TYPES
from tripmart.schemas import GREEN, TEXT, TIMESTAMP, YELLOW, Layout
from tripmart.sources.landed import KIND_PATTERNS, kinds_for_types

_UNQUOTE = (
    "list_transform(string_split(line, ','), lambda f: CASE "
    "WHEN regexp_matches(f, '^\".*\"$') AND length(f) >= 2 "
    "THEN replace(regexp_extract(f, '^\"(.*)\"$', 1), '\"\"', '\"') "
    "WHEN f = '' THEN NULL ELSE f END)"
)

_LINES = f"""
SELECT path, arrived_at, line_no, line,
  lower(string_split(path, '/')[2]) AS service,
  string_split(path, '/')[3] || '-' || string_split(path, '/')[4] AS path_month,
  len(string_split(line, ',')) AS n,
  {_UNQUOTE} AS v
FROM landed_lines
WHERE line_no > 1 AND line <> ''
"""


def _valid(i: int, kind: str) -> str:
    v = f"v[{i + 1}]"
    if kind == TEXT:
        return "true"
    ok = f"regexp_matches({v}, '{KIND_PATTERNS[kind]}')"
    if kind == TIMESTAMP:
        ok += f" AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    return f"({v} IS NULL OR {v} = '' OR ({ok}))"


def _checks(kinds: dict[str, str]) -> str:
    return " AND ".join(f"coalesce(n > {i} AND {_valid(i, k)}, false)" for i, k in enumerate(kinds.values()))


def _typed(types: dict[str, str]) -> str:
    cols = []
    for i, (name, t) in enumerate(types.items()):
        v = f"v[{i + 1}]"
        if t == "string":
            cols.append(f"{v} AS {name}")
        elif t.startswith("timestamp"):
            cols.append(f"strptime(nullif({v}, ''), '%Y-%m-%d %H:%M:%S') AS {name}")
        else:
            duck = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}[t]
            cols.append(f"CAST(nullif({v}, '') AS {duck}) AS {name}")
    return ", ".join(cols)


def _kinds(lay: Layout) -> dict[str, str]:
    return {c.name: c.kind for c in lay.columns}


def _types(lay: Layout) -> dict[str, str]:
    return {c.name: c.raw_type for c in lay.columns}


def _strict(lay: Layout) -> str:
    return f"(n = {lay.width} AND {_checks(_kinds(lay))})"


def _lenient(lay: Layout) -> str:
    return f"(n >= {lay.width} AND {_checks(_kinds(lay))})"


VALIDATE_LANDED_PIECES_SQL = f"""
WITH l AS ({_LINES}),
c AS (
  SELECT path, arrived_at, line_no,
    CASE WHEN service = 'yellow' THEN {_strict(YELLOW)} ELSE {_strict(GREEN)} END AS ok
  FROM l WHERE service IN ('yellow', 'green'))
SELECT path, arrived_at,
  CASE WHEN min(line_no) FILTER (WHERE NOT ok) IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
  min(line_no) FILTER (WHERE NOT ok) AS bad_line_no,
  count(*) AS data_lines
FROM c GROUP BY path, arrived_at
"""


def lenient_scan_sql(lay: Layout = YELLOW) -> str:
    return f"""
WITH l AS (SELECT *, {_lenient(lay)} AS ok FROM ({_LINES}) WHERE service = '{lay.service}'),
bad AS (SELECT DISTINCT path, arrived_at FROM l WHERE NOT ok)
SELECT path, line_no, {_typed(_types(lay))}
FROM l WHERE (path, arrived_at) NOT IN (SELECT (path, arrived_at) FROM bad)
"""


LANDED_LENIENT_SCAN_SQL = lenient_scan_sql(YELLOW)

_FIRST = """
  (path, arrived_at) IN (SELECT (path, min(arrived_at)) FROM landed_lines GROUP BY path)
"""

BULK_INGEST_SQL = f"""
WITH l AS (
  SELECT *, {_strict(YELLOW)} AS ok FROM ({_LINES})
  WHERE service = 'yellow' AND path_month = '2025-01' AND {_FIRST})
SELECT CAST(row_number() OVER (ORDER BY path, line_no) - 1 AS BIGINT) AS index, {_typed(BULK_INGEST_TYPES)}
FROM l WHERE ok
"""

_SCAN_KINDS = kinds_for_types(SCORING_SCAN_TYPES)

SCAN_GREEN_FOR_SCORING_SQL = f"""
WITH l AS (
  SELECT *, (n = 20 AND {_checks(_SCAN_KINDS)}) AS ok FROM ({_LINES})
  WHERE service = 'green' AND {_FIRST}),
bad AS (SELECT DISTINCT path, arrived_at FROM l WHERE NOT ok)
SELECT path, line_no, {_typed(SCORING_SCAN_TYPES)}
FROM l WHERE (path, arrived_at) NOT IN (SELECT (path, arrived_at) FROM bad)
"""

PREVIEW_FILE_HEAD_SQL = """
WITH p AS (SELECT min(path) AS path FROM landed_lines),
d AS (SELECT l.path, min(l.arrived_at) AS arrived_at FROM landed_lines l JOIN p USING (path) GROUP BY l.path)
SELECT line_no, string_split(line, ',') AS fields
FROM landed_lines JOIN d USING (path, arrived_at)
WHERE line_no > 1 AND line <> ''
ORDER BY line_no LIMIT 100
"""

DUPLICATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT path, count(DISTINCT arrived_at) AS deliveries, min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival
  FROM landed_lines GROUP BY path HAVING count(DISTINCT arrived_at) > 1),
s AS (
  SELECT path, arrived_at, list_sort(list(line_no::VARCHAR || chr(1) || line)) AS lines
  FROM landed_lines GROUP BY path, arrived_at)
SELECT d.path, d.deliveries, d.first_arrival, d.last_arrival,
  count(DISTINCT s.lines) = 1 AS identical
FROM d JOIN s USING (path)
GROUP BY d.path, d.deliveries, d.first_arrival, d.last_arrival
"""
