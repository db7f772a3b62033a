"""Reference SQL (DuckDB) for the drift report."""

from __future__ import annotations

_COLUMNS = ["load_kw", "temp_c", "outage_count", "site_idx", "tariff_idx", "phase_code"]
_ENTRIES = "\n  UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {side} AS side, CAST({column} AS DOUBLE) + 0.0 AS value FROM {table}"
    for column in _COLUMNS for side, table in enumerate(("old_rows", "new_rows")))

PROFILE_DRIFT = f"""
WITH old_rows AS (SELECT DISTINCT ON (profile_id) * FROM meter_profiles),
new_rows AS (SELECT DISTINCT ON (profile_id) * FROM new_profiles),
entries AS ({_ENTRIES}),
totals AS (
  SELECT column_name, count(*) FILTER (side = 0) AS n0, count(*) FILTER (side = 1) AS n1,
         count(value) FILTER (side = 0) AS v0, count(value) FILTER (side = 1) AS v1
  FROM entries GROUP BY column_name),
shares AS (
  SELECT column_name, value, count(*) FILTER (side = 0) / any_value(v0) AS s0, count(*) FILTER (side = 1) / any_value(v1) AS s1
  FROM entries JOIN totals USING (column_name) WHERE value IS NOT NULL GROUP BY column_name, value),
running AS (
  SELECT *, sum(s0 - s1) OVER (PARTITION BY column_name ORDER BY value) AS apart FROM shares)
SELECT column_name, any_value((n0 - v0) / n0) AS train_null_share, any_value((n1 - v1) / n1) AS new_null_share,
       CASE WHEN column_name IN ('load_kw', 'temp_c', 'outage_count') THEN max(abs(apart)) ELSE sum(abs(s0 - s1)) / 2 END AS distance
FROM totals LEFT JOIN running USING (column_name) GROUP BY column_name
"""
