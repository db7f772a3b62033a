"""Reference SQL (DuckDB) for the monthly export jobs.

``PARSED_LINES_CTE`` states the line parsing; the smoothing constants fold
each series with ``list_reduce`` over its ordered values (seeded by the first
value, ``level = 0.5 * value + 0.5 * level``).
"""

from __future__ import annotations

# Parsing of export lines: year-month start, value field, diagnostics.
PARSED_LINES_CTE = r"""
split_lines AS (
  SELECT file_name, line_no, string_split(line, ',') AS parts FROM month_lines),
fields AS (
  SELECT file_name, line_no, parts, parts[1] AS first,
         CASE WHEN len(parts) >= 2 THEN parts[2] END AS second
  FROM split_lines),
typed AS (
  SELECT file_name, line_no, parts, first,
         TRY_CAST(regexp_extract(first, '^([0-9]{4})-([0-9]{1,2})', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(first, '^([0-9]{4})-([0-9]{1,2})', 2) AS INTEGER) AS m,
         regexp_matches(first, '^[0-9]{4}-[0-9]{1,2}') AS has_month,
         regexp_replace(second, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM fields),
parsed AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN has_month THEN
      CAST((make_date(y + CAST(floor((m - 1) / 12.0) AS INTEGER),
                      CAST((((m - 1) % 12) + 12) % 12 + 1 AS INTEGER), 1)
            - DATE '1970-01-01') AS BIGINT) * 86400000
    ELSE error('Invalid timestamp format: ' || first) END AS timestamp,
    CASE
      WHEN regexp_full_match(trimmed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN coalesce(TRY_CAST(trimmed AS DOUBLE),
                      CASE WHEN trimmed LIKE '-%' THEN CAST('-inf' AS DOUBLE)
                           ELSE CAST('inf' AS DOUBLE) END)
      WHEN trimmed = 'NaN' THEN CAST('NaN' AS DOUBLE)
      WHEN regexp_full_match(trimmed, '[+-]?Infinity') THEN CAST(trimmed AS DOUBLE)
      ELSE CAST(0.0 AS DOUBLE) END AS value,
    trimmed IS NULL OR NOT (
      regexp_full_match(trimmed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      OR trimmed = 'NaN' OR regexp_full_match(trimmed, '[+-]?Infinity')) AS zero_filled,
    len(parts) >= 3 AS extra_fields,
    NOT regexp_full_match(regexp_replace(first, '[\x00-\x20]+$', ''),
                          '[0-9]{4}-(0[1-9]|1[0-2])') AS irregular_month
  FROM typed)
"""

LEVEL_STEP = "lambda s, x: CAST(0.5 AS DOUBLE) * x + CAST(0.5 AS DOUBLE) * s"

PARSED_MONTH_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, timestamp, value FROM parsed
"""

SMOOTHED_MONTH_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, timestamp,
       list_reduce(list(value) OVER (PARTITION BY file_name ORDER BY timestamp, line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {LEVEL_STEP})
         AS smoothed_value
FROM parsed
"""

SERIES_LATEST_LEVELS = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) AS rows, max(timestamp) AS last_timestamp,
       list_reduce(list(value ORDER BY timestamp, line_no), {LEVEL_STEP}) AS level
FROM parsed GROUP BY file_name
"""

SERIES_AUDIT = f"""
WITH {PARSED_LINES_CTE},
flagged AS (
  SELECT *, coalesce(timestamp <= max(timestamp) OVER (PARTITION BY file_name ORDER BY line_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS out_of_order,
         isnan(value) OR isinf(value) AS non_finite
  FROM parsed)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE zero_filled) AS zero_filled,
       count(*) FILTER (WHERE non_finite) AS non_finite,
       count(*) FILTER (WHERE extra_fields) AS extra_fields,
       count(*) FILTER (WHERE irregular_month) AS irregular_month,
       count(*) FILTER (WHERE out_of_order) AS out_of_order,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM flagged GROUP BY file_name
"""

STREAM_SMOOTHED_MONTH_LINES = f"""
WITH {PARSED_LINES_CTE},
marked AS (
  SELECT *, max(timestamp) OVER (PARTITION BY file_name ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark
  FROM parsed),
kept AS (
  SELECT * FROM marked
  WHERE watermark IS NULL
     OR timestamp - (((timestamp % 1000) + 1000) % 1000) + 999 > watermark)
SELECT file_name, line_no, timestamp,
       list_reduce(list(value) OVER (PARTITION BY file_name ORDER BY timestamp, line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {LEVEL_STEP})
         AS smoothed_value
FROM kept
"""

SERIES_FORECAST_ERRORS = f"""
WITH {PARSED_LINES_CTE},
levels AS (
  SELECT file_name, value,
         list_reduce(list(value) OVER (PARTITION BY file_name ORDER BY timestamp, line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {LEVEL_STEP})
           AS previous_level
  FROM parsed)
SELECT file_name, count(previous_level) AS forecasts,
       avg((value - previous_level) * (value - previous_level)) AS mse,
       avg(abs(value - previous_level)) AS mae
FROM levels GROUP BY file_name
"""

CLEANED_MONTH_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY timestamp) AS INTEGER) AS line_no,
       timestamp, value
FROM (SELECT file_name, timestamp, arg_max(value, line_no) AS value FROM parsed GROUP BY file_name, timestamp)
"""
