"""Reference SQL (DuckDB) for the readings jobs.

Event-time order is ``(window_start, recv_ts, reading_id)`` with
``window_start = event_ms`` floored to a multiple of 1000; arrival order is
``(recv_ts, reading_id)``.  A meter's series is folded with ``list_reduce``
(seeded by the first value, ``level = 0.5 * value + 0.5 * level``, NULL as
0.0); a single series over all readings uses a recursive CTE.
"""

from __future__ import annotations

from featurecast.plans.profiles_sql import date_parts_sql


def step(alpha: float) -> str:
    """The smoothing recurrence as a DuckDB lambda with DOUBLE constants."""
    return (f"lambda s, x: CAST({alpha!r} AS DOUBLE) * x + "
            f"CAST({1.0 - alpha!r} AS DOUBLE) * s")


EVENT_ORDER = "window_start, recv_ts, reading_id"
ARRIVAL_ORDER = "recv_ts, reading_id"

ORDERED = """
ordered AS (
  SELECT reading_id, meter_id, event_ms, recv_ts, coalesce(value, 0.0) AS x,
         event_ms - (((event_ms % 1000) + 1000) % 1000) AS window_start
  FROM {source})
"""


def per_meter_levels(source: str, order: str, alpha: float = 0.5) -> str:
    return f"""
WITH {ORDERED.format(source=source)}
SELECT reading_id, meter_id, event_ms,
       list_reduce(list(x) OVER (PARTITION BY meter_id ORDER BY {order}
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {step(alpha)})
         AS smoothed_value
FROM ordered
"""


def one_series_levels(order: str) -> str:
    return f"""
WITH RECURSIVE {ORDERED.format(source='readings')},
numbered AS (SELECT *, row_number() OVER (ORDER BY {order}) AS rn FROM ordered),
folded AS (
  SELECT rn, reading_id, meter_id, event_ms, x AS level FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.rn, n.reading_id, n.meter_id, n.event_ms,
         CAST(0.5 AS DOUBLE) * n.x + CAST(0.5 AS DOUBLE) * f.level
  FROM folded f JOIN numbered n ON n.rn = f.rn + 1)
SELECT reading_id, meter_id, event_ms, level AS smoothed_value FROM folded
"""


EVENT_TIME_LEVELS = per_meter_levels("readings", EVENT_ORDER)
EVENT_TIME_LEVELS_ONE_SERIES = one_series_levels(EVENT_ORDER)
ARRIVAL_LEVELS = per_meter_levels("readings", ARRIVAL_ORDER)
ARRIVAL_LEVELS_ONE_SERIES = one_series_levels(ARRIVAL_ORDER)

UNIQUE_READINGS = "SELECT DISTINCT * FROM readings"

UNIQUE_EVENT_TIME_LEVELS = per_meter_levels("(SELECT DISTINCT * FROM readings)", EVENT_ORDER)

IMPUTED_EVENT_TIME_LEVELS = per_meter_levels(
    "(SELECT reading_id, meter_id, event_ms, recv_ts, "
    "coalesce(value, (SELECT coalesce(avg(value), 0.0) FROM readings)) AS value "
    "FROM readings)",
    EVENT_ORDER)

LATEST_EVENT_TIME_LEVELS = f"""
WITH {ORDERED.format(source='readings')}
SELECT meter_id, count(*) AS rows, max(event_ms) AS last_event_ms,
       list_reduce(list(x ORDER BY {EVENT_ORDER}), {step(0.5)}) AS level
FROM ordered GROUP BY meter_id
"""

_NUMBERED_LEVELS = f"""
WITH {ORDERED.format(source='readings')},
levels AS (
  SELECT *, list_reduce(list(x) OVER w, {step(0.5)}) AS level,
         row_number() OVER w AS rn
  FROM ordered
  WINDOW w AS (PARTITION BY meter_id ORDER BY {EVENT_ORDER}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

DAILY_EVENT_TIME_LEVELS = f"""
{_NUMBERED_LEVELS}
SELECT meter_id, DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER) AS day,
       count(*) AS rows, arg_max(level, rn) AS level
FROM levels GROUP BY ALL
"""

FORECAST_ERRORS = f"""
WITH {ORDERED.format(source='readings')},
levels AS (
  SELECT meter_id, x,
         list_reduce(list(x) OVER (PARTITION BY meter_id ORDER BY {EVENT_ORDER}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {step(0.5)})
           AS previous_level
  FROM ordered)
SELECT meter_id, count(previous_level) AS forecasts,
       avg((x - previous_level) * (x - previous_level)) AS mse,
       avg(abs(x - previous_level)) AS mae
FROM levels GROUP BY meter_id
"""

EVENT_TIME_LEVELS_ALPHA_GRID = "\nUNION ALL\n".join(
    f"SELECT reading_id, meter_id, CAST({alpha!r} AS DOUBLE) AS alpha, smoothed_value "
    f"FROM ({per_meter_levels('readings', EVENT_ORDER, alpha)})"
    for alpha in (0.1, 0.3, 0.5, 0.7, 0.9)
)

SITE_MINUTE_TOTALS = f"""
WITH unique_readings AS (SELECT DISTINCT * FROM readings),
sites AS (
  SELECT meter_id,
         replace(lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g')), '_', '-') AS site
  FROM meters),
per_minute AS (
  SELECT s.site, r.event_ms - (((r.event_ms % 60000) + 60000) % 60000) AS minute_ms,
         count(*) AS readings, coalesce(sum(r.value), 0.0) AS total
  FROM unique_readings r JOIN sites s ON r.meter_id = s.meter_id
  WHERE s.site IS NOT NULL
  GROUP BY ALL)
SELECT site, make_timestamp(minute_ms * 1000) AS minute, readings, total,
       list_reduce(list(total) OVER (PARTITION BY site ORDER BY minute_ms
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {step(0.5)})
         AS smoothed_total
FROM per_minute
"""

_WATERMARKED = """
WITH marked AS (
  SELECT *, max(event_ms) OVER (PARTITION BY meter_id ORDER BY recv_ts, reading_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark_ms,
         event_ms - (((event_ms % 1000) + 1000) % 1000) AS window_start
  FROM readings)
"""

LATE_READINGS = f"""
{_WATERMARKED}
SELECT reading_id, meter_id, event_ms, recv_ts, watermark_ms FROM marked
WHERE window_start + 999 <= watermark_ms
"""

WINDOWED_KEPT_LEVELS = f"""
{_WATERMARKED},
kept AS (SELECT * FROM marked WHERE watermark_ms IS NULL OR window_start + 999 > watermark_ms)
SELECT reading_id, meter_id, event_ms,
       list_reduce(list(coalesce(value, 0.0)) OVER (PARTITION BY meter_id ORDER BY {EVENT_ORDER}
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {step(0.5)})
         AS smoothed_value
FROM kept
"""

ARRIVAL_LATEST_LEVELS = f"""
SELECT meter_id, count(*) AS rows,
       list(reading_id ORDER BY {ARRIVAL_ORDER})[-1] AS last_reading_id,
       list_reduce(list(coalesce(value, 0.0) ORDER BY {ARRIVAL_ORDER}), {step(0.5)}) AS level
FROM readings GROUP BY meter_id
"""

METER_FEATURES = f"""
WITH rating AS (
  SELECT coalesce(avg(rated_kw), 0.0) AS m, avg(rated_kw) AS mean,
         stddev_samp(rated_kw) AS std FROM meters),
levels AS ({LATEST_EVENT_TIME_LEVELS})
SELECT meters.meter_id, {date_parts_sql('install_date')},
       coalesce(rated_kw, m) AS rated_kw_imputed,
       CASE WHEN rated_kw IS NULL THEN NULL WHEN std IS NULL OR std = 0 THEN 0.0
            ELSE (rated_kw - mean) / std END AS rated_kw_scaled,
       levels.level
FROM meters CROSS JOIN rating LEFT JOIN levels ON meters.meter_id = levels.meter_id
"""

SPIKE_READINGS = f"""
WITH filled AS (
  SELECT reading_id, meter_id, event_ms, recv_ts,
         coalesce(value, (SELECT coalesce(avg(value), 0.0) FROM readings)) AS value
  FROM readings),
{ORDERED.format(source='filled').strip()},
errors AS (
  SELECT reading_id, meter_id, event_ms, x AS value,
         list_reduce(list(x) OVER (PARTITION BY meter_id ORDER BY {EVENT_ORDER}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {step(0.5)}) AS forecast
  FROM ordered),
scored AS (
  SELECT *, value - forecast AS error,
         sqrt(avg((value - forecast) * (value - forecast)) OVER (PARTITION BY meter_id)) AS rmse
  FROM errors)
SELECT reading_id, meter_id, event_ms, value, forecast, error, rmse FROM scored
WHERE abs(error) > 4.0 * rmse
"""

QUALITY_COUNTS = """
SELECT meter_id, quality, count(*) AS rows,
       CAST(count(*) FILTER (value IS NULL) AS DOUBLE) / count(*) AS null_share
FROM readings GROUP BY meter_id, quality
"""

HOURLY_SERIES = """
WITH hours AS (
  SELECT meter_id, CAST(floor(event_ms / 3600000.0) AS BIGINT) AS h, count(*) AS readings, avg(value) AS value
  FROM (SELECT DISTINCT ON (reading_id) * FROM readings) WHERE value IS NOT NULL GROUP BY ALL),
every AS (SELECT meter_id, unnest(generate_series(min(h), max(h))) AS h FROM hours GROUP BY meter_id)
SELECT e.meter_id, make_timestamp(e.h * 3600000000) AS hour,
       CASE WHEN e.h = k.h THEN k.readings ELSE 0 END AS readings, k.value
FROM every e ASOF JOIN hours k ON e.meter_id = k.meter_id AND e.h >= k.h
"""
