"""Reference SQL (DuckDB) for the site feature jobs."""

from __future__ import annotations

PROFILES_WITH_SITE_CTE = r"""
located AS (
  SELECT p.*, replace(lower(regexp_replace(m.site, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '_', '-') AS site
  FROM meter_profiles p LEFT JOIN meters m USING (meter_id))
"""

PROFILES_WITH_SITE = f"WITH {PROFILES_WITH_SITE_CTE} SELECT * FROM located"

SITE_MONTHS = f"""
WITH {PROFILES_WITH_SITE_CTE},
means AS (
  SELECT avg(CAST(load_kw AS DOUBLE)) AS load, avg(CAST(temp_c AS DOUBLE)) AS temp,
         avg(CAST(outage_count AS DOUBLE)) AS outage FROM meter_profiles),
filled AS (
  SELECT DISTINCT profile_id, site, month, coalesce(CAST(load_kw AS DOUBLE), means.load) AS load,
         coalesce(CAST(temp_c AS DOUBLE), means.temp) AS temp,
         coalesce(CAST(outage_count AS DOUBLE), means.outage) AS outage
  FROM located, means WHERE site IS NOT NULL),
months AS (
  SELECT site, month, count(*) AS profiles, avg(load) AS load_mean, avg(temp) AS temp_mean, avg(outage) AS outage_mean
  FROM filled GROUP BY site, month)
SELECT *, CASE WHEN row_number() OVER earlier > 1 THEN
    list_reduce(list(load_mean) OVER (PARTITION BY site ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                lambda s, x: CAST(0.5 AS DOUBLE) * x + CAST(0.5 AS DOUBLE) * s) END AS load_before
FROM months WINDOW earlier AS (PARTITION BY site ORDER BY month)
"""
