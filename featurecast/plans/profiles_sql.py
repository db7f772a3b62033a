"""Reference SQL (DuckDB) for the profile feature jobs.

Each constant states, over the tables registered as views under their own
names, the result its job computes; the tests compare the Spark jobs with it.
"""

from __future__ import annotations

# A date text: yyyy-MM-dd exactly, month 01-12, day 01-31, year not 0000.
DATE_TEXT_REGEX = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"


def date_parts_sql(col: str) -> str:
    """year, month, day select items from date text; past-end days clamp."""
    ok = f"(regexp_full_match({col}, '{DATE_TEXT_REGEX}') AND substr({col}, 1, 4) <> '0000')"
    first = (f"make_date(TRY_CAST(substr({col}, 1, 4) AS INTEGER), "
             f"TRY_CAST(substr({col}, 6, 2) AS INTEGER), 1)")
    day = f"least({first} + (TRY_CAST(substr({col}, 9, 2) AS INTEGER) - 1), last_day({first}))"
    return (f"CASE WHEN {ok} THEN CAST(year({day}) AS INTEGER) END AS year, "
            f"CASE WHEN {ok} THEN lpad(CAST(month({day}) AS VARCHAR), 2, '0') END AS month, "
            f"CASE WHEN {ok} THEN lpad(CAST(day({day}) AS VARCHAR), 2, '0') END AS day")


def onehot_sql(index: str, size: str) -> str:
    """A one-hot struct (size, indices, values); fails on an unencodable index."""
    return (f"CASE WHEN {index} < {size} THEN "
            f"{{'size': CAST({size} AS INTEGER), 'indices': [CAST({index} AS INTEGER)], "
            f"'values': [CAST(1.0 AS DOUBLE)]}} "
            f"WHEN {index} = {size} THEN "
            f"{{'size': CAST({size} AS INTEGER), 'indices': CAST([] AS INTEGER[]), "
            f"'values': CAST([] AS DOUBLE[])}} "
            f"ELSE error('index cannot be encoded') END")


TRAINING_COLUMN_MEANS = """
SELECT 'load_kw' AS column_name, coalesce(avg(CAST(load_kw AS DOUBLE)), 0.0) AS mean
FROM meter_profiles
UNION ALL
SELECT 'temp_c', coalesce(avg(CAST(temp_c AS DOUBLE)), 0.0) FROM meter_profiles
UNION ALL
SELECT 'outage_count', coalesce(avg(CAST(outage_count AS DOUBLE)), 0.0) FROM meter_profiles
"""

SCORING_LOAD_IMPUTED = """
WITH fitted AS (SELECT coalesce(avg(load_kw), 0.0) AS mean FROM meter_profiles)
SELECT profile_id, coalesce(CAST(load_kw AS DOUBLE), fitted.mean) AS imputed_value
FROM new_profiles, fitted
"""

TRAINING_LOAD_IMPUTED = """
WITH fitted AS (SELECT coalesce(avg(load_kw), 0.0) AS mean FROM meter_profiles)
SELECT profile_id, coalesce(CAST(load_kw AS DOUBLE), fitted.mean) AS imputed_value
FROM meter_profiles, fitted
"""

SCORING_NUMERIC_IMPUTED = """
WITH fitted AS (
  SELECT coalesce(avg(CAST(load_kw AS DOUBLE)), 0.0) AS m_load,
         coalesce(avg(CAST(temp_c AS DOUBLE)), 0.0) AS m_temp,
         coalesce(avg(CAST(outage_count AS DOUBLE)), 0.0) AS m_outage
  FROM meter_profiles)
SELECT profile_id,
       coalesce(CAST(load_kw AS DOUBLE), m_load) AS load_kw_imputed,
       coalesce(CAST(temp_c AS DOUBLE), m_temp) AS temp_c_imputed,
       coalesce(CAST(outage_count AS DOUBLE), m_outage) AS outage_count_imputed
FROM new_profiles, fitted
"""

TRAINING_LOAD_STATS = """
SELECT count(load_kw) AS n, avg(load_kw) AS mean, stddev_samp(load_kw) AS std
FROM meter_profiles
"""

SCORING_LOAD_ZSCORE = """
WITH fitted AS (SELECT avg(load_kw) AS mean, stddev_samp(load_kw) AS std FROM meter_profiles)
SELECT profile_id,
       CASE WHEN load_kw IS NULL THEN NULL
            WHEN std IS NULL OR std = 0 THEN 0.0
            ELSE (load_kw - mean) / std END AS scaled_value
FROM new_profiles, fitted
"""

TRAINING_TEMP_AS_DOUBLE = """
SELECT profile_id, CAST(temp_c AS DOUBLE) AS scaled_value FROM meter_profiles
"""

SCORING_NUMERIC_ZSCORE = """
WITH fitted AS (
  SELECT avg(CAST(load_kw AS DOUBLE)) AS m1, stddev_samp(CAST(load_kw AS DOUBLE)) AS s1,
         avg(CAST(temp_c AS DOUBLE)) AS m2, stddev_samp(CAST(temp_c AS DOUBLE)) AS s2,
         avg(CAST(outage_count AS DOUBLE)) AS m3, stddev_samp(CAST(outage_count AS DOUBLE)) AS s3
  FROM meter_profiles)
SELECT profile_id,
  CASE WHEN load_kw IS NULL THEN NULL WHEN s1 IS NULL OR s1 = 0 THEN 0.0
       ELSE (CAST(load_kw AS DOUBLE) - m1) / s1 END AS load_kw_scaled,
  CASE WHEN temp_c IS NULL THEN NULL WHEN s2 IS NULL OR s2 = 0 THEN 0.0
       ELSE (CAST(temp_c AS DOUBLE) - m2) / s2 END AS temp_c_scaled,
  CASE WHEN outage_count IS NULL THEN NULL WHEN s3 IS NULL OR s3 = 0 THEN 0.0
       ELSE (CAST(outage_count AS DOUBLE) - m3) / s3 END AS outage_count_scaled
FROM new_profiles, fitted
"""

SCORING_LOAD_IMPUTED_ZSCORE = """
WITH imputer AS (SELECT coalesce(avg(load_kw), 0.0) AS m FROM meter_profiles),
train AS (SELECT coalesce(load_kw, m) AS x FROM meter_profiles, imputer),
scaler AS (SELECT avg(x) AS mean2, stddev_samp(x) AS std FROM train)
SELECT profile_id,
       CASE WHEN std IS NULL OR std = 0 THEN 0.0
            ELSE (coalesce(load_kw, m) - mean2) / std END AS value
FROM new_profiles, imputer, scaler
"""

SCORING_READ_DATE_PARTS = f"""
SELECT profile_id, read_date, {date_parts_sql('read_date')} FROM new_profiles
"""

METER_INSTALL_DATE_PARTS = f"""
SELECT meter_id, {date_parts_sql('install_date')} FROM meters
"""

TRAINING_INDEX_MAXIMA = """
SELECT CAST(0 AS INTEGER) AS f0, CAST(max(site_idx) AS INTEGER) AS f1 FROM meter_profiles
UNION ALL
SELECT CAST(1 AS INTEGER), CAST(max(tariff_idx) AS INTEGER) FROM meter_profiles
"""

_MAXIMA = "maxima AS (SELECT max(site_idx) AS max0, max(tariff_idx) AS max1 FROM meter_profiles)"

SCORING_ONEHOT_DROP_LAST = f"""
WITH {_MAXIMA}
SELECT profile_id, site_idx, tariff_idx,
       {onehot_sql('site_idx', 'max0')} AS site_vec,
       {onehot_sql('tariff_idx', 'max1')} AS tariff_vec
FROM new_profiles, maxima
"""

SCORING_ONEHOT_KEEP_LAST = f"""
WITH {_MAXIMA}
SELECT profile_id, site_idx, tariff_idx,
       {onehot_sql('site_idx', '(max0 + 1)')} AS site_vec,
       {onehot_sql('tariff_idx', '(max1 + 1)')} AS tariff_vec
FROM new_profiles, maxima
"""

TRAINING_ONEHOT_DROP_LAST = f"""
WITH {_MAXIMA}
SELECT profile_id, site_idx, tariff_idx,
       {onehot_sql('site_idx', 'max0')} AS site_vec,
       {onehot_sql('tariff_idx', 'max1')} AS tariff_vec
FROM meter_profiles, maxima
"""

SCORING_UNENCODABLE_INDEXES = f"""
WITH {_MAXIMA},
checks AS (
  SELECT profile_id, 'site_idx' AS column_name, site_idx AS value,
         CAST(max0 AS INTEGER) AS size FROM new_profiles, maxima
  UNION ALL
  SELECT profile_id, 'tariff_idx', tariff_idx, CAST(max1 AS INTEGER) FROM new_profiles, maxima)
SELECT profile_id, column_name, value, size FROM checks
WHERE value IS NULL OR value < 0 OR value > size
"""

SCORING_ONEHOT_PER_SUPPLIED_MODEL = f"""
WITH models AS (
  SELECT model_name,
         max(CASE WHEN f0 = 0 THEN f1 END) AS size0,
         max(CASE WHEN f0 = 1 THEN f1 END) AS size1
  FROM encoder_models GROUP BY model_name)
SELECT models.model_name, p.profile_id,
       {onehot_sql('p.site_idx', 'models.size0')} AS site_vec,
       {onehot_sql('p.tariff_idx', 'models.size1')} AS tariff_vec
FROM new_profiles p CROSS JOIN models
"""

SCORING_TARIFF_AS_DOUBLE_ONEHOT = f"""
WITH size AS (SELECT max(CAST(tariff_idx AS DOUBLE)) AS s FROM meter_profiles)
SELECT profile_id, CAST(tariff_idx AS DOUBLE) AS input,
       {onehot_sql('CAST(tariff_idx AS DOUBLE)', 's')} AS input_vec
FROM new_profiles, size
"""


def _feature_chain(table: str) -> str:
    return f"""
WITH imputer AS (SELECT coalesce(avg(load_kw), 0.0) AS m FROM meter_profiles),
train AS (SELECT coalesce(load_kw, m) AS x FROM meter_profiles, imputer),
scaler AS (SELECT avg(x) AS mean2, stddev_samp(x) AS std FROM train),
{_MAXIMA}
SELECT profile_id,
       coalesce(load_kw, m) AS load_kw_imputed,
       CASE WHEN std IS NULL OR std = 0 THEN 0.0
            ELSE (coalesce(load_kw, m) - mean2) / std END AS load_kw_scaled,
       {date_parts_sql('read_date')},
       {onehot_sql('site_idx', 'max0')} AS site_vec,
       {onehot_sql('tariff_idx', 'max1')} AS tariff_vec
FROM {table}, imputer, scaler, maxima
"""


SCORING_FEATURE_CHAIN = _feature_chain("new_profiles")
TRAINING_FEATURE_CHAIN = _feature_chain("meter_profiles")


def java_double_text(x: str) -> str:
    """A double as Java prints it: shortest digits, E notation when
    |x| >= 10^7 or |x| < 10^-3 (0.5, 2.75, 3.0E9, 1.0E-9, NaN, Infinity)."""
    exponent = f"floor(log10(abs({x})))"
    return (f"CASE WHEN isnan({x}) THEN 'NaN' "
            f"WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END "
            f"WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
            f"WHEN abs({x}) >= 1e7 OR abs({x}) < 1e-3 THEN "
            f"CAST({x} / pow(10, {exponent}) AS VARCHAR) || 'E' || CAST(CAST({exponent} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({x} AS VARCHAR) END")


INVALID_PHASE_CODES = f"""
WITH codes AS (SELECT profile_id, phase_code, CAST(phase_code AS DOUBLE) AS x FROM meter_profiles),
judged AS (
  SELECT profile_id, phase_code,
    CASE
      WHEN x IS NULL THEN 'Null value not supported.'
      WHEN isnan(x) OR isinf(x) OR x <> floor(x) OR x < -2147483648 OR x > 2147483647
        THEN 'Value ' || ({java_double_text('x')}) || ' cannot be parsed as indexed integer.'
      WHEN x < 0 THEN 'Negative value not supported.'
    END AS message
  FROM codes)
SELECT profile_id, phase_code, message FROM judged WHERE message IS NOT NULL
"""
