"""Every batch job against its reference SQL, on the smallest tables and on
the odd tables (NULLs, repeated rows and repeated keys)."""

import pytest

from compare import differences, duckdb_over
from featurecast.plans import drift, drift_sql, monthly, monthly_sql, profiles, profiles_sql, readings, readings_sql, sites, sites_sql

CASES = {
    "mean_fit": (profiles.mean_fit, profiles_sql.TRAINING_COLUMN_MEANS),
    "mean_impute": (profiles.mean_impute, profiles_sql.SCORING_LOAD_IMPUTED),
    "imputer_model_save_load": (profiles.imputer_model_save_load, profiles_sql.SCORING_LOAD_IMPUTED),
    "mean_impute_same_table": (profiles.mean_impute_same_table, profiles_sql.TRAINING_LOAD_IMPUTED),
    "impute_all_numeric": (profiles.impute_all_numeric, profiles_sql.SCORING_NUMERIC_IMPUTED),
    "scaler_fit": (profiles.scaler_fit, profiles_sql.TRAINING_LOAD_STATS),
    "standard_scale": (profiles.standard_scale, profiles_sql.SCORING_LOAD_ZSCORE),
    "scaler_model_save_load": (profiles.scaler_model_save_load, profiles_sql.SCORING_LOAD_ZSCORE),
    "scale_passthrough": (profiles.scale_passthrough, profiles_sql.TRAINING_TEMP_AS_DOUBLE),
    "scale_all_numeric": (profiles.scale_all_numeric, profiles_sql.SCORING_NUMERIC_ZSCORE),
    "impute_then_scale": (profiles.impute_then_scale, profiles_sql.SCORING_LOAD_IMPUTED_ZSCORE),
    "date_features": (profiles.date_features, profiles_sql.SCORING_READ_DATE_PARTS),
    "meter_install_date_features": (profiles.meter_install_date_features,
                                    profiles_sql.METER_INSTALL_DATE_PARTS),
    "onehot_fit": (profiles.onehot_fit, profiles_sql.TRAINING_INDEX_MAXIMA),
    "onehot_encode": (profiles.onehot_encode, profiles_sql.SCORING_ONEHOT_DROP_LAST),
    "onehot_model_save_load": (profiles.onehot_model_save_load, profiles_sql.SCORING_ONEHOT_DROP_LAST),
    "onehot_keep_last": (profiles.onehot_keep_last, profiles_sql.SCORING_ONEHOT_KEEP_LAST),
    "onehot_encode_same_table": (profiles.onehot_encode_same_table,
                                 profiles_sql.TRAINING_ONEHOT_DROP_LAST),
    "onehot_score_validate": (profiles.onehot_score_validate,
                              profiles_sql.SCORING_UNENCODABLE_INDEXES),
    "onehot_model_broadcast": (profiles.onehot_model_broadcast,
                               profiles_sql.SCORING_ONEHOT_PER_SUPPLIED_MODEL),
    "cast_rename": (profiles.cast_rename, profiles_sql.SCORING_TARIFF_AS_DOUBLE_ONEHOT),
    "index_validate": (profiles.index_validate, profiles_sql.INVALID_PHASE_CODES),
    "feature_chain_fit_score": (profiles.feature_chain_fit_score, profiles_sql.SCORING_FEATURE_CHAIN),
    "model_save_load_roundtrip": (profiles.model_save_load_roundtrip,
                                  profiles_sql.SCORING_FEATURE_CHAIN),
    "feature_chain_train_features": (profiles.feature_chain_train_features,
                                     profiles_sql.TRAINING_FEATURE_CHAIN),
    "monthly_series_ingest": (monthly.monthly_series_ingest, monthly_sql.PARSED_MONTH_LINES),
    "monthly_series_smoothing": (monthly.monthly_series_smoothing, monthly_sql.SMOOTHED_MONTH_LINES),
    "monthly_series_latest_level": (monthly.monthly_series_latest_level,
                                    monthly_sql.SERIES_LATEST_LEVELS),
    "monthly_series_audit": (monthly.monthly_series_audit, monthly_sql.SERIES_AUDIT),
    "monthly_series_forecast_error": (monthly.monthly_series_forecast_error,
                                      monthly_sql.SERIES_FORECAST_ERRORS),
    "monthly_series_clean_export": (monthly.monthly_series_clean_export,
                                    monthly_sql.CLEANED_MONTH_LINES),
    "meter_profile_site_normalization": (sites.meter_profile_site_normalization,
                                         sites_sql.PROFILES_WITH_SITE),
    "site_month_features": (sites.site_month_features, sites_sql.SITE_MONTHS),
    "readings_quality_breakdown": (readings.readings_quality_breakdown, readings_sql.QUALITY_COUNTS),
    "readings_smooth_event_time": (readings.readings_smooth_event_time,
                                   readings_sql.EVENT_TIME_LEVELS),
    "readings_smooth_event_time_global": (readings.readings_smooth_event_time_global,
                                          readings_sql.EVENT_TIME_LEVELS_ONE_SERIES),
    "readings_smooth_arrival": (readings.readings_smooth_arrival, readings_sql.ARRIVAL_LEVELS),
    "readings_smooth_arrival_global": (readings.readings_smooth_arrival_global,
                                       readings_sql.ARRIVAL_LEVELS_ONE_SERIES),
    "readings_dedup": (readings.readings_dedup, readings_sql.UNIQUE_READINGS),
    "readings_smooth_dedup": (readings.readings_smooth_dedup, readings_sql.UNIQUE_EVENT_TIME_LEVELS),
    "readings_smooth_imputed": (readings.readings_smooth_imputed,
                                readings_sql.IMPUTED_EVENT_TIME_LEVELS),
    "readings_latest_level": (readings.readings_latest_level, readings_sql.LATEST_EVENT_TIME_LEVELS),
    "readings_daily_level": (readings.readings_daily_level, readings_sql.DAILY_EVENT_TIME_LEVELS),
    "readings_forecast_error": (readings.readings_forecast_error, readings_sql.FORECAST_ERRORS),
    "readings_smooth_alpha_grid": (readings.readings_smooth_alpha_grid,
                                   readings_sql.EVENT_TIME_LEVELS_ALPHA_GRID),
    "site_minute_totals_smoothed": (readings.site_minute_totals_smoothed,
                                    readings_sql.SITE_MINUTE_TOTALS),
    "meter_feature_table": (readings.meter_feature_table, readings_sql.METER_FEATURES),
    "profile_drift_report": (drift.profile_drift_report, drift_sql.PROFILE_DRIFT),
    "readings_spike_flags": (readings.readings_spike_flags, readings_sql.SPIKE_READINGS),
}

# On the odd tables one-hot training data holds unencodable phase codes only in
# a column the encoders do not read, so every case applies to both table sets.


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, tables):
    job, sql = CASES[name]
    folder = f"{data_root}/{tables}"
    only_spark, only_sql, examples = differences(job(spark, folder), duckdb_over(folder), sql)
    assert (only_spark, only_sql) == (0, 0), examples


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hourly_series_match_reference_sql(spark, data_root, tables):
    # Means of a few short decimals often lie halfway between two rounded numbers, so they are not rounded here.
    folder = f"{data_root}/{tables}"
    found = sorted(map(tuple, readings.readings_hourly_series(spark, folder).collect()))
    wanted = sorted(duckdb_over(folder).execute(readings_sql.HOURLY_SERIES).fetchall())
    assert [row[:3] for row in found] == [row[:3] for row in wanted]
    assert [row[3] for row in found] == pytest.approx([row[3] for row in wanted], rel=1e-12, nan_ok=True)
