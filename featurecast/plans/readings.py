"""Smoothing jobs over meter readings.

A reading belongs to one meter's series.  Event-time jobs fold a meter's rows
by one-second windows of ``event_ms``, then by arrival ``(recv_ts,
reading_id)``; arrival-order jobs fold by arrival alone.  Redelivered copies
are identical rows and are folded again unless a job removes them first.  All
smoothing runs on the blocked scan of :mod:`featurecast.operators.scan`, so a
meter sending a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from featurecast.operators import DateFeatureExtractor, MeanImputer, StandardScaler
from featurecast.operators.scan import POSITION, final_levels, fit_smoothing_factor, smooth_levels
from featurecast.operators.smoothing import window_start
from featurecast.session import new_work_path
from featurecast.sources.tables import read_table
from featurecast.streaming.tables import insert_absent, read_keyed

ALPHA = 0.5
ALPHA_GRID = [0.1, 0.3, 0.5, 0.7, 0.9]
FIT_GRID = [round(0.01 * i, 2) for i in range(1, 100)]
MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000

SMOOTHED_COLUMNS = ["reading_id", "meter_id", "event_ms", "smoothed_value"]


def event_order() -> list:
    return [window_start("event_ms"), F.col("recv_ts"), F.col("reading_id")]


def arrival_order() -> list:
    return [F.col("recv_ts"), F.col("reading_id")]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _slim(table: DataFrame) -> DataFrame:
    # Only these columns travel through the scan.
    return table.select("reading_id", "meter_id", "event_ms", "recv_ts", "value")


def smooth_readings(table: DataFrame, *, order: list, per_meter: bool = True,
                    alpha: float = ALPHA, previous: bool = False) -> DataFrame:
    """Append ``smoothed_value`` (and ``previous_level``) and ``scan_position``."""
    return smooth_levels(
        _slim(table), value="value", order=order,
        key="meter_id" if per_meter else None, alphas=[alpha],
        output_cols=["smoothed_value"],
        previous_cols=["previous_level"] if previous else None,
    )


def write_table(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` under the shared folder and return the written table."""
    path = new_work_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def readings_smooth_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter event-time smoothing of every reading, written to a table."""
    smoothed = smooth_readings(readings(spark, data_dir), order=event_order())
    return write_table(spark, smoothed.select(*SMOOTHED_COLUMNS), "smoothed-readings")


def readings_smooth_event_time_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings smoothed as one series in event-time order."""
    smoothed = smooth_readings(readings(spark, data_dir), order=event_order(), per_meter=False)
    return smoothed.select(*SMOOTHED_COLUMNS)


def readings_smooth_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter smoothing in arrival order, one output per reading."""
    smoothed = smooth_readings(readings(spark, data_dir), order=arrival_order())
    return smoothed.select(*SMOOTHED_COLUMNS)


def readings_smooth_arrival_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings smoothed as one series in arrival order."""
    smoothed = smooth_readings(readings(spark, data_dir), order=arrival_order(), per_meter=False)
    return smoothed.select(*SMOOTHED_COLUMNS)


def dedup_readings(table: DataFrame) -> DataFrame:
    """One row per reading_id; copies are identical, so any copy will do."""
    return table.dropDuplicates(["reading_id"])


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered readings into a table that holds each reading_id once."""
    path = new_work_path(spark, "readings-by-id")
    table = readings(spark, data_dir)
    insert_absent(spark, table, path, "reading_id")
    return read_keyed(spark, path, table.schema)


def readings_smooth_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time smoothing per meter after removing redelivered copies."""
    unique = dedup_readings(readings(spark, data_dir))
    return smooth_readings(unique, order=event_order()).select(*SMOOTHED_COLUMNS)


def readings_smooth_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL values with the fitted global mean, then smooth per meter."""
    table = readings(spark, data_dir)
    model = MeanImputer(inputCol="value", outputCol="value").fit(table)
    return smooth_readings(model.transform(table), order=event_order()).select(*SMOOTHED_COLUMNS)


def latest_levels(table: DataFrame) -> DataFrame:
    """Per meter: row count, newest event time and the final smoothed level.

    The level comes from :func:`final_levels`, which folds every block but
    keeps only one row per meter and block; the counts are a plain partial
    aggregation.
    """
    slim = _slim(table)
    counts = slim.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("event_ms").alias("last_event_ms"),
    )
    levels = final_levels(slim, value="value", order=event_order(), key="meter_id", alpha=ALPHA)
    return counts.join(levels, on="meter_id", how="inner")


def readings_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event-time smoothed level per meter (its flat forecast)."""
    return latest_levels(readings(spark, data_dir))


def utc_day(event_ms) -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(event_ms) / F.lit(MS_PER_DAY)).cast("int"))


def readings_daily_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day level per meter and UTC day; the level runs across days."""
    smoothed = smooth_readings(readings(spark, data_dir), order=event_order())
    return smoothed.groupBy("meter_id", utc_day("event_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("smoothed_value", POSITION).alias("level"),
    )


def normalized_site(site) -> F.Column:
    """Site name with surrounding white space cut, lower case, '_' as '-'."""
    s = F.col(site) if isinstance(site, str) else site
    return F.translate(F.lower(F.regexp_replace(s, r"^\s+|\s+$", "")), "_", "-")


def site_minute_totals_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per site and minute, smoothed per site over its minutes.

    Readings are de-duplicated, then pre-aggregated per meter and minute
    before the join with ``meters``, so the join sees one row per meter-minute
    and a hot meter cannot skew it.
    """
    unique = dedup_readings(readings(spark, data_dir).select("reading_id", "meter_id",
                                                              "event_ms", "value"))
    minute_ms = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(MS_PER_MINUTE))
    per_meter = unique.groupBy("meter_id", minute_ms.alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("value").alias("total"),
    )
    meters = read_table(spark, data_dir, "meters").select(
        "meter_id", normalized_site("site").alias("site"))
    per_site = (
        per_meter.join(meters, on="meter_id", how="inner")
        .where(F.col("site").isNotNull())
        .groupBy("site", "minute_ms")
        .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        .withColumn("total", F.coalesce(F.col("total"), F.lit(0.0)))
    )
    smoothed = smooth_levels(per_site, value="total", order=["minute_ms"], key="site",
                             alphas=[ALPHA], output_cols=["smoothed_total"])
    return smoothed.select(
        "site",
        F.timestamp_millis(F.col("minute_ms")).alias("minute"),
        F.col("readings").cast("long").alias("readings"),
        "total",
        "smoothed_total",
    )


def readings_smooth_alpha_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter event-time smoothing under several factors in one pass."""
    names = [f"level_{j}" for j in range(len(ALPHA_GRID))]
    smoothed = smooth_levels(_slim(readings(spark, data_dir)), value="value",
                             order=event_order(), key="meter_id", alphas=ALPHA_GRID,
                             output_cols=names)
    pairs = F.array(*[F.struct(F.lit(a).alias("alpha"), F.col(n).alias("smoothed_value"))
                      for a, n in zip(ALPHA_GRID, names)])
    return smoothed.select("reading_id", "meter_id", F.inline(pairs))


def readings_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead error of event-time smoothing per meter: mse and mae."""
    smoothed = smooth_readings(readings(spark, data_dir), order=event_order(), previous=True)
    error = F.coalesce(F.col("value"), F.lit(0.0)) - F.col("previous_level")
    return smoothed.groupBy("meter_id").agg(
        F.count("previous_level").alias("forecasts"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
    )


SPIKE_RMSE_FACTOR = 4.0


def readings_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from their meter's one-step forecast: likely spikes.

    NULL values are filled with the global mean (as in
    ``readings_smooth_imputed``), each meter is smoothed in event-time order
    with factor 0.5, and every row after a meter's first is forecast by the
    level before it.  A row is flagged when its absolute error exceeds
    ``SPIKE_RMSE_FACTOR`` times the meter's root mean squared error.  Errors
    that are not finite are never flagged and don't count in the mean, so a NaN
    or infinite reading hides no spike before it.  The
    per-meter error is a partial aggregate joined back on ``meter_id``;
    adaptive execution splits a hot meter's side of that join.
    """
    table = readings(spark, data_dir)
    filled = MeanImputer(inputCol="value", outputCol="value").fit(table).transform(table)
    smoothed = smooth_readings(filled, order=event_order(), previous=True)
    errors = smoothed.select(
        "reading_id", "meter_id", "event_ms", "value",
        F.col("previous_level").alias("forecast"),
        (F.col("value") - F.col("previous_level")).alias("error"),
    )
    errors = errors.where(F.abs(F.col("error")) < float("inf"))
    per_meter = errors.groupBy("meter_id").agg(F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    flagged = errors.join(per_meter, on="meter_id", how="inner")
    return flagged.where(F.abs(F.col("error")) > F.lit(SPIKE_RMSE_FACTOR) * F.col("rmse")).select(
        "reading_id", "meter_id", "event_ms", "value", "forecast", "error", "rmse")


def readings_alpha_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, the factor (0.01 to 0.99) with the smallest one-step SSE."""
    return fit_smoothing_factor(readings(spark, data_dir), value="value",
                                order=event_order(), key="meter_id", alphas=FIT_GRID)


def meter_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per meter: install date parts, rating and latest level."""
    meters = read_table(spark, data_dir, "meters")
    imputer = MeanImputer(inputCol="rated_kw", outputCol="rated_kw_imputed").fit(meters)
    scaler = StandardScaler(inputCol="rated_kw", outputCol="rated_kw_scaled").fit(meters)
    dates = DateFeatureExtractor(inputCol="install_date")
    features = scaler.transform(imputer.transform(dates.transform(meters)))
    levels = latest_levels(readings(spark, data_dir)).select("meter_id", "level")
    table = features.join(levels, on="meter_id", how="left").select(
        "meter_id", "year", "month", "day", "rated_kw_imputed", "rated_kw_scaled", "level")
    return write_table(spark, table, "meter-features")


def readings_quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and quality flag (NULL is one): rows, and the share of them without a value."""
    return readings(spark, data_dir).groupBy("meter_id", "quality").agg(
        F.count("*").alias("rows"),
        F.avg(F.col("value").isNull().cast("double")).alias("null_share"))


def readings_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's readings as a regular series, one row per full UTC hour.

    ``value`` is the mean of the hour's readings that have a value.  An hour
    without any has ``readings`` 0 and the value of the latest hour before it.
    """
    unique = readings(spark, data_dir).where(F.col("value").isNotNull()).dropDuplicates(["reading_id"])
    hour = F.floor(F.col("event_ms") / MS_PER_HOUR).alias("hour")
    hours = unique.groupBy("meter_id", hour).agg(F.count("*").alias("readings"), F.avg("value").alias("value"))
    following = F.lead("hour").over(Window.partitionBy("meter_id").orderBy("hour"))
    last = F.coalesce(following - 1, F.col("hour"))
    return hours.withColumn("last", last).select(
        "meter_id", F.col("hour").alias("first"), "readings", "value", F.explode(F.sequence("hour", "last")).alias("hour"),
    ).select("meter_id", F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("hour"),
             F.when(F.col("hour") == F.col("first"), F.col("readings")).otherwise(0).alias("readings"), "value")
