"""Jobs over monthly CSV exports (one export file = one monthly series).

Lines are parsed by :func:`featurecast.sources.parse_month_lines`; a line
without a year-month start fails the job.  A series is folded in order of
timestamp (one-second event-time windows), then line number, so a restated
month folds after the earlier line of the same month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from featurecast.operators.scan import (
    final_levels,
    fit_smoothing_factor,
    smooth_levels,
    validate_alpha,
)
from featurecast.operators.smoothing import window_start
from featurecast.session import new_work_path
from featurecast.sources.exports import (
    clean_series,
    parse_month_lines,
    read_export_files,
    read_written_exports,
    write_export_files,
)
from featurecast.sources.tables import read_table

ALPHA = 0.5
FIT_GRID = [round(0.01 * i, 2) for i in range(1, 100)]
BACKTEST_LINES = 12


def month_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "month_lines")


def series_order() -> list:
    return [window_start("timestamp"), F.col("line_no")]


def smooth_series(series: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Append ``smoothed_value`` and ``scan_position`` to a typed series table."""
    return smooth_levels(series, value="value", order=series_order(), key="file_name",
                         alphas=[validate_alpha(alpha)], output_cols=["smoothed_value"],
                         null_as_zero=False)


def run_monthly_smoothing(spark: SparkSession, input_path: str, output_path: str,
                          alpha: float = ALPHA, input_format: str = "lines",
                          output_format: str = "parquet") -> None:
    """The main job: parse export lines, smooth every series, write the result.

    ``input_format='lines'`` reads a Parquet line table ``(file_name,
    line_no, line)``; ``'text'`` reads a folder of raw export files.  The
    output holds ``file_name, line_no, timestamp, smoothed_value``, written as
    Parquet or, with ``output_format='csv'``, as CSV with a header.
    """
    validate_alpha(alpha)
    if input_format == "text":
        lines = read_export_files(spark, input_path)
    elif input_format == "lines":
        lines = spark.read.parquet(input_path)
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    smoothed = smooth_series(parse_month_lines(lines), alpha)
    result = smoothed.select("file_name", "line_no", "timestamp", "smoothed_value")
    if output_format == "parquet":
        result.write.parquet(output_path)
    elif output_format == "csv":
        result.write.option("header", True).csv(output_path)
    else:
        raise ValueError(f"unknown output format {output_format!r}")


def monthly_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines into the typed series table and write it."""
    path = new_work_path(spark, "monthly-series")
    parse_month_lines(month_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def monthly_series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every export series with factor 0.5, one output per line."""
    path = new_work_path(spark, "monthly-smoothed")
    run_monthly_smoothing(spark, f"{data_dir.rstrip('/')}/month_lines.parquet", path, ALPHA)
    return spark.read.parquet(path)


def monthly_series_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final level of every series: its flat forecast for the next month."""
    series = parse_month_lines(month_lines(spark, data_dir))
    counts = series.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("timestamp").alias("last_timestamp"),
    )
    levels = final_levels(series, value="value", order=series_order(), key="file_name",
                          alpha=ALPHA)
    return counts.join(levels, on="file_name", how="inner")


# Lines per block of the running maximum in the audit.
AUDIT_BLOCK_LINES = 65_536


def earlier_maximum(df: DataFrame, key: str, order: str, value: str,
                    block: int = AUDIT_BLOCK_LINES) -> DataFrame:
    """Add ``earlier_max``: the largest ``value`` among rows of the same key
    with a smaller ``order`` (NULL for the first row).

    Rows are cut into blocks of ``block`` consecutive ``order`` values.  One
    window runs inside each block and one over the per-block maxima of a key,
    so no window ever holds more than one block of rows or one row per block,
    however large a single key grows.
    """
    blocked = df.withColumn("__block", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(key, "__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    block_max = blocked.groupBy(key, "__block").agg(F.max(value).alias("__block_max"))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select(key, "__block",
                                    F.max("__block_max").over(before).alias("__prior_max"))
    return (blocked.withColumn("__inside_max", F.max(value).over(inside))
            .join(prior_blocks, on=[key, "__block"], how="left")
            .withColumn("earlier_max", F.greatest("__inside_max", "__prior_max"))
            .drop("__block", "__inside_max", "__prior_max"))


def monthly_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: how many lines needed lenient parsing or reordering.

    ``out_of_order`` compares each line with the largest timestamp of the
    file's earlier lines (:func:`earlier_maximum`, safe for files of any size).
    """
    parsed = parse_month_lines(month_lines(spark, data_dir), diagnostics=True)
    flagged = earlier_maximum(parsed, "file_name", "line_no", "timestamp").withColumn(
        "out_of_order", F.coalesce(F.col("timestamp") <= F.col("earlier_max"), F.lit(False)))

    def count_true(c: str):
        return F.count(F.when(F.col(c), 1)).alias(c)

    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_true("zero_filled"),
        count_true("non_finite"),
        count_true("extra_fields"),
        count_true("irregular_month"),
        count_true("out_of_order"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def monthly_series_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead forecast error per export series at factor 0.5.

    Each line after a series' first is forecast by the level before it (the
    flat forecast); per file: ``forecasts`` (lines minus one), ``mse`` and
    ``mae``, both NULL for a one-line file.  NaN values propagate.
    """
    series = parse_month_lines(month_lines(spark, data_dir))
    smoothed = smooth_levels(series, value="value", order=series_order(), key="file_name",
                             alphas=[ALPHA], output_cols=["smoothed_value"],
                             previous_cols=["previous_level"], null_as_zero=False)
    error = F.col("value") - F.col("previous_level")
    return smoothed.groupBy("file_name").agg(
        F.count("previous_level").alias("forecasts"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def finite_or_nan(value: str) -> Column:
    """Infinite values as NaN, for jobs that call both unusable."""
    return F.when(F.abs(value) == float("inf"), F.lit(float("nan"))).otherwise(F.col(value))


def monthly_series_alpha_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the factor (0.01 to 0.99) with the smallest one-step SSE.

    A series that holds NaN or infinity gets ``sse`` NaN and factor 0.01.
    """
    series = parse_month_lines(month_lines(spark, data_dir))
    return fit_smoothing_factor(series, value=finite_or_nan("value"), order=series_order(),
                                key="file_name", alphas=FIT_GRID)


def monthly_series_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all exports as clean text, each month once, and read the text back."""
    path = new_work_path(spark, "clean-exports")
    write_export_files(clean_series(parse_month_lines(month_lines(spark, data_dir))), path)
    return parse_month_lines(read_written_exports(spark, path))


def squared_error(alpha: Column, level: Column, values: Column) -> Column:
    """Mean squared error of forecasting each value by the level before it."""
    start = F.struct(level.alias("level"), F.lit(0.0).alias("sum"))
    return F.aggregate(values, start, lambda at, x: F.struct(
        (alpha * x + (1 - alpha) * at["level"]).alias("level"),
        (at["sum"] + (x - at["level"]) * (x - at["level"])).alias("sum")), lambda at: at["sum"] / F.size(values))


def backtest(series: DataFrame, test_lines: int = BACKTEST_LINES) -> DataFrame:
    """Forecast each series' last lines with a factor fitted on the earlier ones.

    Returns ``file_name, alpha, mse, mse_default`` (at factor 0.5).  Series without
    earlier lines get NULLs; those that hold NaN or infinity the smallest factor and NaN.
    """
    order = Window.partitionBy("file_name").orderBy(F.desc("timestamp"), F.desc("line_no"))
    line = F.struct("timestamp", "line_no", finite_or_nan("value").alias("value"))
    # Spark keeps only the last lines of each task before it shuffles them.
    last = (series.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= test_lines)
            .groupBy("file_name").agg(F.sort_array(F.collect_list(line)).alias("test")))
    start = F.struct(F.col("test")[0]["timestamp"], F.col("test")[0]["line_no"])
    training = series.join(last.select("file_name", start.alias("start")), "file_name").where(
        F.struct("timestamp", "line_no") < F.col("start")).drop("start")
    options = {"value": finite_or_nan("value"), "order": series_order(), "key": "file_name"}
    fitted = fit_smoothing_factor(training, alphas=FIT_GRID, with_level=True, **options)
    default = final_levels(training, alpha=ALPHA, **options).withColumnRenamed("level", "default_level")
    values = F.transform("test", lambda row: row["value"])
    unusable = F.col("alpha").isNotNull() & (F.isnan("sse") | F.exists(values, F.isnan))
    found = last.join(fitted, "file_name", "left").join(default, "file_name", "left")
    return found.select(
        "file_name",
        F.when(unusable, F.lit(FIT_GRID[0])).otherwise(F.col("alpha")).alias("alpha"),
        squared_error(F.col("alpha"), F.col("level"), values).alias("mse"),
        squared_error(F.lit(ALPHA), F.col("default_level"), values).alias("mse_default"))


def monthly_series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a factor fitted per series forecasts its last twelve lines better than 0.5."""
    return backtest(parse_month_lines(month_lines(spark, data_dir)))
