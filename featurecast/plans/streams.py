"""Streaming jobs: the same features and smoothing on tables that arrive as
file streams.

Each job reads its source folder as a stream, writes to a Parquet sink with a
checkpoint under the shared folder, runs until the available input is
processed, and returns the sink as a batch DataFrame.  Running a job again on
the same checkpoint continues where it stopped, without losing or repeating
rows.  Models are fitted once, when a job first runs on its work path, and
loaded from there afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from featurecast.operators.imputer import MeanImputerModel
from featurecast.operators.onehot import OneHotEncoderModel
from featurecast.plans import profiles
from featurecast.session import make_dirs, new_work_path, path_exists, rename_path
from featurecast.sources.exports import parse_month_lines
from featurecast.sources.tables import stream_table
from featurecast.streaming.runner import append_to_table, run_available_now
from featurecast.streaming.smoothing import (
    DROPPED,
    KEY,
    ORDER,
    SERIES_COLUMNS,
    SMOOTHED,
    TIME,
    WATERMARK,
    SmoothedStream,
    series_rows,
)
from featurecast.streaming.tables import insert_absent, read_keyed


class StreamPaths:
    """Output, checkpoint and model folders of one streaming job."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        base = base or new_work_path(spark, name)
        self.base = base
        self.output = f"{base}/output"
        self.checkpoint = f"{base}/checkpoint"
        self.model = f"{base}/model"


# --- stateless scoring streams ------------------------------------------------

def fitted_once(spark: SparkSession, path: str, kind: type[Model], fit: Callable[[], Model]) -> Model:
    """The model saved at ``path``; fitted and saved there if there is none yet."""
    if not path_exists(spark, path):
        unfinished = new_work_path(spark, "stream-model")
        fit().write().save(unfinished)
        rename_path(spark, unfinished, path)
    return kind.load(path)


def _score_stream(spark: SparkSession, data_dir: str, name: str, kind: type[Model],
                  fit: Callable[[], Model], columns: list[str], work_path: str | None,
                  max_files: int | None) -> DataFrame:
    paths = StreamPaths(spark, name, work_path)
    make_dirs(spark, paths.base)
    model = fitted_once(spark, paths.model, kind, fit)
    scored = model.transform(stream_table(spark, data_dir, "new_profiles", max_files)).select(*columns)
    append_to_table(scored, paths.output, paths.checkpoint)
    return spark.read.parquet(paths.output)


def profile_stream_impute(spark: SparkSession, data_dir: str, *, work_path: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Impute streamed scoring profiles with the mean fitted once in batch."""
    return _score_stream(spark, data_dir, "stream-impute", MeanImputerModel,
                         lambda: profiles.load_imputer(spark, data_dir),
                         ["profile_id", "imputed_value"], work_path, max_files)


def profile_stream_onehot(spark: SparkSession, data_dir: str, *, work_path: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """One-hot encode streamed scoring profiles with a model fitted once."""
    return _score_stream(spark, data_dir, "stream-onehot", OneHotEncoderModel,
                         lambda: profiles.onehot_encoder().fit(profiles.training(spark, data_dir)),
                         ["profile_id", *profiles.CATEGORY_COLUMNS, *profiles.VECTOR_COLUMNS],
                         work_path, max_files)


def profile_stream_score(spark: SparkSession, data_dir: str, *, work_path: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Score streamed profiles with the whole feature chain fitted once."""
    return _score_stream(spark, data_dir, "stream-score", PipelineModel,
                         lambda: profiles.fit_feature_chain(spark, data_dir),
                         profiles.CHAIN_COLUMNS, work_path, max_files)


def monthly_series_stream_ingest(spark: SparkSession, data_dir: str, *,
                                 work_path: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Parse export lines arriving as a file stream into the series table."""
    paths = StreamPaths(spark, "stream-monthly-ingest", work_path)
    parsed = parse_month_lines(stream_table(spark, data_dir, "month_lines", max_files))
    append_to_table(parsed, paths.output, paths.checkpoint)
    return spark.read.parquet(paths.output)


# --- smoothing streams ---------------------------------------------------------
# Only the series columns of a row are smoothed and stored; they hold the others too.

READING = {"reading_id": f"{ORDER}.order_1", "meter_id": KEY, "event_ms": TIME, "recv_ts": f"{ORDER}.order_0"}
MONTH_LINE = {"file_name": KEY, "line_no": f"{ORDER}.order_0", "timestamp": TIME}
EVENT = {"event_id": f"{ORDER}.order_0", "user_id": KEY, "timestamp": TIME}


def _named(source: dict[str, str], *names: str) -> list[Column]:
    """Columns of a row under their own names (all by default)."""
    return [F.col(source[name]).alias(name) for name in names or source]


def _smoothed_readings(spark: SparkSession, data_dir: str, name: str, work_path: str | None,
                       max_files: int | None, key: str | None = "meter_id",
                       **options) -> SmoothedStream:
    """Smooth the readings that have landed, in arrival order ``recv_ts, reading_id``."""
    rows = series_rows(stream_table(spark, data_dir, "readings", max_files), value="value", time="event_ms",
                       order=["recv_ts", "reading_id"], key=key).select(*SERIES_COLUMNS)
    return SmoothedStream(spark, work_path or new_work_path(spark, name), **options).run(rows)


def readings_stream_smooth_windowed(spark: SparkSession, data_dir: str, *,
                                    work_path: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Streamed per-meter event-time smoothing in 1 s windows, late rows dropped."""
    smoothed = _smoothed_readings(spark, data_dir, "stream-readings-windowed", work_path, max_files)
    return smoothed.rows().where(~F.col(DROPPED)).select(*_named(READING, "reading_id", "meter_id", "event_ms"), SMOOTHED)


def readings_late_dropped(spark: SparkSession, data_dir: str, *,
                          work_path: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Readings that windowed streaming smoothing drops, with their watermark."""
    smoothed = _smoothed_readings(spark, data_dir, "stream-readings-late", work_path, max_files)
    return smoothed.output.read_all().where(DROPPED).select(*_named(READING), WATERMARK)


def readings_stream_smooth_global_watermark(spark: SparkSession, data_dir: str, *,
                                            work_path: str | None = None,
                                            max_files: int | None = None) -> DataFrame:
    """All readings as one series under a watermark that advances between micro-batches."""
    smoothed = _smoothed_readings(spark, data_dir, "stream-readings-global", work_path, max_files,
                                  key=None, shared_watermark=True)
    return smoothed.rows().where(~F.col(DROPPED)).select(*_named(READING, "reading_id", "event_ms"), SMOOTHED)


def monthly_series_stream_smoothing(spark: SparkSession, data_dir: str, *,
                                    work_path: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Streamed event-time smoothing per export file; closed-window lines dropped."""
    parsed = parse_month_lines(stream_table(spark, data_dir, "month_lines", max_files))
    rows = series_rows(parsed, value="value", time="timestamp", order=["line_no"], key="file_name").select(*SERIES_COLUMNS)
    path = work_path or new_work_path(spark, "stream-monthly-windowed")
    return SmoothedStream(spark, path).run(rows).rows().where(~F.col(DROPPED)).select(
        *_named(MONTH_LINE), SMOOTHED)


def events_stream_smoothing(spark: SparkSession, data_dir: str, *, work_path: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Streamed event-time smoothing of each user's event values."""
    rows = series_rows(stream_table(spark, data_dir, "events", max_files), value="value", time="ts", key="user_id",
                       order=["event_id", "ts", F.coalesce("value", F.lit(0.0))]).select(*SERIES_COLUMNS)
    path = work_path or new_work_path(spark, "stream-events-windowed")
    return SmoothedStream(spark, path).run(rows).rows().where(~F.col(DROPPED)).select(
        *_named(EVENT), SMOOTHED)


def readings_stream_smooth_stateful(spark: SparkSession, data_dir: str, *,
                                    work_path: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Streamed per-meter smoothing in arrival order, keyed level in state."""
    smoothed = _smoothed_readings(spark, data_dir, "stream-readings-stateful", work_path, max_files,
                                  window_ms=None)
    return smoothed.rows().select(*_named(READING, "reading_id", "meter_id", "event_ms"), SMOOTHED)


def readings_stream_latest_level(spark: SparkSession, data_dir: str, *,
                                 work_path: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Keep a per-meter table of the current arrival-order level, renewed by each batch."""
    smoothed = _smoothed_readings(spark, data_dir, "stream-readings-latest", work_path, max_files,
                                  window_ms=None, levels_only=True)
    return smoothed.levels().select(
        F.col(KEY).alias("meter_id"), "rows",
        F.col("last.order_1").alias("last_reading_id"), "level")


def readings_stream_upsert(spark: SparkSession, data_dir: str, *,
                           work_path: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Stream readings into a table keyed by reading_id; copies land once."""
    paths = StreamPaths(spark, "stream-readings-upsert", work_path)
    stream = stream_table(spark, data_dir, "readings", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        insert_absent(batch.sparkSession, batch, paths.output, "reading_id")

    run_available_now(stream.writeStream.foreachBatch(merge)
                      .option("checkpointLocation", paths.checkpoint))
    return read_keyed(spark, paths.output, stream.schema)
