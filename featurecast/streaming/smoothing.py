"""Exponential smoothing of streams, micro-batch by micro-batch.

A stream's rows are smoothed with the same blocked scan as a table's, so a
series that holds a large share of a micro-batch spans many tasks.  Tables beside
the checkpoint carry what later batches need:

* ``series/state`` - per series its level, newest event time, row count and last row,
* ``series/waiting`` - rows whose event-time window is still open,
* ``output`` - finished rows: smoothed ones, and late ones with the watermark
  that rejected them.

The first two are kept in buckets of series, and a batch reads and rewrites only
those of its own series, so its cost does not grow with all series ever seen.

The stored level enters the next fold as an extra first row of its series, which
continues the recurrence exactly.  The stream is never closed: readers fold the
rows still waiting on top of the stored levels, and rows that land later simply
continue from the state.  Folders of ``arrivals``, ``blocks`` and ``newest`` older than the last two batches are
not read again and may be expired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from featurecast.operators.scan import POSITION, final_levels, smooth_levels, validate_alpha, with_earlier_maximum
from featurecast.operators.smoothing import WINDOW_MS, event_millis, window_start
from featurecast.streaming.batches import BatchTable, BucketedTables
from featurecast.streaming.runner import run_available_now

KEY = "series_key"
TIME = "series_time"
VALUE = "series_value"
ORDER = "series_order"
BLOCK = "series_block"
CONTINUES = "series_continues"
SMOOTHED = "smoothed_value"
DROPPED = "dropped"
WATERMARK = "watermark_ms"
SEEN = "series_seen"
EARLIER_BATCHES = -1
#: All that smoothing needs of a row.
SERIES_COLUMNS = [KEY, TIME, VALUE, ORDER]

DELAY_MS = 1000
BUCKETS = 64


def series_rows(rows: DataFrame, *, value: str, time: str, order: Sequence[Column | str],
                key: Column | str | None = None) -> DataFrame:
    """Add the columns that smoothing works on to a user's stream or table.

    ``time`` is epoch milliseconds or a timestamp (UTC if it has no zone) and must not be NULL; ``order``
    is the arrival order, in which only identical rows may tie; ``key`` names one
    series per value (NULL is one too; by default all rows are one series).
    Every column is sorted and stored several times: where the added ones
    (``SERIES_COLUMNS``) tell the others, select only them.
    """
    return rows.withColumns({
        KEY: F.lit(0) if key is None else F.col(key) if isinstance(key, str) else key,
        TIME: event_millis(F.col(time), dict(rows.dtypes)[time]).cast("long"),
        VALUE: F.coalesce(F.col(value).cast("double"), F.lit(0.0)),
        ORDER: F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"order_{i}")
                          for i, c in enumerate(order)]),
    })


class SmoothedStream:
    """Smooths a stream into tables under ``path`` and continues there when run again.

    With ``window_ms`` rows fold by tumbling event-time windows, then by arrival.
    The watermark of a row is the largest event time among the series' earlier
    arrivals minus ``delay_ms``, and a row whose window it has passed is dropped
    as late.  With ``shared_watermark`` it only advances between micro-batches.
    Without ``window_ms`` rows fold in arrival order and none is dropped.
    ``buckets`` divides the stored series and can't change between runs; take more
    for many millions of series of which each batch holds few.
    """

    def __init__(self, spark: SparkSession, path: str, *, alpha: float = 0.5,
                 window_ms: int | None = WINDOW_MS, delay_ms: int = DELAY_MS,
                 shared_watermark: bool = False, levels_only: bool = False,
                 buckets: int = BUCKETS):
        if levels_only and window_ms is not None:
            raise ValueError("levels_only needs arrival order: pass window_ms=None")
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.alpha = validate_alpha(alpha)
        self.window_ms = window_ms
        self.delay_ms = delay_ms
        self.shared_watermark = shared_watermark
        self.levels_only = levels_only
        self.arrivals = BatchTable(spark, f"{path}/arrivals")
        self.blocks = BatchTable(spark, f"{path}/blocks")
        self.newest = BatchTable(spark, f"{path}/newest")
        self.output = BatchTable(spark, f"{path}/output")
        self.series = BucketedTables(spark, f"{path}/series", KEY, buckets)

    def run(self, stream: DataFrame) -> SmoothedStream:
        """Process everything that has landed in ``stream`` (see :func:`series_rows`)."""
        advance = self._advance_windows if self.window_ms else self._advance_arrivals
        run_available_now(stream.writeStream.foreachBatch(advance)
                          .option("checkpointLocation", self.checkpoint))
        return self

    def rows(self) -> DataFrame:
        """All rows so far, with every window that is still open counted as closed."""
        done = self.output.read_all()
        if self.window_ms is None:
            return done
        waiting, state = self.series.read(self.series.last_batch(), ["waiting", "state"])
        return done.unionByName(self._fold(waiting, state), allowMissingColumns=True)

    def smoothed(self) -> DataFrame:
        """Only ``timestamp`` (epoch ms) and ``smoothed_value`` of all rows that were not dropped."""
        return self.rows().where(~F.col(DROPPED)).select(F.col(TIME).alias("timestamp"), SMOOTHED)

    def levels(self) -> DataFrame:
        """Per series: level after its last folded row, row count and last row's order."""
        return self.series.read(self.series.last_batch(), ["state"])[0]

    def _window_end(self) -> Column:
        return window_start(TIME, self.window_ms) + self.window_ms - 1

    def _continued(self, rows: DataFrame, state: DataFrame | None) -> DataFrame:
        """The rows, with each series' stored level as an extra first row."""
        rows = rows.withColumn(CONTINUES, F.lit(False))
        if state is None:
            return rows
        stored = state.where(F.col("level").isNotNull()).select(
            KEY, F.col("level").alias(VALUE), F.lit(True).alias(CONTINUES))
        return rows.unionByName(stored, allowMissingColumns=True)

    def _order(self) -> list[Column | str]:
        windows = [window_start(TIME, self.window_ms)] if self.window_ms else []
        return [~F.col(CONTINUES), *windows, ORDER]

    def _fold(self, rows: DataFrame, state: DataFrame | None) -> DataFrame:
        smoothed = smooth_levels(self._continued(rows, state), value=VALUE, order=self._order(),
                                 key=KEY, alphas=[self.alpha], output_cols=[SMOOTHED], without=[VALUE])
        return smoothed.where(~F.col(CONTINUES)).drop(CONTINUES).withColumn(DROPPED, F.lit(False))

    def _advance_arrivals(self, batch: DataFrame, batch_id: int) -> None:
        if self.levels_only:
            batch = self.arrivals.write(batch.select(KEY, TIME, VALUE, ORDER), batch_id)
        touched = self.series.touched_by(batch)
        before = self.series.read(batch_id - 1, ["state"], touched)[0] if batch_id else None
        if self.levels_only:
            levels = final_levels(self._continued(batch, before), value=VALUE, order=self._order(),
                                  key=KEY, alpha=self.alpha).withColumn("rank", F.lit(0))
        else:
            batch = self.output.write(self._fold(batch, before), batch_id)
            levels = batch.select(KEY, F.col(SMOOTHED).alias("level"), F.col(POSITION).alias("rank"))
        self.series.write(batch_id, touched, {"state": self._state(before, self._totals(batch, KEY), levels)})

    def _advance_windows(self, batch: DataFrame, batch_id: int) -> None:
        # Blocks of the arrival order are stored, as range boundaries are sampled anew by each plan.
        arrivals = self.arrivals.write(self._in_blocks(batch), batch_id)
        # What is asked about whole series comes from these few rows, not from the arrivals again.
        blocks = self.blocks.write(self._totals(arrivals, KEY, BLOCK), batch_id)
        touched = self.series.touched_by(blocks)
        before, rows = None, arrivals
        newest = blocks.select(KEY, BLOCK, "newest")
        if batch_id:
            before, earlier = self.series.read(batch_id - 1, ["state", "waiting"], touched)
            rows = rows.unionByName(earlier, allowMissingColumns=True)
            newest = newest.unionByName(
                before.select(KEY, F.lit(EARLIER_BATCHES).alias(BLOCK), "newest"))
        marked = self._with_watermarks(rows, newest, batch_id)
        late = (F.col(BLOCK) != EARLIER_BATCHES) & F.coalesce(
            self._window_end() <= F.col(WATERMARK), F.lit(False))
        closed = self._window_end() <= F.col("newest") - self.delay_ms
        columns = [c for c in arrivals.columns if c not in (BLOCK, SEEN)]

        waiting = marked.where(~late & ~closed).select(
            *columns, F.lit(EARLIER_BATCHES).alias(BLOCK))
        dropped = marked.where(late).select(*columns, WATERMARK, F.lit(True).alias(DROPPED)).drop(VALUE)
        folded = self._fold(marked.where(~late & closed).select(*columns), before)
        output = self.output.write(folded.unionByName(dropped, allowMissingColumns=True), batch_id)
        levels = output.where(~F.col(DROPPED)).select(
            KEY, F.col(SMOOTHED).alias("level"), F.col(POSITION).alias("rank"))
        self.series.write(batch_id, touched, {
            "waiting": waiting, "state": self._state(before, blocks.drop(BLOCK), levels)})

    def _in_blocks(self, batch: DataFrame) -> DataFrame:
        """The batch in blocks of the arrival order, with the earlier maximum where that alone makes a row late.

        A shared watermark does not depend on the batch's own rows, so they stay one
        block as they are.
        """
        if self.shared_watermark:
            return batch.withColumn(BLOCK, F.lit(0))
        blocks = with_earlier_maximum(batch, value=TIME, order=[ORDER], key=KEY, name=SEEN, block=BLOCK)
        return blocks.withColumn(SEEN, F.when(self._window_end() <= F.col(SEEN) - self.delay_ms, F.col(SEEN)))

    def _with_watermarks(self, rows: DataFrame, newest: DataFrame, batch_id: int) -> DataFrame:
        """Add the watermark at each row's arrival and the series' newest event time.

        Rows that are late inside their block know the running maximum there; that of the
        blocks before comes from a table with a row per series and block.  It is stored, so
        that Spark knows its size and can send it to the rows instead of shuffling them.
        """
        series = Window.partitionBy(KEY)
        if self.shared_watermark:
            earlier = F.max(F.when(F.col(BLOCK) == EARLIER_BATCHES, F.col("newest"))).over(series)
        else:
            earlier = F.max("newest").over(
                series.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1))
        blocks = self.newest.write(newest.select(
            F.col(KEY).alias("block_key"), F.col(BLOCK).alias("block_number"),
            earlier.alias("earlier"), F.max("newest").over(series).alias("newest")), batch_id)
        joined = rows.join(blocks, F.col(KEY).eqNullSafe(F.col("block_key"))
                           & (F.col(BLOCK) == F.col("block_number")))
        seen = F.col("earlier") if self.shared_watermark else F.greatest("earlier", SEEN)
        return joined.withColumn(WATERMARK, seen - self.delay_ms)

    def _totals(self, rows: DataFrame, *by: str) -> DataFrame:
        """Newest event time, row count and last row's order per group of rows."""
        return rows.groupBy(*by).agg(
            F.max(TIME).alias("newest"), F.count("*").alias("rows"), F.max(ORDER).alias("last"))

    def _state(self, before: DataFrame | None, totals: DataFrame, levels: DataFrame) -> DataFrame:
        """The stored state with the totals of the batch's rows and the levels that it reached."""
        parts = totals.unionByName(levels, allowMissingColumns=True)
        if before is not None:
            parts = parts.unionByName(before.withColumn(
                "rank", F.when(F.col("level").isNotNull(), F.lit(-1))))
        return parts.groupBy(KEY).agg(
            F.max("newest").alias("newest"), F.sum("rows").alias("rows"), F.max("last").alias("last"),
            F.max_by("level", "rank").alias("level"))
