"""Exponential smoothing stage and order helpers.

``s1 = x1`` and ``st = alpha * xt + (1 - alpha) * s(t-1)``: the first value
seeds the level and every output includes its own row.  There is no trend,
season or forecast horizon; the last level is the flat forecast.  A NULL value
counts as 0.0; NaN and infinities propagate as plain arithmetic does.

Order is explicit.  Event-time smoothing folds rows by one-second windows of
their event time (``window_start``), then by arrival; arrival-order smoothing
folds by arrival alone.  ``keyCols`` give one independent series per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, functions as F

from featurecast.operators.results import HasKeepInput
from featurecast.operators.scan import POSITION, smooth_levels, validate_alpha

WINDOW_MS = 1000


def window_start(event_ms: Column | str, window_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window holding ``event_ms`` (floor, also before 1970)."""
    t = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    return t - F.pmod(t, F.lit(window_ms))


def event_millis(time: Column, data_type: str) -> Column:
    """Event time in epoch ms, rounded down; a row without one fails the job.

    ``time`` is epoch ms or a timestamp.  A timestamp without a time zone is UTC,
    whatever the session's zone.
    """
    millis = time
    if data_type == "timestamp":
        millis = F.unix_millis(time)
    elif data_type == "timestamp_ntz":
        seconds = F.unix_date(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
        millis = seconds * 1000 + F.floor(F.date_part(F.lit("SECONDS"), time) * 1000)
    return F.coalesce(millis, F.raise_error(F.lit("Invalid timestamp field in row")).cast("long"))


def series_key(key_cols: Sequence[str]) -> Column | None:
    """One Column identifying a series, or None for a single series."""
    if not key_cols:
        return None
    if len(key_cols) == 1:
        return F.col(key_cols[0])
    return F.to_json(F.struct(*[F.col(c) for c in key_cols]))


class ExponentialSmoother(Transformer, HasKeepInput, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the smoothed level of ``inputCol`` to every row.

    ``timeCol`` (epoch ms or a timestamp), when set, must not be NULL and orders rows by one-second windows first;
    ``orderCols`` then order rows inside a window (arrival order).  Without
    ``timeCol`` the rows are folded in ``orderCols`` order alone.  With
    ``setKeepInput(False)`` only the time (if there is one) and the level are returned.
    """

    smoothingFactor = Param(Params._dummy(), "smoothingFactor", "alpha in [0, 1]",
                            typeConverter=TypeConverters.toFloat)
    inputCol = Param(Params._dummy(), "inputCol", "value column",
                     typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "smoothed level column",
                      typeConverter=TypeConverters.toString)
    timeCol = Param(Params._dummy(), "timeCol", "event time in epoch ms",
                    typeConverter=TypeConverters.toString)
    orderCols = Param(Params._dummy(), "orderCols", "arrival order columns",
                      typeConverter=TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "one series per key",
                    typeConverter=TypeConverters.toListString)
    windowMs = Param(Params._dummy(), "windowMs", "event-time window length",
                     typeConverter=TypeConverters.toInt)
    numBlocks = Param(Params._dummy(), "numBlocks", "contiguous blocks for the scan",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, smoothingFactor=None, inputCol=None, outputCol=None, timeCol=None,
                 orderCols=None, keyCols=None, windowMs=None, numBlocks=None):
        super().__init__()
        self._setDefault(smoothingFactor=0.5, inputCol="value", outputCol="smoothed_value",
                         orderCols=[], keyCols=[], windowMs=WINDOW_MS)
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, smoothingFactor=None, inputCol=None, outputCol=None, timeCol=None,
                  orderCols=None, keyCols=None, windowMs=None, numBlocks=None):
        return self._set(**self._input_kwargs)

    def order(self, time_type: str = "bigint") -> list[Column]:
        cols = [F.col(c) for c in self.getOrDefault(self.orderCols)]
        if self.isSet(self.timeCol):
            cols = [window_start(event_millis(F.col(self.getOrDefault(self.timeCol)), time_type),
                                 self.getOrDefault(self.windowMs))] + cols
        if not cols:
            raise ValueError("set timeCol or orderCols: a series needs an order")
        return cols

    def _transform(self, dataset: DataFrame) -> DataFrame:
        alpha = validate_alpha(self.getOrDefault(self.smoothingFactor))
        times = [self.getOrDefault(self.timeCol)] if self.isSet(self.timeCol) else []
        time_type = dict(dataset.dtypes)[times[0]] if times else "bigint"
        out = smooth_levels(
            dataset,
            value=self.getOrDefault(self.inputCol),
            order=self.order(time_type),
            key=series_key(self.getOrDefault(self.keyCols)),
            alphas=[alpha],
            output_cols=[self.getOrDefault(self.outputCol)],
            num_blocks=self.getOrDefault(self.numBlocks) if self.isSet(self.numBlocks) else None,
        )
        if self.getKeepInput():
            return out.drop(POSITION)
        return out.select(*times, self.getOrDefault(self.outputCol))
