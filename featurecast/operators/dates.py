"""Date-feature stage: ``yyyy-MM-dd`` text to year, month and day columns."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.dates import date_parts
from featurecast.operators.results import HasKeepInput


class DateFeatureExtractor(Transformer, HasInputCol, HasOutputCols, HasKeepInput,
                           DefaultParamsReadable, DefaultParamsWritable):
    """Adds year (int), month and day (two-digit strings) from date text.

    See :func:`featurecast.functions.date_parts` for the exact rules.  Any
    three output names may be given; the defaults are year, month and day.
    """

    @keyword_only
    def __init__(self, *, inputCol=None, outputCols=None):
        super().__init__()
        self._setDefault(outputCols=["year", "month", "day"])
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCols=None):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = list(self.getOutputCols())
        if len(names) != 3:
            raise ValueError("outputCols must name exactly three columns")
        parts = date_parts(F.col(self.getInputCol()))
        return self.with_results(dataset, dict(zip(names, parts)))
