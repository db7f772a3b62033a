"""Standard scaling (z-score) with mean and sample standard deviation.

``fit`` computes, per input column, the count, mean and sample standard
deviation of the non-NULL values widened to double (one aggregation job).
Scoring gives ``(x - mean) / std``; NULL stays NULL, NaN gives NaN, and when
the deviation is 0 or undefined every non-NULL input scales to 0.0.  With
``withMean=False`` and ``withStd=False`` the stage only widens to double and
its fit reads no data.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from featurecast.operators.imputer import check_numeric, resolve_columns
from featurecast.operators.persistence import FittedDataPersistence
from featurecast.operators.results import HasKeepInput


class _ScalerParams(HasInputCol, HasOutputCol, HasInputCols, HasOutputCols, HasKeepInput):
    withMean = Param(Params._dummy(), "withMean", "centre on the mean",
                     typeConverter=TypeConverters.toBoolean)
    withStd = Param(Params._dummy(), "withStd", "divide by the sample deviation",
                    typeConverter=TypeConverters.toBoolean)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(outputCol="scaled_value", withMean=True, withStd=True)

    def getWithMean(self) -> bool:
        return self.getOrDefault(self.withMean)

    def getWithStd(self) -> bool:
        return self.getOrDefault(self.withStd)


class StandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and sample deviation per column; see the module docstring."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, inputCols=None, outputCols=None,
                 withMean=None, withStd=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCol=None, inputCols=None, outputCols=None,
                  withMean=None, withStd=None):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardScalerModel":
        inputs, _ = resolve_columns(self, "scaled")
        check_numeric(dataset, inputs)
        stats: dict[str, tuple[int, float | None, float | None]] = {}
        if self.getWithMean() or self.getWithStd():
            aggs = []
            for i, c in enumerate(inputs):
                x = F.col(c).cast("double")
                aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                         F.stddev_samp(x).alias(f"s{i}")]
            row = dataset.agg(*aggs).first()
            for i, c in enumerate(inputs):
                stats[c] = (int(row[f"n{i}"]), row[f"m{i}"], row[f"s{i}"])
        else:
            stats = {c: (0, None, None) for c in inputs}
        model = StandardScalerModel(stats=stats)
        model._resetUid(self.uid + "_model")
        return self._copyValues(model)


class StandardScalerModel(Model, _ScalerParams, FittedDataPersistence):
    """Applies the fitted z-score; see the module docstring."""

    @keyword_only
    def __init__(self, *, stats=None):
        super().__init__()
        self.stats: dict[str, tuple[int, float | None, float | None]] = dict(stats or {})

    def fitted_data(self, spark: SparkSession) -> DataFrame:
        rows = [(c, n, m, s) for c, (n, m, s) in self.stats.items()]
        return spark.createDataFrame(rows, "column_name string, n long, mean double, std double")

    def set_fitted_data(self, data: DataFrame) -> None:
        self.stats = {r["column_name"]: (int(r["n"]), r["mean"], r["std"]) for r in data.collect()}

    def scaled(self, column: str) -> Column:
        """The scoring expression for one fitted input column."""
        _, mean, std = self.stats[column]
        x = F.col(column).cast("double")
        centred = x - F.lit(mean if mean is not None else 0.0) if self.getWithMean() else x
        if not self.getWithStd():
            return centred
        if std is None or std == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return centred / F.lit(std)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs, outputs = resolve_columns(self, "scaled")
        check_numeric(dataset, inputs)
        return self.with_results(dataset, {out: self.scaled(c) for c, out in zip(inputs, outputs)})
