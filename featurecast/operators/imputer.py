"""Mean imputation: replace NULL with the mean fitted on training data.

Only NULL is missing.  NaN is a value: it makes the fitted mean NaN and passes
through scoring unchanged.  Integer and float inputs are widened exactly to
double, and the mean keeps its fraction.  A column with no non-NULL training
value imputes 0.0.  (``pyspark.ml.feature.Imputer`` differs on all three
points, so it is not used.)
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import NumericType

from featurecast.operators.persistence import FittedDataPersistence
from featurecast.operators.results import HasKeepInput


def resolve_columns(stage, default_suffix: str) -> tuple[list[str], list[str]]:
    """Input and output column lists from ``inputCols``/``inputCol`` params."""
    if stage.isSet(stage.inputCols):
        inputs = list(stage.getInputCols())
        outputs = (
            list(stage.getOutputCols())
            if stage.isSet(stage.outputCols)
            else [f"{c}_{default_suffix}" for c in inputs]
        )
    else:
        inputs = [stage.getInputCol()]
        outputs = [stage.getOutputCol()]
    if len(inputs) != len(outputs):
        raise ValueError("inputCols and outputCols must have the same length")
    return inputs, outputs


def check_numeric(df: DataFrame, columns: list[str]) -> None:
    for c in columns:
        dtype = df.schema[c].dataType
        if not isinstance(dtype, NumericType):
            raise TypeError(f"column {c!r} must be numeric, not {dtype.simpleString()}")


class _ImputerParams(HasInputCol, HasOutputCol, HasInputCols, HasOutputCols, HasKeepInput):
    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(outputCol="imputed_value")


class MeanImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean of each input column; see the module docstring."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol=None, outputCol=None, inputCols=None, outputCols=None):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MeanImputerModel":
        inputs, outputs = resolve_columns(self, "imputed")
        check_numeric(dataset, inputs)
        # One pass with partial aggregation; only one row reaches the driver.
        row = dataset.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(inputs)]
        ).first()
        means = {c: (0.0 if row[f"m{i}"] is None else float(row[f"m{i}"]))
                 for i, c in enumerate(inputs)}
        model = MeanImputerModel(means=means)
        model._resetUid(self.uid + "_model")
        return self._copyValues(model)


class MeanImputerModel(Model, _ImputerParams, FittedDataPersistence):
    """Replaces NULL by the fitted mean; every output column is double."""

    @keyword_only
    def __init__(self, *, means=None):
        super().__init__()
        self.means: dict[str, float] = dict(means or {})

    def fitted_data(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(self.means.items()), "column_name string, mean double"
        )

    def set_fitted_data(self, data: DataFrame) -> None:
        self.means = {r["column_name"]: float(r["mean"]) for r in data.collect()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs, outputs = resolve_columns(self, "imputed")
        check_numeric(dataset, inputs)
        return self.with_results(
            dataset,
            {
                out: F.coalesce(F.col(c).cast("double"), F.lit(self.means[c]))
                for c, out in zip(inputs, outputs)
            }
        )
