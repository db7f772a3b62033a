"""One-hot encoding of non-negative integer category indexes.

``fit`` validates every index of every input column and records the largest
one per column, in a single aggregation job.  The model table has one row per
input column: ``f0`` its position, ``f1`` its largest index.  The vector width
comes from the largest index, not the number of distinct values.

Scoring gives a sparse vector ``(size, indices, values)`` per input column,
where ``size`` is the largest index (``dropLast=True``) or one more.  The
index equal to ``size`` gives the all-zero vector whatever ``dropLast`` is;
any other out-of-range, negative, fractional or NULL index fails the job.
Only ``handleInvalid='error'`` is supported.  ``outputFormat='vector'`` gives
``pyspark.ml`` SparseVectors instead of structs, built inside the JVM.

Model tables exported from another fit can be supplied with
:meth:`OneHotEncoderModel.from_model_table`.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from featurecast.functions.indexes import checked_index
from featurecast.functions.vectors import as_ml_vector, one_hot_vector
from featurecast.operators.persistence import FittedDataPersistence
from featurecast.operators.results import HasKeepInput

MODEL_TABLE_SCHEMA = "f0 int, f1 int"


class _OneHotParams(HasInputCols, HasOutputCols, HasHandleInvalid, HasKeepInput):
    dropLast = Param(Params._dummy(), "dropLast", "drop the last category",
                     typeConverter=TypeConverters.toBoolean)
    outputFormat = Param(Params._dummy(), "outputFormat",
                         "'struct' (size, indices, values) or 'vector' (pyspark.ml SparseVector)",
                         typeConverter=TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(handleInvalid="error", dropLast=True, outputFormat="struct")

    def getOutputFormat(self) -> str:
        return self.getOrDefault(self.outputFormat)

    def getDropLast(self) -> bool:
        return self.getOrDefault(self.dropLast)

    def setDropLast(self, value: bool):
        return self._set(dropLast=value)

    def _columns(self) -> tuple[list[str], list[str]]:
        if self.getHandleInvalid() != "error":
            raise ValueError(
                f"handleInvalid={self.getHandleInvalid()!r} is not supported; use 'error'"
            )
        inputs = list(self.getInputCols())
        outputs = list(self.getOutputCols())
        if len(inputs) != len(outputs):
            raise ValueError("inputCols and outputCols must have the same length")
        return inputs, outputs


class OneHotEncoder(Estimator, _OneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the largest valid index of each input column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, handleInvalid=None, dropLast=None,
                 outputFormat=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCols=None, outputCols=None, handleInvalid=None, dropLast=None,
                  outputFormat=None):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OneHotEncoderModel":
        inputs, _ = self._columns()
        row = dataset.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.max(checked_index(F.col(c))).alias(f"max{i}") for i, c in enumerate(inputs)],
        ).first()
        if row["rows"] == 0:
            raise ValueError("cannot fit a one-hot encoder on an empty table")
        model = OneHotEncoderModel(maxima=[int(row[f"max{i}"]) for i in range(len(inputs))])
        model._resetUid(self.uid + "_model")
        return self._copyValues(model)


class OneHotEncoderModel(Model, _OneHotParams, FittedDataPersistence):
    """Encodes each input column with the fitted (or supplied) largest index."""

    @keyword_only
    def __init__(self, *, maxima=None):
        super().__init__()
        self.maxima: list[int] = list(maxima or [])

    @classmethod
    def from_model_table(cls, table: DataFrame, **params) -> "OneHotEncoderModel":
        """Build a model from an exported ``(f0, f1)`` model table."""
        model = cls()
        model._set(**params)
        model.set_fitted_data(table)
        return model

    def fitted_data(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(enumerate(self.maxima)), MODEL_TABLE_SCHEMA)

    def model_table(self, spark: SparkSession) -> DataFrame:
        """The model table: ``f0`` column position, ``f1`` largest index."""
        return self.fitted_data(spark)

    def set_fitted_data(self, data: DataFrame) -> None:
        rows = data.select(F.col("f0").cast("int"), F.col("f1").cast("int")).collect()
        positions = sorted(r["f0"] for r in rows)
        if positions != list(range(len(rows))):
            raise ValueError(
                f"a model table needs exactly one row per column position, got {positions}"
            )
        self.maxima = [r["f1"] for r in sorted(rows, key=lambda r: r["f0"])]

    def sizes(self) -> list[int]:
        extra = 0 if self.getDropLast() else 1
        return [m + extra for m in self.maxima]

    def encoded(self, column: str | Column, position: int) -> Column:
        """The vector expression for the input at ``position``."""
        c = F.col(column) if isinstance(column, str) else column
        vector = one_hot_vector(c, self.sizes()[position])
        if self.getOutputFormat() == "vector":
            return as_ml_vector(vector)
        if self.getOutputFormat() != "struct":
            raise ValueError(f"unknown outputFormat {self.getOutputFormat()!r}")
        return vector

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs, outputs = self._columns()
        if len(inputs) != len(self.maxima):
            raise ValueError(
                f"model has {len(self.maxima)} columns but {len(inputs)} inputs were given"
            )
        return self.with_results(
            dataset, {out: self.encoded(c, i) for i, (c, out) in enumerate(zip(inputs, outputs))}
        )
