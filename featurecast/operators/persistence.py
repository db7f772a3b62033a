"""Save and load of fitted stages.

Parameters go to ``<path>/metadata`` in the standard ``pyspark.ml`` layout and
fitted values to ``<path>/data`` as Parquet, so a model can be reloaded in a
fresh session (or as part of a saved ``PipelineModel``) and score exactly as
the saved model did.
"""

from __future__ import annotations

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession


class FittedDataWriter(MLWriter):
    """Writes params metadata plus the model's fitted-data table."""

    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        data = self.instance.fitted_data(self.sparkSession)
        data.coalesce(1).write.mode("overwrite").parquet(f"{path}/data")


class FittedDataReader(MLReader):
    """Reads a model written by :class:`FittedDataWriter`."""

    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        instance = DefaultParamsReader(self.cls).session(self.sparkSession).load(path)
        data = self.sparkSession.read.parquet(f"{path}/data")
        instance.set_fitted_data(data)
        return instance


class FittedDataPersistence(MLWritable, MLReadable):
    """Mixin for models whose fitted values form a small table.

    Subclasses implement ``fitted_data(spark) -> DataFrame`` and
    ``set_fitted_data(df)``.
    """

    def fitted_data(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def set_fitted_data(self, data: DataFrame) -> None:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return FittedDataWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return FittedDataReader(cls)
