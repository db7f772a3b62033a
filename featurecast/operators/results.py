"""Whether a stage's result keeps the columns of its input."""

from __future__ import annotations

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame


class HasKeepInput(Params):
    """Adds results to the input rows, or with ``setKeepInput(False)`` returns them alone."""

    keepInput = Param(Params._dummy(), "keepInput", "keep the input columns beside the results",
                      typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(keepInput=True)

    def getKeepInput(self) -> bool:
        return self.getOrDefault(self.keepInput)

    def setKeepInput(self, value: bool):
        return self._set(keepInput=value)

    def with_results(self, dataset: DataFrame, results: dict[str, Column]) -> DataFrame:
        if self.getKeepInput():
            return dataset.withColumns(results)
        return dataset.select(*[column.alias(name) for name, column in results.items()])
