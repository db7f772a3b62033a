"""Column builders.  Every function returns a ``pyspark.sql.Column`` that runs
inside the JVM (whole-stage codegen), so they apply equally to batch and
streaming DataFrames."""

from featurecast.functions.dates import date_parts
from featurecast.functions.indexes import index_problem, checked_index
from featurecast.functions.series import (
    month_start_ms,
    parse_series_line,
    parse_value,
)
from featurecast.functions.vectors import one_hot_vector, VECTOR_TYPE

__all__ = [
    "date_parts",
    "index_problem",
    "checked_index",
    "month_start_ms",
    "parse_series_line",
    "parse_value",
    "one_hot_vector",
    "VECTOR_TYPE",
]
