"""Sparse one-hot vectors as plain structs ``(size, indices, values)``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from featurecast.functions.indexes import index_problem

VECTOR_TYPE = StructType(
    [
        StructField("size", IntegerType()),
        StructField("indices", ArrayType(IntegerType())),
        StructField("values", ArrayType(DoubleType())),
    ]
)


def one_hot_vector(index: Column, size: Column | int) -> Column:
    """Encode a category index as a sparse vector of the given size.

    ``v < size`` gives ``(size, [v], [1.0])`` and ``v == size`` gives the
    all-zero vector ``(size, [], [])``.  Anything else (NULL, negative,
    fractional or larger than ``size``) fails the job with a message.
    """
    size_col = F.lit(size) if isinstance(size, int) else size
    size_col = size_col.cast("int")
    problem = index_problem(index)
    v = index.cast("double").cast("int")
    hot = F.struct(
        size_col.alias("size"),
        F.array(v).alias("indices"),
        F.array(F.lit(1.0)).alias("values"),
    )
    empty = F.struct(
        size_col.alias("size"),
        F.array().cast("array<int>").alias("indices"),
        F.array().cast("array<double>").alias("values"),
    )
    out_of_range = F.concat(
        F.lit("Index "), v.cast("string"), F.lit(" is out of range for a vector of size "),
        size_col.cast("string"), F.lit("."),
    )
    return (
        F.when(problem.isNotNull(), F.raise_error(problem))
        .when(v < size_col, hot)
        .when(v == size_col, empty)
        .otherwise(F.raise_error(out_of_range))
        .cast(VECTOR_TYPE)
    )


def as_ml_vector(vector: Column) -> Column:
    """Turn a ``(size, indices, values)`` struct into a ``pyspark.ml`` SparseVector.

    The struct is rewritten as the vector type's JSON form and parsed with a
    ``VectorUDT`` schema, so the conversion stays inside the JVM.
    """
    from pyspark.ml.linalg import VectorUDT

    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"),
        vector["size"].alias("size"),
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(sparse.alias("vector"))), schema)["vector"]
