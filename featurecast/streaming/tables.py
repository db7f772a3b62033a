"""Keyed tables maintained by streaming jobs on plain Parquet storage.

* :func:`insert_absent` merges rows into a table keyed by one column,
  inserting only keys that are not there yet.  Re-running a merge (a replayed
  micro-batch after a restart) adds nothing, so the table holds each key once.
* :func:`read_keyed` reads such a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from featurecast.session import path_exists

RANGE = "key_range"
#: Consecutive keys that share a folder of the table.
KEYS_PER_RANGE = 10_000_000


def insert_absent(spark: SparkSession, rows: DataFrame, table_path: str, key: str,
                  keys_per_range: int = KEYS_PER_RANGE) -> None:
    """Insert rows whose whole-number ``key`` is absent from the Parquet table at ``table_path``.

    The table has one folder per range of keys, and new rows are compared only
    with those of their own ranges.  Where keys rise over time (ids assigned on
    receipt), a merge reads the newest range and those of late copies, however
    large the table has grown.  ``keys_per_range`` must stay the same for a table.
    """
    fresh = rows.dropDuplicates([key]).withColumn(RANGE, F.floor(F.col(key) / keys_per_range))
    if path_exists(spark, table_path):
        touched = [row[0] for row in rows.select(F.floor(F.col(key) / keys_per_range)).distinct().collect()]
        fresh = fresh.join(stored_keys(spark, fresh, table_path, key, touched), on=key, how="left_anti")
    # Gathers each range in few files, and splits one with many rows.
    fresh.hint("rebalance", F.col(RANGE)).write.mode("append").partitionBy(RANGE).parquet(table_path)


def stored_keys(spark: SparkSession, rows: DataFrame, table_path: str, key: str, ranges: list[int]) -> DataFrame:
    """Keys that the table holds in the given ranges; folders of others are not read."""
    return spark.read.schema(rows.schema).parquet(table_path).where(F.col(RANGE).isin(ranges)).select(key)


def read_keyed(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The rows of a keyed table as they were inserted, with the columns of ``schema``."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)
