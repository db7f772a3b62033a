"""Intermediate tables, id filters and connected components on DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.session import new_work_path

#: Most bits of a filter, 8 MB, whatever the size of the data; and bits for each row below that.
MOST_FILTER_BITS = 1 << 26
BITS_PER_ROW = 16


def saved(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, which cuts lineage."""
    path = new_work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def hash_filter(frame: DataFrame, column: str) -> np.ndarray:
    """A bitmap of bounded size of the 64-bit hashes in ``column`` of a stored table.

    Tasks that hold it skip most rows without a partner before a join.  It may
    let others pass, so the join still decides.
    """
    bits = min(MOST_FILTER_BITS, 1 << max(10, (frame.count() * BITS_PER_ROW).bit_length()))
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (
        frame.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes the bitmap may hold."""
    slot = hashes.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _ordered(a: str, b: str) -> list:
    """The two ends of a link, the one of smaller rank first.

    The rank is a hash that is a bijection on longs, so it has no ties.  Unlike
    the ids themselves it is random, so a chain of rising ids shrinks quickly.
    """
    first = F.xxhash64(a) < F.xxhash64(b)
    return [F.when(first, F.col(a)).otherwise(F.col(b)).alias("a"), F.when(first, F.col(b)).otherwise(F.col(a)).alias("b")]


def components(spark: SparkSession, links: DataFrame, name: str) -> DataFrame:
    """Smallest id reachable from each linked id: rows ``(id, component)``.

    ``links`` has the long columns ``a`` and ``b``.  Each pass merges every id
    into its neighbour of smallest rank and contracts the links accordingly.
    Ids meet in aggregations that combine before the shuffle, so an id with
    very many links burdens no task.
    """
    links = saved(spark, links.where("a <> b").select(*_ordered("a", "b")).distinct(), name)
    merges = []
    while not links.isEmpty():
        ends = links.select(F.col("b").alias("id"), F.col("a").alias("to")).unionAll(links.select("a", "a"))
        merged = saved(spark, ends.groupBy("id").agg(F.min_by("to", F.xxhash64("to")).alias("to")), name)
        merges.append(merged)
        left = merged.select(F.col("id").alias("a"), F.col("to").alias("to_a"))
        right = merged.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        contracted = links.join(left, "a").join(right, "b").where("to_a <> to_b")
        links = saved(spark, contracted.select(*_ordered("to_a", "to_b")).distinct(), name)
    if not merges:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = merges[-1]
    for merged in reversed(merges[:-1]):
        later = found.select(F.col("id").alias("to"), F.col("to").alias("last"))
        found = merged.join(later, "to", "left").select("id", F.coalesce("last", "to").alias("to"))
    found = saved(spark, found, name)
    smallest = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(smallest, "to").select("id", "component")
