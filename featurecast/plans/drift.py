"""How far the scoring profiles have moved from the profiles that stages were fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from featurecast.plans.readings import write_table
from featurecast.sources.tables import read_table

MEASURES = ["load_kw", "temp_c", "outage_count"]
CATEGORIES = ["site_idx", "tariff_idx", "phase_code"]


def value_counts(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """How often each value stands in each table: ``column_name, value, before, after``."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    sides = [table.select(F.inline(entries), F.lit(side).alias("side")) for table, side in ((before, 0), (after, 1))]
    return sides[0].unionAll(sides[1]).groupBy("column_name", "value").agg(
        F.count_if(F.col("side") == 0).alias("before"), F.count_if(F.col("side") == 1).alias("after"))


def running_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Add ``before_upto`` and ``after_upto``: rows of each table up to the value.

    The values are cut into ranges, one per task.  Only the totals of the ranges
    are summed in one place, so a column may have any number of values.
    """
    ranged = counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id())
    ranged = write_table(spark, ranged, "value-counts")
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("column_name", "range").agg(F.sum("before").alias("b"), F.sum("after").alias("a"))
    starts = totals.select("column_name", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in "ba"])
    inside = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(starts, ["column_name", "range"]).select(
        *counts.columns, (F.col("b") + F.sum("before").over(inside)).alias("before_upto"),
        (F.col("a") + F.sum("after").over(inside)).alias("after_upto"))


def drift(spark: SparkSession, before: DataFrame, after: DataFrame, measures: list[str], categories: list[str]) -> DataFrame:
    """Compare the columns of two tables, one row per column.

    ``distance`` runs from 0 (same distribution) to 1 (no overlap).  For measures it
    is the Kolmogorov-Smirnov distance, for categories the total variation.  NaN
    is one value above all others.  A share of an empty table is NULL, and so is
    the distance if a table has no value.
    """
    counts = running_counts(spark, value_counts(before, after, measures + categories))
    known = F.col("value").isNotNull()
    # NULLs sort first, so they are part of every running count.
    sums = counts.groupBy("column_name").agg(*[
        total.alias(name) for side in ("before", "after")
        for name, total in ((f"{side}_rows", F.sum(side)), (f"{side}_nulls", F.sum(F.when(known, 0).otherwise(F.col(side)))))])

    def share(side: str, count: str):
        return F.try_divide(F.col(count), F.col(f"{side}_rows") - F.col(f"{side}_nulls"))

    below = [share(side, f"{side}_upto") - F.try_divide(f"{side}_nulls", F.col(f"{side}_rows") - F.col(f"{side}_nulls")) for side in ("before", "after")]
    distances = counts.where(known).join(F.broadcast(sums), "column_name").groupBy("column_name").agg(  # one row per column
        F.when(F.col("column_name").isin(measures), F.max(F.abs(below[0] - below[1])))
        .otherwise(F.sum(F.abs(share("before", "before") - share("after", "after"))) / 2).alias("distance"))
    names = spark.createDataFrame([(c,) for c in measures + categories], "column_name string")
    return names.join(sums, "column_name", "left").join(distances, "column_name", "left").select(
        "column_name", *[F.try_divide(f"{side}_nulls", f"{side}_rows").alias(f"{side}_null_share") for side in ("before", "after")], "distance")


def profile_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every feature between the training and the scoring profiles."""
    tables = [read_table(spark, data_dir, name).dropDuplicates(["profile_id"]) for name in ("meter_profiles", "new_profiles")]
    return drift(spark, *tables, MEASURES, CATEGORIES).withColumnsRenamed({"before_null_share": "train_null_share", "after_null_share": "new_null_share"})
