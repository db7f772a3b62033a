"""Features of metering sites, from the profiles of their meters.

A site's name is normalized first, as meters spell it differently (see
:func:`featurecast.plans.readings.normalized_site`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurecast.operators import MeanImputer
from featurecast.operators.scan import smooth_levels
from featurecast.plans.profiles import NUMERIC_COLUMNS, training
from featurecast.plans.readings import ALPHA, normalized_site
from featurecast.session import new_work_path
from featurecast.sources.tables import read_table


def with_site(profiles: DataFrame, meters: DataFrame) -> DataFrame:
    """Add the normalized ``site`` of each profile's meter; NULL if it has none."""
    sites = meters.select("meter_id", normalized_site("site").alias("site"))
    return profiles.join(sites, "meter_id", "left").select(*profiles.columns, "site")


def meter_profile_site_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training profiles with the normalized name of their meter's site."""
    return with_site(training(spark, data_dir), read_table(spark, data_dir, "meters"))


def site_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one training row per site and month, and read the table back.

    ``profiles`` counts the site's distinct profiles; missing numbers are filled
    with the means of all training profiles before they are averaged.
    ``load_before`` is the smoothed mean load of the site's earlier months, so it
    holds nothing of the month itself.
    """
    profiles = meter_profile_site_normalization(spark, data_dir)
    imputer = MeanImputer(inputCols=NUMERIC_COLUMNS, outputCols=["load", "temp", "outage"])
    filled = imputer.fit(training(spark, data_dir)).transform(profiles)
    months = filled.where(F.col("site").isNotNull()).dropDuplicates(["profile_id"]).groupBy("site", "month").agg(
        F.count("*").alias("profiles"), *[F.avg(c).alias(f"{c}_mean") for c in ("load", "temp", "outage")])
    smoothed = smooth_levels(months, value="load_mean", order=["month"], key="site", alphas=[ALPHA],
                             output_cols=["load_level"], previous_cols=["load_before"])
    path = new_work_path(spark, "site-month-features")
    smoothed.select(*months.columns, "load_before").write.parquet(path)
    return spark.read.parquet(path)
