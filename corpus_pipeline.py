"""Cleans a document table and turns it into training tokens.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame that the next one gets as its documents.  All but the last
keep the columns of the documents; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurecast.llm import decontamination, near_duplicates, personal_data, pieces, quality
from featurecast.llm.jobs import LEAST_TOP_PROBABILITY, quality_ratings, vocabulary
from featurecast.llm.tables import saved


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model of rated ones gives the top grade."""
    model = quality.fit_quality_model(docs, quality_ratings(spark, data_dir))
    return quality.select_quality(docs, model, LEAST_TOP_PROBABILITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks."""
    return personal_data.mask_personal_data(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as piece ids that decode to the same texts."""
    return pieces.round_trip(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mask_personal_data", mask_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on what the one before wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
