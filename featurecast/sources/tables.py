"""Tables stored as one Parquet file (or folder) per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurecast.session import is_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    If the table is a folder of part files, new files landing in it become
    new micro-batches; otherwise the stream watches ``folder`` for files
    named like the table.  The schema is taken from the current table.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_dir(spark, path):
        # A table written by Spark: a folder of part files.
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
