"""Monthly CSV exports: headerless ``yyyy-MM,value`` text files.

Each export file is one monthly series.  :func:`read_export_files` turns a
folder of such files into the line table ``(file_name, line_no, line)``;
:func:`parse_month_lines` types a line table into the series table
``(file_name, line_no, timestamp, value)`` and also returns the parse
diagnostics used by audits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from featurecast.functions.series import (
    MS_PER_DAY,
    REGULAR_MONTH_PATTERN,
    TRAILING_BLANKS_PATTERN,
    month_start_ms,
    parse_value,
    split_fields,
    value_kind,
)

#: Spark's setting for the most tasks that list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4

LINE_SCHEMA = "file_name string, line_no int, line string"


def numbered_lines(text: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``line_no`` (from 1) to lines read with ``spark.read.text``.

    Spark may cut a large file into several splits, each read in order by one task.
    Lines are counted per split, the counts are added up along each file, and a
    line's number is its place in its split plus the lines before the split.
    """
    placed = text.withColumns({
        "file_name": F.col("_metadata.file_path"),
        "__split": F.col("_metadata.file_block_start"),
        "__place": F.monotonically_increasing_id(),
    })
    splits = placed.groupBy("file_name", "__split").agg(
        F.count("*").alias("__lines"), F.min("__place").alias("__first"))
    before = Window.partitionBy("file_name").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "__split", (F.coalesce(F.sum("__lines").over(before), F.lit(0))
                                                    - F.col("__first") + 1).alias("__shift"))
    return placed.join(splits, ["file_name", "__split"]).withColumn(
        "line_no", (F.col("__place") + F.col("__shift")).cast("int")).drop("__split", "__place", "__shift")


def read_export_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read export files under ``path`` as ``(file_name, line_no, line)``.

    Files are read line by line, so they may have any size.  Only a stream, which
    can't count lines across splits, reads each new file whole.  Lines keep a
    trailing carriage return.
    """
    if not streaming:
        lines = numbered_lines(spark.read.option("lineSep", "\n").text(path))
        return lines.select("file_name", "line_no", F.col("value").alias("line"))
    files = spark.readStream.format("text").option("wholetext", True).load(path)
    # A file ends with '\n' after its last line, which leaves one empty piece.
    pieces = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.element_at(pieces, -1) == F.lit(""),
                     F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(trimmed).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_month_lines(lines: DataFrame, diagnostics: bool = False) -> DataFrame:
    """Type a line table into ``file_name, line_no, timestamp, value``.

    A line without a year-month start fails the job.  With ``diagnostics``
    the columns ``zero_filled``, ``non_finite``, ``extra_fields`` and
    ``irregular_month`` (booleans) are added.
    """
    fields = split_fields(F.col("line"))
    first = F.get(fields, 0)
    second = F.get(fields, 1)
    out = lines.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        month_start_ms(first).alias("timestamp"),
        parse_value(second).alias("value"),
        *(
            [
                (value_kind(second) == F.lit("default")).alias("zero_filled"),
                (F.size(fields) >= 3).alias("extra_fields"),
                (~F.regexp_replace(first, TRAILING_BLANKS_PATTERN, "")
                 .rlike(REGULAR_MONTH_PATTERN)).alias("irregular_month"),
            ]
            if diagnostics
            else []
        ),
    )
    if diagnostics:
        v = F.col("value")
        out = out.withColumn("non_finite", F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return out


def clean_series(series: DataFrame) -> DataFrame:
    """One line per series and month, in month order: the last line of a month corrects the others."""
    latest = series.groupBy("file_name", "timestamp").agg(F.max_by("value", "line_no").alias("value"))
    # A series has at most 12 months in each of 10,000 years, so the window stays small.
    order = Window.partitionBy("file_name").orderBy("timestamp")
    return latest.select("file_name", F.row_number().over(order).alias("line_no"), "timestamp", "value")


def write_export_files(series: DataFrame, path: str) -> None:
    """Write a typed series table as headerless ``yyyy-MM,value`` text.

    Each series gets a folder ``file_name=<name>`` with one file, its lines in
    ``line_no`` order.  A value is written with the digits that read back as the
    same double.
    """
    day = F.date_from_unix_date((F.col("timestamp") / MS_PER_DAY).cast("int"))
    month = F.format_string("%04d-%02d", F.year(day), F.month(day))
    lines = series.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    lines.select("file_name", F.concat(month, F.lit(","), F.col("value").cast("string")).alias("value")) \
        .write.partitionBy("file_name").text(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folders of tables that are opened inside with a few tasks per core.

    By default Spark starts a task for each of up to 10,000 folders, which costs far
    more than listing it.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_written_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read what :func:`write_export_files` wrote as ``(file_name, line_no, line)``, with the names given there."""
    with few_listing_tasks(spark):
        text = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    return numbered_lines(text.withColumnRenamed("file_name", "series")).select(
        F.col("series").alias("file_name"), "line_no", F.col("value").alias("line"))
