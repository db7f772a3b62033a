"""Raw export files: reading text files and the main job end to end."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from featurecast.__main__ import main
from featurecast.sources import exports
from featurecast.plans.monthly import run_monthly_smoothing
from featurecast.sources.exports import read_export_files

# Export files made up for the test: one with CRLF line ends and a dirty line,
# one without a final line break.
FILES = {
    "north/a.csv": "1949-01,112\r\n1949-02,118\r\n1949-03, 132 \r\n1949-1,7,extra\r\n",
    "south/b.csv": "1959-12,10\n1960-01,abc\n1960-13,30",
}


@pytest.fixture()
def export_folder(scratch):
    for name, text in FILES.items():
        path = os.path.join(scratch, "exports", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    return os.path.join(scratch, "exports")


def test_read_export_files_numbers_every_line(spark, export_folder):
    lines = read_export_files(spark, f"{export_folder}/*/*.csv")
    got = sorted((r["file_name"].rsplit("/", 2)[-2:][0], r["line_no"], r["line"])
                 for r in lines.collect())
    assert got == [
        ("north", 1, "1949-01,112\r"), ("north", 2, "1949-02,118\r"),
        ("north", 3, "1949-03, 132 \r"), ("north", 4, "1949-1,7,extra\r"),
        ("south", 1, "1959-12,10"), ("south", 2, "1960-01,abc"), ("south", 3, "1960-13,30"),
    ]


def test_main_job_from_text_files(spark, export_folder, scratch):
    out = f"{scratch}/smoothed"
    run_monthly_smoothing(spark, f"{export_folder}/*/*.csv", out, alpha=0.5, input_format="text")
    rows = spark.read.parquet(out).withColumn("name", F.element_at(F.split("file_name", "/"), -1))
    got = sorted((r["name"], r["line_no"], r["timestamp"], r["smoothed_value"]) for r in rows.collect())
    assert got == [
        # 1949-1 restates January: it folds after line 1, before February.
        ("a.csv", 1, -662688000000, 112.0), ("a.csv", 2, -660009600000, 88.75),
        ("a.csv", 3, -657590400000, 110.375), ("a.csv", 4, -662688000000, 59.5),
        # abc reads as 0.0; month 13 of 1960 is January 1961.
        ("b.csv", 1, -318297600000, 10.0), ("b.csv", 2, -315619200000, 5.0),
        ("b.csv", 3, -283996800000, 17.5),
    ]


def test_command_line_writes_csv(spark, export_folder, scratch):
    out = f"{scratch}/csv"
    main(["smooth-exports", "--format", "text", "--output-format", "csv",
          "--input", f"{export_folder}/*/*.csv", "--output", out])
    assert spark.read.option("header", True).csv(out).count() == 7


def test_alpha_outside_unit_interval_fails(spark, export_folder, scratch):
    with pytest.raises(ValueError):
        run_monthly_smoothing(spark, f"{export_folder}/*/*.csv", f"{scratch}/x", alpha=1.5,
                              input_format="text")


def test_export_files_as_a_stream(spark, export_folder, scratch):
    from featurecast.sources.exports import parse_month_lines
    from featurecast.streaming.runner import append_to_table

    stream = parse_month_lines(read_export_files(spark, f"{export_folder}/*/*.csv", streaming=True))
    append_to_table(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    batch = parse_month_lines(read_export_files(spark, f"{export_folder}/*/*.csv"))
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(batch.collect())


def test_command_line_runs_a_job(spark, tiny, scratch):
    main(["job", "profiles.onehot_fit", "--data-dir", tiny, "--output", f"{scratch}/model"])
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/model").collect())
    assert [f0 for f0, _ in rows] == [0, 1]


@pytest.mark.parametrize("split_bytes", [64, 1000, 1 << 27])
def test_lines_are_numbered_across_the_splits_of_a_file(spark, scratch, split_bytes):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    lines = {"a.csv": [f"1950-01,{k}" + "x" * (k % 37) for k in range(700)], "b.csv": ["1950-01,1"], "c.csv": []}
    for name, rows in lines.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write("".join(f"{row}\n" for row in rows))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, split_bytes)
        read = read_export_files(spark, folder)
        assert (read.rdd.getNumPartitions() > 100) == (split_bytes == 64)
        found = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in read.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == [(name, k, row) for name, rows in lines.items() for k, row in enumerate(rows, 1)]


def test_cleaned_exports_read_back_bit_for_bit(spark, scratch):
    values = [2e23, -0.0, float("nan"), float("-inf"), 5e-324, 0.1, 1e7, 123456789.125]
    names = ["/data/a b=c%/x.csv", "y.csv"]
    series = spark.createDataFrame(
        [(name, 20 - k, 86_400_000 * 31 * k, v) for name in names for k, v in enumerate(values)],
        "file_name string, line_no int, day long, value double")
    month = F.unix_date(F.trunc(F.date_from_unix_date((F.col("day") / 86_400_000).cast("int")), "MM"))
    series = series.withColumn("timestamp", month.cast("long") * 86_400_000).drop("day")
    cleaned = exports.clean_series(series)
    exports.write_export_files(cleaned, f"{scratch}/clean")
    back = exports.parse_month_lines(exports.read_written_exports(spark, f"{scratch}/clean"))

    def rows(table):
        return sorted((r["file_name"], r["line_no"], r["timestamp"], struct.pack("d", r["value"])) for r in table.collect())

    assert rows(back) == rows(cleaned) == rows(exports.clean_series(back)) and back.count() == 16


def test_many_written_exports_are_listed_by_few_tasks(spark, scratch):
    most = 4 * spark.sparkContext.defaultParallelism
    series = spark.range(most + 40).select(
        F.when(F.col("id") > 0, F.concat(F.lit("s"), "id")).alias("file_name"), F.lit(1).alias("line_no"),
        F.lit(0).cast("long").alias("timestamp"), F.col("id").cast("double").alias("value"))
    exports.write_export_files(series, f"{scratch}/clean")
    setting = spark.conf.get(exports.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        lines = exports.read_written_exports(spark, f"{scratch}/clean")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(stage).numTasks <= most for stage in stages)
    assert spark.conf.get(exports.LISTING_TASKS) == setting
    assert sorted(exports.parse_month_lines(lines).collect(), key=str) == sorted(series.collect(), key=str)
