"""What the smoothing streams move and store for a micro-batch."""

import re

import pytest
from pyspark.sql import functions as F

from featurecast.operators import scan
from featurecast.operators.scan import POSITION, with_earlier_maximum
from featurecast.plans import streams
from featurecast.streaming.batches import BatchTable, BucketedTables
from featurecast.streaming.smoothing import DROPPED, KEY, SEEN, SERIES_COLUMNS, SMOOTHED, VALUE, SmoothedStream, series_rows


@pytest.fixture()
def source(spark, scratch):
    """Made-up readings of 20 meters, some of them late."""
    rows = spark.range(400).select(
        F.col("id").alias("reading_id"), (F.col("id") % 20).alias("meter_id"),
        (F.col("id") * 200 - F.when(F.col("id") % 7 == 0, 30_000).otherwise(0) + 100_000).alias("event_ms"),
        F.timestamp_millis(F.col("id") * 200).alias("recv_ts"), F.col("id").cast("double").alias("value"))
    rows.coalesce(2).write.parquet(f"{scratch}/source/readings.parquet")
    return f"{scratch}/source"


@pytest.fixture()
def written(monkeypatch):
    """Per stored table the plan and the columns that it was written with."""
    found, store = {}, BatchTable.store

    def recorded(self, rows, batch_id, *partition_by):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        found[self.path.rsplit("/", 1)[1]] = plan, rows.columns
        return store(self, rows, batch_id, *partition_by)

    monkeypatch.setattr(BatchTable, "store", recorded)
    return found


def assert_rows_stay(written):
    """Finding late and waiting rows neither sorts nor shuffles the arrivals again."""
    for table in ("waiting", "output"):
        assert not re.search(r"Window|SortMergeJoin|hashpartitioning\(series_key", written[table][0])


def test_windowed_stream_leaves_arrivals_in_place(spark, source, written):
    assert streams.readings_stream_smooth_windowed(spark, source).count() > 300
    assert_rows_stay(written)


def test_late_list_leaves_arrivals_in_place(spark, source, written):
    assert streams.readings_late_dropped(spark, source).count() > 10
    assert_rows_stay(written)


def test_shared_watermark_leaves_arrivals_in_place(spark, source, written):
    assert streams.readings_stream_smooth_global_watermark(spark, source).count() == 400
    assert_rows_stay(written)


def test_stateful_stream_stores_each_column_once(spark, source, written):
    assert streams.readings_stream_smooth_stateful(spark, source).count() == 400
    stored = set(written["output"][1])
    assert stored <= {*SERIES_COLUMNS, SMOOTHED, DROPPED, POSITION}


def test_late_list_stores_earlier_times_of_late_rows_only(spark, source, scratch):
    late = streams.readings_late_dropped(spark, source, work_path=f"{scratch}/work").count()
    arrivals = BatchTable(spark, f"{scratch}/work/arrivals").read(0)
    assert arrivals.count() == 400
    assert 0 < arrivals.where(F.col(SEEN).isNotNull()).count() <= late


def test_shared_watermark_does_not_sort_arrivals(spark, source, written):
    assert streams.readings_stream_smooth_global_watermark(spark, source).count() == 400
    assert "Exchange" not in written["arrivals"][0]


def test_arrivals_are_read_once_for_all_totals(spark, source, monkeypatch):
    """The state of a series and its buckets come from the stored totals, not from the arrivals."""
    read, store, touched_by = {}, BatchTable.store, BucketedTables.touched_by

    def tables(rows):
        return {path.split("/")[-4] for path in rows.inputFiles()}

    def recorded(self, rows, batch_id, *partition_by):
        read[self.path.rsplit("/", 1)[1]] = tables(rows)
        return store(self, rows, batch_id, *partition_by)

    def recorded_buckets(self, rows):
        read["buckets"] = tables(rows)
        return touched_by(self, rows)

    monkeypatch.setattr(BatchTable, "store", recorded)
    monkeypatch.setattr(BucketedTables, "touched_by", recorded_buckets)
    assert streams.readings_late_dropped(spark, source).count() > 10
    assert read["blocks"] == {"arrivals"} and read["waiting"] >= {"arrivals"}
    assert read["buckets"] == read["newest"] == {"blocks"} and read["state"] == {"blocks", "output"}


def test_state_counts_all_rows_of_all_batches(spark, scratch):
    # Made-up readings of three meters, one of them NULL, with copies and late rows, in two micro-batches.
    rows = [(k // 2, [None, 1, 2][k // 2 % 3], 1000 * k - 9000 * (k % 5 == 0), None if k % 7 == 0 else 1.0) for k in range(60)]
    for part in (rows[:25], rows[25:]):
        table = spark.createDataFrame(part, "id long, meter long, ms long, value double")
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/source/readings.parquet")
        stream = streams.stream_table(spark, f"{scratch}/source", "readings")
        stream = series_rows(stream, value="value", time="ms", order=["id"], key="meter")
        smoothed = SmoothedStream(spark, f"{scratch}/work", buckets=4).run(stream)
    found = {r[KEY]: (r["newest"], r["rows"], r["last"].order_0) for r in smoothed.levels().collect()}
    assert found == {meter: (max(r[2] for r in rows if r[1] == meter), 20, max(r[0] for r in rows if r[1] == meter))
                     for meter in (None, 1, 2)}


def test_fold_moves_and_stores_only_what_it_needs(spark, source, monkeypatch):
    found, store = [], scan.store_blocks

    def recorded(folded, name):
        found.append((folded._jdf.queryExecution().executedPlan().toString(), folded.columns))
        return store(folded, name)

    monkeypatch.setattr(scan, "store_blocks", recorded)
    assert streams.readings_stream_smooth_stateful(spark, source).count() == 400
    for plan, columns in found:
        assert VALUE not in columns
        assert "AS __scan_o" not in plan.split("Exchange rangepartitioning")[1]


@pytest.mark.parametrize("size", [3, 10_000])
def test_maximum_of_earlier_rows_in_a_block(spark, size):
    rows = [(key, at, (at * 7919 + (key or 0)) % 101) for key in (None, 1, 2) for at in range(50)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        found = with_earlier_maximum(spark.createDataFrame(rows, "key long, at long, value long"),
                                     value="value", order=["at"], key="key", name="earlier", block="block").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.key or 0, r.at, r.value) for r in found) == sorted((k or 0, at, v) for k, at, v in rows)
    for row in found:
        before = [r.value for r in found if (r.key, r.block) == (row.key, row.block) and r.at < row.at]
        assert row.earlier == max(before, default=None)
