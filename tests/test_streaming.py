"""Streaming jobs: restarts, micro-batch boundaries and replays."""

import glob
import os
import random

import pytest
from pyspark.sql import Window, functions as F

from compare import differences, duckdb_over
from featurecast.plans import readings_sql, streams
from featurecast.streaming.smoothing import SMOOTHED, SmoothedStream, series_rows
from featurecast.streaming.tables import insert_absent, read_keyed

CHUNKS = 4


@pytest.fixture(scope="module")
def arrival_chunks(spark, tiny):
    """sf0.001 readings cut into CHUNKS arrival-ordered pieces."""
    table = spark.read.parquet(f"{tiny}/readings.parquet")
    order = Window.orderBy("recv_ts", "reading_id")
    ranked = table.withColumn("piece", F.ntile(CHUNKS).over(order))
    return [ranked.where(F.col("piece") == i).drop("piece") for i in range(1, CHUNKS + 1)]


def land(chunks, folder):
    """Write chunks as new part files of ``folder/readings.parquet``, in order."""
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(f"{folder}/readings.parquet")


def test_stateful_smoothing_survives_restart(spark, tiny, arrival_chunks, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    land(arrival_chunks[:2], source)
    streams.readings_stream_smooth_stateful(spark, source, work_path=work, max_files=1)
    land(arrival_chunks[2:], source)
    result = streams.readings_stream_smooth_stateful(spark, source, work_path=work, max_files=1)
    assert differences(result, duckdb_over(tiny), readings_sql.ARRIVAL_LEVELS)[:2] == (0, 0)


def test_windowed_smoothing_over_batches_and_restart(spark, tiny, arrival_chunks, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    land(arrival_chunks[:2], source)
    streams.readings_stream_smooth_windowed(spark, source, work_path=work, max_files=1)
    land(arrival_chunks[2:], source)
    kept = streams.readings_stream_smooth_windowed(spark, source, work_path=work, max_files=1)
    con = duckdb_over(tiny)
    assert differences(kept, con, readings_sql.WINDOWED_KEPT_LEVELS)[:2] == (0, 0)
    late = streams.readings_late_dropped(spark, source, work_path=work, max_files=1)
    assert differences(late, con, readings_sql.LATE_READINGS)[:2] == (0, 0)


def test_latest_level_table_survives_restart(spark, tiny, arrival_chunks, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    land(arrival_chunks[:3], source)
    streams.readings_stream_latest_level(spark, source, work_path=work, max_files=2)
    land(arrival_chunks[3:], source)
    table = streams.readings_stream_latest_level(spark, source, work_path=work, max_files=2)
    assert differences(table, duckdb_over(tiny), readings_sql.ARRIVAL_LATEST_LEVELS)[:2] == (0, 0)


def test_upsert_keeps_each_reading_once(spark, tiny, arrival_chunks, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    land(arrival_chunks[:2], source)
    streams.readings_stream_upsert(spark, source, work_path=work, max_files=1)
    land(arrival_chunks[2:], source)
    streams.readings_stream_upsert(spark, source, work_path=work, max_files=1)
    # A replayed micro-batch merges rows that are already there.
    insert_absent(spark, arrival_chunks[0], f"{work}/output", "reading_id")
    table = read_keyed(spark, f"{work}/output", arrival_chunks[0].schema)
    assert differences(table, duckdb_over(tiny), readings_sql.UNIQUE_READINGS)[:2] == (0, 0)


def test_windows_close_in_start_then_arrival_order(spark, scratch):
    # Made-up rows: (arrival, event ms, value), in two micro-batches.
    batches = [[(1, 10100, 1.0), (2, 11500, 2.0)],
               [(3, 9900, 3.0), (4, 10700, 6.0), (5, 10200, 4.0), (6, 10500, 5.0)]]
    folder = f"{scratch}/source/readings.parquet"
    for rows in batches:
        df = spark.createDataFrame(
            [(r, 1, ms, None, v, None) for r, ms, v in rows],
            "reading_id long, meter_id long, event_ms long, recv_ts timestamp, "
            "value double, quality string")
        df.withColumn("recv_ts", F.timestamp_micros(F.col("reading_id"))).coalesce(1) \
            .write.mode("append").parquet(folder)
    out = streams.readings_stream_smooth_windowed(spark, f"{scratch}/source",
                                                  work_path=f"{scratch}/work", max_files=1)
    got = sorted((r["reading_id"], r["smoothed_value"]) for r in out.collect())
    assert got == [(1, 1.0), (2, 3.1875), (4, 3.5), (5, 3.75), (6, 4.375)]
    late = streams.readings_late_dropped(spark, f"{scratch}/source", work_path=f"{scratch}/work").collect()
    assert [(r["reading_id"], r["watermark_ms"]) for r in late] == [(3, 10500)]


def test_profile_scoring_stream_survives_restart(spark, tiny, scratch):
    from featurecast.plans import profiles_sql

    source, work = f"{scratch}/source", f"{scratch}/work"
    spark.read.parquet(f"{tiny}/meter_profiles.parquet").write.parquet(
        f"{source}/meter_profiles.parquet")
    scoring = spark.read.parquet(f"{tiny}/new_profiles.parquet")
    ranked = scoring.withColumn("__piece", F.ntile(2).over(Window.orderBy("profile_id")))
    ranked.where(F.col("__piece") == 1).drop("__piece").write.parquet(f"{source}/new_profiles.parquet")
    streams.profile_stream_score(spark, source, work_path=work, max_files=1)
    ranked.where(F.col("__piece") == 2).drop("__piece").coalesce(1).write.mode("append").parquet(
        f"{source}/new_profiles.parquet")
    result = streams.profile_stream_score(spark, source, work_path=work, max_files=1)
    assert differences(result, duckdb_over(tiny), profiles_sql.SCORING_FEATURE_CHAIN)[:2] == (0, 0)


def test_monthly_streams_survive_restart(spark, tiny, scratch):
    from featurecast.plans import monthly_sql

    lines = spark.read.parquet(f"{tiny}/month_lines.parquet")
    source = f"{scratch}/source"
    ranked = lines.withColumn("__piece", F.ntile(3).over(Window.orderBy("file_name", "line_no")))
    first = ranked.where(F.col("__piece") == 1).drop("__piece")
    rest = ranked.where(F.col("__piece") > 1).drop("__piece")
    first.coalesce(1).write.parquet(f"{source}/month_lines.parquet")
    streams.monthly_series_stream_ingest(spark, source, work_path=f"{scratch}/ingest")
    streams.monthly_series_stream_smoothing(spark, source, work_path=f"{scratch}/smooth")
    rest.coalesce(1).write.mode("append").parquet(f"{source}/month_lines.parquet")
    ingested = streams.monthly_series_stream_ingest(spark, source, work_path=f"{scratch}/ingest")
    smoothed = streams.monthly_series_stream_smoothing(spark, source, work_path=f"{scratch}/smooth")
    con = duckdb_over(tiny)
    assert differences(ingested, con, monthly_sql.PARSED_MONTH_LINES)[:2] == (0, 0)
    assert differences(smoothed, con, monthly_sql.STREAM_SMOOTHED_MONTH_LINES)[:2] == (0, 0)


def test_shared_watermark_advances_between_batches(spark, scratch):
    # Made-up rows: (arrival, event ms, value), in three micro-batches.
    batches = [[(1, 10_000, 1.0), (2, 15_000, 2.0), (3, 11_000, 3.0)],
               [(4, 12_000, 9.0), (5, 15_500, 4.0)],
               [(6, 20_000, 8.0), (7, 13_999, 9.0)]]
    for rows in batches:
        table = spark.createDataFrame([(r, r % 2, ms, v) for r, ms, v in rows],
                                      "reading_id long, meter_id long, event_ms long, value double")
        land([table.withColumn("recv_ts", F.timestamp_micros("reading_id"))], f"{scratch}/source")
    out = streams.readings_stream_smooth_global_watermark(
        spark, f"{scratch}/source", work_path=f"{scratch}/work", max_files=1)
    # Folded by window: rows 1, 3, 2, 5, 6; rows 4 and 7 come behind the watermark.
    assert sorted((r["reading_id"], r["smoothed_value"]) for r in out.collect()) == [
        (1, 1.0), (2, 2.0), (3, 2.0), (5, 3.0), (6, 5.5)]


@pytest.mark.parametrize("cuts", [(5,), (1, 2, 17), (10, 20, 30)])
def test_event_streams_match_a_row_by_row_model(spark, scratch, cuts):
    # Made-up events of three users, one of them NULL, some late or repeated.
    draw = random.Random(sum(cuts))
    events = [(i, draw.choice([None, 1, 2]), 1_000_000 + 300 * i - draw.choice([0, 0, 500, 4000]),
               draw.choice([None, 1.0, 2.5, -3.0])) for i in range(40)]
    events.append(events[-1])
    bounds = [0, *cuts, len(events)]
    for low, high in zip(bounds, bounds[1:]):
        piece = spark.createDataFrame(events[low:high], "event_id long, user_id long, ms long, value double")
        (piece.select("event_id", "user_id", F.timestamp_millis("ms").alias("ts"), "value").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/source/events.parquet"))
        got = streams.events_stream_smoothing(spark, f"{scratch}/source", work_path=f"{scratch}/work")
    expected = []
    for user in (None, 1, 2):
        kept, newest = [], None
        for event in (e for e in events if e[1] == user):
            end = event[2] // 1000 * 1000 + 999
            if newest is None or end > newest - 1000:
                kept.append(event)
            newest = max(event[2], newest or 0)
        level = None
        for event_id, _, ms, value in sorted(kept, key=lambda e: (e[2] // 1000, e[0])):
            value = value or 0.0
            level = value if level is None else 0.5 * value + 0.5 * level
            expected.append((event_id, user or 0, ms, round(level, 9)))
    assert sorted((r[0], r[1] or 0, r[2], round(r[3], 9)) for r in got.collect()) == sorted(expected)


@pytest.mark.parametrize("window_ms", [1000, None])
def test_a_batch_reads_and_rewrites_only_the_buckets_of_its_series(spark, scratch, window_ms):
    # Made-up readings: 40 series in the first batch, one of them in the second.
    def smoothed():
        rows = streams.stream_table(spark, f"{scratch}/source", "readings")
        rows = series_rows(rows, value="value", time="ms", order=["id"], key="meter")
        return SmoothedStream(spark, f"{scratch}/work", window_ms=window_ms, buckets=8).run(rows)

    def folders(batch):
        return glob.glob(f"{scratch}/work/series/*/batch-{batch}/*/series_bucket=*")

    schema = "id long, meter long, ms long, value double"
    land([spark.createDataFrame([(k, k % 40, 1000 * k, 4.0) for k in range(80)], schema)], f"{scratch}/source")
    smoothed()
    meter_7 = spark.range(7, 8).select(F.pmod(F.hash("id"), F.lit(8))).first()[0]
    others = [path for path in folders(0) if not path.endswith(f"={meter_7}")]
    assert len(others) >= 7
    for path in others:  # out of reach of the second batch
        os.rename(path, path.replace("series_bucket", "_away"))
    land([spark.createDataFrame([(100, 7, 100_000, 8.0)], schema)], f"{scratch}/source")
    stream = smoothed()
    assert folders(1) and all(path.endswith(f"={meter_7}") for path in folders(1))
    for path in others:
        os.rename(path.replace("series_bucket", "_away"), path)
    assert {r["id"]: r[SMOOTHED] for r in stream.rows().collect()} == dict.fromkeys(range(80), 4.0) | {100: 6.0}
    assert stream.levels().count() == 40
    with pytest.raises(ValueError, match="not 9"):
        SmoothedStream(spark, f"{scratch}/work", window_ms=window_ms, buckets=9).levels()


def test_profile_stream_keeps_its_first_model(spark, tiny, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    training = spark.read.parquet(f"{tiny}/meter_profiles.parquet")
    scoring = spark.read.parquet(f"{tiny}/new_profiles.parquet").where("load_kw IS NULL").limit(2)
    training.write.parquet(f"{source}/meter_profiles.parquet")
    scoring.coalesce(1).write.parquet(f"{source}/new_profiles.parquet")
    streams.profile_stream_impute(spark, source, work_path=work)
    training.withColumn("load_kw", F.lit(1e6)).write.mode("append").parquet(f"{source}/meter_profiles.parquet")
    scoring.coalesce(1).write.mode("append").parquet(f"{source}/new_profiles.parquet")
    scored = streams.profile_stream_impute(spark, source, work_path=work).collect()
    assert len(scored) == 4 and len({r["imputed_value"] for r in scored}) == 1


def test_upsert_after_a_crash_before_the_first_commit(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, name string")
    os.makedirs(f"{scratch}/table/_temporary/0")
    insert_absent(spark, rows, f"{scratch}/table", "id")
    assert spark.read.parquet(f"{scratch}/table").count() == 2


def test_upsert_reads_only_the_ranges_of_its_keys(spark, scratch):
    table = f"{scratch}/table"
    insert_absent(spark, spark.range(0, 1000).withColumn("late", F.lit(False)), table, "id", keys_per_range=100)
    # Corrupted for the test: reading a file of any other range would fail.
    for path in glob.glob(f"{table}/key_range=[!29]/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"not a table")
    rows = spark.createDataFrame([(250, True), (990, True), (1005, True)], "id long, late boolean")
    insert_absent(spark, rows, table, "id", keys_per_range=100)
    stored = read_keyed(spark, table, rows.schema)
    with pytest.raises(Exception):
        stored.collect()
    found = spark.read.schema(rows.schema).parquet(*(f"{table}/key_range={k}" for k in (2, 9, 10)))
    assert found.count() == 201 and [row.id for row in found.where("late").collect()] == [1005]


def test_upsert_of_no_rows(spark, scratch):
    rows = spark.createDataFrame([], "id long, name string")
    insert_absent(spark, rows, f"{scratch}/table", "id")
    assert read_keyed(spark, f"{scratch}/table", rows.schema).count() == 0
