"""Supplied model tables, event-time checks and spike flags on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from featurecast.operators import ExponentialSmoother, MeanImputerModel
from featurecast.plans import profiles, readings


def profile_tables(spark, folder, models):
    rows = [(k, 1, "2026-01", "2026-01-02", 1.0, 2.0, 3, k % 3, k % 2, 1.0) for k in range(4)]
    columns = "profile_id long, meter_id long, month string, read_date string, load_kw double, temp_c float, outage_count int, site_idx int, tariff_idx int, phase_code double"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/new_profiles.parquet")
    spark.createDataFrame(models, "model_name string, f0 int, f1 int").write.parquet(f"{folder}/encoder_models.parquet")
    return folder


def test_thousands_of_supplied_models(spark, scratch):
    models = [(f"m{k}", position, 5) for k in range(11_000) for position in (0, 1)]
    found = profiles.onehot_model_broadcast(spark, profile_tables(spark, scratch + "/many", models))
    assert found.agg(F.count_distinct("model_name"), F.count("*"), F.count("site_vec")).first() == (11_000, 44_000, 44_000)


def test_no_supplied_model_gives_no_rows(spark, scratch):
    assert profiles.onehot_model_broadcast(spark, profile_tables(spark, scratch + "/none", [])).collect() == []


@pytest.mark.parametrize("rows", [[("m", 0, 5)], [("m", 0, 5), ("m", 1, 5), ("m", 1, 6)]])
def test_incomplete_supplied_model_fails(spark, scratch, rows):
    with pytest.raises(Exception, match="exactly one row for positions 0 and 1"):
        profiles.onehot_model_broadcast(spark, profile_tables(spark, scratch + "/bad", rows)).collect()


def test_the_given_session_loads_a_model(spark, tiny, scratch):
    profiles.load_imputer(spark, tiny).write().save(scratch + "/model")
    other, seen = spark.newSession(), []
    original = MeanImputerModel.set_fitted_data
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MeanImputerModel, "set_fitted_data", lambda self, data: (seen.append(data.sparkSession), original(self, data)))
        MeanImputerModel.read().session(other).load(scratch + "/model")
    assert [s._jsparkSession.equals(other._jsparkSession) for s in seen] == [True]


def test_event_times_may_be_timestamps_but_not_null(spark):
    rows = spark.createDataFrame([(3000, 8.0), (1000, 4.0), (2000, 2.0)], "ms long, value double")
    stamped = rows.withColumn("at", F.timestamp_millis("ms"))
    want = {r.ms: r.smoothed_value for r in ExponentialSmoother(timeCol="ms").transform(rows).collect()}
    assert {r.ms: r.smoothed_value for r in ExponentialSmoother(timeCol="at").transform(stamped).collect()} == want == {1000: 4.0, 2000: 3.0, 3000: 5.5}
    with pytest.raises(Exception, match="Invalid timestamp field in row"):
        ExponentialSmoother(timeCol="ms").transform(rows.unionAll(rows.limit(1).select(F.lit(None).cast("long"), "value"))).collect()


def test_a_nan_reading_hides_no_spike_before_it(spark, scratch):
    values = [1.0] * 40 + [100.0] + [1.0] * 40 + [float("nan"), 1.0]
    rows = [(k, 1, 1000 * k, k, v, "good") for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "reading_id long, meter_id long, event_ms long, s long, value double, quality string")
    table.withColumn("recv_ts", F.timestamp_seconds("s")).drop("s").write.parquet(f"{scratch}/readings.parquet")
    assert 40 in {r.reading_id for r in readings.readings_spike_flags(spark, scratch).collect()}
