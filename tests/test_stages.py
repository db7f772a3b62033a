import math

import pytest
from pyspark.sql import functions as F
from pyspark.ml import Pipeline, PipelineModel

from featurecast.operators import (
    DateFeatureExtractor,
    MeanImputer,
    MeanImputerModel,
    OneHotEncoder,
    OneHotEncoderModel,
    StandardScaler,
    StandardScalerModel,
)


def values(df, col):
    return [r[col] for r in df.collect()]


@pytest.mark.parametrize("schema,rows,mean,expected", [
    ("value double", [10.0, 20.0, 30.0, None], 20.0, [10.0, 20.0, 30.0, 20.0]),
    ("value double", [None, None], 0.0, [0.0, 0.0]),
    ("value int", [1, 2, None], 1.5, [1.0, 2.0, 1.5]),
])
def test_mean_imputer(spark, schema, rows, mean, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], f"i int, {schema}")
    model = MeanImputer(inputCol="value").fit(df)
    assert model.means["value"] == mean
    out = model.transform(df).orderBy("i")
    assert values(out, "imputed_value") == expected


def test_mean_imputer_keeps_nan(spark):
    df = spark.createDataFrame([(0, 1.0), (1, math.nan), (2, None)], "i int, value double")
    model = MeanImputer(inputCol="value").fit(df)
    assert math.isnan(model.means["value"])
    out = values(model.transform(df).orderBy("i"), "imputed_value")
    assert out[0] == 1.0 and math.isnan(out[1]) and math.isnan(out[2])


def test_imputer_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.0,), (None,), (4.0,)], "value double")
    model = MeanImputer(inputCol="value", outputCol="filled").fit(df)
    model.write().overwrite().save(f"{scratch}/imputer")
    loaded = MeanImputerModel.load(f"{scratch}/imputer")
    assert loaded.means == model.means and loaded.getOutputCol() == "filled"
    assert values(loaded.transform(df), "filled") == values(model.transform(df), "filled")


@pytest.mark.parametrize("rows,expected", [
    ([10.0, 20.0, 30.0, None], [-1.0, 0.0, 1.0, None]),
    ([5.0, 5.0, None], [0.0, 0.0, None]),
    ([7.0], [0.0]),
])
def test_standard_scaler(spark, rows, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, value double")
    model = StandardScaler(inputCol="value").fit(df)
    assert values(model.transform(df).orderBy("i"), "scaled_value") == expected


def test_scaler_passthrough_reads_no_data(spark):
    df = spark.createDataFrame([(0, 22.8), (1, None)], "i int, value float")
    model = StandardScaler(inputCol="value", withMean=False, withStd=False).fit(df)
    out = values(model.transform(df).orderBy("i"), "scaled_value")
    assert out == [22.799999237060547, None]


def test_scaler_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "value double")
    model = StandardScaler(inputCol="value").fit(df)
    model.write().overwrite().save(f"{scratch}/scaler")
    loaded = StandardScalerModel.load(f"{scratch}/scaler")
    assert loaded.stats == model.stats
    assert values(loaded.transform(df), "scaled_value") == values(model.transform(df), "scaled_value")


def encode(spark, train, score, dtype="double", drop_last=True):
    cast = float if dtype == "double" else int
    tr = spark.createDataFrame([(cast(v),) for v in train], f"input {dtype}")
    sc = spark.createDataFrame([(i, cast(v)) for i, v in enumerate(score)], f"i int, input {dtype}")
    model = OneHotEncoder(inputCols=["input"], outputCols=["vec"], dropLast=drop_last).fit(tr)
    return model, [tuple(r["vec"]) for r in model.transform(sc).orderBy("i").collect()]


@pytest.mark.parametrize("dtype", ["double", "int"])
def test_onehot_golden_vectors(spark, dtype):
    model, got = encode(spark, [0, 1, 2, 0], [0, 1, 2], dtype)
    assert got == [(2, [0], [1.0]), (2, [1], [1.0]), (2, [], [])]
    assert [tuple(r) for r in model.model_table(spark).collect()] == [(0, 2)]


def test_onehot_keep_last(spark):
    _, got = encode(spark, [0, 1, 2, 0], [0, 1, 2, 3], drop_last=False)
    assert got == [(3, [0], [1.0]), (3, [1], [1.0]), (3, [2], [1.0]), (3, [], [])]


def test_onehot_model_table_with_gaps(spark):
    df = spark.createDataFrame([(0, 5), (2, 1)], "a int, b int")
    model = OneHotEncoder(inputCols=["a", "b"], outputCols=["va", "vb"]).fit(df)
    assert sorted(tuple(r) for r in model.model_table(spark).collect()) == [(0, 2), (1, 5)]


@pytest.mark.parametrize("train,message", [
    ([0.5, 1, 2, 0], "Value 0.5 cannot be parsed as indexed integer."),
    ([-1.0, 1.0], "Negative value not supported."),
    ([0.0, None], "Null value not supported."),
])
def test_onehot_fit_rejects(spark, train, message):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in train], "input double")
    with pytest.raises(Exception, match=message):
        OneHotEncoder(inputCols=["input"], outputCols=["vec"]).fit(df)


def test_onehot_score_rejects_fraction(spark):
    with pytest.raises(Exception, match="Value 0.5 cannot be parsed as indexed integer."):
        encode(spark, [0, 1, 2, 0], [0.5, 1, 2, 0])


def test_onehot_refuses_skip_and_empty_input(spark):
    df = spark.createDataFrame([(1.0,)], "input double")
    with pytest.raises(ValueError):
        OneHotEncoder(inputCols=["input"], outputCols=["vec"], handleInvalid="skip").fit(df)
    with pytest.raises(ValueError):
        OneHotEncoder(inputCols=["input"], outputCols=["vec"]).fit(df.limit(0))
    with pytest.raises(ValueError):
        OneHotEncoder(inputCols=["input", "input"], outputCols=["vec"]).fit(df)


def test_onehot_round_trip_and_supplied_table(spark, scratch):
    model, got = encode(spark, [0, 1, 2, 0], [0, 1, 2])
    model.write().overwrite().save(f"{scratch}/onehot")
    loaded = OneHotEncoderModel.load(f"{scratch}/onehot")
    assert loaded.maxima == [2] and loaded.getDropLast()
    supplied = OneHotEncoderModel.from_model_table(
        model.model_table(spark), inputCols=["input"], outputCols=["vec"])
    sc = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 2.0)], "i int, input double")
    for m in (loaded, supplied):
        assert [tuple(r["vec"]) for r in m.transform(sc).orderBy("i").collect()] == got


def test_supplied_table_needs_every_position(spark):
    table = spark.createDataFrame([(0, 3), (0, 4)], "f0 int, f1 int")
    with pytest.raises(ValueError):
        OneHotEncoderModel.from_model_table(table, inputCols=["a", "b"], outputCols=["x", "y"])


def test_date_features_custom_names(spark):
    df = spark.createDataFrame([("2023-02-30",)], "d string")
    stage = DateFeatureExtractor(inputCol="d", outputCols=["y", "m", "dd"])
    assert [tuple(r) for r in stage.transform(df).select("y", "m", "dd").collect()] == [(2023, "02", "28")]


def test_pipeline_round_trip(spark, scratch):
    train = spark.createDataFrame(
        [(1.0, "2024-02-31", 0), (None, "bad", 2), (3.0, None, 1)], "x double, d string, c int")
    pipeline = Pipeline(stages=[
        MeanImputer(inputCol="x", outputCol="xi"),
        StandardScaler(inputCol="xi", outputCol="xs"),
        DateFeatureExtractor(inputCol="d"),
        OneHotEncoder(inputCols=["c"], outputCols=["cv"]),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{scratch}/chain")
    loaded = PipelineModel.load(f"{scratch}/chain")
    cols = ["xi", "xs", "year", "month", "day", "cv"]
    assert (sorted(map(str, loaded.transform(train).select(*cols).collect()))
            == sorted(map(str, model.transform(train).select(*cols).collect())))


def test_onehot_ml_vectors(spark):
    from pyspark.ml.linalg import SparseVector

    tr = spark.createDataFrame([(0,), (1,), (2,)], "input int")
    model = OneHotEncoder(inputCols=["input"], outputCols=["vec"], outputFormat="vector").fit(tr)
    got = [r["vec"] for r in model.transform(tr).orderBy("input").collect()]
    assert got == [SparseVector(2, {0: 1.0}), SparseVector(2, {1: 1.0}), SparseVector(2, {})]


def test_results_without_the_input(spark):
    from featurecast.operators import ExponentialSmoother

    rows = spark.createDataFrame([(1, 2.0, 1, "2020-02-31"), (2, None, 0, None)], "t long, x double, c int, day string")
    stages = [(MeanImputer(inputCol="x", outputCol="y"), ["y"]), (StandardScaler(inputCol="x", outputCol="y"), ["y"]),
              (OneHotEncoder(inputCols=["c"], outputCols=["y"]), ["y"]),
              (DateFeatureExtractor(inputCol="day"), ["year", "month", "day"]),
              (ExponentialSmoother(inputCol="x", timeCol="t"), ["t", "smoothed_value"])]
    for stage, columns in stages:
        fitted = [s.fit(rows) if hasattr(s, "fit") else s for s in (stage, stage.copy().setKeepInput(False))]
        kept, alone = (s.transform(rows) for s in fitted)
        assert alone.columns == columns and set(kept.columns) == {*rows.columns, *columns}
        assert sorted(map(str, alone.collect())) == sorted(map(str, kept.select(*columns).collect()))


def test_times_without_a_zone_are_utc(spark):
    from featurecast.operators.smoothing import event_millis

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = ["2026-03-08 02:30:00.1239", "2026-11-01 01:30:00", "1969-12-31 23:59:59.9991", "1883-11-18 12:00:00"]
        times = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select(
            "k", F.col("t").cast("timestamp_ntz").alias("plain"), F.concat("t", F.lit("+00:00")).cast("timestamp").alias("zoned"))
        found = times.select("k", *[event_millis(F.col(name), kind) for name, kind in times.dtypes[1:]]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r[1] for r in found} == {1772937000123, 1793496600000, -1, -2717668800000}
    assert all(r[1] == r[2] for r in found)
