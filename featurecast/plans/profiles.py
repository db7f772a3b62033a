"""Feature jobs over meter profiles.

``meter_profiles`` is the training table of monthly meter snapshots and
``new_profiles`` the table to score.  Every stage is fitted on the training
table (one aggregation job with partial aggregation; only the fitted values
reach the driver) and applied to the scoring table as a JVM projection, so
scoring is a narrow, shuffle-free stage of any size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from featurecast.functions.indexes import index_problem
from featurecast.functions.vectors import one_hot_vector
from featurecast.operators import (
    DateFeatureExtractor,
    MeanImputer,
    MeanImputerModel,
    OneHotEncoder,
    OneHotEncoderModel,
    StandardScaler,
    StandardScalerModel,
)
from featurecast.session import new_work_path
from featurecast.sources.tables import read_table

NUMERIC_COLUMNS = ["load_kw", "temp_c", "outage_count"]
CATEGORY_COLUMNS = ["site_idx", "tariff_idx"]
VECTOR_COLUMNS = ["site_vec", "tariff_vec"]
CHAIN_COLUMNS = ["profile_id", "load_kw_imputed", "load_kw_scaled", "year", "month", "day",
                 "site_vec", "tariff_vec"]


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_profiles")


def scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_profiles")


def fresh_session(spark: SparkSession) -> SparkSession:
    """A new session (own SQL conf and views) on the same cluster."""
    return spark.newSession()


# --- mean imputation -------------------------------------------------------

def load_imputer(spark: SparkSession, data_dir: str) -> MeanImputerModel:
    return MeanImputer(inputCol="load_kw", outputCol="imputed_value").fit(training(spark, data_dir))


def mean_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted mean per numeric profile column: ``column_name, mean``."""
    model = MeanImputer(inputCols=NUMERIC_COLUMNS).fit(training(spark, data_dir))
    return model.fitted_data(spark)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing loads of the scoring profiles with the training mean."""
    model = load_imputer(spark, data_dir)
    return model.transform(scoring(spark, data_dir)).select("profile_id", "imputed_value")


def mean_impute_same_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the load imputer on the training profiles and fill that same table."""
    model = load_imputer(spark, data_dir)
    return model.transform(training(spark, data_dir)).select("profile_id", "imputed_value")


def impute_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill every numeric column with its training mean (fractions kept)."""
    outputs = [f"{c}_imputed" for c in NUMERIC_COLUMNS]
    model = MeanImputer(inputCols=NUMERIC_COLUMNS, outputCols=outputs).fit(training(spark, data_dir))
    return model.transform(scoring(spark, data_dir)).select("profile_id", *outputs)


def imputer_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted load imputer, reload it in a fresh session, score."""
    path = new_work_path(spark, "imputer-model")
    load_imputer(spark, data_dir).write().overwrite().save(path)
    other = fresh_session(spark)
    loaded = MeanImputerModel.read().session(other).load(path)
    return loaded.transform(scoring(other, data_dir)).select("profile_id", "imputed_value")


# --- scaling -----------------------------------------------------------------

def load_scaler(spark: SparkSession, data_dir: str) -> StandardScalerModel:
    return StandardScaler(inputCol="load_kw", outputCol="scaled_value").fit(training(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of the training loads."""
    return load_scaler(spark, data_dir).fitted_data(spark).select("n", "mean", "std")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the scoring loads with training mean and deviation."""
    model = load_scaler(spark, data_dir)
    return model.transform(scoring(spark, data_dir)).select("profile_id", "scaled_value")


def scale_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler with centring and scaling off: temperatures widened to double."""
    model = StandardScaler(inputCol="temp_c", outputCol="scaled_value",
                           withMean=False, withStd=False).fit(training(spark, data_dir))
    return model.transform(training(spark, data_dir)).select("profile_id", "scaled_value")


def scale_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score every numeric column with training statistics."""
    outputs = [f"{c}_scaled" for c in NUMERIC_COLUMNS]
    model = StandardScaler(inputCols=NUMERIC_COLUMNS, outputCols=outputs).fit(
        training(spark, data_dir))
    return model.transform(scoring(spark, data_dir)).select("profile_id", *outputs)


def scaler_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted load scaler, reload it in a fresh session, score."""
    path = new_work_path(spark, "scaler-model")
    load_scaler(spark, data_dir).write().overwrite().save(path)
    other = fresh_session(spark)
    loaded = StandardScalerModel.read().session(other).load(path)
    return loaded.transform(scoring(other, data_dir)).select("profile_id", "scaled_value")


def impute_then_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute loads, then z-score; the scaler is fitted on imputed training loads."""
    pipeline = Pipeline(stages=[
        MeanImputer(inputCol="load_kw", outputCol="load_kw_imputed"),
        StandardScaler(inputCol="load_kw_imputed", outputCol="value"),
    ])
    model = pipeline.fit(training(spark, data_dir))
    return model.transform(scoring(spark, data_dir)).select("profile_id", "value")


# --- date features -----------------------------------------------------------

def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, two-digit month and day from the scoring profiles' read dates."""
    stage = DateFeatureExtractor(inputCol="read_date")
    return stage.transform(scoring(spark, data_dir)).select(
        "profile_id", "read_date", "year", "month", "day")


def meter_install_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of every meter's installation date."""
    stage = DateFeatureExtractor(inputCol="install_date")
    return stage.transform(read_table(spark, data_dir, "meters")).select(
        "meter_id", "year", "month", "day")


# --- one-hot encoding --------------------------------------------------------

def onehot_encoder(drop_last: bool = True) -> OneHotEncoder:
    return OneHotEncoder(inputCols=CATEGORY_COLUMNS, outputCols=VECTOR_COLUMNS,
                         dropLast=drop_last)


def onehot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table ``(f0, f1)`` of the encoder fitted on the training profiles."""
    model = onehot_encoder().fit(training(spark, data_dir))
    path = new_work_path(spark, "onehot-model-table")
    model.model_table(spark).write.parquet(path)
    return spark.read.parquet(path)


def _encode(model: OneHotEncoderModel, table: DataFrame) -> DataFrame:
    return model.transform(table).select("profile_id", *CATEGORY_COLUMNS, *VECTOR_COLUMNS)


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring site and tariff indexes, last category dropped."""
    model = onehot_encoder().fit(training(spark, data_dir))
    return _encode(model, scoring(spark, data_dir))


def onehot_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring indexes with a slot for every fitted category."""
    model = onehot_encoder(drop_last=False).fit(training(spark, data_dir))
    return _encode(model, scoring(spark, data_dir))


def onehot_encode_same_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on the training profiles and encode that same table."""
    model = onehot_encoder().fit(training(spark, data_dir))
    return _encode(model, training(spark, data_dir))


def onehot_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted encoder with its model table, reload, and score."""
    path = new_work_path(spark, "onehot-model")
    onehot_encoder().fit(training(spark, data_dir)).write().overwrite().save(path)
    other = fresh_session(spark)
    loaded = OneHotEncoderModel.read().session(other).load(path)
    return _encode(loaded, scoring(other, data_dir))


def cast_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode tariff indexes after casting them to double and renaming them."""
    train = training(spark, data_dir).select(F.col("tariff_idx").cast("double").alias("input"))
    score = scoring(spark, data_dir).select(
        "profile_id", F.col("tariff_idx").cast("double").alias("input"))
    model = OneHotEncoder(inputCols=["input"], outputCols=["input_vec"]).fit(train)
    return model.transform(score).select("profile_id", "input", "input_vec")


def index_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training profile whose phase code is not a valid category index."""
    table = training(spark, data_dir)
    return (table.select("profile_id", "phase_code",
                         index_problem(F.col("phase_code")).alias("message"))
            .where(F.col("message").isNotNull()))


def onehot_score_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring indexes that the fitted encoder cannot encode (empty = all good)."""
    model = onehot_encoder().fit(training(spark, data_dir))
    sizes = model.sizes()
    table = scoring(spark, data_dir)
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"),
                 F.lit(size).cast("int").alias("size"))
        for c, size in zip(CATEGORY_COLUMNS, sizes)
    ])
    exploded = table.select("profile_id", F.inline(checks))
    v = F.col("value")
    return exploded.where(v.isNull() | (v < 0) | (v > F.col("size")))


def onehot_model_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring profiles once per supplied (exported) model table.

    Each model needs exactly one row for position 0 and one for position 1;
    another shape fails the job.  The models are reduced to one row each and
    paired with every profile.  No side is forced to be broadcast: Spark does
    so only below its own size limit.
    """
    models = read_table(spark, data_dir, "encoder_models")
    per_model = models.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("f0") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("f0") == 1, 1)).alias("n1"),
        F.max(F.when(F.col("f0") == 0, F.col("f1"))).cast("int").alias("site_size"),
        F.max(F.when(F.col("f0") == 1, F.col("f1"))).cast("int").alias("tariff_size"),
    )
    complete = (F.col("n0") == 1) & (F.col("n1") == 1) & (F.col("rows") == 2)
    problem = F.concat(F.lit("model "), F.coalesce("model_name", F.lit("NULL")),
                       F.lit(" needs exactly one row for positions 0 and 1"))
    supplied = per_model.select("model_name", *[
        F.when(complete, F.col(size)).otherwise(F.raise_error(problem).cast("int")).alias(size)
        for size in ("site_size", "tariff_size")
    ])
    table = scoring(spark, data_dir).select("profile_id", *CATEGORY_COLUMNS)
    return table.crossJoin(supplied).select(
        "model_name",
        "profile_id",
        one_hot_vector(F.col("site_idx"), F.col("site_size")).alias("site_vec"),
        one_hot_vector(F.col("tariff_idx"), F.col("tariff_size")).alias("tariff_vec"),
    )


# --- the feature chain -------------------------------------------------------

def feature_chain() -> Pipeline:
    """Impute load, scale the imputed load, date parts, one-hot categories."""
    return Pipeline(stages=[
        MeanImputer(inputCol="load_kw", outputCol="load_kw_imputed"),
        StandardScaler(inputCol="load_kw_imputed", outputCol="load_kw_scaled"),
        DateFeatureExtractor(inputCol="read_date"),
        onehot_encoder(),
    ])


def fit_feature_chain(spark: SparkSession, data_dir: str) -> PipelineModel:
    return feature_chain().fit(training(spark, data_dir))


def _write_and_read(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = new_work_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def feature_chain_fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the chain on the training profiles and write the scored profiles."""
    model = fit_feature_chain(spark, data_dir)
    scored = model.transform(scoring(spark, data_dir)).select(*CHAIN_COLUMNS)
    return _write_and_read(spark, scored, "scored-profiles")


def feature_chain_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the chain on the training profiles and write that table transformed."""
    model = fit_feature_chain(spark, data_dir)
    features = model.transform(training(spark, data_dir)).select(*CHAIN_COLUMNS)
    return _write_and_read(spark, features, "training-features")


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted chain, reload it in a fresh session, and score."""
    path = new_work_path(spark, "feature-chain")
    fit_feature_chain(spark, data_dir).write().overwrite().save(path)
    other = fresh_session(spark)
    other.createDataFrame([(0,)], "n int")  # makes it the active session, which loads the stages
    loaded = PipelineModel.load(path)
    return loaded.transform(scoring(other, data_dir)).select(*CHAIN_COLUMNS)
