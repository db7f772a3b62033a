"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from featurecast.operators import ExponentialSmoother
from featurecast.plans import profiles, readings

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsIn", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    profiles.mean_impute, profiles.standard_scale, profiles.onehot_encode,
    profiles.date_features, profiles.impute_all_numeric, profiles.cast_rename,
])
def test_scoring_runs_in_the_jvm_without_shuffles(spark, tiny, job):
    plan = plan_text(job(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "Exchange" not in plan, plan


def test_scoring_scan_reads_only_needed_columns(spark, tiny):
    plan = plan_text(profiles.onehot_encode(spark, tiny))
    assert "ReadSchema: struct<profile_id:bigint,site_idx:int,tariff_idx:int>" in plan


@pytest.mark.parametrize("job", [
    readings.readings_smooth_event_time_global, readings.readings_latest_level,
    readings.site_minute_totals_smoothed,
])
def test_smoothing_never_gathers_rows_in_one_partition(spark, tiny, job):
    plan = plan_text(job(spark, tiny))
    assert "SinglePartition" not in plan, plan


def test_smoother_round_trip(spark, scratch):
    stage = ExponentialSmoother(smoothingFactor=0.3, timeCol="t", orderCols=["seq"],
                                keyCols=["k"], outputCol="s")
    stage.write().overwrite().save(f"{scratch}/smoother")
    loaded = ExponentialSmoother.load(f"{scratch}/smoother")
    df = spark.createDataFrame([(1, 0, 1000, 1.0), (1, 1, 2000, 2.0), (2, 0, 1000, 5.0)],
                               "k int, seq int, t long, value double")
    got = sorted((r["k"], r["seq"], r["s"]) for r in loaded.transform(df).collect())
    assert got == [(1, 0, 1.0), (1, 1, 0.3 * 2.0 + 0.7 * 1.0), (2, 0, 5.0)]
