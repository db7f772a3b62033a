import math
import random

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from featurecast.operators import ExponentialSmoother
from featurecast.operators.scan import apply_carry, fit_smoothing_factor, smooth_levels


def sequential(rows, alphas):
    """Brute-force fold: rows are (key, order, value) tuples."""
    out = {}
    levels = {}
    for key, order, value in sorted(rows, key=lambda r: (r[0], r[1])):
        x = 0.0 if value is None else value
        prev = levels.get(key)
        levels[key] = [x if prev is None else a * x + (1 - a) * p
                       for a, p in zip(alphas, prev or [None] * len(alphas))]
        out[(key, order)] = (levels[key], prev)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


value_strategy = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.none(),
    st.sampled_from([math.nan, math.inf, -math.inf]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(value_strategy, min_size=1, max_size=120),
    hot_share=st.floats(min_value=0.0, max_value=1.0),
    blocks=st.integers(min_value=1, max_value=13),
    seed=st.integers(min_value=0, max_value=1000),
)
def test_blocked_scan_equals_sequential_fold(spark, values, hot_share, blocks, seed):
    rnd = random.Random(seed)
    rows = [(0 if rnd.random() < hot_share else rnd.randint(1, 4), i, v) for i, v in enumerate(values)]
    alphas = [0.5, 0.1, 1.0, 0.0]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    out = smooth_levels(df, value="v", order=["t"], key="k", alphas=alphas,
                        output_cols=["a", "b", "c", "d"], previous_cols=["pa", "pb", "pc", "pd"],
                        num_blocks=blocks).collect()
    expected = sequential(rows, alphas)
    assert len(out) == len(rows)
    for r in out:
        levels, prev = expected[(r["k"], r["t"])]
        assert all(close(x, y) for x, y in zip([r["a"], r["b"], r["c"], r["d"]], levels)), (r, levels)
        if prev is None:
            assert [r["pa"], r["pb"], r["pc"], r["pd"]] == [None] * 4
        else:
            assert all(close(x, y) for x, y in zip([r["pa"], r["pb"], r["pc"], r["pd"]], prev))


def test_one_hot_key_spanning_every_block(spark):
    rows = [(7, i, float(i % 17)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    out = smooth_levels(df, value="v", order=["t"], key="k", num_blocks=16,
                        output_cols=["s"]).collect()
    expected = sequential(rows, [0.5])
    assert all(close(r["s"], expected[(7, r["t"])][0][0]) for r in out)


def test_apply_carry_non_finite():
    assert math.isnan(apply_carry(math.nan, 0.5, 3, 1.0))
    assert apply_carry(math.inf, 0.5, 5000, 1.0) == math.inf
    assert math.isnan(apply_carry(math.inf, 0.5, 2, -math.inf))
    assert math.isnan(apply_carry(math.inf, 0.0, 1, 1.0))
    assert apply_carry(2.0, 0.5, 2, 1.0) == 1.5


@pytest.mark.parametrize("values,expected", [
    ([20.0, 21.0, 19.0, 18.0, 20.0], [20.0, 20.5, 19.75, 18.875, 19.4375]),
    ([112.0, 118.0, 132.0], [112.0, 115.0, 123.5]),
    ([112.0, None, 132.0], [112.0, 56.0, 94.0]),
])
def test_short_series(spark, values, expected):
    times = [757900800000, 758160000000, 758246400000, 758246401000, 758246402000]
    df = spark.createDataFrame(list(zip(range(len(values)), times, values)),
                               "seq long, timestamp long, value double")
    stage = ExponentialSmoother(timeCol="timestamp", orderCols=["seq"])
    got = [r["smoothed_value"] for r in stage.transform(df).orderBy("seq").collect()]
    assert got == expected


def brute_fit(rows, alphas):
    by_key = {}
    for key, order, value in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(key, []).append(0.0 if value is None else value)
    best = {}
    for key, xs in by_key.items():
        if any(not math.isfinite(x) for x in xs):
            best[key] = (alphas[0], math.nan)
            continue
        scored = []
        for a in alphas:
            level, sse = xs[0], 0.0
            for x in xs[1:]:
                sse += (x - level) ** 2
                level = a * x + (1 - a) * level
            scored.append((sse, a))
        sse, a = min(scored)
        best[key] = (a, sse)
    return best


@pytest.mark.parametrize("blocks", [1, 5])
def test_alpha_fit_matches_brute_force(spark, blocks):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.gauss(50, 10) + (i % 40)) for i in range(600)]
    rows.append((4, 0, 5.0))
    rows.append((5, 0, 1.0))
    rows.append((5, 1, math.nan))
    alphas = [round(0.01 * i, 2) for i in range(1, 100)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = {r["k"]: (r["alpha"], r["sse"]) for r in fit_smoothing_factor(
        df, value="v", order=["t"], key="k", alphas=alphas, num_blocks=blocks).collect()}
    expected = brute_fit(rows, alphas)
    assert got.keys() == expected.keys()
    for key, (alpha, sse) in expected.items():
        if math.isnan(sse):
            assert got[key][0] == alpha and math.isnan(got[key][1])
        else:
            assert abs(got[key][1] - sse) <= 1e-9 * max(1.0, sse), key
    assert got[4] == (0.01, 0.0)


@pytest.mark.parametrize("blocks", [1, 4, 11])
def test_final_levels_match_last_smoothed_row(spark, blocks):
    from featurecast.operators.scan import final_levels

    rnd = random.Random(blocks)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.choice([None, math.nan, rnd.uniform(0, 9)])
             if i % 97 == 0 else rnd.uniform(0, 9)) for i in range(800)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = {r["k"]: r["level"] for r in final_levels(df, value="v", order=["t"], key="k",
                                                      num_blocks=blocks).collect()}
    expected = sequential(rows, [0.5])
    last = {}
    for k, t, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        last[k] = expected[(k, t)][0][0]
    assert got.keys() == last.keys()
    assert all(close(got[k], last[k]) for k in last)


@pytest.mark.parametrize("blocks", [1, 4])
def test_alpha_fit_of_constant_and_non_finite_series(spark, blocks):
    inf, nan = math.inf, math.nan
    series = {1: [7.3] * 400, 2: [1.0, inf, 2.0], 3: [inf], 4: [1.0, inf, inf], 5: [1.0, inf, -inf], 6: [inf, -inf, 1.0],
              7: [1.0, nan, inf], 8: [1e6 + 0.1] * 300 + [5.0]}
    rows = [(key, t, value) for key, values in series.items() for t, value in enumerate(values)]
    found = {r["k"]: r for r in fit_smoothing_factor(
        spark.createDataFrame(rows, "k long, t long, v double"), value="v", order=["t"], key="k",
        alphas=[0.01, 0.5, 0.99], num_blocks=blocks, with_level=True).collect()}
    assert found[1][1:] == (0.01, 0.0, 7.3)
    assert [(found[k]["alpha"], repr(found[k]["sse"])) for k in range(2, 8)] == [
        (0.01, sse) for sse in ("inf", "0.0", "nan", "inf", "nan", "nan")]
    assert found[8]["alpha"] == 0.01 and found[8]["sse"] == pytest.approx((1e6 - 4.9) ** 2, rel=1e-12)


@pytest.mark.parametrize("blocks", [1, 3])
def test_backtest_matches_a_line_by_line_model(spark, blocks):
    from featurecast.plans import monthly

    rnd = random.Random(blocks)
    lengths = {"a": 12, "b": 13, "c": 200, "d": 40, "e": 40, "f": 5}
    series = {name: [rnd.gauss(50, 9) + (k % 12) for k in range(size)] for name, size in lengths.items()}
    series["d"][3], series["e"][-2], series["f"][0] = math.inf, math.nan, math.nan
    rows = [(name, k, k // 2 * 2_678_400_000, v) for name, values in series.items() for k, v in enumerate(values)]
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "file_name string, line_no int, timestamp long, value double").repartition(blocks)
    found = {r["file_name"]: tuple(r)[1:] for r in monthly.backtest(table).collect()}

    def errors(values, alpha):
        level, squares = values[0], []
        for x in values[1:]:
            squares.append((x - level) ** 2)
            level = alpha * x + (1 - alpha) * level
        return squares

    for name in "bc":
        best = min(monthly.FIT_GRID, key=lambda a: sum(errors(series[name][:-12], a)))
        expected = (best, *(sum(errors(series[name], a)[-12:]) / 12 for a in (best, 0.5)))
        assert found[name] == pytest.approx(expected, rel=1e-9), name
    assert found["a"] == found["f"] == (None, None, None)
    for name in "de":
        assert found[name][0] == 0.01 and all(map(math.isnan, found[name][1:]))
