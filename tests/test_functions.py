import math

import pytest
from pyspark.sql import functions as F

from featurecast.functions import date_parts, index_problem, one_hot_vector
from featurecast.functions.series import parse_series_line
from featurecast.sources.exports import parse_month_lines

# Date texts made up for the test; many are malformed on purpose.
DATES = [
    ("2023-10-26", 2023, "10", "26"),
    ("2024-01-15", 2024, "01", "15"),
    ("2023-12-31", 2023, "12", "31"),
    ("2024-02-29", 2024, "02", "29"),
    ("2023-05-08", 2023, "05", "08"),
    (None, None, None, None),
    ("2023/10/26", None, None, None),
    ("2023-1-1", None, None, None),
    ("2023-02-30", 2023, "02", "28"),
    ("2024-02-31", 2024, "02", "29"),
    ("2023-04-31", 2023, "04", "30"),
    ("2023-01-32", None, None, None),
    ("2023-00-10", None, None, None),
    ("2023-13-01", None, None, None),
    ("0000-01-01", None, None, None),
    ("2023-10-26 10:00:00", None, None, None),
    (" 2023-10-26", None, None, None),
    ("2023-10-26\r", None, None, None),
    ("2023-10-26\n", None, None, None),
    ("", None, None, None),
    ("unknown", None, None, None),
    ("２０２３-10-26", None, None, None),
    ("26.10.2023", None, None, None),
]


def test_date_parts(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DATES], "d string")
    year, month, day = date_parts(F.col("d"))
    got = {r["d"]: (r["y"], r["m"], r["dd"]) for r in
           df.select("d", year.alias("y"), month.alias("m"), day.alias("dd")).collect()}
    for text, *expected in DATES:
        assert got[text] == tuple(expected), text


INDEXES = [
    (0.0, None), (2.0, None), (-0.0, None), (None, "Null value not supported."),
    (0.5, "Value 0.5 cannot be parsed as indexed integer."),
    (2.75, "Value 2.75 cannot be parsed as indexed integer."),
    (1e-9, "Value 1.0E-9 cannot be parsed as indexed integer."),
    (3e9, "Value 3.0E9 cannot be parsed as indexed integer."),
    (float("nan"), "Value NaN cannot be parsed as indexed integer."),
    (float("inf"), "Value Infinity cannot be parsed as indexed integer."),
    (-1.0, "Negative value not supported."),
]


def test_index_problem_messages(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(INDEXES)], "i int, v double")
    got = {r["i"]: r["m"] for r in df.select("i", index_problem(F.col("v")).alias("m")).collect()}
    for i, (_, message) in enumerate(INDEXES):
        assert got[i] == message, INDEXES[i]


def test_one_hot_vector_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "v int")
    got = sorted(tuple(r["vec"]) for r in df.select(one_hot_vector(F.col("v"), 2).alias("vec")).collect())
    assert got == [(2, [], []), (2, [0], [1.0]), (2, [1], [1.0])]


@pytest.mark.parametrize("value,fragment", [
    (3, "out of range"), (-1, "Negative value"), (None, "Null value"),
])
def test_one_hot_vector_rejects(spark, value, fragment):
    df = spark.createDataFrame([(value,)], "v int")
    with pytest.raises(Exception, match=fragment):
        df.select(one_hot_vector(F.col("v"), 2).alias("vec")).collect()


# Export lines made up for the test; many are corrupted on purpose.
LINES = [
    ("1949-01,112", -662688000000, 112.0),
    ("1949-02,118", -660009600000, 118.0),
    ("1960-12,432", -286675200000, 432.0),
    ("1949-01", -662688000000, 0.0),
    ("1949-01,", -662688000000, 0.0),
    ("1949-01,abc", -662688000000, 0.0),
    ("1949-01,inf", -662688000000, 0.0),
    ("1949-01,12f", -662688000000, 0.0),
    ("1949-01,n/a", -662688000000, 0.0),
    ("1949-01,-", -662688000000, 0.0),
    ("1949-01,NaN", -662688000000, math.nan),
    ("1949-01,-Infinity", -662688000000, -math.inf),
    ("1949-01,1e999", -662688000000, math.inf),
    ("1949-1,1e2,extra", -662688000000, 100.0),
    ("1949-13,7", -631152000000, 7.0),
    ("1949-01-15,7", -662688000000, 7.0),
    ("1949-01, 12.5 \r", -662688000000, 12.5),
    ("1949-01,12,5", -662688000000, 12.0),
    ("1949-01,12.34e2", -662688000000, 1234.0),
    ("1970-01,1", 0, 1.0),
]


def test_parse_series_line(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(LINES)], "i int, line string")
    ts, value = parse_series_line(F.col("line"))
    got = {r["i"]: (r["t"], r["v"]) for r in df.select("i", ts.alias("t"), value.alias("v")).collect()}
    for i, (line, t, v) in enumerate(LINES):
        assert got[i][0] == t, line
        if math.isnan(v):
            assert math.isnan(got[i][1]), line
        else:
            assert got[i][1] == v, line


def test_bad_month_fails_the_job(spark):
    df = spark.createDataFrame([("f", 1, "Month,Passengers")], "file_name string, line_no int, line string")
    with pytest.raises(Exception, match="Invalid timestamp format: Month"):
        parse_month_lines(df).collect()


def test_audit_flags(spark):
    rows = [("f", 1, "1949-01,1"), ("f", 2, "1949-1,2,x"), ("f", 3, "1949-02,"),
            ("f", 4, "1949-01,NaN"), ("f", 5, "1949-03,0\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in parse_month_lines(df, diagnostics=True).collect()}
    assert got[2]["irregular_month"] and got[2]["extra_fields"]
    assert got[3]["zero_filled"] and not got[1]["zero_filled"]
    assert got[4]["non_finite"]
    assert not got[5]["irregular_month"] and not got[5]["zero_filled"]


def test_earlier_maximum_across_blocks(spark):
    from featurecast.plans.monthly import earlier_maximum

    rows = [("a", i, (i * 37) % 101) for i in range(1, 300)] + [("b", 1, 5), ("b", 2, 3)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    got = {(r["k"], r["n"]): r["earlier_max"] for r in earlier_maximum(df, "k", "n", "v", block=16).collect()}
    for key in ("a", "b"):
        seen = None
        for k, n, v in sorted(r for r in rows if r[0] == key):
            assert got[(k, n)] == seen, (k, n)
            seen = v if seen is None else max(seen, v)


def test_shortest_decimals_read_back_as_the_same_double(spark):
    from featurecast.functions.indexes import shortest_decimal

    expected = {2e23: "2.0E23", 0.5: "0.5", -2.75: "-2.75", 3e9: "3.0E9", 1e-9: "1.0E-9", 1e7: "1.0E7", 9999999.5: "9999999.5",
                0.001: "0.001", 0.00123: "0.00123", 1.1e-10: "1.1E-10", 0.1 + 0.2: "0.30000000000000004", -0.0: "-0.0",
                float("nan"): "NaN", float("-inf"): "-Infinity", 1.7976931348623157e308: "1.7976931348623157E308"}
    rows = spark.createDataFrame([(v, t) for v, t in expected.items()], "v double, expected string")
    for row in rows.withColumn("found", shortest_decimal(F.col("v"))).collect():
        assert row["found"] == row["expected"]
