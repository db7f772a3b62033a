"""Distances between two tables, on made-up values."""

import math

from featurecast.plans.drift import drift

SCHEMA = "x double, kind double"


def compared(spark, before, after):
    found = drift(spark, spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA), ["x"], ["kind"])
    return {row[0]: tuple(row)[1:] for row in found.collect()}


def test_distances_of_two_tables(spark):
    before = [(1.0, 0.0), (2.0, -0.0), (3.0, 1.0), (None, 1.0)]
    after = [(2.0, 0.0), (math.nan, math.nan), (math.nan, None), (5.0, math.nan)]
    found = compared(spark, before, after)
    assert found == {"x": (0.25, 0.0, 0.75), "kind": (0.0, 0.25, 2 / 3)} or (
        found["x"] == (0.25, 0.0, 0.75) and abs(found["kind"][2] - 2 / 3) < 1e-12)
    assert compared(spark, after, before)["x"] == (0.0, 0.25, 0.75)


def test_tables_without_rows_or_values(spark):
    assert compared(spark, [], [(1.0, None)]) == {"x": (None, 0.0, None), "kind": (None, 1.0, None)}
    assert compared(spark, [], []) == {"x": (None, None, None), "kind": (None, None, None)}
