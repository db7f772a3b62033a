"""Whitening of embeddings against numpy's eigenvectors.  All vectors are made up for the tests."""

import numpy as np
import pytest

from featurecast.llm.whitening import bidiagonalised, whiten

SCHEMA = "vec_id long, embedding array<float>, x int"  # the last column clashes with a name used inside


def test_whitening_matches_eigenvectors(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 20)) * np.linspace(3, 0.3, 20)).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist(), 0) for k in range(150)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    frame = spark.createDataFrame(rows + [(2000 + k, v, 0) for k, v in enumerate(odd)], SCHEMA).repartition(6)
    found = {(r.vec_id, r.component): r for r in whiten(spark, frame).collect()}
    assert len(found) == 4 * len(rows)

    x = np.floor(vectors.astype(float) * 256).astype(int)
    sums, n = x.sum(axis=0), len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in range(1, 5):
        want = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        got = np.array([found[k, component].whitened for k in range(n)])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-9)
        assert found[1003, component][2:] == found[0, component][2:]
    for k in range(n):
        row = found[k, 1]
        assert (row.n, row.deviation) == (n, int(((n * x[k] - sums) ** 2).sum()))
        assert row.explained == pytest.approx(values[-1] / values.sum()) and row.identity_error < 1e-9


@pytest.mark.parametrize("block", [1, 3, 16])
def test_all_directions_are_found_also_with_equal_values(block):
    random = np.random.default_rng(1)
    left, right = (np.linalg.qr(random.standard_normal((size, 8)))[0] for size in (50, 8))
    given = np.array([5.0, 5, 5, 2, 2, 1, 0, 0])
    table = left * given @ right.T
    axes, values = bidiagonalised(lambda steps: table.T @ (table @ steps), 8, block)
    assert np.allclose(values[:6], given[:6]) and np.allclose(values[6:], 0, atol=1e-6)
    assert np.allclose(np.linalg.norm(table @ axes[:, :6], axis=0), given[:6])


def test_tables_without_variance_or_rows_give_none(spark):
    assert whiten(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark, spark.createDataFrame([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)], SCHEMA)).count() == 0
    line = spark.createDataFrame([(k, [k * 0.5, k * 1.0], 0) for k in range(5)], SCHEMA)
    assert {r.component for r in whiten(spark, line).collect()} == {1}


def test_vectors_of_different_lengths_fail(spark):
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whiten(spark, spark.createDataFrame([(1, [0.5, 1.0], 0), (2, [0.5], 0)], SCHEMA))
