"""Principal components and whitening of embeddings by block Golub-Kahan-Lanczos.

The centred rows ``X`` are bidiagonalised: products ``Xv`` give left vectors,
products ``X'u`` give right ones, and each new vector is made orthogonal to all
earlier ones of its side.  ``BLOCK`` vectors advance together, so a table is read
``dimensions / BLOCK`` times, and equal eigenvalues are all found.

A left vector has one entry per row of the table, so it is never stored.  It is
kept as the short vector ``w`` with ``u = Xw``.  One job per block then yields
``X'Xw``, from which norms and inner products of left vectors follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm.tables import saved

#: Steps of one unit of an embedding's entries.
SCALE = 256
BLOCK = 16
#: Eigenvalues below this share of the largest count as zero.
RANK_TOLERANCE = 1e-12
LARGEST_LONG = 2.0**63
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with the given ``sums`` by dimension.

    ``components`` has one unit eigenvector per column, by falling eigenvalue;
    ``variances`` are the eigenvalues and ``explained`` their shares of the total.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each with variance 1 over the fitted vectors."""
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance to the mean times ``n`` squared, as exact whole numbers."""
        away = np.abs(self.centred(vectors)).max(initial=0.0) * self.n
        if away**2 * vectors.shape[1] >= LARGEST_LONG:
            raise OverflowError("squared deviations do not fit a long")
        return ((self.n * vectors - self.sums) ** 2).sum(axis=1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole steps of ``1 / SCALE``, rounded down.

    Rows whose ``embedding`` is NULL, empty, or holds a NULL, NaN or infinite
    entry are left out.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * SCALE))
    return embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("x"))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(-1, size)


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``part`` gives for some of them.

    Each task adds up its own rows; Spark adds the tasks' sums entry by entry.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = part(_matrix(batch, size)).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    table = vectors.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(len(table), np.int64 if kind == "long" else np.float64)
    total[table["place"].to_numpy()] = table["value"].to_numpy()
    return total


def _orthonormal(vectors: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis of the columns' span, without directions that are rounding noise."""
    basis, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    return basis[:, sizes > scale * 1e-10]


def bidiagonalised(gram: Callable[[np.ndarray], np.ndarray], size: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and falling singular values of ``X``.

    ``gram(w)`` returns ``X'(Xw)`` for a few columns ``w`` of length ``size``.
    """
    random = np.random.default_rng(0)
    right = np.empty((size, 0))
    left, images = np.empty((size, 0)), np.empty((size, 0))  # w of each left vector u = Xw, and X'u
    new, largest = np.empty((size, 0)), 0.0
    while right.shape[1] < size:
        if not new.shape[1]:  # the start, or all that the last start could reach is found
            new = random.standard_normal((size, min(block, size - right.shape[1])))
            new -= right @ (right.T @ new)
            new = _orthonormal(new - right @ (right.T @ new), 1.0)
        right = np.hstack([right, new])
        steps = new - left @ (images.T @ new)
        image = gram(steps)
        squares, turn = np.linalg.eigh(steps.T @ image)
        largest = max(largest, squares.max())
        kept = squares > RANK_TOLERANCE * largest
        turn = turn[:, kept] / np.sqrt(squares[kept])
        steps, image = steps @ turn, image @ turn
        again = images.T @ steps
        steps, image = steps - left @ again, image - images @ again
        left, images = np.hstack([left, steps]), np.hstack([images, image])
        rest = image - right @ (right.T @ image)
        new = _orthonormal(rest - right @ (right.T @ rest), np.sqrt(largest))[:, : size - right.shape[1]]
    # Block bidiagonal up to rounding, as left and right vectors meet only their neighbours.
    _, values, turn = np.linalg.svd(images.T @ right, full_matrices=False)
    return right @ turn.T, values


def fit_whitening(vectors: DataFrame, components: int = 4, block: int = BLOCK) -> Whitening | None:
    """Fit on every row of a stored table with whole-number vectors ``x``.

    Returns None if there is no row.  Components without variance are left out,
    so there may be fewer than asked for.  Vectors of different lengths fail.
    """
    n, size, longest = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if size != longest:
        raise ValueError(f"vectors have {size} to {longest} entries")
    sums = _total(vectors, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def gram(steps: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ steps)

        return _total(vectors, size, part, "double").reshape(steps.shape)

    axes, values = bidiagonalised(gram, size, block)
    variances = values**2 / n
    kept = np.flatnonzero(variances > RANK_TOLERANCE * max(variances.max(initial=0.0), 1 / n))[:components]
    return Whitening(n, sums, axes[:, kept], variances[kept], variances[kept] / variances.sum())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""

    def part(x: np.ndarray) -> np.ndarray:
        found = model.whitened(x)
        return found.T @ found

    size = len(model.variances)
    covariance = _total(vectors, len(model.sums), part, "double").reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(spark: SparkSession, embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of all embeddings: one row for each vector and component.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored.  See :func:`whole_vectors` for the rows left out.  The
    fit takes each distinct vector once, so copies don't weigh more; every copy
    gets its rows.  Columns: ``n`` distinct vectors, exact squared ``deviation``
    from their mean (times ``n`` squared), ``whitened`` coordinate, ``explained``
    share of the variance, and the fit's ``identity_error``.  Tables without
    variance or rows give none.
    """
    rows = whole_vectors(embeddings)
    distinct = saved(spark, rows.select("x").distinct(), "vectors")
    model = fit_whitening(distinct, components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], RESULT)
    error = identity_error(distinct, model)
    count = len(model.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, len(model.sums))
            columns = [
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * count, model.n)),
                pa.array(np.repeat(model.deviations(x), count)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * count, error)),
            ]
            ids = batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), count)))
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=names)

    return rows.mapInArrow(run, RESULT)
