"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: hashed text features share one weight vector, and
ordered thresholds cut its scale into grades, so

    P(grade > k) = sigmoid(weights . features - threshold[k]).

It gives each text an expected grade and the probability of the top grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.samples import bounded_sample
from featurecast.llm.words import WordTable, mapped, sums

SAMPLE_ROWS = 20_000
BITS = 18
#: A feature gets a weight if at least so many sampled texts hold it and their
#: mean grade differs by so many standard errors from the mean of all texts.
LEAST_TEXTS, LEAST_ERRORS = 5, 4.0
STEPS, RATE, PENALTY = 300, 0.1, 1e-5
_EDGE = ".,;:!?\"'()[]{}<>|*#&%$~-"
#: Shapes of words: plain, upper case, with symbols, with digits, symbols only.
SHAPES = 5
_LEVELS = np.array([0.02, 0.1, 0.25, 0.5, 0.8])


def _word(word: str) -> int:
    """Hashed feature of the bare lower-case word, and the word's shape above it."""
    bare = word.strip(_EDGE)
    if not bare:
        shape = 4
    elif any(c in "#*$%&|<>!" for c in word):
        shape = 2
    elif any(map(str.isdigit, bare)):
        shape = 3
    else:
        shape = int(len(bare) > 1 and bare.isupper())
    return xxhash.xxh3_64_intdigest(bare.lower()) % ((1 << BITS) - 64) + 64 | shape << BITS


_words = WordTable(_word)


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text: its words, and how its words look overall."""
    words = text.split() if text else []
    if not words:
        return np.empty(0, np.int64)
    coded = np.fromiter(map(_words.__getitem__, words), np.int64, len(words))
    own = np.unique(coded & ((1 << BITS) - 1))
    shares = np.append(np.bincount(coded >> BITS, minlength=SHAPES) / len(words), 1 - len(own) / len(words))
    overall = np.arange(SHAPES + 1) * 8 + np.searchsorted(_LEVELS, shares)
    return np.concatenate([overall, own])


@dataclass
class OrdinalModel:
    """Feature weights and ascending thresholds between the grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) for each text and each k; 0 for texts without words."""
        found = [features(text) for text in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.concatenate(found) if found else np.empty(0, np.int64)
        score = sums(self.weights[flat].astype(float), lengths)
        return _sigmoid(score[:, None] - self.thresholds) * (lengths > 0)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with a small quadratic penalty, by Adam on all rows."""
    size, top = 1 << BITS, int(grades.max(initial=1))
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    texts = np.bincount(flat, minlength=size)
    apart = np.bincount(flat, (grades - grades.mean())[owner], size) if len(rows) else np.zeros(size)
    telling = (texts >= LEAST_TEXTS) & (np.abs(apart) >= LEAST_ERRORS * np.sqrt(texts) * (grades.std() if len(rows) else 1))
    owner = owner[telling[flat]]
    used, flat = np.unique(flat[telling[flat]], return_inverse=True)
    # Parameters: weights, the first threshold, and logs of the gaps between thresholds.
    values = np.zeros(len(used) + top)
    shares = np.clip([(grades > k).mean() if len(grades) else 0.5 for k in range(top)], 0.01, 0.99)
    start = np.maximum.accumulate(np.log((1 - shares) / shares) + 0.01 * np.arange(top))
    values[len(used)] = start[0]
    values[len(used) + 1 :] = np.log(np.maximum(np.diff(start), 0.01))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    everyone = np.arange(len(rows))
    for step in range(1, STEPS + 1 if len(rows) else 1):
        weights, gaps = values[: len(used)], np.exp(values[len(used) + 1 :])
        thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(owner, weights[flat], len(rows))
        over = np.column_stack([np.ones(len(rows)), _sigmoid(score[:, None] - thresholds), np.zeros(len(rows))])
        high, low = over[everyone, grades], over[everyone, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance
        slope = (up - down) / len(rows)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, -up / len(rows))
        np.add.at(by_threshold, grades + 1, down / len(rows))
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, slope[owner], len(used)) - PENALTY * weights, later[:1], later[1:] * gaps])
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[used] = values[: len(used)]
    return OrdinalModel(weights, values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1 :]))]))


def _features_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [features(text.as_py()) for text in batch["text"]]
    return pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.list_(pa.int32()))], names=["grade", "features"])


def fit_quality_model(documents: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on about ``sample_rows`` rated documents.

    ``documents`` has ``doc_id`` and ``text``; ``ratings`` has ``doc_id`` and
    ``grade`` (0, 1, 2, ...).  Ratings with a NULL and texts without words are
    left out; of several ratings of a document the lowest counts.
    """
    ratings = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = F.broadcast(bounded_sample(ratings, "doc_id", sample_rows))  # two numbers a row
    rated = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("grade", "text")
    table = rated.mapInArrow(mapped(_features_of), "grade int, features array<int>").toArrow()
    grades = table["grade"].to_numpy()
    rows = table["features"].combine_chunks()
    ends = np.asarray(rows.offsets)
    flat = rows.values.to_numpy().astype(np.int64)
    kept = [k for k in range(len(grades)) if ends[k + 1] > ends[k]]
    return fit_ordinal([flat[ends[k] : ends[k + 1]] for k in kept], grades[kept].astype(np.int64))


def rate_quality(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Expected grade of every whole text: ``doc_id, expected_grade, top_probability``.

    NULL, empty and blank texts have 0 for both.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        above = model.above(batch["text"].to_pylist())
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(above.sum(axis=1)), pa.array(above[:, -1])], names=["doc_id", "expected_grade", "top_probability"])

    return texts.mapInArrow(mapped(rows), "doc_id long, expected_grade double, top_probability double")


def select_quality(documents: DataFrame, model: OrdinalModel, least: float) -> DataFrame:
    """The documents, with all their columns, whose top grade has a probability of ``least`` or more."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.string()).to_pylist()
        return batch.filter(pa.array(model.above(texts)[:, -1] >= least, pa.bool_()))

    return documents.mapInArrow(mapped(rows), documents.schema)
