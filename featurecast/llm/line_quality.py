"""Quality rules by labelling the lines of a text as content or boilerplate.

A linear-chain conditional random field scores each line by how it looks and
by the label of the line before.  Viterbi decoding finds the best labels of a
whole text, and the share of its characters in content lines decides whether
it stays.  Simple counts guard the cases that need no model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.samples import bounded_sample
from featurecast.llm.words import mapped, window_hashes, word_hashes

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Least share of a text's characters that content lines must hold.
LEAST_CONTENT = 0.5
SAMPLE_ROWS = 5_000
CHUNK_LINES = 64
STEPS, RATE, PENALTY = 200, 0.1, 1e-3
#: Bits of a line's features: levels of length, symbols, inner repetition, then single marks.
FEATURES = 19


def line_features(line: str, seen: bool) -> int:
    """How a line looks, as a set of bits."""
    words = line.split()
    symbols = sum(map(line.count, SYMBOLS + "!")) / max(1, len(words))
    distinct = len(set(words)) / max(1, len(words))
    return (
        1
        | 1 << 1 + (len(words) > 0) + (len(words) > 2) + (len(words) > 6) + (len(words) > 20)
        | 1 << 6 + (symbols > 0) + (symbols > 0.1) + (symbols > 0.3) + (symbols > 0.8)
        | 1 << 11 + (distinct < 0.8) + (distinct < 0.5) + (distinct < 0.2)
        | line.isupper() << 15
        | seen << 16
        | line.rstrip().endswith((".", "!", "?", ":", ",")) << 17
        | line[:1].islower() << 18
    )


def text_lines(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and length of each line with a word, and how many of them repeat an earlier one."""
    seen: set[str] = set()
    found, sizes, repeated = [], [], 0
    for line in text.split("\n") if text else []:
        if line.strip(WHITE):
            again = line in seen
            repeated += again
            seen.add(line)
            found.append(line_features(line, again))
            sizes.append(len(line))
    return np.array(found, np.int64), np.array(sizes, np.int64), repeated


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of words that occur twice or more in the text."""
    codes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    hashes = window_hashes(codes, window)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_repeat_words`` of a text; zeros for NULL."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    return len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), repeated_words(words)


@dataclass
class LineModel:
    """Weights of the content label against boilerplate, and of label pairs."""

    weights: np.ndarray
    pairs: np.ndarray

    def content(self, lines: np.ndarray) -> np.ndarray:
        """Viterbi decoding: which lines are content."""
        scores = (_bits(lines) @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.pairs.tolist()
        boiler, content, back = 0.0, 0.0, []
        for at, score in enumerate(scores):
            if at:
                from_content = (boiler + bb < content + cb, boiler + bc <= content + cc)
                boiler, content = max(boiler + bb, content + cb), max(boiler + bc, content + cc)
                back.append(from_content)
            content += score
        label = content >= boiler
        labels = [label]
        for from_content in reversed(back):
            label = from_content[label]
            labels.append(label)
        return np.array(labels[::-1][: len(lines)], bool)

    def share(self, lines: np.ndarray, sizes: np.ndarray) -> float:
        """Share of the characters that stand in content lines (0 without lines)."""
        return float(sizes[self.content(lines)].sum() / sizes.sum()) if len(lines) else 0.0


def _bits(lines: np.ndarray) -> np.ndarray:
    return (lines[..., None] >> np.arange(FEATURES) & 1).astype(float)


def fit_line_model(chunks: list[np.ndarray], labels: np.ndarray) -> LineModel:
    """Train on runs of lines, each run with one label for all of its lines.

    Good documents teach what content looks like.  Bad ones hold good lines
    too, but these look like the many lines of good documents, so they remain
    content.  The gradient comes from the forward-backward algorithm, which all
    runs go through together.
    """
    weights, pairs = np.zeros(FEATURES), np.eye(2)
    if not len(chunks):
        weights[0] = 1.0  # nothing learned: every line is content
        return LineModel(weights, pairs)
    longest = max(map(len, chunks))
    lines = np.zeros((len(chunks), longest), np.int64)
    inside = np.zeros((len(chunks), longest), bool)
    for row, chunk in enumerate(chunks):
        lines[row, : len(chunk)], inside[row, : len(chunk)] = chunk, True
    codes, places = np.unique(lines, return_inverse=True)
    places, table, count = places.reshape(lines.shape), _bits(codes), inside.sum()
    truth = inside * labels[:, None]
    steps = inside[:, 1:].sum(axis=1)
    seen = np.diag([steps[labels == 0].sum(), steps[labels == 1].sum()]) / count
    moments = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
    for step in range(1, STEPS + 1):
        score = np.zeros((*lines.shape, 2))
        score[..., 1] = (table @ weights)[places]
        local, move = np.exp(np.clip(score, -30, 30)), np.exp(pairs)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for at in range(1, longest):
            now = (ahead[:, at - 1] @ move) * local[:, at]
            ahead[:, at] = now / now.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for at in range(longest - 1, 0, -1):
            later = local[:, at] * behind[:, at]
            joint = ahead[:, at - 1, :, None] * move * later[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True))[inside[:, at]].sum(axis=0)
            now = later @ move.T
            behind[:, at - 1] = np.where(inside[:, at, None], now / now.sum(axis=1, keepdims=True), 1.0)
        chance = ahead * behind
        chance = chance[..., 1] / chance.sum(axis=2)
        excess = np.bincount(places[inside], (truth - chance)[inside], len(codes))
        gradient = np.concatenate([excess @ table / count - PENALTY * weights, (seen - expected / count - PENALTY * pairs).ravel()])
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        change = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, pairs = weights + change[:FEATURES], pairs + change[FEATURES:].reshape(2, 2)
    return LineModel(weights, np.clip(pairs - pairs.mean(), -1.5, 1.5))


def _lines_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [text_lines(text.as_py())[0] for text in batch["text"]]
    return pa.RecordBatch.from_arrays([batch["good"], pa.array(found, pa.list_(pa.int32()))], names=["good", "lines"])


def fit_on_documents(documents: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LineModel:
    """Fit on about ``sample_rows`` rated documents.

    ``documents`` has ``doc_id`` and ``text``; ``ratings`` has ``doc_id`` and
    ``good`` (0 or 1).  Ratings with a NULL are left out; of several ratings of
    a document the lower counts.
    """
    ratings = ratings.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").cast("int").alias("good"))
    chosen = F.broadcast(bounded_sample(ratings, "doc_id", sample_rows))  # two numbers a row
    rated = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("good", "text")
    table = rated.mapInArrow(mapped(_lines_of), "good int, lines array<int>").toArrow()
    chunks, labels = [], []
    for good, lines in zip(table["good"].to_pylist(), table["lines"].to_pylist()):
        for first in range(0, len(lines), CHUNK_LINES):
            chunks.append(np.array(lines[first : first + CHUNK_LINES], np.int64))
            labels.append(good)
    return fit_line_model(chunks, np.array(labels, np.int64))


def apply_quality_rules(documents: DataFrame, model: LineModel, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Counts and verdict for every whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share``.  A text fails the base
    rules with fewer than 20 words, or if over 30 % of its words stand in
    repeated 8-word windows; others are kept if content lines hold
    ``least_content`` of their characters.  NULL texts count as empty.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, shares = [], []
        for text in batch["text"].to_pylist():
            lines, sizes, repeated = text_lines(text)
            n_words, word_chars, n_symbols, n_repeat = text_counts(text)
            counts.append((n_words, word_chars, n_symbols, repeated, n_repeat))
            shares.append(model.share(lines, sizes))
        table = np.array(counts, np.int64).reshape(-1, 5)
        failed = (table[:, 0] < LEAST_WORDS) | (100 * table[:, 4] > MOST_REPEATED_PERCENT * table[:, 0])
        share = np.array(shares, float)
        columns = [batch["doc_id"], *map(pa.array, np.ascontiguousarray(table.T)), pa.array(failed), pa.array(~failed & (share >= least_content)), pa.array(share)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", *names, "base_failed", "kept", "content_share"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(mapped(rows), "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean, content_share double")
