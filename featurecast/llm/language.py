"""Language identification: known words first, shorter and shorter n-grams after.

Every word adds its log frequency in each language.  A word that the training
texts don't hold is judged by its character 4-grams; if none of them is known,
by its 3-grams, and so on down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.samples import bounded_sample
from featurecast.llm.words import WordTable, mapped_slices, sums

SAMPLE_ROWS = 20_000
LONGEST_GRAM = 4
#: Words and n-grams that occur less often in a language's sample are left out.
LEAST_COUNT = 3
SMOOTHING = 0.1
UNDETERMINED = "und"
_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none if the text holds no letter."""
    words = _WORDS.findall(text.lower()) if text else []
    return words if any(map(str.isalpha, words)) or any(c.isalpha() for w in words for c in w) else []


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, with marks for its start and end beyond single letters."""
    if size == 1:
        return list(word)
    marked = f"<{word}>"
    return [marked[at : at + size] for at in range(len(marked) - size + 1)]


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts of words (size 0) and n-grams by language in a batch of (lang, text)."""
    words: dict[str, Counter] = defaultdict(Counter)
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
        words[lang].update(words_of(text.as_py()))
    rows: Counter = Counter()
    for lang, counts in words.items():
        for word, count in counts.items():
            rows[lang, 0, word] += count
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    rows[lang, size, gram] += count
    langs, sizes, texts = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(texts, pa.string()), pa.array(rows.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "size", "gram", "count"])


class LanguageModel:
    """Log frequencies of words and n-grams, one row of ``langs`` for each."""

    def __init__(self, langs: list[str], scores: dict[tuple[int, str], np.ndarray]):
        self.langs = langs
        self.scores = scores
        self.known = WordTable(self._score)

    def __reduce__(self):
        return LanguageModel, (self.langs, self.scores)

    def _score(self, word: str) -> np.ndarray:
        found = self.scores.get((0, word))
        for size in range(LONGEST_GRAM, 0, -1):
            if found is not None:
                return found
            known = [self.scores[size, gram] for gram in grams(word, size) if (size, gram) in self.scores]
            found = np.mean(known, axis=0) if known else None
        return np.zeros(len(self.langs)) if found is None else found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the total likelihood."""
        words = [words_of(text) for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        coded = pa.array([word for row in words for word in row], pa.string()).dictionary_encode()
        table = np.array([self.known[word] for word in coded.dictionary.to_pylist()]).reshape(-1, len(self.langs))
        places = coded.indices.to_numpy()
        totals = np.stack([sums(table[places, k], counts) for k in range(len(self.langs))], axis=1)
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        found = [self.langs[k] if n else UNDETERMINED for k, n in zip(best.tolist(), counts.tolist())]
        return found, np.where(counts > 0, share, 0.0)


def fit_language_model(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_rows`` rows in which both are set.

    ``documents`` also has ``doc_id``, which only chooses the sample.  Without
    any such row the model knows no language and calls every text undetermined.
    """
    rows = documents.where("text is not null and lang is not null")
    rows = bounded_sample(rows, "doc_id", sample_rows).select(F.col("lang").cast("string").alias("lang"), "text")
    counted = rows.mapInArrow(mapped_slices(_count), "lang string, size int, gram string, count long")
    table = counted.groupBy("lang", "size", "gram").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT).toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    place = {lang: k for k, lang in enumerate(langs)}
    counts: dict[tuple[int, str], np.ndarray] = defaultdict(lambda: np.zeros(len(langs)))
    totals = np.full((LONGEST_GRAM + 1, len(langs)), 1.0)
    for lang, size, gram, count in zip(*(table[name].to_pylist() for name in ("lang", "size", "gram", "count"))):
        counts[size, gram][place[lang]] += count
        totals[size, place[lang]] += count
    return LanguageModel(langs, {key: np.log((found + SMOOTHING) / totals[key[0]]) for key, found in counts.items()})


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score`` (0 to 1).

    Texts that are NULL or hold no letter are ``und`` with score 0.  Only the
    text counts; ties go to the language that sorts first.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # its size is bounded by the sample

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        found, scores = shared.value.predict(texts) if shared.value.langs else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(mapped_slices(rows), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
