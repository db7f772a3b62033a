"""Aligns the tokens that two tokenizers give the same text.

Both token lists are laid over the bytes of the text.  A dictionary per tokenizer
leads from each byte offset where a token ends to the token's index.  The offsets
in both dictionaries cut the two lists into groups that cover the same bytes, and
inside a group every pair of tokens that overlap is a link.

No token of either vocabulary crosses the space between two words, so each
distinct word of a task is aligned only once, many of them together, and the
alignment of a text is put together from those of its words.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm.tables import saved
from featurecast.llm.words import SolvedWords, lists, mapped_slices, sums

PIECE_SPACE = "▁"
#: Words whose links a task keeps, and words that are aligned together.
KNOWN_WORDS = 500_000
TOGETHER = 1000
#: Marks a link's id as the last link of its token.
LAST = 1 << 30
#: Most rows of a table that is sent to every task: 24 MB of ids and counts.
MOST_SHARED_PAIRS = 1_000_000
#: A single space between two words.
_BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def byte_symbols() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte.

    Printable Latin-1 characters stand for themselves, all other bytes in turn
    for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def words_of(text: str) -> list[str]:
    """Cut a text at each single space that has a word on either side."""
    if text.isprintable() and "  " not in f" {text} ":
        return text.split(" ")
    return _BETWEEN_WORDS.split(text)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of two token lists over the same bytes: token of A, token of B, byte where the overlap ends.

    The offsets where tokens of both end cut the lists into groups.  A group of one
    token each is one link; in others, each end of either token ends a link.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_index = dict(zip(a_ends.tolist(), range(len(a_ends))))
    b_index = dict(zip(b_ends.tolist(), range(len(b_ends))))
    common = sorted(a_index.keys() & b_index.keys())
    a_last, b_last = np.array([a_index[end] for end in common]), np.array([b_index[end] for end in common])
    single = (np.diff(a_last, prepend=-1) == 1) & (np.diff(b_last, prepend=-1) == 1)
    inside = np.array(sorted((a_index.keys() ^ b_index.keys()) | {end for end, alone in zip(common, single.tolist()) if not alone}), np.int64)
    a = np.concatenate([a_last[single], np.searchsorted(a_ends, inside)])
    b = np.concatenate([b_last[single], np.searchsorted(b_ends, inside)])
    ends = np.concatenate([a_ends[a_last[single]], inside])
    order = np.argsort(ends)
    return a[order], b[order], ends[order]


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, tokenizer_file: str, model_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        symbols = byte_symbols()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.a_bytes = [bytes(symbols[c] for c in name) if all(c in symbols for c in name) else name.encode() for name in names]
        self.pieces = pieces = SentencePieceProcessor(model_file=model_file)
        self.b_bytes = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(PIECE_SPACE, " ").encode()
            for i in range(pieces.vocab_size())
        ]
        self.a_sizes, self.b_sizes = (np.array([len(part) for part in parts]) for parts in (self.a_bytes, self.b_bytes))
        self.links = SolvedWords(self._solve, KNOWN_WORDS)
        self.a_texts, self.b_texts = (np.array([str(i) for i in range(len(parts))], object) for parts in (self.a_bytes, self.b_bytes))

    def _solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Links of words with a space before each: all in a row, and the length of each word's list.

        A link takes two numbers, its ids of A and B, each marked with ``LAST`` if
        the token ends with it.  A word that the tokens don't spell out has none.
        """
        plain = [bool(word) and not word[0].isspace() and not word[-1].isspace() for word in words]
        found: list = [None] * len(words)
        for keep, together in ((True, TOGETHER), (False, 1)):
            places = [place for place, is_plain in enumerate(plain) if is_plain == keep]
            for first in range(0, len(places), together):
                some = places[first : first + together]
                for place, links in zip(some, self._align([words[place] for place in some])):
                    found[place] = links
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def _align(self, words: list[str]) -> list[np.ndarray]:
        text = " ".join(words)
        a = self.tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.pieces.encode(text, num_threads=1)
        spelled = (" " + text).encode("utf-8", "surrogatepass")
        if not (b"".join(map(self.a_bytes.__getitem__, a)) == spelled == b"".join(map(self.b_bytes.__getitem__, b))):
            return [np.empty(0, np.int64)] if len(words) == 1 else [self._align([word])[0] for word in words]
        a, b = np.array(a), np.array(b)
        at_a, at_b, ends = overlaps(self.a_sizes[a], self.b_sizes[b])
        links = np.stack([a[at_a] + LAST * (np.diff(at_a, append=-1) != 0), b[at_b] + LAST * (np.diff(at_b, append=-1) != 0)], axis=1)
        word_ends = np.cumsum([1 + len(word.encode("utf-8", "surrogatepass")) for word in words])
        return [part.ravel() for part in np.split(links, np.searchsorted(ends, word_ends, side="right")[:-1])]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Links of all texts in a row, as two marked ids each, and how many each text has."""
        parts = [words_of(text) if text else [] for text in texts]
        flat, sizes = self.links.lists_of(pa.array(chain.from_iterable(parts), pa.string()))
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        spelled = sums(sizes == 0, counts) == 0
        lengths = sums(sizes, counts)
        links = flat.reshape(-1, 2)[np.repeat(spelled, lengths // 2)]
        return links, np.where(spelled, lengths // 2, 0)

    def groups(self, links: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: ids of both tokenizers by group, of one text's links."""
        a_ends, b_ends = links[:, 0] >= LAST, links[:, 1] >= LAST
        group_ends = a_ends & b_ends
        a_before, b_before = np.cumsum(a_ends), np.cumsum(b_ends)
        group = np.cumsum(group_ends) - group_ends
        a_until, b_until = a_before[group_ends], np.concatenate([[0], b_before[group_ends]])
        written = np.empty(2 * (a_ends.sum() + b_ends.sum()), object)  # every id is followed by a mark
        a_places = 2 * (a_before[a_ends] - 1 + b_until[group[a_ends]])
        b_places = 2 * (b_before[b_ends] - 1 + a_until[group[b_ends]])
        written[a_places] = self.a_texts[links[a_ends, 0] - LAST]
        written[a_places + 1] = np.where(group_ends[a_ends], "|", ",")
        written[b_places] = self.b_texts[links[b_ends, 1] - LAST]
        written[b_places + 1] = np.where(group_ends[b_ends], ";", ",")
        return "".join(written[:-1].tolist())


@lru_cache(maxsize=1)
def aligner(tokenizer_file: str, model_file: str) -> Aligner:
    return Aligner(tokenizer_file, model_file)


def align_tokens(documents: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the tokens of every whole text, with a space before it.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    counts of tokens, groups and links, the ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``), and each distinct linked pair of ids
    (``a * 2**32 + b``) with its number of ``times``.  Texts that are NULL, empty
    or not spelled out by both tokenizers have no tokens, so all is 0 or empty.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = aligner(tokenizer_file, model_file)
        links, counts = model.align(batch["text"].to_pylist())
        ends = np.cumsum(counts)
        a_ends, b_ends = links[:, 0] >= LAST, links[:, 1] >= LAST
        codes = ((links[:, 0].astype(np.int64) & (LAST - 1)) << 32) + (links[:, 1] & (LAST - 1))
        groups, pairs, times = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, end in zip((ends - counts).tolist(), ends.tolist()):
            groups.append(model.groups(links[first:end]))
            distinct, often = np.unique(codes[first:end], return_counts=True)
            pairs.append(distinct)
            times.append(often)
        sizes = np.fromiter(map(len, pairs[1:]), np.int64, len(counts))
        columns = [pa.array(sums(marks, counts), pa.int64()) for marks in (a_ends, b_ends, a_ends & b_ends)]
        columns += [pa.array(counts, pa.int64()), pa.array(groups, pa.string())]
        columns += [lists(np.concatenate(pairs), sizes, pa.int64()), lists(np.concatenate(times).astype(np.int32), sizes, pa.int32())]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=[part.split()[0] for part in ALIGNED.split(", ")])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(mapped_slices(rows), ALIGNED)


def with_link_support(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """Add how well the corpus supports each document's links.

    The count of a pair of ids is the number of documents that hold it linked.
    ``n_best`` is the number of links whose count is the highest of their first
    id (ties included), ``count_sum`` the sum of all links' counts.  Takes the
    columns ``pairs`` and ``times`` of :func:`align_tokens` and drops them.
    """
    rows = saved(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = saved(spark, counts, "pair-counts")
    first_id = F.shiftright("pair", 32)
    highest = counts.groupBy(first_id.alias("first")).agg(F.max("count").alias("highest"))
    marked = counts.join(highest, first_id == F.col("first")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    marked = saved(spark, marked, "pair-support")
    if marked.count() <= MOST_SHARED_PAIRS:  # else Spark shuffles links and pairs to join them
        marked = F.broadcast(marked)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    support = links.join(marked, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")
    )
    return rows.drop("pairs", "times").join(support, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])
