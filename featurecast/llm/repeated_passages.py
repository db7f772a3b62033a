"""Removal of passages that occur earlier in the corpus, exact to the byte.

A byte goes if any window of ``length`` bytes that covers it also starts
earlier: in a document of smaller id, or before in the same document.

Comparing every window with every other one would shuffle many times the
corpus, so windows are judged in runs, from long runs to single windows:

1. Every window has an anchor: the ``CORE`` bytes inside it with the smallest
   hash.  Equal windows have equal anchors at equal places.  Neighbouring
   windows share their anchor and form a run.  Anchors that occur only once
   settle all their windows.
2. Runs whose bytes are equal as a whole are settled together: all but the
   first one occur earlier.
3. Where an anchor stands in unequal runs, the runs are cut into blocks of
   ``BLOCK`` windows, and blocks that still share bytes with unequal ones into
   single windows.

Each step aggregates hashes, combined within each task before the shuffle, so
a passage that very many documents share burdens no task.  The results return
to the tasks as filters of fixed size: whatever a filter rules out is settled
there and then, and an exact join decides the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm.tables import hash_filter, may_hold, saved
from featurecast.llm.words import mapped, mix

LENGTH = 100
CORE = 48
BLOCK = 8
#: Bytes of text that a task hashes at once, beyond the last text of a chunk.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 28
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
RUNS, BLOCKS, WINDOWS = range(3)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        values = np.full(size, base, np.uint64)
        values[0] = 1
        both.append(np.multiply.accumulate(values))
    return both[0], both[1]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Chunk:
    """Some texts in a row, with constant-time hashes of any part of them."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self.length, self.core = length, min(CORE, length)
        size = 1 << max(16, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])
        sizes = np.diff(ends, prepend=0)
        self.data, self.begins, self.ends = data, ends - sizes, ends
        counts = np.maximum(sizes - length + 1, 0)
        self.owner = np.repeat(np.arange(len(ends)), counts)
        self.starts = np.arange(counts.sum()) + np.repeat(self.begins - np.cumsum(counts) + counts, counts)
        self.anchors = self._anchors(len(data))[self.starts] if len(self.owner) else np.empty(0, np.int64)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``first`` to each ``end``."""
        return mix((self.sums[end] - self.sums[first]) * self.inverse[first] + (end - first).astype(np.uint64))

    def _anchors(self, size: int) -> np.ndarray:
        """For every window, the place of its core of smallest hash, the leftmost of equal ones."""
        count = size - self.core + 1
        least = self.sums[self.core : self.core + count] - self.sums[:count]
        least *= self.inverse[:count]  # its high bits, which decide, need no mixing
        least &= ~_PLACE
        least |= np.arange(count, dtype=np.uint64)
        width, reach = self.length - self.core + 1, 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
        return (least & _PLACE).astype(np.int64)

    def groups(self, level: int, chosen: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Runs, blocks or single windows among the chosen windows.

        Returns the places of the first and last window of each group in the
        list of windows, the hash of its bytes, and the hash of the bytes that
        all equal windows of unequal groups would share.
        """
        at = np.arange(len(self.starts)) if chosen is None else np.flatnonzero(chosen)
        start, anchor = (self.starts, self.anchors) if chosen is None else (self.starts[at], self.anchors[at])
        block = (start - anchor) // BLOCK if level == BLOCKS else start if level == WINDOWS else None
        new = np.ones(len(at), bool)  # an anchor lies in one text, so texts part groups too
        new[1:] = anchor[1:] != anchor[:-1]
        if block is not None:
            new[1:] |= block[1:] != block[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[: len(first)] - 1
        whole = self.hashes(start[first], start[last] + self.length)
        if level == RUNS:
            shared = self.hashes(anchor[first], anchor[first] + self.core)
        elif level == BLOCKS:
            edge = anchor[first] + block[first] * BLOCK
            shared = self.hashes(edge + BLOCK - 1, edge + self.length)
        else:
            shared = whole
        return at[first], at[last], whole, shared


@dataclass
class Known:
    """Filters from the steps so far.

    ``anchors`` holds those seen twice.  For each level, ``firsts`` holds every
    group together with its first document, ``repeated`` the groups seen twice,
    and ``mixed`` the bytes that unequal groups share.
    """

    anchors: Broadcast | None = None
    firsts: list[Broadcast] = field(default_factory=list)
    repeated: list[Broadcast] = field(default_factory=list)
    mixed: list[Broadcast] = field(default_factory=list)


def _levels(chunk: Chunk, known: Known, doc_hashes: np.ndarray, deepest: int):
    """Groups of each level down to ``deepest`` that no level above has settled.

    Yields ``level, first, last, whole, shared, gone``; ``gone`` (None on a
    level without filters yet) marks groups that certainly occur earlier.
    """
    chosen = None
    for level in range(deepest + 1):
        first, last, whole, shared = chunk.groups(level, chosen)
        if level == RUNS:
            kept = may_hold(known.anchors.value, shared)
            first, last, whole, shared = first[kept], last[kept], whole[kept], shared[kept]
        if level == len(known.firsts):
            yield level, first, last, whole, shared, None
            return
        owner = chunk.owner[first]
        gone = ~may_hold(known.firsts[level].value, whole ^ doc_hashes[owner])
        order = np.lexsort((first, whole, owner))  # equal groups of a document, the first one first
        gone[order[1:]] |= (whole[order[1:]] == whole[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        yield level, first, last, whole, shared, gone
        if level < deepest:
            below = may_hold(known.mixed[level].value, shared) & ~gone
            chosen = _covered(first[below], last[below] + 1, len(chunk.starts))


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which places lie in any of the ranges."""
    edges = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def _chunks(batch: pa.RecordBatch, length: int):
    """The texts of a batch in chunks, with the row of each chunk's first text."""
    texts = batch["text"].cast(pa.large_string()).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES)))
        stop = min(stop, len(texts))
        yield row, Chunk(data[ends[row] : ends[stop]], ends[row + 1 : stop + 1] - ends[row], length)
        row = stop


def _combined(keys: list[np.ndarray], doc_ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """One row for each first key: all keys, the smallest document and the number of rows."""
    order = np.lexsort((doc_ids, keys[0]))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(keys[0][order].view(np.int64)) != 0
    first = np.flatnonzero(new)
    return [key[order[first]].view(np.int64) for key in keys], doc_ids[order[first]], np.diff(first, append=len(order))


def _count_anchors(length: int):
    """Anchors of each batch with their numbers: (shared, n)."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [chunk.groups(RUNS, None)[3] for _, chunk in _chunks(batch, length)]
        values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["shared", "n"])

    return mapped(rows)


def _describe(length: int, known: Known, wanted: int):
    """Groups of one level: (whole, shared, doc_id, n), combined within each batch."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, wholes, shareds, owners = batch["doc_id"].to_numpy(), [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for row, chunk in _chunks(batch, length):
            for level, first, _, whole, shared, _ in _levels(chunk, known, _hashes(batch, row), wanted):
                if level == wanted:
                    wholes.append(whole)
                    shareds.append(shared)
                    owners.append(doc_ids[row + chunk.owner[first]])
        keys, docs, counts = _combined([np.concatenate(wholes), np.concatenate(shareds)], np.concatenate(owners))
        return pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(docs), pa.array(counts)], names=["whole", "shared", "doc_id", "n"])

    return mapped(rows)


def _hashes(batch: pa.RecordBatch, row: int) -> np.ndarray:
    return batch["doc_hash"].to_numpy()[row:].view(np.uint64)


def _doubtful(length: int, known: Known):
    """Repeated groups that the filters don't settle: (whole, doc_id, from, to), in bytes of the document."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, columns = batch["doc_id"].to_numpy(), [[np.empty(0, np.int64)] for _ in range(4)]
        for row, chunk in _chunks(batch, length):
            for level, first, last, whole, _, gone in _levels(chunk, known, _hashes(batch, row), WINDOWS):
                kept = ~gone & may_hold(known.repeated[level].value, whole)
                first, last, owner = first[kept], last[kept], chunk.owner[first[kept]]
                begin, end = (chunk.starts[at] - chunk.begins[owner] for at in (first, last))
                for column, values in zip(columns, (whole[kept].view(np.int64), doc_ids[row + owner], begin, end + length)):
                    column.append(values)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in columns], names=["whole", "doc_id", "from", "to"])

    return mapped(rows)


def _cut(length: int, known: Known):
    """Remove what occurs earlier from each text and describe what is left.

    The column ``ranges`` lists what the filters alone would have missed.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        more = batch["ranges"].to_pylist()
        for row, chunk in _chunks(batch, length):
            firsts, ends = [], []
            for _, first, last, _, _, gone in _levels(chunk, known, _hashes(batch, row), WINDOWS):
                firsts.append(chunk.starts[first[gone]])
                ends.append(chunk.starts[last[gone]] + length)
            for at, begin in enumerate(chunk.begins.tolist()):
                for span in more[row + at] or []:
                    firsts.append(np.array([begin + span["from"]]))
                    ends.append(np.array([begin + span["to"]]))
            gone = _covered(np.concatenate(firsts), np.concatenate(ends), len(chunk.data))
            for begin, end in zip(chunk.begins.tolist(), chunk.ends.tolist()):
                cut = gone[begin:end]
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                kept = chunk.data[begin:end][~cut].tobytes()
                found.append((end - begin, int(cut.sum()), spans, sha256(kept).hexdigest(), kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*found) if found else [()] * 5, kinds)]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return mapped(rows)


def _filter(spark: SparkSession, table: DataFrame, column: str) -> Broadcast:
    """A filter that is sent to each executor once, for all later steps."""
    return spark.sparkContext.broadcast(hash_filter(table, column))


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every passage of ``length`` bytes or more that occurs earlier in the corpus.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept`` (the remaining UTF-8 bytes) for each document.
    Passages never cross documents, and are judged on the input.  NULL texts
    count as empty.  Documents without an id count as the last ones.  Rows that
    share an id stand at the same place: none loses a passage to another.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = documents.select(
        order.alias("doc_id"), F.xxhash64(order).alias("doc_hash"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    known = Known()
    anchors = texts.mapInArrow(_count_anchors(length), "shared long, n long").groupBy("shared").agg(F.sum("n").alias("n"))
    known.anchors = _filter(spark, saved(spark, anchors.where("n > 1").select("shared"), "anchors"), "shared")
    repeated = []
    for level in (RUNS, BLOCKS, WINDOWS):
        groups = texts.mapInArrow(_describe(length, known, level), "whole long, shared long, doc_id long, n long")
        groups = saved(spark, groups.groupBy("whole", "shared").agg(F.min("doc_id").alias("first"), F.sum("n").alias("n")), "passages")
        repeated.append(groups.where("n > 1").select("whole", "first"))
        if level < WINDOWS:
            mixed = groups.groupBy("shared").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low <> high")
            known.mixed.append(_filter(spark, saved(spark, mixed.select("shared"), "mixed"), "shared"))
        known.repeated.append(_filter(spark, repeated[-1], "whole"))
        known.firsts.append(_filter(spark, groups.select(F.col("whole").bitwiseXOR(F.xxhash64("first")).alias("pair")), "pair"))
    first = repeated[0].unionAll(repeated[1]).unionAll(repeated[2]).groupBy("whole").agg(F.min("first").alias("first"))
    doubtful = texts.mapInArrow(_doubtful(length, known), "whole long, doc_id long, `from` long, `to` long")
    missed = doubtful.join(first, "whole").where("first < doc_id")
    ranges = saved(spark, missed.groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias("ranges")), "ranges")
    cut = texts.join(ranges, "doc_id", "left").select("doc_id", "doc_hash", "text", "ranges")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return cut.mapInArrow(_cut(length, known), schema).withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))
