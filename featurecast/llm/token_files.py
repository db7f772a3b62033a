"""Token ids of documents in checksummed binary files with an offset index.

A file is a sequence of records.  Each record is framed as

    uint64 length | uint32 masked CRC-32 of those 8 bytes |
    payload of that length | uint32 masked CRC-32 of the payload

and its payload is ``int64 doc_id, uint32 n_tokens, uint32 flags`` followed by
the ids, all little-endian.  Flag 1 says that the document has an id; flag 2
that ids take 4 bytes rather than 2.

The index is a Parquet table with one row per record.  It is written by the
same job as the files, and only the rows of committed tasks get into it, so a
file left by a lost or repeated task is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecast.llm.words import SolvedWords, sums

HEADER = struct.Struct("<QI")
RECORD = struct.Struct("<qII")
CHECKSUM = struct.Struct("<I")
HAS_ID, WIDE = 1, 2
#: Texts that are encoded together, and words whose ids a task keeps.
ENCODE_TEXTS = 4096
#: Words that are encoded in one call.
ENCODE_WORDS = 1000
#: How a byte-level vocabulary writes a space.
SPACE = "Ġ"
KNOWN_WORDS = 1_000_000
#: Bytes of a file that one read covers.
SPAN_BYTES = 16 << 20
INDEX_SCHEMA = "part int, file string, offset long, length long, doc_id long, n_tokens long, before long"


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that data holding its own checksum is still checked."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


class WordwiseEncoder:
    """Ids of whole texts from a byte-level BPE tokenizer, with each distinct word encoded once.

    The tokenizer splits a text before every space that a non-space follows,
    whatever stands around it, so the ids of a text are those of its parts.  Only a
    text that holds the string of a special token, which gets that token's id, is
    encoded whole.
    """

    _odd_spaces = re.compile(r" \s")
    _word_start = re.compile(r" (?=\S)")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() < 1 << 16 else "<u4")
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE) for i in range(self.tokenizer.get_vocab_size())])
        self.known = SolvedWords(self._solve, KNOWN_WORDS)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with a space before each: all in a row, and how many each has.

        Words without inner spaces are encoded as one text, which is cut again
        where an id that starts with a space begins the next word.
        """
        found, lengths = [], []
        for first in range(0, len(words), ENCODE_WORDS):
            some = words[first : first + ENCODE_WORDS]
            ids = self._ids(" " + " ".join(some))
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) != len(some):  # a word that is empty or holds white space
                each = [self._ids(" " + word) for word in some]
                ids, sizes = np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))
            else:
                sizes = np.diff(starts, append=len(ids))
            found.append(ids)
            lengths.append(sizes)
        return np.concatenate(found), np.concatenate(lengths)

    def _parts(self, text: str) -> list[str]:
        """Pieces between the spaces at which the text is cut; the first has no space before it."""
        if self.special.search(text):
            return [text]
        return self._word_start.split(text) if self._odd_spaces.search(text) else text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts = [self._parts(text) for text in texts]
        words = pa.array(chain.from_iterable(row[1:] for row in parts), pa.string())
        ids, sizes = self.known.lists_of(words)
        counts = np.fromiter(map(len, parts), np.int64, len(parts)) - 1
        ends = np.cumsum(sums(sizes, counts)).tolist()
        return [np.concatenate([self._ids(row[0]), ids[first:end]]) for row, first, end in zip(parts, [0, *ends], ends)]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordwiseEncoder:
    return WordwiseEncoder(tokenizer_file)


def framed(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record of 2- or 4-byte little-endian ids."""
    flags = (WIDE if ids.itemsize == 4 else 0) | (0 if doc_id is None else HAS_ID)
    payload = RECORD.pack(doc_id or 0, len(ids), flags) + ids.tobytes()
    length = len(payload).to_bytes(8, "little")
    return length + CHECKSUM.pack(masked_checksum(length)) + payload + CHECKSUM.pack(masked_checksum(payload))


def _write(folder: str, tokenizer_file: str, end_id: int):
    """Write each partition's documents to one file and yield its index rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
        offset = before = 0
        out = None
        for batch in batches:
            for first in range(0, len(batch), ENCODE_TEXTS):
                some = batch.slice(first, ENCODE_TEXTS)
                rows = []
                out = out or files.open_output_stream(f"{root}/{name}")
                texts = [text or "" for text in some["text"].to_pylist()]
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encode.encode(texts)):
                    ids = np.append(ids, end_id).astype(encode.dtype)
                    record = framed(doc_id, ids)
                    out.write(record)
                    rows.append((part, name, offset, len(record), doc_id, len(ids), before))
                    offset += len(record)
                    before += len(ids)
                names = ["part", "file", "offset", "length", "doc_id", "n_tokens", "before"]
                kinds = [pa.int32(), pa.string(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        if out:
            out.close()

    return run


def write_token_files(spark: SparkSession, documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    NULL texts count as empty; every document gets ``end_id`` appended.  Rows
    without an id come first; rows that share an id stay separate records,
    ordered by a hash of their texts.  ``folder`` must be visible to every
    executor; the files go to ``folder/files``, the index to ``folder/index``.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_write(f"{folder}/files", tokenizer_file, end_id), INDEX_SCHEMA).write.parquet(f"{folder}/index")


def parse_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The (doc_id, ids) of consecutive records; fails on a wrong length or checksum."""
    at = 0
    while at < len(data):
        length, crc = HEADER.unpack_from(data, at)
        body = at + HEADER.size
        payload = data[body : body + length]
        if crc != masked_checksum(data[at : at + 8]) or len(payload) != length:
            raise ValueError(f"damaged record length at byte {at}")
        if CHECKSUM.unpack_from(data, body + length)[0] != masked_checksum(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, count, flags = RECORD.unpack_from(payload)
        ids = np.frombuffer(payload, "<u4" if flags & WIDE else "<u2", count, RECORD.size)
        yield (doc_id if flags & HAS_ID else None), ids
        at = body + length + CHECKSUM.size


def _read(folder: str, with_ids: bool):
    """Read the spans of files that the rows name."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for span in batch.to_pylist():
                with files.open_input_file(f"{root}/{span['file']}") as source:
                    data = source.read_at(span["end"] - span["offset"], span["offset"])
                rows = [(doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), *([ids] if with_ids else [])) for doc_id, ids in parse_records(data)]
                doc_ids, counts, crcs, *ids = zip(*rows)
                starts = span["start"] + np.cumsum((0, *counts[:-1]))
                columns = [pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(counts, pa.int64()), pa.array(crcs, pa.int64())]
                columns += [pa.array([x.astype(np.int32) for x in ids[0]], pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    return run


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False, shuffle_seed: int | None = None) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` (and ``ids``) per document.

    ``start`` is the number of ids before the document over all files.  With
    ``shuffle_seed``, records are fetched one by one in random order through
    the index, as training on shuffled documents needs; otherwise files are
    read in long spans.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per file, so the running total fits one task.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    span = F.floor(F.col("offset") / SPAN_BYTES) if shuffle_seed is None else F.col("offset")
    spans = index.groupBy("part", "file", span.alias("span")).agg(
        F.min("offset").alias("offset"), F.max(F.col("offset") + F.col("length")).alias("end"), F.min("before").alias("before")
    )
    spans = spans.join(parts, "part").select("file", "offset", "end", (F.col("before") + F.col("part_start")).alias("start"))
    tasks = max(1, min(20_000, index.agg(F.ceil(F.sum("length") / SPAN_BYTES)).first()[0] or 1))
    if shuffle_seed is None:
        spans = spans.repartitionByRange(tasks, "start")
    else:
        spans = spans.repartition(tasks, F.xxhash64("start", F.lit(shuffle_seed))).sortWithinPartitions(F.xxhash64(F.lit(shuffle_seed), "start"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return spans.mapInArrow(_read(f"{folder}/files", with_ids), schema)
