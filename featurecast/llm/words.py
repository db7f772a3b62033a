"""Words, hashes and shingles of texts, as numpy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Words a task keeps at once in a ``WordTable``; about 100 MB of Python objects.
TABLE_WORDS = 400_000

#: Odd multipliers that make a shingle's hash depend on the order of its words.
_MIX = np.uint64(0x9E3779B97F4A7C15)


_filled: list[WordTable | SolvedWords] = []


def _fill_only(table: WordTable | SolvedWords) -> None:
    """Empty the table that this process filled before, if it is another one.

    Python workers live on from job to job, so tables of earlier jobs would add up.
    """
    if not _filled or _filled[0] is not table:
        for other in _filled:
            other.clear()
        _filled[:] = [table]


class WordTable(dict):
    """Values of words, computed on first use and forgotten when the table is full.

    Forgetting only costs time: a value depends on its word alone.
    """

    def __init__(self, compute: Callable, limit: int = TABLE_WORDS):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        _fill_only(self)
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


#: 64-bit hashes of words (bytes).
word_hashes = WordTable(xxhash.xxh3_64_intdigest)


def ascii_lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z lower-cased; none for NULL."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hashes_of(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive codes (none if there are fewer)."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = codes[:count].copy()
    for offset in range(1, width):
        total *= _MIX
        total += codes[offset : offset + count]
    return mix(total)


def shingle_set(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of the word windows.

    A text with fewer than ``width`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    codes = hashes_of(words)
    return np.unique(window_hashes(codes, min(width, len(codes))))


def mapped(rows: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """A ``mapInArrow`` function that turns each batch into one batch (or none)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = rows(batch)
            if out is not None:
                yield out

    return run


def slices(batch: pa.RecordBatch, column: str = "text", rows: int = 512, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows and about ``size`` bytes of ``column``.

    What a task keeps for the texts it works on is then bounded, however many
    rows a batch has; a single text beyond ``size`` is a run of its own.
    """
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, first = np.cumsum(lengths), 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        end = max(first + 1, min(first + rows, int(np.searchsorted(ends, before + size, side="right"))))
        yield batch.slice(first, end - first)
        first = end


def mapped_slices(rows: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Like ``mapped``, but ``rows`` gets the batches' :func:`slices` by text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(rows, slices(batch))

    return run


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


class SolvedWords:
    """Integer lists of distinct words, each solved once, looked up for many texts at a time.

    ``solve`` takes words and returns their lists in a row and the length of
    each.  When the table is full it is emptied, which only costs time.
    """

    def __init__(self, solve: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int):
        self.solve = solve
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.flat, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def _slots(self, words: np.ndarray) -> np.ndarray:
        get = self.slots.get
        slots = np.fromiter((get(word, -1) for word in words), np.int64, len(words))
        new = words[slots < 0]
        if len(new):
            _fill_only(self)
            if len(self.slots) + len(new) > self.limit and self.slots:
                self.clear()
                return self._slots(words)
            flat, lengths = self.solve(new.tolist())
            first = len(self.slots)
            self.slots.update(zip(new.tolist(), range(first, first + len(new))))
            slots[slots < 0] = np.arange(first, first + len(new))
            self.flat = np.concatenate([self.flat, flat.astype(np.int32, copy=False)])
            self.lengths = np.concatenate([self.lengths, lengths])
        return slots

    def lengths_of(self, words: pa.StringArray) -> np.ndarray:
        """The length of each word's list."""
        coded = words.dictionary_encode()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False))
        return self.lengths[slots][coded.indices.to_numpy()]

    def lists_of(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all words in a row, and the length of each."""
        coded = words.dictionary_encode()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False))[coded.indices.to_numpy()]
        lengths = self.lengths[slots]
        starts = (np.cumsum(self.lengths) - self.lengths)[slots]
        places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        places += np.arange(len(places))
        return self.flat[places], lengths


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``lengths`` consecutive values; 0 for empty runs."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
