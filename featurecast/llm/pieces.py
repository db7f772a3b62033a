"""SentencePiece unigram segmentation: encoding, decoding and counting pieces.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at
a position, by following its output links from the longest to the shortest.  A
single Viterbi pass relaxes the best score of each position from them.  Ties go
to the longer last piece, as in the tokenizer library.  Scores are added in
double precision, so long texts don't lose the small differences that single
precision drops.

No piece holds a word start after another character, so the best segmentation
of a text joins those of its words.  Each distinct word of a batch is solved
once, and words of like length advance through the automaton together.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.words import SolvedWords, lists, mapped, mapped_slices, sums

SPACE = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Scores below this mark pieces that no merge builds, such as runs of spaces.
PLACEHOLDER_SCORE = -1e8
#: Characters that the tabulated automaton knows; words with others go one by one.
ALPHABET = 255
#: Words that advance together, and words whose solution a task keeps.
TOGETHER = 1 << 14
KNOWN_WORDS = 400_000
#: Texts whose words are looked up together.
TEXTS = 512


class TabulatedAutomaton:
    """Aho-Corasick automaton over the pieces of common characters, as arrays.

    ``move`` holds the next state for every state and character class, ``out``
    the nearest suffix (the state itself included) that is a piece, and
    ``next_out`` the output link from there.
    """

    def __init__(self, pieces: list[tuple[str, float, int]]):
        singles = {piece for piece, _, _ in pieces if len(piece) == 1}
        often = Counter(chain.from_iterable(set(piece) & singles for piece, _, _ in pieces))
        self.class_of = np.zeros(0x110000, np.uint8)
        ranked = sorted(singles, key=lambda char: (not char.isascii(), -often[char], char))
        for number, char in enumerate(ranked[:ALPHABET], 1):
            self.class_of[ord(char)] = number
        children: list[dict[int, int]] = [{}]
        found = {}
        for piece, score, piece_id in pieces:
            classes = self.classes(piece)
            if not classes.all():
                continue
            state = 0
            for kind in classes.tolist():
                if kind not in children[state]:
                    children[state][kind] = len(children)
                    children.append({})
                state = children[state][kind]
            found[state] = (len(piece), score, piece_id)
        size = len(children)
        self.move = np.zeros((size, ALPHABET + 1), np.int32)
        self.out, self.next_out = np.zeros(size, np.int32), np.zeros(size, np.int32)
        self.length, self.score, self.piece = np.zeros(size, np.int32), np.zeros(size), np.zeros(size, np.int32)
        for state, (length, score, piece_id) in found.items():
            self.length[state], self.score[state], self.piece[state] = length, score, piece_id
        fail, queue = [0] * size, [0]
        for state in queue:
            if state:
                self.move[state] = self.move[fail[state]]
                self.next_out[state] = self.out[fail[state]]
                self.out[state] = state if state in found else self.next_out[state]
            for kind, child in children[state].items():
                fail[child] = int(self.move[state, kind]) if state else 0
                self.move[state, kind] = child
                queue.append(child)

    def classes(self, text: str) -> np.ndarray:
        return self.class_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def advance(self, classes: np.ndarray, lengths: np.ndarray, with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of falling length, one row of ``classes`` each.

        Returns the number of pieces of each word and, with ``with_ids``, the
        state of the last piece of the best path to each position.
        """
        words, longest = classes.shape
        best = np.full((words, longest + 1), -np.inf)
        best[:, 0] = 0
        last = np.zeros((words, longest + 1), np.int32)
        count = np.zeros((words, longest + 1), np.int32)
        state = np.zeros(words, np.int32)
        for at in range(1, longest + 1):
            rows = np.arange(np.searchsorted(-lengths, -at, side="right"))
            state = self.move[state[: len(rows)], classes[: len(rows), at - 1]]
            link = self.out[state]
            while len(rows):
                start = at - self.length[link]
                score = best[rows, start] + self.score[link]
                better = score > best[rows, at]
                winners = rows[better]
                best[winners, at] = score[better]
                if with_ids:
                    last[winners, at] = link[better]
                else:
                    count[winners, at] = count[winners, start[better]] + 1
                link = self.next_out[link]
                more = link > 0
                rows, link = rows[more], link[more]
        return count[np.arange(words), lengths], last

    def ids(self, last: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the best paths back: the ids of all words in a row, and how many each has."""
        at, rows, steps = lengths.copy(), np.arange(len(lengths)), []
        while len(rows):
            states = last[rows, at[rows]]
            steps.append((rows, self.piece[states]))
            at[rows] -= self.length[states]
            rows = rows[at[rows] > 0]
        owner = np.concatenate([rows for rows, _ in reversed(steps)])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([ids for _, ids in reversed(steps)])[order], np.bincount(owner, minlength=len(lengths))


class PieceModel:
    """Vocabulary, automata and solved words of one SentencePiece model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_file=model_file)
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        pieces = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[3:5], 16)] = piece_id
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
                continue
            special = processor.is_control(piece_id) or processor.is_unknown(piece_id)
            self.bytes_of.append(b"" if special else piece.replace(SPACE, " ").encode())
            if not special and not processor.is_unused(piece_id):
                pieces.append((piece, processor.get_score(piece_id), piece_id))
        worst = min(score for _, score, _ in pieces if score > PLACEHOLDER_SCORE) - UNKNOWN_PENALTY
        pieces = [(piece, max(score, worst), piece_id) for piece, score, piece_id in pieces]
        self.unknown_score = min(score for _, score, _ in pieces) - UNKNOWN_PENALTY
        self.wordwise = not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, score, piece_id in pieces:
            self.automaton.add_word(piece, (len(piece), score, piece_id))
        self.automaton.make_automaton()
        # An unknown ASCII character becomes the piece of its one byte, like any other piece.
        single = [(chr(b), self.unknown_score, piece_id) for b, piece_id in self.byte_ids.items() if b < 128 and chr(b) not in self.automaton]
        self.table = TabulatedAutomaton(pieces + single)
        self.ids = SolvedWords(lambda words: self._solve(words, True), KNOWN_WORDS)
        self.counts = SolvedWords(lambda words: self._solve(words, False), KNOWN_WORDS)

    def parts(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can cross."""
        text = self.processor.normalize(text)
        if not text or not self.wordwise:
            return [text] if text else []
        words = text.split(SPACE)
        if words[0] or "" in words[1:]:
            return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text)
        return words[1:]

    def _whole(self, word: str) -> str:
        return word if word.startswith(SPACE) or not self.wordwise else SPACE + word

    def solve_one(self, word: str) -> list[int]:
        """Ids of one part, whatever its characters.

        A character without a piece of its own may stand as unknown; it then
        becomes the pieces of its bytes, if the vocabulary has them.
        """
        ends: list[list] = [[] for _ in word]
        for end, found in self.automaton.iter(word):
            ends[end].append(found)
        best, last = [0.0], [(0, -1)]
        for at, char in enumerate(word, 1):
            top, choice = -np.inf, (1, -1)
            options = ends[at - 1] if char in self.automaton else [*ends[at - 1], (1, self.unknown_score, -1)]
            for length, score, piece_id in options:
                if best[at - length] + score > top:
                    top, choice = best[at - length] + score, (length, piece_id)
            best.append(top)
            last.append(choice)
        ids, at = [], len(word)
        while at:
            length, piece_id = last[at]
            raw = word[at - 1].encode("utf-8", "replace")
            ids.append([piece_id] if piece_id >= 0 else [self.byte_ids[b] for b in raw] if self.byte_ids else [self.processor.unk_id()])
            at -= length
        return list(chain.from_iterable(reversed(ids)))

    def _solve(self, words: list[str], with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row (with ``with_ids``) and how many each part has."""
        whole = [self._whole(word) for word in words]
        lengths = np.fromiter(map(len, whole), np.int64, len(whole))
        classes = self.table.classes("".join(whole))
        starts = np.cumsum(lengths) - lengths
        common = np.minimum.reduceat(classes, starts) > 0
        rare = np.flatnonzero(~common)
        alone = [self.solve_one(whole[at]) for at in rare]
        counts = np.zeros(len(words), np.int64)
        counts[rare] = [len(ids) for ids in alone]
        order = np.flatnonzero(common)
        order = order[np.argsort(-lengths[order], kind="stable")]
        found, first = [np.fromiter(chain.from_iterable(alone), np.int32)], 0
        while first < len(order):
            longest = int(lengths[order[first]])
            some = order[first : first + max(1, TOGETHER * 16 // longest)]
            first += len(some)
            places = np.minimum(starts[some, None] + np.arange(longest), len(classes) - 1)
            counts[some], last = self.table.advance(classes[places], lengths[some], with_ids)
            if with_ids:
                ids, counts[some] = self.table.ids(last, lengths[some])
                found.append(ids)
        if not with_ids:
            return np.empty(0, np.int32), counts
        solved = np.concatenate([rare, order])  # put the ids back into the order of the words
        begins = np.empty(len(words), np.int64)
        begins[solved] = np.cumsum(counts[solved]) - counts[solved]
        places = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.concatenate(found)[places], counts

    def _parts(self, texts: list[str | None]) -> tuple[pa.StringArray, np.ndarray]:
        """Parts of all texts in a row, and how many each text has."""
        parts = [self.parts(text or "") for text in texts]
        return pa.array(chain.from_iterable(parts), pa.string()), np.fromiter(map(len, parts), np.int64, len(parts))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each text has."""
        flat, lengths = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for first in range(0, len(texts), TEXTS):
            parts, counts = self._parts(texts[first : first + TEXTS])
            ids, sizes = self.ids.lists_of(parts)
            flat.append(ids)
            lengths.append(sums(sizes, counts))
        return np.concatenate(flat), np.concatenate(lengths)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of ids that ``encode`` gives each text, without making them."""
        found = [np.empty(0, np.int64)]
        for first in range(0, len(texts), TEXTS):
            parts, counts = self._parts(texts[first : first + TEXTS])
            found.append(sums(self.counts.lengths_of(parts), counts))
        return np.concatenate(found)

    def decode(self, ids: list[int]) -> str:
        """Text of piece ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text: ``doc_id, n_pieces, piece_ids``.

    NULL and empty texts give an empty list.  Rows keep their number and
    partitions; other columns are ignored.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, lengths = piece_model(model_file).encode(batch["text"].to_pylist())
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths), lists(flat, lengths, pa.int32())], names=["doc_id", "n_pieces", "piece_ids"])

    return _texts(documents).mapInArrow(mapped_slices(rows), "doc_id long, n_pieces long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of piece ids: ``doc_id, text``.  NULL ids count as none."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        decode = piece_model(model_file).decode
        texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch["piece_ids"]]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(mapped(rows), "doc_id long, text string")


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id, n_pieces, piece_ids, restored``; ``restored`` says
    whether the decoded text is the original one (NULL counts as empty).
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = piece_model(model_file)
        texts = batch["text"].to_pylist()
        flat, lengths = model.encode(texts)
        ends = np.cumsum(lengths).tolist()
        restored = [model.decode(flat[first:end].tolist()) == (text or "") for text, first, end in zip(texts, [0, *ends], ends)]
        columns = [batch["doc_id"], pa.array(lengths), lists(flat, lengths, pa.int32()), pa.array(restored, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_pieces", "piece_ids", "restored"])

    return _texts(documents).mapInArrow(mapped_slices(rows), "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def count_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Number of pieces of every whole text: ``doc_id, n_tokens`` (0 for NULL or empty)."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = piece_model(model_file).count(batch["text"].to_pylist())
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts)], names=["doc_id", "n_tokens"])

    return _texts(documents).mapInArrow(mapped_slices(rows), "doc_id long, n_tokens long")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
