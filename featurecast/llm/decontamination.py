"""Benchmark decontamination by canonical templates.

Numbers, units and capitalised names become typed placeholders, so a question
whose names or figures were exchanged has the template of the original one.
Windows of template words are hash-joined with those of the benchmark.  Windows
that line up in one place of a document count together, and their placeholders
must agree: one value of the item stands for one value in the document.

A name or number of several words is compared both word by word and as one
placeholder, so that it can stand for a shorter or longer one.  Where a copy has
a word more or less than the item, the windows after it lie at a neighbouring
offset.  Those of neighbouring offsets count together, with the windows that the
change itself broke.

Windows of mostly placeholders fit too many texts.  Every text is therefore also
compared word for word, in lower case, which finds copies of items that are rich
in names or numbers and items quoted in capitals.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm.tables import hash_filter, may_hold, saved
from featurecast.llm.words import WordTable, slices, window_hashes

WIDTH = 5
PERCENT = 75
#: So many windows in a row tell a leaked passage of a long item (20 words).
LONG_RUN = 16
#: Items of fewer words are ordinary phrases, so only a text that says nothing else holds them.
LEAST_PASSAGE = 3
#: Words of a template window that must not be placeholders.
LEAST_LITERALS = 3
UNITS = frozenset(
    "km m cm mm mile miles foot feet inch inches yard yards kg g mg lb lbs pound pounds ounce ounces ton tons "
    "l ml litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros usd eur percent degrees mph kmh watt watts".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
#: Words that a name goes on after, although they end in a full stop.
_ABBREVIATED = re.compile(r"(?:\w|Mrs?|Ms|Dr|Prof|St|Jr|Sr)\.")
_EDGE = " \t\r\n.,;:!?\"'()[]{}<>|*#&%$`~_-–—…«»“”‘’"
NUMBER, UNIT, NAME = 1, 2, 3
GOES_ON = 4
#: Readings of a text: with a placeholder for each word, with one for a whole name or number, and word for word.
TEMPLATE, MERGED, EXACT = 0, 1, 2
#: Offsets that count together: up to so many words were added or left out.
REACH = 2


def word_code(word: str) -> int:
    """Hash of the lower-cased word, 0 for no word.

    The lowest two bits hold its kind, the third whether a name or number may go on after it.
    """
    bare = word.strip(_EDGE)
    if not bare:
        return 0
    kind = 0
    if bare[0].isdigit() and _NUMBER.fullmatch(bare):
        kind = NUMBER
    elif bare in UNITS:
        kind = UNIT
    elif bare[0].isupper():
        kind = NAME
    if kind and (word.endswith(bare) or _ABBREVIATED.fullmatch(word)):
        kind |= GOES_ON
    return max(8, xxhash.xxh3_64_intdigest(bare.lower()) & ~7) | kind


_codes = WordTable(word_code)


def _template_windows(codes: np.ndarray, width: int, reading: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and usability of each window of template codes."""
    hashes = window_hashes(codes, width)
    literals = np.concatenate([[0], np.cumsum(codes > NAME)])
    usable = literals[width:] - literals[: len(hashes)] >= LEAST_LITERALS if len(hashes) else np.empty(0, bool)
    return _marked(hashes, reading), usable


def _marked(hashes: np.ndarray, reading: int) -> np.ndarray:
    """The hashes with the reading in their lowest two bits, so that only windows of one reading meet."""
    return hashes & ~np.uint64(3) | np.uint64(reading)


def _windows(width: int, wanted: tuple[np.ndarray, np.ndarray] | None, short: list[int] | None = None):
    """Batches of (id, text) to windows (id, reading, place, rank, hash, slots, total, words), those in both bitmaps ``wanted`` only.

    The bitmaps hold the lower and the upper half of the wanted hashes.  ``short``
    lists lengths below ``width`` for which texts are also read word for word.  With
    None, a text that is too short for a window is one window itself.  The words of
    many texts are worked on in one row, and windows across two texts left out.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = [text.split() if text else [] for text in batch["text"].to_pylist()]
        words = list(chain.from_iterable(split))
        codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
        kept = np.flatnonzero(codes)
        codes, owner = codes[kept], np.repeat(np.arange(len(split)), list(map(len, split)))[kept]
        sizes = np.bincount(owner, minlength=len(split))
        kinds = codes & np.uint64(3)
        bare = codes & ~np.uint64(7)
        template = np.where(kinds > 0, kinds, bare)
        follows = (template[1:] == template[:-1]) & (codes[:-1] & np.uint64(GOES_ON) > 0) & (kinds[1:] != UNIT) & (owner[1:] == owner[:-1])
        starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(codes)), bool), ~follows]))
        ends = np.append(starts, len(codes))

        def slots(reading: int, at: int) -> list[str]:
            """Names, numbers and units of a window."""
            if reading == EXACT:
                return []
            edges = range(at, at + width + 1) if reading == TEMPLATE else ends[at : at + width + 1].tolist()
            return [" ".join(words[j].strip(_EDGE) for j in kept[k:end]) for k, end in zip(edges, edges[1:]) if kinds[k]]

        readings = [(TEMPLATE, width, owner, *_template_windows(template, width, TEMPLATE)), (MERGED, width, owner[starts], *_template_windows(template[starts], width, MERGED))]
        for size in [width, *(range(1, width) if short is None else short)]:
            usable = np.full(max(0, len(bare) - size + 1), size == width or (short is not None and size >= LEAST_PASSAGE))
            whole = sizes[owner[: len(usable)]] == size
            readings.append((EXACT, size, owner, _marked(window_hashes(bare, size), EXACT), usable | whole))
        columns = []
        for reading, size, owners, hashes, usable in readings:
            usable = usable & (owners[: len(hashes)] == owners[size - 1 :])
            if wanted is not None:
                usable &= may_hold(wanted[0], hashes)
            at = np.flatnonzero(usable)
            if wanted is not None:
                at = at[may_hold(wanted[1], hashes[at] >> np.uint64(32))]
            own = owners[at]
            total = np.bincount(own, minlength=len(split))
            columns.append(
                [
                    batch["id"].take(pa.array(own)), pa.array(np.full(len(at), reading, np.int32)), pa.array((at - np.searchsorted(owners, own)).astype(np.int32)),
                    pa.array((np.arange(len(at)) - (np.cumsum(total) - total)[own]).astype(np.int32)), pa.array(hashes[at].view(np.int64)),
                    pa.array([slots(reading, place) for place in at.tolist()], pa.list_(pa.string())), pa.array(total[own].astype(np.int32)), pa.array(sizes[own].astype(np.int32)),
                ]
            )
        return pa.RecordBatch.from_arrays([pa.concat_arrays(parts) for parts in zip(*columns)], names=["id", "reading", "place", "rank", "hash", "slots", "total", "words"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(rows, slices(batch, size=1 << 20))

    return run


_SCHEMA = "id long, reading int, place int, rank int, hash long, slots array<string>, total int, words int"


def find_leaks(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, percent: int = PERCENT, long_run: int = LONG_RUN
) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id, item_id, share``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  An item leaks into a document if, in
    one place of it (give or take ``REACH`` words), at least ``percent`` / 100 of the item's windows of
    ``width`` words (or ``long_run`` of them) occur, either word for word or as
    templates with consistent placeholders; ``share`` is the largest share found.  An item too short for a
    window leaks where it occurs word for word; one of fewer than ``LEAST_PASSAGE``
    words only into a text that consists of it.  Items with NULL text, without words
    or without an id cannot be found.  Rows that share
    an id count as one document; a document without an id goes by a hash of its
    text.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    # Items that share an id but not a text are looked for one by one.
    items = items.withColumn("id", F.xxhash64("item_id", "text"))
    known = saved(spark, items.select("id", "text").mapInArrow(_windows(width, None), _SCHEMA).join(items.select("id", "item_id"), "id"), "items")
    rows = documents.select(document_key(documents).alias("id"), F.col("text").cast("string").alias("text"))
    wanted = hash_filter(known, "hash"), hash_filter(known.select(F.shiftrightunsigned("hash", 32).alias("hash")), "hash")
    short = [row["words"] for row in known.where(F.col("words") < width).select("words").distinct().collect()]
    seen = rows.mapInArrow(_windows(width, wanted, short), _SCHEMA)
    known = known.select("hash", "reading", "item_id", F.col("id").alias("item"), F.col("place").alias("item_place"), "rank", F.col("slots").alias("item_slots"), F.col("total").alias("windows"))
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    key = ["id", "item", "item_id", "reading", "windows"]
    places = (
        seen.drop("total", "reading", "rank", "words").join(known, "hash")
        .groupBy(*key, (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("rank").alias("ranks"), pairs.alias("pairs"))
    )
    # Every range of up to REACH + 1 neighbouring offsets is judged, also each offset alone.
    ranges = [F.struct((F.col("shift") - back).alias("first"), F.lit(reach).alias("reach")) for reach in range(REACH + 1) for back in range(reach + 1)]
    hits = F.transform("ranks", lambda rank: F.struct(rank.alias("rank"), F.col("shift").alias("shift")))
    places = (
        places.withColumn("hits", hits).withColumn("range", F.explode(F.array(*ranges)))
        .groupBy(*key, "range")
        .agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    )
    places = places.withColumn("found", F.size(F.array_distinct("hits.rank"))).withColumn("covered", F.col("found") + _bridged(F.col("hits"), width))
    # A capitalised word before a name may have joined it, so the last words may agree instead.
    last = F.array_distinct(F.transform("pairs", lambda pair: F.struct(_last_word(pair["item_slots"]).alias("item_slots"), _last_word(pair["slots"]).alias("slots"))))
    consistent = _one_value_each(F.col("pairs")) | _one_value_each(last)
    leaked = places.where(consistent & ((F.col("covered") * 100 >= F.col("windows") * percent) | (F.col("found") >= long_run)))
    return leaked.groupBy(F.col("id").alias("doc_id"), "item_id").agg(F.max(F.col("covered") / F.col("windows")).alias("share"))


def _last_word(slot: Column) -> Column:
    return F.substring_index(slot, " ", -1)


def _bridged(hits: Column, width: int) -> Column:
    """Windows of the item that no copy with words added or left out between its matches can hold.

    ``hits`` are the matched windows (rank, shift) in order.  Where the offset
    changes, the windows across the change are broken, though their words are there.
    """

    def add(state: Column, hit: Column) -> Column:
        broken = width - 1 + F.greatest(state["shift"] - hit["shift"], F.lit(0))
        between = F.when(hit["shift"] != state["shift"], F.least(hit["rank"] - state["rank"] - 1, broken)).otherwise(0)
        again = hit["rank"] == state["rank"]
        shift = F.when(again, state["shift"]).otherwise(hit["shift"])
        return F.struct(hit["rank"].alias("rank"), shift.alias("shift"), (state["count"] + F.when(again, 0).otherwise(between)).alias("count"))

    start = F.struct(hits[0]["rank"].alias("rank"), hits[0]["shift"].alias("shift"), F.lit(0).alias("count"))
    return F.aggregate(hits, start, add, lambda state: state["count"])


def _one_value_each(pairs: Column) -> Column:
    """Whether each value of the item stands for one value in the document."""
    return F.size(pairs) == F.size(F.array_distinct(pairs["item_slots"]))


def document_key(documents: DataFrame):
    """The id under which a document's leaks are listed."""
    return F.coalesce(documents["doc_id"].cast("long"), F.xxhash64(documents["text"].cast("string")))


def contaminated_items(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, contaminated, item_ids`` (ascending, empty if clean)."""
    leaks = find_leaks(spark, documents, benchmark).groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = F.coalesce("item_ids", F.array().cast("array<long>"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), document_key(documents).alias("key"))
    return rows.join(leaks, "key", "left").select("doc_id", (F.size(found) > 0).alias("contaminated"), found.alias("item_ids"))


def without_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaks = find_leaks(spark, documents, benchmark).select(F.col("doc_id").alias("leaked_key")).distinct()
    return documents.join(leaks, document_key(documents) == leaks["leaked_key"], "left_anti")
