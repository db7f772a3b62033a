"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. Each text becomes its set of distinct word shingles.  Equal sets are one
   class from then on, however many documents share it.
2. Each class gets a SuperMinHash signature, cut into bands.  Classes that
   agree in a band belong to one family; any two classes whose similarity
   reaches the threshold do so with a probability above 0.9999.
3. Within a family, links are confirmed on the full shingle sets.  A large
   family is split into blocks, and each pair of blocks is a task's unit.
4. Union-find over the confirmed links gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm.tables import components, hash_filter, may_hold, saved
from featurecast.llm.words import ascii_lower_words, lists, mapped, mix, shingle_set

WIDTH = 5
PERCENT = 75
BANDS = 40
ROWS_PER_BAND = 5
#: Shingles whose signatures a task computes at once.
CHUNK_SHINGLES = 1 << 17
#: Classes in a block of a large family.
BLOCK = 1024


def signatures(shingles: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` floats for each set.

    ``shingles`` holds the sets one after another.  In step ``j`` each element
    writes ``j`` plus a uniform number to the ``j``-th slot of its own random
    permutation of the slots.  A set is done after the step ``j`` at which all
    its slots hold less than ``j + 1``: later steps write larger numbers only.
    Empty sets keep infinity.
    """
    out = np.full((len(lengths), size), np.inf)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    state = shingles.copy()
    swaps: list[np.ndarray] = []
    for step in range(size):
        if not len(state):
            break
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        swap = step + ((state >> np.uint64(40)) % np.uint64(size - step)).astype(np.int64)
        slot = swap.copy()
        for earlier in range(step - 1, -1, -1):  # undo the permutation's earlier swaps
            slot[slot == swaps[earlier]] = earlier
        swaps.append(swap)
        value = step + (state & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32
        np.minimum.at(flat, owner * size + slot, value)
        active = (out.max(axis=1) >= step + 1)[owner]
        if not active.all():
            state, owner = state[active], owner[active]
            swaps = [old[active] for old in swaps]
    return out


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of each signature; bands at different places differ."""
    values = mix(signature.view(np.uint64)).reshape(len(signature), bands, -1)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2]).copy()
    for row in range(values.shape[2]):
        total = mix(total * np.uint64(31) + values[:, :, row])
    return total.view(np.int64)


def _describe(width: int, bands: int, rows_per_band: int):
    """Batches of (doc_id, text) to (doc_id, n_shingles, digest, bands)."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(ascii_lower_words(text.as_py()), width) for text in batch["text"]]
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        hashes, first = [], 0
        while first < len(sets):
            last = first + max(1, int(np.searchsorted(np.cumsum(lengths[first:]), CHUNK_SHINGLES)))
            found = signatures(np.concatenate(sets[first:last]), lengths[first:last], bands * rows_per_band)
            hashes.append(band_hashes(found, bands))
            first = last
        flat = np.concatenate(hashes).reshape(-1) if hashes else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(lengths), pa.array(digests, pa.binary()), lists(flat, np.full(len(sets), bands), pa.int64())],
            names=["doc_id", "n_shingles", "digest", "bands"],
        )

    return mapped(rows)


def _sets_of(wanted: np.ndarray, width: int):
    """Shingle sets of the rows whose id hash is in the bitmap ``wanted``."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(may_hold(wanted, batch["id_hash"].to_numpy())))
        sets = [shingle_set(ascii_lower_words(text.as_py()), width) for text in batch["text"]]
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            names=["doc_id", "digest", "shingles"],
        )

    return mapped(rows)


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of similarity ``percent`` / 100 or more.

    A breadth-first search: each set reached is compared with all sets not yet
    reached, so the links found form one tree for each group.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)
    ends = np.cumsum(sizes)
    own = [codes[end - size : end] for end, size in zip(ends, sizes)]
    rest, rest_codes, rest_sizes = np.arange(len(sets)), codes, sizes
    links, queue = [], []
    while len(rest):
        if queue:
            here = queue.pop()
        else:
            here, size = int(rest[0]), int(rest_sizes[0])
            rest, rest_codes, rest_sizes = rest[1:], rest_codes[size:], rest_sizes[1:]
            if not len(rest):
                break
        marked[own[here]] = True
        starts = np.cumsum(rest_sizes) - rest_sizes
        shared = np.add.reduceat(marked[rest_codes], starts, dtype=np.int64)
        marked[own[here]] = False
        near = 100 * shared >= percent * (rest_sizes + sizes[here] - shared)
        if near.any():
            links += [(here, int(other)) for other in rest[near]]
            queue += rest[near].tolist()
            rest_codes = rest_codes[np.repeat(~near, rest_sizes)]
            rest, rest_sizes = rest[~near], rest_sizes[~near]
    return links


def _confirm(percent: int):
    """Batches sorted by cell to links between the documents of each cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def found() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1 and (pairs := linked(sets, percent)):
                named = np.array(ids, np.int64)[np.array(pairs)]
                yield pa.RecordBatch.from_arrays([pa.array(named[:, 0]), pa.array(named[:, 1])], names=["a", "b"])

        for batch in batches:
            for key, doc_id, shingles in zip(batch["cell"].to_pylist(), batch["doc_id"].to_pylist(), batch["shingles"].to_pylist()):
                if key != cell:
                    yield from found()
                    cell, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, np.uint64))
        yield from found()

    return run


def near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    width: int = WIDTH,
    percent: int = PERCENT,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    the document is that smallest one).  NULL, empty and blank texts have no
    shingles and link with nothing.  Rows that share an id count as one
    document.  A row without an id cannot be named: its component is NULL, it
    links nothing, and it is kept.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(
        spark,
        rows.mapInArrow(_describe(width, bands, rows_per_band), "doc_id long, n_shingles long, digest binary, bands array<long>"),
        "signatures",
    )
    classes = saved(
        spark,
        described.where("doc_id is not null and digest is not null")
        .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
        "classes",
    )
    members = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("other")).where("a <> other")
    families = components(spark, members.join(shared.select("band", "a"), "band").select("a", F.col("doc_id").alias("b")), "families")
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    families = saved(spark, families.join(sizes, "component").withColumn("id_hash", F.xxhash64("id")), "families")

    texts = rows.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))
    sets = texts.mapInArrow(_sets_of(hash_filter(families, "id_hash"), width), "doc_id long, digest binary, shingles binary")
    # Classes meet their families first, so that the large shingle sets are shuffled for one join only.
    placed = classes.select("doc_id", "digest").join(families.withColumnRenamed("id", "doc_id"), "doc_id")
    # One row per class: a repeated id may come with other texts.
    sets = sets.join(placed, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
    block = F.pmod(F.shiftright("id_hash", 20), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        sets.withColumn("block", block).withColumn("other", other)
        .select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "doc_id", "shingles")
        .repartition("cell").sortWithinPartitions("cell")
    )
    links = cells.mapInArrow(_confirm(percent), "a long, b long")
    same_id = described.where("digest is not null").join(classes.select("digest", F.col("doc_id").alias("a")), "digest")
    grouped = saved(spark, components(spark, links.unionAll(same_id.where("a <> doc_id").select("a", "doc_id")), "links"), "groups")
    component = F.coalesce("component", "doc_id")
    return described.select("doc_id", "n_shingles").join(grouped.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that near-duplicate grouping keeps.

    Of rows that share an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(spark, documents).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    named = documents.join(kept, documents["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionAll(documents.where(documents["doc_id"].isNull()))
