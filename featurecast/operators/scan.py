"""Exponential smoothing of ordered series as a parallel blocked scan.

The recurrence ``level = alpha * x + (1 - alpha) * level`` (seeded by the
first value) is sequential, but each step is an affine map and affine maps
compose, so a series can be cut into contiguous blocks that are folded in
parallel and stitched together with a short scan over per-block carries.

The job runs in three stages:

1. **Range partitioning.**  Rows are range-partitioned and sorted on
   ``(key, order..., other columns)``.  Spark samples the sort keys, so
   partitions hold similar row counts even when one key holds a third of all
   rows: a hot key simply spans many partitions.  Each partition is a
   contiguous block of the global order; the other columns break ties, so a
   block's order never depends on the order in which shuffle data arrives.
2. **Block fold** (``mapInArrow``, streaming over Arrow batches).  Within a
   partition every key segment except the first starts its series there, so
   it is folded exactly, seeded by its first value.  The first segment may
   continue a series from the previous partition; it is folded both seeded
   and from zero, and the partition emits one JSON summary row.  The result
   is written once as a Parquet table in the shared folder: range boundaries are re-sampled whenever a plan is re-run, so
   both consumers below must read one materialised copy of the blocks, and
   lineage is cut.
3. **Carry scan and finish.**  The summaries (one per partition, a bound set
   by the partition count, not the data) are scanned in one small task to
   find the level carried into every partition whose first segment continues
   a series.  The carries are broadcast to the rows and applied with a JVM
   expression ``beta**i * carry + from_zero``.

:func:`final_levels` and :func:`fit_smoothing_factor` use the same blocks and
carries but keep one row per key run and block instead of one per row.

Series that fit in one partition - almost all keys - are folded exactly as a
sequential loop would.  A series split across partitions agrees with the
sequential fold to rounding error.  NaN and infinities propagate as plain
arithmetic does.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from featurecast.session import COMPACT, new_work_path, ship_with_tasks

ship_with_tasks(__name__)

KEY = "__scan_key"
VALUE = "__scan_value"
PART = "__scan_part"
POSITION = "scan_position"
FIRST = "__scan_first"
INDEX = "__scan_index"
KIND = "__scan_kind"
SUMMARY = "__scan_summary"

# Rows per partition: at most 2**40, partitions at most 2**23.
POSITION_SHIFT = 40


def _seeded_name(j: int) -> str:
    return f"__scan_lv{j}"


def _zero_name(j: int) -> str:
    return f"__scan_lz{j}"


def _prev_seeded_name(j: int) -> str:
    return f"__scan_pv{j}"


def _prev_zero_name(j: int) -> str:
    return f"__scan_pz{j}"


def validate_alpha(alpha: float) -> float:
    a = float(alpha)
    if not (0.0 <= a <= 1.0):
        raise ValueError(f"smoothing factor must lie in [0, 1], got {alpha}")
    return a


def _step(alpha: float, beta: float):
    def step(level: float, x: float) -> float:
        return alpha * x + beta * level
    return step


def _segment_bounds(keys: list, cur_key, started: bool) -> list[tuple[int, int, bool]]:
    """Split a batch into runs of equal keys: ``(start, end, continues)``."""
    bounds = []
    n = len(keys)
    start = 0
    for r in range(1, n + 1):
        if r == n or keys[r] != keys[start]:
            continues = start == 0 and started and keys[0] == cur_key
            bounds.append((start, r, continues))
            start = r
    return bounds


def _fold_partition(batches: Iterator, alphas: Sequence[float],
                    with_previous: bool) -> Iterator:
    """Fold one sorted partition of Arrow batches (stage 2 of the module doc).

    Each run of equal keys is folded with ``itertools.accumulate``, which
    applies the recurrence exactly as a sequential loop does.  Arrow keeps NaN
    and NULL apart, so NaN levels stay NaN.
    """
    from itertools import accumulate

    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    n_alpha = len(alphas)
    betas = [1.0 - a for a in alphas]
    steps = [_step(a, b) for a, b in zip(alphas, betas)]
    ranges = range(n_alpha)
    f64 = pa.float64()

    started = False
    in_first = True
    first_key = cur_key = None
    index = 0
    position = part << POSITION_SHIFT
    seeded = [0.0] * n_alpha
    zero = [0.0] * n_alpha
    first_count = 0
    first_seeded_end: list[float] = []
    first_zero_end: list[float] = []
    segments = 0
    out_schema = None

    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        names = batch.schema.names
        key_array = batch.column(names.index(KEY))
        # NULL keys must compare equal to each other, so avoid NaN there.
        keys = (key_array.to_pylist() if key_array.null_count
                else key_array.to_numpy(zero_copy_only=False).tolist())
        xs = batch.column(names.index(VALUE)).to_numpy(zero_copy_only=False).tolist()
        lv = [[] for _ in ranges]
        lz = [[] for _ in ranges]
        pv = [[] for _ in ranges]
        pz = [[] for _ in ranges]
        first_rows = 0
        first_start_index = index if started else 0
        for start, end, continues in _segment_bounds(keys, cur_key, started):
            chunk = xs[start:end]
            size = end - start
            if not continues:
                # This run starts a new series (a new key).
                if started and in_first:
                    in_first = False
                    first_count = index
                    first_seeded_end = list(seeded)
                    first_zero_end = list(zero)
                if not started:
                    started = True
                    first_key = keys[start]
                cur_key = keys[start]
                segments += 1
                index = 0
                for j in ranges:
                    levels = list(accumulate(chunk, steps[j]))
                    lv[j] += levels
                    if with_previous:
                        pv[j].append(None)
                        pv[j] += levels[:-1]
                    seeded[j] = levels[-1]
            else:
                for j in ranges:
                    levels = list(accumulate(chunk, steps[j], initial=seeded[j]))
                    lv[j] += levels[1:]
                    if with_previous:
                        pv[j] += levels[:-1]
                    seeded[j] = levels[-1]
            if in_first:
                for j in ranges:
                    if not continues:
                        zero[j] = 0.0
                    levels = list(accumulate(chunk, steps[j], initial=zero[j]))
                    lz[j] += levels[1:]
                    if with_previous:
                        pz[j] += levels[:-1]
                    zero[j] = levels[-1]
                first_rows += size
            index += size
        rest = n - first_rows
        keep = [i for i, name in enumerate(names) if name not in (KEY, VALUE)]
        arrays = [batch.column(i) for i in keep]
        fields = [batch.schema.field(i) for i in keep]
        first_flags = np.zeros(n, dtype=bool)
        first_flags[:first_rows] = True
        indexes = np.zeros(n, dtype=np.int64)
        indexes[:first_rows] = np.arange(first_start_index + 1, first_start_index + first_rows + 1)
        extra = [
            (PART, pa.array(np.full(n, part, dtype=np.int32))),
            (POSITION, pa.array(np.arange(position, position + n, dtype=np.int64))),
            (FIRST, pa.array(first_flags)),
            (INDEX, pa.array(indexes)),
            (KIND, pa.array(np.zeros(n, dtype=np.int32))),
            (SUMMARY, pa.nulls(n, pa.string())),
        ]
        position += n
        pad = [None] * rest
        for j in ranges:
            extra.append((_seeded_name(j), pa.array(lv[j], f64)))
            extra.append((_zero_name(j), pa.array(lz[j] + pad if rest else lz[j], f64)))
            if with_previous:
                extra.append((_prev_seeded_name(j), pa.array(pv[j], f64)))
                extra.append((_prev_zero_name(j), pa.array(pz[j] + pad if rest else pz[j], f64)))
        for name, arr in extra:
            arrays.append(arr)
            fields.append(pa.field(name, arr.type))
        out_schema = pa.schema(fields)
        yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    if not started:
        return
    single = in_first
    if in_first:
        first_count = index
        first_seeded_end = list(seeded)
        first_zero_end = list(zero)
    summary = {
        "part": part,
        "first_key": first_key,
        "last_key": cur_key,
        "single": single,
        "first_count": first_count,
        "first_seeded_end": first_seeded_end,
        "first_zero_end": first_zero_end,
        "last_seeded_end": list(seeded),
        "segments": segments,
    }
    arrays = []
    for field in out_schema:
        if field.name == PART:
            arrays.append(pa.array([part], pa.int32()))
        elif field.name == KIND:
            arrays.append(pa.array([1], pa.int32()))
        elif field.name == SUMMARY:
            arrays.append(pa.array([json.dumps(summary, default=str)], pa.string()))
        else:
            arrays.append(pa.nulls(1, field.type))
    yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def apply_carry(carry: float, beta: float, steps: int, from_zero: float) -> float:
    """Level after ``steps`` rows folded from ``carry``: beta**steps*carry + from_zero."""
    if math.isnan(carry):
        return math.nan
    if math.isinf(carry):
        if beta == 0.0 and steps > 0:
            return math.nan
        return carry + from_zero
    return beta ** steps * carry + from_zero


def _carry_scan(table, betas: Sequence[float]):
    """Scan partition summaries in order and return each continuation carry."""
    import pyarrow as pa

    texts = table.column(SUMMARY).to_pylist()
    summaries = sorted((json.loads(s) for s in texts), key=lambda s: s["part"])
    n_alpha = len(betas)
    parts, carries = [], [[] for _ in range(n_alpha)]
    prev_key = None
    prev_end: list[float] | None = None
    for s in summaries:
        carry = None
        if prev_end is not None and s["first_key"] == prev_key:
            carry = prev_end
            parts.append(s["part"])
            for j in range(n_alpha):
                carries[j].append(carry[j])
        if carry is None:
            first_end = s["first_seeded_end"]
        else:
            first_end = [apply_carry(carry[j], betas[j], s["first_count"], s["first_zero_end"][j])
                         for j in range(n_alpha)]
        prev_end = first_end if s["single"] else s["last_seeded_end"]
        prev_key = s["last_key"]
    columns = {PART: pa.array(parts, pa.int32())}
    for j in range(n_alpha):
        columns[f"__scan_carry{j}"] = pa.array(carries[j], pa.float64())
    return pa.table(columns)


def tie_breakers(df: DataFrame) -> list[Column]:
    """Every sortable column, so that only identical rows tie in the order.

    With ties broken, a block's rows and their order do not depend on the
    order in which shuffle blocks arrive.
    """
    return [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)]


def key_ranges(df: DataFrame, sort_cols: list[Column], num_blocks: int | None) -> DataFrame:
    """Range-partition on ``sort_cols``, into ``num_blocks`` partitions if given."""
    if num_blocks is None:
        return df.repartitionByRange(*sort_cols)
    return df.repartitionByRange(max(1, int(num_blocks)), *sort_cols)


def range_blocks(df: DataFrame, sort_cols: list[Column], num_blocks: int | None) -> DataFrame:
    """Range-partition on ``sort_cols`` and sort inside each partition."""
    return key_ranges(df, sort_cols, num_blocks).sortWithinPartitions(*sort_cols)


def series_blocks(df: DataFrame, x: Column, order: Sequence[Column | str], key: Column | str | None,
                  num_blocks: int | None) -> DataFrame:
    """Blocks of the series in their order, with the columns ``KEY`` and ``VALUE`` (``x``).

    Only the columns of ``df`` travel with the rows: computed sort columns and the
    value are added behind the shuffle.
    """
    computed = {f"__scan_o{i}": c for i, c in enumerate(order) if not isinstance(c, str)}
    if not isinstance(key, str):
        computed[KEY] = F.lit(0) if key is None else key
    names = [key if isinstance(key, str) else KEY]
    names += [c if isinstance(c, str) else f"__scan_o{i}" for i, c in enumerate(order)]
    ties = tie_breakers(df)
    ranged = key_ranges(df, [computed.get(name, F.col(name)) for name in names] + ties, num_blocks)
    blocks = ranged.withColumns(computed).sortWithinPartitions(*names, *ties)
    return blocks.withColumns({KEY: F.col(names[0]), VALUE: x}).drop(*[name for name in computed if name != KEY])


def with_earlier_maximum(df: DataFrame, *, value: str, order: Sequence[str], key: str, name: str, block: str) -> DataFrame:
    """Sort rows into blocks by series and order, and add a running maximum of the whole-number ``value``.

    ``block`` numbers the blocks in their order.  ``name`` is the maximum over the
    earlier rows of the same series in the same block, NULL for the first one.
    Blocks are sampled anew by each plan, so store the rows before reading them twice.
    """
    schema = StructType([*df.schema.fields, StructField(block, IntegerType()), StructField(name, LongType())])
    ranged = range_blocks(df, [F.col(key), *[F.col(c) for c in order]], None)
    return ranged.mapInArrow(lambda batches: _earlier_maxima(batches, key, value, schema.names), schema)


def _earlier_maxima(batches: Iterator, key: str, value: str, names: list[str]) -> Iterator:
    """One sorted block with its number and the running maximum before each row."""
    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    started, last_key, highest = False, None, 0
    for batch in batches:
        count = batch.num_rows
        if count == 0:
            continue
        key_array = batch.column(key)
        keys = key_array.to_pylist() if key_array.null_count else key_array.to_numpy(zero_copy_only=False).tolist()
        values = batch.column(value).to_numpy(zero_copy_only=False)
        earlier, none = np.zeros(count, np.int64), np.zeros(count, bool)
        for start, end, continues in _segment_bounds(keys, last_key, started):
            reached = np.maximum.accumulate(values[start:end])
            if continues:
                reached = np.maximum(reached, highest)
                earlier[start] = highest
            else:
                none[start] = True
            earlier[start + 1 : end] = reached[:-1]
            highest = int(reached[-1])
        started, last_key = True, keys[-1]
        columns = [*batch.columns, pa.array(np.full(count, part, np.int32)), pa.array(earlier, mask=none)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def store_blocks(folded: DataFrame, name: str) -> DataFrame:
    """Write folded blocks once to the shared folder and read them back.

    Range boundaries are sampled afresh whenever a plan runs, so both readers
    of the blocks (the summaries and the rows) must see one written copy;
    this also cuts the lineage.  Blocks keep their order, and as the summaries
    have columns of their own, reading them does not touch the levels.
    """
    spark = folded.sparkSession
    path = new_work_path(spark, name)
    folded.write.options(**COMPACT).parquet(path)
    return spark.read.schema(folded.schema).parquet(path)


def _carried(carry: Column, beta: float, steps: Column, from_zero: Column) -> Column:
    """JVM form of :func:`apply_carry`."""
    b = F.lit(beta)
    infinite = F.abs(carry) == F.lit(math.inf)
    return (
        F.when(F.isnan(carry), F.lit(math.nan))
        .when(infinite & (b == 0.0) & (steps > 0), F.lit(math.nan))
        .when(infinite, carry + from_zero)
        .otherwise(F.pow(b, steps.cast("double")) * carry + from_zero)
    )


def smooth_levels(
    df: DataFrame,
    *,
    value: Column | str,
    order: Sequence[Column | str],
    key: Column | str | None = None,
    alphas: Sequence[float] = (0.5,),
    output_cols: Sequence[str] | None = None,
    previous_cols: Sequence[str] | None = None,
    num_blocks: int | None = None,
    null_as_zero: bool = True,
    without: Sequence[str] = (),
) -> DataFrame:
    """Append exponentially smoothed levels of ``value`` to every row.

    ``key`` names one independent series per value (``None`` makes the whole
    table one series); rows of a series are folded in ``order``, and the
    other columns break remaining ties (rows that tie on ``order`` should be
    identical, as redelivered copies are).  For each
    factor in ``alphas`` the level right after the row goes to the matching
    ``output_cols`` entry, and, when ``previous_cols`` is given, the level
    before the row (NULL for a series' first row) to that entry.  A NULL value
    counts as 0.0 unless ``null_as_zero`` is false.  The column
    ``scan_position`` is added as well: it rises with the fold order within a
    series and breaks ties among identical rows, so ``max_by(level,
    scan_position)`` picks a series' final level.

    ``num_blocks`` fixes the number of contiguous blocks (range partitions).
    By default there are ``spark.sql.shuffle.partitions`` ranges and adaptive
    execution may merge neighbouring small ones, which keeps every block a
    contiguous piece of the order.

    Columns in ``without`` are needed for the fold alone: they are neither stored
    nor returned.
    """
    alphas = [validate_alpha(a) for a in alphas]
    betas = [1.0 - a for a in alphas]
    n_alpha = len(alphas)
    output_cols = list(output_cols or [f"smoothed_{j}" for j in range(n_alpha)])
    if len(output_cols) != n_alpha:
        raise ValueError("output_cols must name one column per alpha")
    with_previous = previous_cols is not None
    if with_previous and len(previous_cols) != n_alpha:
        raise ValueError("previous_cols must name one column per alpha")
    x = F.col(value) if isinstance(value, str) else value
    x = x.cast("double")
    if null_as_zero:
        x = F.coalesce(x, F.lit(0.0))
    ranged = series_blocks(df, x, order, key, num_blocks).drop(*without)

    base_fields = [StructField(f.name, f.dataType, True) for f in df.schema.fields if f.name not in without]
    scan_fields = [
        StructField(PART, IntegerType(), True),
        StructField(POSITION, LongType(), True),
        StructField(FIRST, BooleanType(), True),
        StructField(INDEX, LongType(), True),
        StructField(KIND, IntegerType(), True),
        StructField(SUMMARY, StringType(), True),
    ]
    for j in range(n_alpha):
        scan_fields += [StructField(_seeded_name(j), DoubleType(), True),
                        StructField(_zero_name(j), DoubleType(), True)]
        if with_previous:
            scan_fields += [StructField(_prev_seeded_name(j), DoubleType(), True),
                            StructField(_prev_zero_name(j), DoubleType(), True)]
    folded_schema = StructType(base_fields + scan_fields)

    def fold(batches):
        return _fold_partition(batches, alphas, with_previous)

    folded = store_blocks(ranged.mapInArrow(fold, folded_schema), "smoothing-blocks")

    carry_schema = StructType(
        [StructField(PART, IntegerType(), True)]
        + [StructField(f"__scan_carry{j}", DoubleType(), True) for j in range(n_alpha)]
    )
    carries = (
        folded.where(F.col(KIND) == 1)
        .select(F.lit(0).alias("__scan_all"), PART, SUMMARY)
        .groupBy("__scan_all")
        .applyInArrow(lambda table: _carry_scan(table, betas), carry_schema)
    )
    # At most one carry per range partition, so the broadcast side is bounded
    # by the partition count whatever the data size.
    rows = folded.where(F.col(KIND) == 0).join(F.broadcast(carries), on=PART, how="left")

    finals = {}
    for j in range(n_alpha):
        carry = F.col(f"__scan_carry{j}")
        continued = F.col(FIRST) & carry.isNotNull()
        idx = F.col(INDEX)
        finals[output_cols[j]] = F.when(
            continued, _carried(carry, betas[j], idx, F.col(_zero_name(j)))
        ).otherwise(F.col(_seeded_name(j)))
        if with_previous:
            finals[previous_cols[j]] = F.when(
                continued,
                F.when(idx == 1, carry).otherwise(
                    _carried(carry, betas[j], idx - 1, F.col(_prev_zero_name(j)))
                ),
            ).otherwise(F.col(_prev_seeded_name(j)))
    result = rows.withColumns(finals)
    keep = [f.name for f in base_fields] + [POSITION] + output_cols + list(previous_cols or [])
    return result.select(*keep)


SEGMENT = "__scan_segment"
SEEDED_END = "__scan_seeded_end"
ZERO_END = "__scan_zero_end"


def _segment_ends(batches: Iterator, alpha: float, key_type) -> Iterator:
    """Per key run of a sorted block: its length and end level.

    The end is folded seeded by the run's first value; the block's first run
    (which may continue a series) also gets its end folded from zero.  One
    summary row per block follows, as in :func:`smooth_levels`.
    """
    from functools import reduce

    import pyarrow as pa
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    step = _step(alpha, 1.0 - alpha)
    runs: list[list] = []
    started = False
    cur_key = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        names = batch.schema.names
        key_array = batch.column(names.index(KEY))
        keys = (key_array.to_pylist() if key_array.null_count
                else key_array.to_numpy(zero_copy_only=False).tolist())
        xs = batch.column(names.index(VALUE)).to_numpy(zero_copy_only=False).tolist()
        for start, end, continues in _segment_bounds(keys, cur_key, started):
            chunk = xs[start:end]
            if continues:
                run = runs[-1]
                run[1] += end - start
                run[2] = reduce(step, chunk, run[2])
                if run[3] is not None:
                    run[3] = reduce(step, chunk, run[3])
            else:
                first = not runs
                runs.append([keys[start], end - start, reduce(step, chunk[1:], chunk[0]),
                             reduce(step, chunk, 0.0) if first else None])
            started = True
            cur_key = keys[start]
    if not runs:
        return
    summary = {
        "part": part, "first_key": runs[0][0], "last_key": runs[-1][0],
        "single": len(runs) == 1, "first_count": runs[0][1],
        "first_seeded_end": [runs[0][2]], "first_zero_end": [runs[0][3]],
        "last_seeded_end": [runs[-1][2]], "segments": len(runs),
    }
    n = len(runs)
    yield pa.RecordBatch.from_pydict({
        PART: pa.array([part] * (n + 1), pa.int32()),
        SEGMENT: pa.array(list(range(n)) + [None], pa.int64()),
        KEY: pa.array([r[0] for r in runs] + [None], key_type),
        INDEX: pa.array([r[1] for r in runs] + [None], pa.int64()),
        SEEDED_END: pa.array([r[2] for r in runs] + [None], pa.float64()),
        ZERO_END: pa.array([r[3] for r in runs] + [None], pa.float64()),
        KIND: pa.array([0] * n + [1], pa.int32()),
        SUMMARY: pa.array([None] * n + [json.dumps(summary, default=str)], pa.string()),
    })


def final_levels(
    df: DataFrame,
    *,
    value: Column | str,
    order: Sequence[Column | str],
    key: str,
    alpha: float = 0.5,
    num_blocks: int | None = None,
) -> DataFrame:
    """Each series' level after its last row: ``key, level``.

    The same fold as :func:`smooth_levels`, but blocks report only one row
    per key run (its length and end level) instead of a level per row, so
    nothing proportional to the rows is written.  A key's runs (at most one
    per block it spans) are chained with the block carries and the last one
    gives the level.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    alpha = validate_alpha(alpha)
    beta = 1.0 - alpha
    x = F.coalesce((F.col(value) if isinstance(value, str) else value).cast("double"),
                   F.lit(0.0))
    ranged = series_blocks(df, x, order, key, num_blocks)
    key_type = df.schema[key].dataType
    schema = StructType([
        StructField(PART, IntegerType()),
        StructField(SEGMENT, LongType()),
        StructField(KEY, key_type),
        StructField(INDEX, LongType()),
        StructField(SEEDED_END, DoubleType()),
        StructField(ZERO_END, DoubleType()),
        StructField(KIND, IntegerType()),
        StructField(SUMMARY, StringType()),
    ])
    key_arrow = to_arrow_type(key_type)
    folded = store_blocks(
        ranged.mapInArrow(lambda it: _segment_ends(it, alpha, key_arrow), schema), "level-blocks")
    carries = (
        folded.where(F.col(KIND) == 1)
        .select(F.lit(0).alias("__scan_all"), PART, SUMMARY)
        .groupBy("__scan_all")
        .applyInArrow(lambda table: _carry_scan(table, [beta]),
                      StructType([StructField(PART, IntegerType()),
                                  StructField("__scan_carry0", DoubleType())]))
    )
    # At most one carry per block: the broadcast side is bounded by the
    # partition count.
    runs = folded.where(F.col(KIND) == 0).join(F.broadcast(carries), on=PART, how="left")
    carry = F.col("__scan_carry0")
    end = F.when((F.col(SEGMENT) == 0) & carry.isNotNull(),
                 _carried(carry, beta, F.col(INDEX), F.col(ZERO_END))).otherwise(F.col(SEEDED_END))
    ordered_run = F.struct(F.col(PART), F.col(SEGMENT))
    return runs.groupBy(F.col(KEY).alias(key)).agg(F.max_by(end, ordered_run).alias("level"))


FIT_ROWS = "__fit_rows"
FIT_FIRST = "__fit_first"
FIT_NANS = "__fit_nans"
FIT_INFINITIES = "__fit_infinities"
FIT_SIGNS = "__fit_signs"
FIT_LAST = "__fit_last"
FIT_ARRAYS = ("__fit_sse", "__fit_cross", "__fit_end")
FIT_BEST = ("__fit_alpha", "__fit_best", "__fit_level")
# Rows that are folded in one matrix product.
FIT_STEPS = 16


class _ErrorSums:
    """Squared one-step-ahead errors of series for many factors at once.

    A run of a series is folded around its first value, which stands in for the
    level before the run.  The values of a constant series are then all 0, so its
    errors are too, whatever the factor.  If the run continues a series at level
    ``c``, every error shrinks by ``beta**(i-1) * (c - first)``.  The squared
    errors for any ``c`` follow from ``sse`` (sum of squares), ``cross`` (errors
    times those powers) and the number of rows.
    """

    def __init__(self, alphas: Sequence[float]):
        import numpy as np

        self.alphas = np.asarray(alphas, dtype=np.float64)
        self.betas = 1.0 - self.alphas
        steps = np.arange(FIT_STEPS)
        self.powers = self.betas[:, None] ** steps
        back = steps[:, None] - 1 - steps
        weights = np.where(back >= 0, self.betas[:, None, None] ** np.maximum(back, 0), 0.0)
        self.errors_of = np.eye(FIT_STEPS) - self.alphas[:, None, None] * weights

    def start(self, first: float) -> dict:
        import numpy as np

        zeros = np.zeros((4, len(self.alphas)))
        return {"first": first, "rows": 0, "sse": zeros[0], "cross": zeros[1], "level": zeros[2],
                "power": zeros[3] + 1.0, "nans": 0, "infinities": 0, "signs": 0, "last": first}

    def add(self, run: dict, values) -> None:
        """Fold further values of a run."""
        import numpy as np

        count = len(values)
        infinite = np.isinf(values)
        run["rows"] += count
        run["nans"] += int(np.isnan(values).sum())
        run["infinities"] += int(infinite.sum())
        run["signs"] += int(np.sign(values[infinite]).sum())
        run["last"] = float(values[-1])
        if run["nans"] or run["infinities"]:
            return
        steps = np.zeros(-(-count // FIT_STEPS) * FIT_STEPS)
        steps[:count] = values - run["first"]
        steps = steps.reshape(-1, FIT_STEPS)
        errors = self.errors_of @ steps.T  # factor, row, block of rows; each block from level 0
        ends = steps[:, -1] - self.betas[:, None] * errors[:, -1]
        whole = self.betas**FIT_STEPS
        before = np.empty_like(ends)
        level = run["level"]
        for block in range(len(steps)):
            before[:, block] = level
            level = whole * level + ends[:, block]
        errors -= self.powers[:, :, None] * before[:, None, :]
        errors = errors.transpose(0, 2, 1).reshape(len(self.alphas), -1)[:, :count]
        run["level"] = (values[-1] - run["first"]) - self.betas * errors[:, -1]
        run["sse"] = run["sse"] + np.einsum("ij,ij->i", errors, errors)
        by_row = self.betas[:, None] ** np.arange(count)
        run["cross"] = run["cross"] + run["power"] * np.einsum("ij,ij->i", errors, by_row)
        run["power"] = run["power"] * self.betas**count

    def join(self, before: dict, run: dict) -> dict:
        """The series ``before`` and the run that continues it, as one run."""
        import numpy as np

        shift = before["first"] + before["level"] - run["first"]
        squares = np.where(self.betas == 1.0, float(run["rows"]), (1.0 - run["power"]**2) / np.where(
            self.betas == 1.0, 1.0, 1.0 - self.betas**2))
        sse = run["sse"] - 2.0 * shift * run["cross"] + shift**2 * squares
        level = run["first"] - before["first"] + run["level"] + run["power"] * shift
        joined = {name: before[name] + run[name] for name in ("rows", "nans", "infinities", "signs")}
        return joined | {"first": before["first"], "last": run["last"], "level": level,
                         "sse": before["sse"] + np.maximum(sse, 0.0)}

    def best(self, run: dict) -> tuple[float, float, float]:
        """Factor with the smallest sum (the smaller of equal ones), that sum, and the last level.

        Infinite values count as plain arithmetic has it: an error beside a single
        one is infinite, and two of them leave no number unless opposite ones end
        the series.
        """
        if not run["nans"] and not run["infinities"]:
            at = int(run["sse"].argmin())
            return float(self.alphas[at]), float(run["sse"][at]), float(run["first"] + run["level"][at])
        opposite_end = run["infinities"] == 2 and run["signs"] == 0 and math.isinf(run["last"])
        sse = math.nan
        if not run["nans"] and (run["infinities"] == 1 or opposite_end):
            sse = math.inf if run["rows"] > 1 else 0.0
        return float(self.alphas[0]), sse, math.nan


def _fit_partition(batches: Iterator, alphas: Sequence[float], key_type) -> Iterator:
    """Best factor of every series of a sorted block.

    The block's first and last run may go on in its neighbours, so they are
    reported with their sums for all factors (``KIND`` 1).
    """
    import pyarrow as pa
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    sums = _ErrorSums(alphas)
    key, run, place = None, None, 0

    def reported(kind: int, runs: list[tuple]) -> pa.RecordBatch:
        """Rows of finished runs, given as (place in the block, key, run)."""
        best = [sums.best(found) if kind == 0 else (None,) * 3 for _, _, found in runs]
        arrays = {PART: pa.array([part] * len(runs), pa.int32()),
                  SEGMENT: pa.array([at for at, _, _ in runs], pa.int64()),
                  KEY: pa.array([name for _, name, _ in runs], key_type)}
        for column, name in ((FIT_ROWS, "rows"), (FIT_NANS, "nans"), (FIT_INFINITIES, "infinities"), (FIT_SIGNS, "signs")):
            arrays[column] = pa.array([found[name] for *_, found in runs], pa.int64())
        for column, name in ((FIT_FIRST, "first"), (FIT_LAST, "last")):
            arrays[column] = pa.array([found[name] for *_, found in runs], pa.float64())
        for column, name in zip(FIT_ARRAYS, ("sse", "cross", "level")):
            arrays[column] = pa.array([found[name] if kind else None for *_, found in runs], pa.list_(pa.float64()))
        for column, values in zip(FIT_BEST, zip(*best)):
            arrays[column] = pa.array(values, pa.float64())
        arrays[KIND] = pa.array([kind] * len(runs), pa.int32())
        return pa.RecordBatch.from_pydict(arrays)

    for batch in batches:
        if batch.num_rows == 0:
            continue
        key_array = batch.column(batch.schema.names.index(KEY))
        keys = (key_array.to_pylist() if key_array.null_count
                else key_array.to_numpy(zero_copy_only=False).tolist())
        values = batch.column(batch.schema.names.index(VALUE)).to_numpy(zero_copy_only=False)
        inner = []
        for start, end, continues in _segment_bounds(keys, key, run is not None):
            if not continues:
                if run is not None:
                    if place:
                        inner.append((place, key, run))
                    else:
                        yield reported(1, [(place, key, run)])
                    place += 1
                key, run = keys[start], sums.start(float(values[start]))
            sums.add(run, values[start:end])
        if inner:
            yield reported(0, inner)
    if run is not None:
        yield reported(1, [(place, key, run)])


def _fit_edges(table, alphas: Sequence[float]):
    """Best factor of the series at block edges, joined run by run."""
    import numpy as np
    import pyarrow as pa

    sums = _ErrorSums(alphas)
    found = []
    for row in sorted(table.to_pylist(), key=lambda row: (row[PART], row[SEGMENT])):
        run = {"rows": row[FIT_ROWS], "nans": row[FIT_NANS], "infinities": row[FIT_INFINITIES], "signs": row[FIT_SIGNS],
               "first": row[FIT_FIRST], "last": row[FIT_LAST], "power": sums.betas ** row[FIT_ROWS]}
        run |= {name: np.array(row[column]) for column, name in zip(FIT_ARRAYS, ("sse", "cross", "level"))}
        if found and found[-1][0] == row[KEY]:
            found[-1] = (row[KEY], sums.join(found[-1][1], run))
        else:
            found.append((row[KEY], run))
    best = [sums.best(run) for _, run in found]
    columns = [pa.array([key for key, _ in found], table.schema.field(KEY).type)]
    columns += [pa.array(values, pa.float64()) for values in zip(*best)]
    return pa.table(columns, names=[KEY, *FIT_BEST])


def fit_smoothing_factor(
    df: DataFrame,
    *,
    value: Column | str,
    order: Sequence[Column | str],
    key: str,
    alphas: Sequence[float],
    num_blocks: int | None = None,
    with_level: bool = False,
) -> DataFrame:
    """Pick, per series, the alpha with the smallest one-step-ahead SSE.

    Each row after a series' first is forecast by the level before it; the
    squared errors are summed per series and alpha.  Returns ``key, alpha, sse``
    and, with ``with_level``, the ``level`` after the last row under that alpha.
    Ties go to the smaller alpha.  A series holding NaN gets ``sse`` NaN and the
    smallest alpha; infinite values propagate.  NULL values count as 0.0.

    Series inside a block are settled there.  Only the two runs at the edges of
    each block, so a number set by the block count, are joined in one small task.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    alphas = sorted(validate_alpha(a) for a in alphas)
    x = F.coalesce((F.col(value) if isinstance(value, str) else value).cast("double"), F.lit(0.0))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"__scan_o{i}" for i in range(len(order_cols))]
    staged = df.select(F.col(key).alias(KEY), x.alias(VALUE),
                       *[c.alias(n) for c, n in zip(order_cols, order_names)])
    sort_cols = [F.col(KEY)] + [F.col(n) for n in order_names] + tie_breakers(staged)
    ranged = range_blocks(staged, sort_cols, num_blocks)
    key_type = staged.schema[KEY].dataType
    key_arrow = to_arrow_type(key_type)
    schema = StructType([StructField(PART, IntegerType()), StructField(SEGMENT, LongType()), StructField(KEY, key_type)])
    for name in (FIT_ROWS, FIT_NANS, FIT_INFINITIES, FIT_SIGNS):
        schema.add(name, LongType())
    for name in (FIT_FIRST, FIT_LAST):
        schema.add(name, DoubleType())
    for name in FIT_ARRAYS:
        schema.add(name, ArrayType(DoubleType()))
    for name in FIT_BEST:
        schema.add(name, DoubleType())
    schema.add(KIND, IntegerType())

    blocks = store_blocks(ranged.select(KEY, VALUE).mapInArrow(
        lambda batches: _fit_partition(batches, alphas, key_arrow), schema), "fit-blocks")
    settled = StructType([StructField(KEY, key_type)] + [StructField(name, DoubleType()) for name in FIT_BEST])
    edges = (blocks.where(F.col(KIND) == 1).withColumn("__scan_all", F.lit(0)).groupBy("__scan_all")
             .applyInArrow(lambda table: _fit_edges(table, alphas), settled))
    found = blocks.where(F.col(KIND) == 0).select(KEY, *FIT_BEST).unionByName(edges)
    names = ["alpha", "sse"] + ["level"] * with_level
    return found.select(F.col(KEY).alias(key), *[F.col(c).alias(n) for c, n in zip(FIT_BEST, names)])
