"""Bounded samples of rows to train small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows (all if there are fewer), chosen by a hash of ``key``.

    The choice depends on the keys alone, so a repeated task makes it again.
    """
    count = rows.count()
    if count <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(_STEPS)) < int(_STEPS * size / count))
