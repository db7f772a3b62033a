"""Tables that a stream writes one micro-batch at a time."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from featurecast.session import COMPACT, matching_paths

BUCKET = "series_bucket"
INDEX_SCHEMA = "name string, buckets int, schema string, folders map<int, string>"


class BatchTable:
    """A Parquet table with one folder per micro-batch.

    Each attempt at a batch writes to a new folder, and only folders that Spark
    marked as complete are read.  A batch that is replayed after its folder was
    completed is not written again, so a restart neither loses nor repeats rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _complete(self, batch_id: int | str) -> dict[int, str]:
        """Complete folder per batch id (``*``: all batches)."""
        folders = {}
        for mark in sorted(matching_paths(self.spark, f"{self.path}/batch-{batch_id}/*/_SUCCESS")):
            folder = mark.rsplit("/", 1)[0]
            folders.setdefault(int(folder.rsplit("/", 2)[1].removeprefix("batch-")), folder)
        return folders

    def store(self, rows: DataFrame, batch_id: int, *partition_by: str) -> str:
        """Store the rows of a batch, unless they are there, and return their folder."""
        if not self._complete(batch_id):
            rows.write.options(**COMPACT).partitionBy(*partition_by).parquet(
                f"{self.path}/batch-{batch_id}/{uuid.uuid4().hex}")
        return self._complete(batch_id)[batch_id]

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of a batch, unless they are there, and read them back."""
        return self.spark.read.schema(rows.schema).parquet(self.store(rows, batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Rows of one batch; fails if it was not completed."""
        return self.spark.read.parquet(self._complete(batch_id)[batch_id])

    def read_all(self) -> DataFrame:
        """Rows of all batches."""
        return self.spark.read.parquet(*self._complete("*").values())

    def last_batch(self) -> int:
        """Id of the newest complete batch."""
        return max(self._complete("*"))


class BucketedTables:
    """Small tables by series that each micro-batch brings up to date.

    Series are dealt to a fixed number of ``buckets``.  A batch reads and rewrites
    only the buckets of its own series; an index, stored with every batch, names
    the folder that holds each bucket's newest rows.  A folder may be deleted once
    the index of the last two batches no longer names it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int):
        self.spark = spark
        self.path = path
        self.key = key
        self.buckets = buckets
        self.index = BatchTable(spark, f"{path}/index")

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Buckets of the rows' series."""
        return sorted(row[0] for row in rows.select(self._bucket()).distinct().collect())

    def _index(self, batch_id: int) -> dict:
        found = {row["name"]: row for row in self.index.read(batch_id).collect()}
        stored = {row["buckets"] for row in found.values()}
        if stored != {self.buckets}:
            raise ValueError(f"{self.path} has {stored} buckets, not {self.buckets}")
        return found

    def read(self, batch_id: int, names: Sequence[str], buckets: Sequence[int] | None = None) -> list[DataFrame]:
        """The named tables as they were after a batch: the given buckets, or all."""
        index, tables = self._index(batch_id), []
        for name in names:
            folders = index[name]["folders"]
            paths = [folders[k] for k in (folders if buckets is None else buckets) if k in folders]
            schema = StructType.fromJson(json.loads(index[name]["schema"]))
            tables.append(self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema))
        return tables

    def write(self, batch_id: int, touched: Sequence[int], tables: dict[str, DataFrame]) -> None:
        """Replace the touched buckets of all tables by the given rows."""
        before = self._index(batch_id - 1) if batch_id else {}
        rows = []
        for name, table in tables.items():
            store = BatchTable(self.spark, f"{self.path}/{name}")
            # Evens out the files: a bucket with many rows is split, small ones share a task.
            dealt = table.withColumn(BUCKET, self._bucket()).hint("rebalance", F.col(BUCKET))
            folder = store.store(dealt, batch_id, BUCKET)
            new = {int(path.rsplit("=", 1)[1]): path for path in matching_paths(self.spark, f"{folder}/{BUCKET}=*")}
            old = before[name]["folders"] if before else {}
            folders = {k: path for k, path in old.items() if k not in touched} | new
            rows.append((name, self.buckets, json.dumps(table.schema.jsonValue()), folders))
        self.index.store(self.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1), batch_id)

    def last_batch(self) -> int:
        """Id of the newest batch whose tables are all complete."""
        return self.index.last_batch()
