"""A stored table whose rows can be changed by key, a few buckets at a time.

Rows are dealt into buckets by a hash of their key, and each bucket is a folder
of Parquet files. A change writes new folders for the buckets it touches only.
Then it writes a new pointer, a small table that names the current folder of
every bucket. Readers follow the newest complete pointer, so they see all of a
change or nothing of it. Folders that no pointer in use names can be deleted
when their last readers are done.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.sources.tables import newest_number

POINTER = "buckets int, bucket int, folder string"


@dataclass(frozen=True)
class BucketedTable:
    """The table in the folder ``path``, with the columns of ``schema`` and one row per ``key``.

    ``buckets`` is fixed when the table is first written; choose it so that a
    bucket is a file or two.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str = "id"
    buckets: int = 32

    def _pointer(self) -> list:
        """A row for each bucket that has any rows."""
        newest = newest_number(self.spark, f"{self.path}/pointers")
        return self.spark.read.schema(POINTER).parquet(f"{self.path}/pointers/{newest:012d}").collect() if newest is not None else []

    def _read(self, pointer: list) -> DataFrame:
        folders = [f"{self.path}/{p.folder}" for p in pointer]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows as of the newest change."""
        return self._read(self._pointer())

    def merge(self, changes: DataFrame) -> None:
        """Apply ``changes``, at most one row per key: add rows, and set columns that are not null.

        Applying a change twice is like applying it once, so a writer that
        fails may repeat its last one. One writer at a time may change a table.
        """
        pointer = self._pointer()
        buckets = pointer[0].buckets if pointer else self.buckets
        changes = changes.withColumn("_bucket", F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))
        touched = {r[0] for r in changes.select("_bucket").distinct().collect()}  # at most one row per bucket
        if not touched:
            return
        before = self._read([p for p in pointer if p.bucket in touched])
        columns = before.columns
        new, old = changes.alias("new"), before.alias("old")
        merged = old.join(new, self.key, "full").select(
            self.key, *(F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in columns if c != self.key)
        )
        folder = f"rows/{uuid.uuid4().hex[:12]}"
        placed = merged.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))
        placed.repartition("bucket").select(*columns, "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        rows = [(buckets, p.bucket, p.folder) for p in pointer if p.bucket not in touched]
        rows += [(buckets, b, f"{folder}/bucket={b}") for b in touched]
        number = (newest_number(self.spark, f"{self.path}/pointers") or 0) + 1
        self.spark.createDataFrame(rows, POINTER).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/pointers/{number:012d}")
