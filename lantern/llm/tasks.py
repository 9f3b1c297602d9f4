"""Running Arrow functions in Spark tasks."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import lantern

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=4)
def _ship(application: str) -> None:
    """Give the executors of a running application this package, once."""
    root = Path(lantern.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='lantern-')}/lantern", "zip", root.parent, root.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


def _frugal(batches: Batches, function: Callable[[Batches], Batches]) -> Batches:
    """The function's batches; then memory kept for later goes back to the system, since Python processes outlive tasks."""
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """Apply a function of this package to each partition as Arrow batches."""
    _ship(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(partial(_frugal, function=function), schema)


def arrow_rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch with the given columns, cast to the schema."""
    return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def binary_runs(data: bytes | memoryview, ends) -> pa.Array:
    """Binary values cut from one buffer at ascending byte positions, without copying."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype("int64")), pa.py_buffer(data)]
    ).cast(pa.binary())


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function of this package to each group as an Arrow table."""
    _ship(df.sparkSession.sparkContext.applicationId)
    return df.groupBy(*keys).applyInArrow(function, schema)


def map_group_pairs(
    left: DataFrame, right: DataFrame, keys: list[str], function: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function of this package to the groups of both sides that have the same keys."""
    _ship(left.sparkSession.sparkContext.applicationId)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(function, schema)
