"""Vectors that can take part in a search, and how they travel between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of rows with an id and only finite components.

    Rows that repeat a vec_id count once, with the smallest of their vectors.
    """
    doubles = embeddings.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return doubles.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def in_groups(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Deal vectors out by a hash of their id into groups of about `size`; also the number of groups."""
    groups = max(1, -(-vectors.count() // size))
    return vectors.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(groups)).cast("int")), groups


def by_dimension(table: pa.Table):
    """Yield (ids, matrix) for the vectors of each length in a table."""
    ids = table["vec_id"].to_numpy()
    column = table["embedding"].combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    for d in np.unique(lengths):
        rows = np.flatnonzero(lengths == d)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(d)]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores in each row, ties to the smaller id, best first."""
    if scores.shape[1] > 4 * k:  # only those that reach the k-th score can be among them
        kth = np.partition(scores, -k, axis=1)[:, -k]
        width = max(k, int((scores >= kth[:, None]).sum(axis=1).max()))
        if width < scores.shape[1]:
            some = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            inner = best(np.take_along_axis(scores, some, 1), np.take_along_axis(ids, some, 1), k)
            return np.take_along_axis(some, inner, 1)
    return np.lexsort((ids, -scores), axis=1)[:, :k]
