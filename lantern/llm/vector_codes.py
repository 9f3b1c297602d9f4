"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

All of it is whole-number arithmetic, so every run, on any machine, gives the
same codes. Distances come from matrix products in float64, which are exact as
long as no sum reaches 2**53. So whole numbers are broken into limbs that keep
below that, and the products of limbs are put together as 64-bit integers.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, map_batches
from lantern.sources.tables import materialize

SCALE = 1024
#: Scaled components are below this, so that squared distances of up to 2048 dimensions fit 64 bits.
LARGEST = 2**25
ROWS = 4096


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 matrices whose sum, each times another power of 2**bits, is `x`; the lowest comes first."""
    parts = []
    while x.any() or not parts:
        rest = x >> bits if x.max(initial=0) >> bits or x.min(initial=0) < -(1 << bits) else np.zeros_like(x)
        parts.append((x - (rest << bits)).astype(np.float64))
        x = rest
    return parts


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of 64-bit integers, exact as long as the result fits 64 bits."""
    bits = (52 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of the nearest entries, and its squared distance."""
    distances = (entries**2).sum(axis=1) - 2 * exact_products(parts, entries)
    code = distances.argmin(axis=1)
    return code, distances[np.arange(len(code)), code] + (parts**2).sum(axis=1)


def _matrix(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as integers [row, part, place in the part]."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1)


def _blocks(batches: Batches):
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS))


def _part_sums(batches: Batches, codebooks: np.ndarray) -> Batches:
    """Count and sum of the parts that are nearest to each entry, as (slot, total); slots count through [part, entry, place]."""
    parts, entries, width = codebooks.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for block in _blocks(batches):
        vectors = _matrix(block.column("scaled"), parts)
        for p in range(parts):
            code, _ = nearest_entries(vectors[:, p], codebooks[p])
            order = np.argsort(code, kind="stable")
            used, starts = np.unique(code[order], return_index=True)
            counted = np.c_[vectors[order, p], np.ones(len(order), np.int64)]
            totals[p, used] += np.add.reduceat(counted, starts)
    slots = np.flatnonzero(totals)
    yield pa.record_batch([slots, totals.ravel()[slots]], names=["slot", "total"])


def _encode(batches: Batches, codebooks: np.ndarray) -> Batches:
    for block in _blocks(batches):
        vectors = _matrix(block.column("scaled"), len(codebooks))
        found = [nearest_entries(vectors[:, p], codebooks[p]) for p in range(len(codebooks))]
        codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
        error = sum(distance for _, distance in found)
        kept = [i for i, name in enumerate(block.schema.names) if name != "scaled"]
        added = pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)
        yield pa.record_batch([*(block.column(i) for i in kept), *added], names=[*(block.schema.names[i] for i in kept), "code", "error"])


def scaled_vectors(embeddings: DataFrame, parts: int = 4) -> DataFrame:
    """Add `scaled`, the components times SCALE, rounded down, to rows (vec_id, embedding) that can be encoded.

    Left out are vectors that are null, hold components that are null, not
    finite or as large as LARGEST when scaled, or differ in length from the
    vector of the smallest vec_id; and all of them if that length can't be cut
    into `parts` equal parts.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < LARGEST))
    usable = embeddings.drop("scaled").where(fits & (F.size("embedding") > 0)).withColumn("scaled", scaled)
    first = usable.select("vec_id", F.size("scaled").alias("length")).orderBy(F.asc_nulls_last("vec_id"), "length").first()
    length = first.length if first and first.length % parts == 0 else -1
    return usable.where(F.size("scaled") == length)


def train_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks [part, entry, place] for `vectors` (vec_id, scaled), by `rounds` of k-means over all rows.

    They start as the vectors with the smallest vec_id, so there are fewer
    entries if there are fewer vectors. An entry that is nearest to no part stays
    as it is. `entries` is at most 256, so that a code takes a byte.
    """
    first = vectors.select("vec_id", "scaled").orderBy(F.asc_nulls_last("vec_id"), "scaled").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r.scaled for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        sums = map_batches(vectors.select("scaled"), partial(_part_sums, codebooks=codebooks), "slot long, total long")
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for slot, total in sums.groupBy("slot").agg(F.sum("total")).collect():  # as many rows as the codebooks have numbers
            totals.flat[slot] = total
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def compress_vectors(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """The codes of `embeddings` (vec_id, embedding), and the codebooks to read them by.

    Returns the rows that scaled_vectors keeps, without their embedding and with
    `code`, a byte for each part, and `error`, the squared distance between the
    scaled vector and what restore_vectors makes of the code. Those two replace
    columns of the same names. Rows that repeat a vec_id are encoded each.
    """
    vectors = materialize(scaled_vectors(embeddings.drop("code", "error"), parts).drop("embedding"), "scaled_vectors")
    codebooks = train_codebooks(vectors, parts, entries, rounds)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields if f.name != "scaled")
    return map_batches(vectors, partial(_encode, codebooks=codebooks), f"{columns}, code binary, error long"), codebooks


def _restore(batches: Batches, codebooks: np.ndarray) -> Batches:
    for batch in batches:
        codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, len(codebooks))
        vectors = np.concatenate([codebooks[p][codes[:, p]] for p in range(len(codebooks))], axis=1) / SCALE
        yield pa.record_batch([*batch.columns, pa.array(list(vectors), pa.list_(pa.float64()))], names=[*batch.schema.names, "embedding"])


def restore_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add `embedding`, the vector that each `code` stands for; it replaces a column of that name."""
    codes = codes.drop("embedding")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in codes.schema.fields)
    return map_batches(codes, partial(_restore, codebooks=codebooks), f"{columns}, embedding array<double>")
