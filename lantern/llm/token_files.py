"""Token ids stored as compressed byte planes, with an index of chunks.

A chunk holds whole documents. Its ids are cut into blocks of `BLOCK_IDS`;
each block is transposed so that the first bytes of all its ids lie together,
then the second bytes, and so on, and each of these planes is a zstandard
frame. High planes are almost constant, so they take hardly any room. The
index row of a chunk gives its documents, their lengths and the planes' sizes.
Chunks are rows of Parquet files, so any store that Spark writes to will do,
and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, arrow_rows, binary_runs, map_batches
from lantern.llm.word_ids import WordEncoder, slices

BLOCK_IDS = 65_536
ID_BYTES = 4
CHUNK = "shard int, before long, n_ids long, doc_ids array<long>, lengths array<long>, plane_bytes array<int>, planes binary"
_CHUNK = pa.schema(
    [
        ("shard", pa.int32()),
        ("before", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("plane_bytes", pa.list_(pa.int32())),
        ("planes", pa.binary()),
    ]
)
_IDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

#: One encoder a worker process, so that its cache of words outlives a task.
encoder = lru_cache(maxsize=1)(WordEncoder)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))
    return [pack(plane.tobytes()) for b in blocks for plane in b.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T]


def from_planes(data: bytes, sizes: list[int]) -> np.ndarray:
    """The ids that to_planes stored."""
    unpack, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *sizes])
    planes = [np.frombuffer(unpack(data[a:b]), np.uint8) for a, b in zip(ends, ends[1:])]
    blocks = [np.stack(planes[i : i + ID_BYTES], axis=1).reshape(-1) for i in range(0, len(planes), ID_BYTES)]
    return np.concatenate(blocks).view("<u4") if blocks else np.empty(0, "<u4")


def _encode(batches: Batches, tokenizer: str) -> Batches:
    shard, before = TaskContext.get().partitionId(), 0
    for part in (s for batch in batches for s in slices(batch)):
        ids, starts = encoder(tokenizer).encode_ended(part.column("text"))
        planes = to_planes(ids)
        yield arrow_rows(
            _CHUNK,
            shard=[shard],
            before=[before],
            n_ids=[len(ids)],
            doc_ids=[part.column("doc_id").to_pylist()],
            lengths=[np.diff(starts)],
            plane_bytes=[[len(p) for p in planes]],
            planes=[b"".join(planes)],
        )
        before += len(ids)


def _decode(batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"], row["plane_bytes"])
            ends = np.cumsum([0, *row["lengths"]])
            yield pa.record_batch(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + row["before"]),
                    pa.array(np.diff(ends)),
                    binary_runs(ids, ends * ID_BYTES),
                ],
                schema=_IDS,
            )


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of `docs` (doc_id, text) to `path` in ascending doc_id order.

    Each document is followed by an end id. Null texts count as empty. Rows
    that repeat a doc_id, or have none (they come first), are each kept, in
    an order set by their text. Other columns are ignored.
    """
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tie", F.xxhash64("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = placed.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    map_batches(ranged, partial(_encode, tokenizer=tokenizer), CHUNK).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it), n_tokens and ids (little-endian, 4 bytes each).

    A chunk knows what its shard holds before it. The totals of the shards,
    of which there are as many as write tasks, give the rest.
    """
    chunks = spark.read.schema(CHUNK).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    shards = totals.select("shard", F.coalesce(F.sum("shard_ids").over(earlier), F.lit(0)).alias("shard_start"))
    placed = chunks.join(F.broadcast(shards), "shard").withColumn("before", F.col("before") + F.col("shard_start"))
    return map_batches(
        placed.select("before", "doc_ids", "lengths", "plane_bytes", "planes"),
        _decode,
        "doc_id long, start long, n_tokens long, ids binary",
    )
