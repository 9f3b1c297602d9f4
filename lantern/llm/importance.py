"""Choosing the documents that are most like a target collection, by importance resampling.

A document's features are its runs of 1 to 3 consecutive words, hashed into
buckets. Each bucket's gain is how much likelier it is in the target than in
all documents; a document weighs the sum of its features' gains. Noise that a
hash of the id fixes is added, and the highest scores are drawn. That draws
documents without replacement, likelier ones more often.

Texts are read a batch at a time: they are joined with separator sentinels, one
regular expression finds all words, and word runs that cross from one document
into the next are masked out before buckets are counted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, map_batches
from lantern.llm.word_ids import slices, text_column
from lantern.operators.ranking import positions_within
from lantern.sources.tables import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
SLICE_BYTES = 2_000_000

_SENTINEL = b"\xff"  # in no UTF-8 text
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_ADDED = "n_words", "n_features", "weight"


def _advanced(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_tables() -> np.ndarray:
    """[k, i, v]: what value v in byte i of a crc32 register turns into over 2**k zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    first = byte
    for _ in range(8):
        first = np.where(first & 1, first >> 1 ^ 0xEDB88320, first >> 1).astype(np.uint32)
    tables = [np.stack([first, byte, byte << 8, byte << 16])]
    while len(tables) < 31:
        tables.append(_advanced(tables[-1], tables[-1]))
    return np.stack(tables)


_OVER_ZEROS = _zero_tables()


def joined_crc32(head: np.ndarray, tail: np.ndarray, length: np.ndarray) -> np.ndarray:
    """crc32 of pairs of byte strings put together, from those of both parts and the second's length."""
    head = head.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> k & 1)
        head[longer] = _advanced(head[longer], _OVER_ZEROS[k])
    return head ^ tail


def _coded_words(data: bytes) -> pa.DictionaryArray:
    """All words and sentinels of lower-case text; only a block of them at a time as Python objects."""
    blocks, start = [], 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES) + 1 or len(data)
        blocks.append(pa.array(_WORD.findall(data, start, end), pa.binary()).dictionary_encode())
        start = end
    return pa.chunked_array(blocks, pa.dictionary(pa.int32(), pa.binary())).combine_chunks()


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to LONGEST_RUN words: the bucket of each run of so many, and the text that it is in."""
    encoded = text_column(texts).cast(pa.large_binary()).to_pylist()
    words = _coded_words(b"".join(b" " + _SENTINEL + b" " + text for text in encoded).lower())
    known = words.dictionary.to_pylist()
    code = words.indices.to_numpy()
    offsets = np.flatnonzero(code == known.index(_SENTINEL)) if known else np.empty(0, np.int64)
    places = np.delete(np.arange(len(code)), offsets)
    text, code = np.searchsorted(offsets, places) - 1, code[places]
    alone = np.array([zlib.crc32(w) for w in known], np.uint32)[code]
    spaced = np.array([zlib.crc32(b" " + w) for w in known], np.uint32)[code]
    lengths = np.array([len(w) + 1 for w in known], np.int64)[code]
    run = alone
    for more in range(LONGEST_RUN):
        if more:
            run = joined_crc32(run[:-1], spaced[more:], lengths[more:])
        inside = text[: len(run)] == text[more:]
        yield run[inside] % BUCKETS, text[more:][inside]


def _bucket_counts(batches: Batches) -> Batches:
    counts = np.zeros(BUCKETS, np.int64)
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        for bucket, _ in word_runs(part.column("text")):
            counts += np.bincount(bucket, minlength=BUCKETS)
    met = np.flatnonzero(counts)
    yield pa.record_batch([met, counts[met]], names=["bucket", "features"])


def _weigh(batches: Batches, gains: np.ndarray) -> Batches:
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        rows = len(part)
        counts, weight = [], np.zeros(rows)
        for bucket, text in word_runs(part.column("text")):
            counts.append(np.bincount(text, minlength=rows))
            weight += np.bincount(text, gains[bucket], rows)  # whole numbers, exact below 2**53
        added = counts[0], sum(counts), weight.astype(np.int64)
        yield pa.record_batch([*part.columns, *map(pa.array, added)], names=[*part.schema.names, *_ADDED])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows of `texts` (text) are in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    found = map_batches(texts.select("text"), _bucket_counts, "bucket long, features long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("features")).collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of each bucket's chance is higher in the target, rounded down."""
    all_s, all_t = float(counts.sum()), float(target.sum())
    ratios = ((t + 1.0) * (all_s + BUCKETS) / ((s + 1.0) * (all_t + BUCKETS)) for s, t in zip(counts.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def score_importance(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """Add to each row of `docs` (doc_id, text) its likeness to the texts of `target` (text).

    Added are n_words, n_features, weight and score, which is the weight plus
    noise that `seed` and doc_id fix. They replace columns of the same names.
    Words are runs of ASCII letters and digits and of all other characters
    above ASCII, A-Z as a-z. Texts without words, and null ones, weigh 0. Rows
    without a doc_id share one draw of noise, as do rows that repeat one.
    """
    docs = docs.drop(*_ADDED, "score")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    weighed = map_batches(docs, partial(_weigh, gains=gains), f"{columns}, {', '.join(f'{c} long' for c in _ADDED)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    point = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(point))))


def draw_by_score(scored: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """Add `rank`, from 1, to the rows drawn of `scored` (doc_id, n_words, score); it is null for the others.

    Of the rows with at least `least_words` words, `percent` in a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller
    doc_id. All columns are stored to be ranked, so drop a text that is not
    needed. `rank` replaces a column of that name.
    """
    # As one column, a row cannot clash with the names used here.
    rows = scored.drop("rank").select(
        F.struct(*(c for c in scored.columns if c != "rank")).alias("row"),
        (F.col("n_words") >= least_words).alias("long_enough"),
        (-F.col("score")).alias("below"),
        F.col("doc_id").alias("id"),
    )
    # Dealing rows out by range reads them twice.
    placed = positions_within(materialize(rows, "scored_documents"), "long_enough", ["below", "id"], name="place")
    drawn = F.col("long_enough") & ((F.col("place") + 1) * 100 <= F.col("place_count") * percent)
    return placed.select("row.*", F.when(drawn, F.col("place") + 1).alias("rank"))
