"""Approximate nearest neighbours by a neighbour graph.

Vectors are dealt into shards. In each shard NN-descent links every vector to
others near it: starting from neighbours along random directions, a Spark join
brings together the neighbours of neighbours, and the nearest of them stay.
Queries then walk each shard's graph greedily, keeping the best vectors met.

Equal vectors are one node with its smallest ids, so large groups of copies
neither crowd the graph nor hide what lies behind them. So that vectors of any
length can be linked, each is thought of with one more component that brings
all to the same length; then the nearest are those of largest inner product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, map_batches, map_group_pairs, map_groups
from lantern.llm.vectors import best, by_dimension, in_groups, sound_vectors
from lantern.sources.tables import materialize

SHARD_VECTORS, BLOCK_QUERIES = 16_384, 256
#: Links of a node, and rounds of joining neighbours of neighbours.
LINKS, ROUNDS = 20, 3
#: The start: vectors are sorted along so many random directions and compared in runs.
DIRECTIONS, RUN = 4, 256
#: The walk: vectors looked at first, best ones kept, and those followed at a time.
ENTRIES, KEPT, FOLLOWED = 512, 400, 16

SHARD = "shard int, dim int, ids binary, vectors binary"
GRAPH = "shard int, dim int, node int, near array<int>"


def _shard(table: pa.Table) -> pa.Table:
    shard = table["shard"][0].as_py()
    rows = [(shard, m.shape[1], ids.tobytes(), m.tobytes()) for ids, m in by_dimension(table)]
    types = pa.int32(), pa.int32(), pa.binary(), pa.binary()
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["shard", "dim", "ids", "vectors"])


def level(vectors: np.ndarray) -> np.ndarray:
    """The vectors, in single precision, with one more component that makes them equally long."""
    squares = (vectors**2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]]).astype(np.float32)


def _read_shard(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1)


def _nearest(points: np.ndarray, node: int, others: np.ndarray, links: int) -> np.ndarray:
    others = others[others != node]
    if len(others) <= links:
        return others
    return others[np.argpartition(-(points[others] @ points[node]), links)[:links]]


def _graph_rows(shard: int, dim: int, near: list[np.ndarray]) -> pa.RecordBatch:
    n = len(near)
    return pa.record_batch(
        [pa.array([shard] * n, pa.int32()), pa.array([dim] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(near, pa.list_(pa.int32()))],
        names=["shard", "dim", "node", "near"],
    )


def _start(batches: Batches, links: int) -> Batches:
    """First links: the nearest among those that come close to a vector along a random direction."""
    for row in (r for batch in batches for r in batch.to_pylist()):
        points = level(_read_shard(row)[1])
        random, near = np.random.default_rng(row["shard"]), [[] for _ in points]
        for _ in range(DIRECTIONS):
            order = np.argsort(points @ random.normal(size=points.shape[1]).astype(np.float32), kind="stable")
            for i in range(0, len(order), RUN):
                run = order[i : i + RUN]
                scores = points[run] @ points[run].T
                np.fill_diagonal(scores, -np.inf)
                k = min(links, len(run) - 1)
                for node, places in zip(run, np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else [[]] * len(run)):
                    near[node].append(run[places])
        yield _graph_rows(row["shard"], row["dim"], [_nearest(points, i, np.unique(np.concatenate(x)), links) for i, x in enumerate(near)])


def _closer(shards: pa.Table, candidates: pa.Table, links: int) -> pa.Table:
    """For each node, the nearest of its candidates."""
    row = shards.to_pylist()[0]
    points = level(_read_shard(row)[1])
    near = [np.empty(0, np.int64)] * len(points)
    column = candidates["candidates"].combine_chunks()
    flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    for node, a, b in zip(candidates["node"].to_pylist(), offsets, offsets[1:]):
        near[node] = _nearest(points, node, np.unique(flat[a:b]), links)
    return pa.Table.from_batches([_graph_rows(row["shard"], row["dim"], near)])


def neighbour_graph(shards: DataFrame, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """NN-descent over stored shards: shard, dim, node (place in the shard) and the nodes near it."""
    graph = map_batches(shards, partial(_start, links=links), GRAPH)
    own = ["shard", "dim"]
    for _ in range(rounds):
        graph = materialize(graph, "neighbour_graph")
        out = graph.select(*own, "node", F.explode("near").alias("other"))
        # A node that many link to keeps as many of these links back as it has of its own.
        back = F.row_number().over(Window.partitionBy(*own, "other").orderBy(F.xxhash64("node"), "node"))
        into = out.withColumn("back", back).where(F.col("back") <= links).select(*own, F.col("other").alias("node"), F.col("node").alias("other"))
        both = out.union(into).groupBy(*own, "node").agg(F.collect_set("other").alias("near"))
        through = both.select(*own, "node", F.explode("near").alias("via"))
        beyond = both.select(*own, F.col("node").alias("via"), F.array_append("near", F.col("node")).alias("reached"))
        met = through.join(beyond, [*own, "via"]).groupBy(*own, "node").agg(F.flatten(F.collect_list("reached")).alias("candidates"))
        graph = map_group_pairs(shards, met, own, partial(_closer, links=links), GRAPH)
    return graph


def _links(table: pa.Table) -> pa.Table:
    """One row for a shard's graph: a matrix of links, short lists filled up with the node itself."""
    nodes, near = table["node"].to_numpy(), table["near"].to_pylist()
    matrix = np.repeat(np.arange(len(nodes), dtype=np.int32)[:, None], max(1, *map(len, near), 1), axis=1)
    for node, others in zip(nodes, near):
        matrix[node, : len(others)] = others
    return pa.table(
        [table["shard"][:1].cast(pa.int32()), table["dim"][:1].cast(pa.int32()), pa.array([matrix.tobytes()])], names=["shard", "dim", "links"]
    )


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each query the places of the KEPT best points that a greedy search from a few entries meets; -1 for none."""
    rows = np.arange(len(queries))[:, None]
    entries = np.linspace(0, len(points) - 1, min(len(points), ENTRIES)).astype(int)
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, entries] = True
    found = np.broadcast_to(entries, (len(queries), len(entries)))
    score, followed = queries @ points[entries].T, np.zeros(found.shape, bool)
    while True:
        if found.shape[1] > KEPT:
            top = np.argpartition(-score, KEPT - 1, axis=1)[:, :KEPT]
            found, score, followed = found[rows, top], score[rows, top], followed[rows, top]
        ahead = np.where(followed | (found < 0), -np.inf, score)
        width = min(FOLLOWED, ahead.shape[1])
        pick = np.argpartition(-ahead, width - 1, axis=1)[:, :width]
        useful = ahead[rows, pick] > -np.inf
        if not useful.any():
            return found
        followed[rows, pick] = True
        new = np.sort(np.where(useful[:, :, None], links[found[rows, pick]], -1).reshape(len(queries), -1), axis=1)
        fresh = (new >= 0) & ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        at, column = np.nonzero(fresh)
        seen[at, new[at, column]] = True
        met = np.full(new.shape, -np.inf, np.float32)
        met[at, column] = np.einsum("ij,ij->i", queries[at], points[new[at, column]])
        found, score = np.hstack([found, np.where(fresh, new, -1)]), np.hstack([score, met])
        followed = np.hstack([followed, ~fresh])


def _search(batches: Batches, k: int) -> Batches:
    for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
        ids, vectors = _read_shard(row)
        query_ids = np.frombuffer(row["query_ids"], np.int64)
        queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
        links = np.frombuffer(row["links"], np.int32).reshape(len(ids), -1)
        for i in range(0, len(queries), BLOCK_QUERIES):
            part = queries[i : i + BLOCK_QUERIES]
            found = walk(vectors.astype(np.float32), links, part.astype(np.float32))
            score = np.einsum("qd,qfd->qf", part, vectors[found])
            score[found < 0] = -np.inf
            top = best(score, ids[found], k + 1)
            score, node = np.take_along_axis(score, top, 1), np.take_along_axis(ids[found], top, 1)
            real = score > -np.inf
            query = np.broadcast_to(query_ids[i : i + BLOCK_QUERIES, None], real.shape)
            yield pa.record_batch([query[real], node[real], score[real]], names=["query_id", "node", "score"])


def approximate_top_k(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the k nearest candidates found, by inner product: query_id, rank (from 1), vec_id, score.

    Ties go to the smaller vec_id; a query is not its own candidate. Vectors
    that are null or zero, or hold null or non-finite components, take no
    part; vectors of other lengths are not compared. All candidates are
    indexed, and every query searches all shards.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    rank_in = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    firsts = sound_vectors(candidates).where(nonzero).withColumn("copy", rank_in).where(F.col("copy") <= k + 1)
    nodes = firsts.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("copies"))
    nodes = materialize(nodes.select(F.col("copies")[0].alias("vec_id"), "embedding", "copies"), "distinct_vectors")
    points, n_shards = in_groups(nodes.drop("copies"), SHARD_VECTORS, "shard")
    shards = materialize(map_groups(points, ["shard"], _shard, SHARD), "vector_shards")
    graph = map_groups(neighbour_graph(shards), ["shard", "dim"], _links, "shard int, dim int, links binary")
    index = materialize(shards.join(graph, ["shard", "dim"]), "neighbour_index")
    blocks, _ = in_groups(sound_vectors(queries).where(nonzero), BLOCK_QUERIES, "shard")
    packed = map_groups(blocks, ["shard"], _shard, SHARD).select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    visits = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    found = map_batches(visits.join(index, ["shard", "dim"]), partial(_search, k=k), "query_id long, node long, score double")
    copies = nodes.select(F.col("vec_id").alias("node"), F.explode("copies").alias("vec_id"))
    rows = found.join(copies, "node").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
