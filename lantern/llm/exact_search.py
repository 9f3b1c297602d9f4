"""Exact top-k search by integer inner product over ball trees.

Candidates are dealt into shards, and each shard's ball tree is stored once.
A ball with centre c and radius r holds no vector whose inner product with q
exceeds q·c + |q| r. Every block of queries first searches one shard; the
k-th scores that it finds there go with it to all other shards, where balls
that cannot reach them are skipped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, map_batches, map_groups
from lantern.llm.vectors import best, by_dimension, in_groups, sound_vectors
from lantern.sources.tables import materialize

SHARD_VECTORS, BLOCK_QUERIES, LEAF_VECTORS = 16_384, 1_024, 128
#: Below this all sums of products are exact as doubles.
EXACT = 2.0**53
NONE = np.iinfo(np.int64).min + 1  # can be negated

_TREE = pa.schema(
    [("shard", pa.int32()), ("dim", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("nodes", pa.binary()), ("centres", pa.binary())]
)
_BLOCK = pa.schema([("block", pa.int32()), ("dim", pa.int32()), ("query_ids", pa.binary()), ("queries", pa.binary())])
_FOUND = pa.schema([("block", pa.int32()), ("dim", pa.int32()), ("found_ids", pa.binary()), ("found_scores", pa.binary())])
_NODE = np.dtype([("start", "i8"), ("end", "i8"), ("left", "i8"), ("right", "i8"), ("radius", "f8")])


def ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def ball_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the vectors, and nodes with their centres; children halve their parent's range of the order."""
    order, nodes, centres = np.arange(len(vectors)), [], []

    def build(start: int, end: int) -> int:
        own = vectors[order[start:end]]
        centre = own.mean(axis=0)
        distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
        at = len(nodes)
        nodes.append((start, end, -1, -1, distance.max()))
        centres.append(centre)
        if end - start > LEAF_VECTORS and distance.max() > 0:
            far = own[distance.argmax()]
            other = own[((own - far) ** 2).sum(axis=1).argmax()]
            order[start:end] = order[start:end][np.argsort(own @ (other - far), kind="stable")]
            middle = (start + end) // 2
            left, right = build(start, middle), build(middle, end)
            nodes[at] = (start, end, left, right, distance.max())
        return at

    build(0, len(vectors))
    return order, np.array(nodes, _NODE), np.array(centres)


def _build(table: pa.Table) -> pa.Table:
    shard, rows = table["shard"][0].as_py(), []
    for ids, matrix in by_dimension(table):
        order, nodes, centres = ball_tree(matrix)
        rows.append((shard, matrix.shape[1], ids[order].tobytes(), matrix[order].tobytes(), nodes.tobytes(), centres.tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _TREE.types)], schema=_TREE)


def _block(table: pa.Table) -> pa.Table:
    block = table["block"][0].as_py()
    rows = [(block, m.shape[1], ids.tobytes(), m.tobytes()) for ids, m in by_dimension(table)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK.types)], schema=_BLOCK)


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best in a tree that reach `kth`; NONE where there are fewer."""
    ids = np.frombuffer(tree["ids"], np.int64)
    vectors = np.frombuffer(tree["vectors"]).reshape(len(ids), -1)
    nodes = np.frombuffer(tree["nodes"], _NODE)
    centres = np.frombuffer(tree["centres"]).reshape(len(nodes), -1)
    norms = np.sqrt((queries**2).sum(axis=1))
    exact = norms.max() * np.sqrt((vectors**2).sum(axis=1).max()) < EXACT
    found, scores = np.full((len(queries), k), NONE), np.full((len(queries), k), NONE)
    kth = kth.copy()

    def bound(node: int, who: np.ndarray) -> np.ndarray:
        reach = queries[who] @ centres[node] + norms[who] * nodes[node]["radius"]
        return reach + np.abs(reach) * 1e-9 + 1  # rounding must not hide a vector

    todo = [(0, np.arange(len(queries)))]
    while todo:
        node, who = todo.pop()
        who = who[bound(node, who) >= kth[who]]
        if not len(who):
            continue
        start, end, left, right, _ = nodes[node]
        if left >= 0:  # the child that may hold more comes first
            nearer = bound(left, who) >= bound(right, who)
            todo += [(right, who[nearer]), (left, who[nearer]), (left, who[~nearer]), (right, who[~nearer])]
            continue
        if exact:
            score = (queries[who] @ vectors[start:end].T).astype(np.int64)
        else:
            score = queries[who].astype(np.int64) @ vectors[start:end].T.astype(np.int64)
        score[query_ids[who][:, None] == ids[None, start:end]] = NONE
        some = score.max(axis=1) >= kth[who]
        if not some.any():
            continue
        who, score = who[some], score[some]
        all_ids = np.hstack([found[who], np.broadcast_to(ids[start:end], score.shape)])
        all_scores = np.hstack([scores[who], score])
        top = best(all_scores, all_ids, k)
        found[who], scores[who] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_scores, top, 1)
        kth[who] = np.maximum(kth[who], scores[who, -1])
    return found, scores


def _search(batches: Batches, k: int) -> Batches:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
            kth = np.full(len(queries), NONE)
            if row.get("found_scores"):
                kth = np.frombuffer(row["found_scores"], np.int64).reshape(-1, k)[:, -1]
            found, scores = search_tree(row, query_ids, queries, k, kth)
            values = [row["block"]], [row["dim"]], [found.tobytes()], [scores.tobytes()]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(values, _FOUND.types)], schema=_FOUND)


def _rows(batches: Batches, k: int) -> Batches:
    for row in (r for batch in batches for r in batch.to_pylist()):
        query = np.repeat(np.frombuffer(row["query_ids"], np.int64), k)
        found, scores = np.frombuffer(row["found_ids"], np.int64), np.frombuffer(row["found_scores"], np.int64)
        real = scores != NONE
        yield pa.record_batch([query[real], found[real], scores[real]], names=["query_id", "vec_id", "score"])


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k candidates with the largest inner product: query_id, rank (from 1), vec_id, score.

    Both sides have vec_id and embedding, whose components must be whole
    numbers with products that a long holds. Ties go to the smaller vec_id; a
    query is not its own candidate; vectors of other lengths are not compared.
    Null vectors, and such with null or non-finite components, take no part.
    """
    shards, n_shards = in_groups(sound_vectors(candidates), SHARD_VECTORS, "shard")
    blocks, _ = in_groups(sound_vectors(queries), BLOCK_QUERIES, "block")
    trees = materialize(map_groups(shards, ["shard"], _build, ddl(_TREE)), "ball_trees")
    packed = materialize(map_groups(blocks, ["block"], _block, ddl(_BLOCK)), "query_blocks")
    home = F.col("block") % n_shards
    search = partial(_search, k=k)
    first = map_batches(packed.withColumn("shard", home).join(trees, ["shard", "dim"]).drop("shard"), search, ddl(_FOUND))
    first = materialize(first, "first_scores")
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: s != home))
    visits = packed.join(first, ["block", "dim"], "left").drop("found_ids").withColumn("shard", others)
    rest = map_batches(visits.join(trees, ["shard", "dim"]).drop("shard"), search, ddl(_FOUND))
    found = first.unionByName(rest).join(packed.drop("queries"), ["block", "dim"])
    rows = map_batches(found, partial(_rows, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
