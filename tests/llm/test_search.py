"""Exact and approximate searches against brute force."""

import numpy as np
import pytest

from lantern.llm import exact_search, neighbour_graph


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    points = random.normal(size=(1_500, 8))
    points[100:400] = points[100]  # many equal vectors
    return points


def frame(spark, points):
    odd = [(-1, None), (-2, [1.0, None]), (-3, [float("nan")] * 8), (None, [1.0] * 8), (-4, [0.5] * 3)]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)


def nearest(points, k):
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    ids = np.broadcast_to(np.arange(len(points)), scores.shape)
    return np.lexsort((ids, -scores), axis=1)[:, :k]


def test_exact_search(spark, vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_VECTORS", 400)  # several shards
    points = np.floor(vectors * 1024)
    df = frame(spark, points)
    found = exact_search.exact_top_k(df, df.where("vec_id >= 0 and vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == nearest(points, 5)[::10].ravel().tolist()
    assert exact_search.exact_top_k(df.limit(0), df.limit(0)).count() == 0


def test_approximate_search(spark, vectors):
    df = frame(spark, vectors)
    found = neighbour_graph.approximate_top_k(df, df.where("vec_id >= 0 and vec_id % 20 = 0"), k=10).collect()
    wanted = {(q, v) for q, row in zip(range(0, 1_500, 20), nearest(vectors, 10)[::20]) for v in row.tolist()}
    assert len(found) == len(wanted)
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)
