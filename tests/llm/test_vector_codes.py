"""Vector codes against a plain k-means in whole numbers."""

import math

import numpy as np
import pytest

from lantern.llm.vector_codes import compress_vectors, exact_products, limbs, restore_vectors


@pytest.mark.parametrize("top", [1, 2**10, 2**24, 2**29])
def test_products_are_exact(top):
    random = np.random.default_rng(1)
    a, b = random.integers(-top, top, (50, 12), endpoint=True), random.integers(-top, top, (30, 12), endpoint=True)
    a[0], b[0] = top, -top
    expected = [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]
    assert exact_products(a, b).tolist() == expected
    parts = limbs(a, 8)
    assert (sum(p.astype(np.int64) << 8 * i for i, p in enumerate(parts)) == a).all()
    assert len(parts) >= top.bit_length() // 8


def plain(vectors, parts, entries, rounds):
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    distance = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda x, book: min(range(len(book)), key=lambda i: (distance(x, book[i]), i))
    books = [column[:entries] for column in cut]
    for _ in range(rounds):
        for p, column in enumerate(cut):
            groups = {}
            for x in column:
                groups.setdefault(nearest(x, books[p]), []).append(x)
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    codes = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(vectors))]
    return books, codes, [sum(distance(cut[p][i], books[p][c]) for p, c in enumerate(code)) for i, code in enumerate(codes)]


def test_codes_equal_plain_k_means(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(150, 8)).round(1).tolist()  # rounding makes ties
    vectors += [vectors[0], vectors[0], [30_000.0] * 8, [-30_000.0] * 8]
    odd = [None, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8, [1.0] * 4, []]
    rows = [(i, v, "x", b"y") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, scaled string, code binary").repartition(3)
    found, codebooks = compress_vectors(table, parts=4, entries=10, rounds=3)
    assert found.columns == ["vec_id", "code", "error"]
    got = {r.vec_id: (list(r.code), r.error) for r in found.collect()}
    books, codes, errors = plain([[math.floor(1024 * x) for x in v] for v in vectors], 4, 10, 3)
    assert codebooks.tolist() == books
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    for r in restore_vectors(found, codebooks).collect():
        scaled = [math.floor(1024 * x) for x in vectors[r.vec_id]]
        assert sum((round(1024 * x) - y) ** 2 for x, y in zip(r.embedding, scaled)) == r.error


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(2, [1.0] * 4), (2, [1.0] * 4), (None, [5.0] * 4)], "vec_id long, embedding array<float>")
    found, codebooks = compress_vectors(table)
    assert codebooks.shape == (4, 3, 1)
    assert sorted((r.vec_id or 0, r.code.hex(), r.error) for r in found.collect()) == [(0, "02020202", 0), (2, "00000000", 0), (2, "00000000", 0)]
    assert compress_vectors(table.limit(0))[0].count() == 0
    assert compress_vectors(table.selectExpr("vec_id", "slice(embedding, 1, 3) embedding"))[0].count() == 0
