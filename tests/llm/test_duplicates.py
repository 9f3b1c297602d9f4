"""Near duplicates and repeated passages against brute force on small made-up texts."""

import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lantern.llm.near_duplicates import _close, _profiles, least_differences, near_duplicates, parity_sketch
from lantern.llm.repeated_spans import SORTED, _anchors, remove_repeats


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(2)
    words = np.array([f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)])
    base = [" ".join(random.choice(words, n)) for n in (3, 6, 12, 40, 150, 700)]
    out = [None, "", " \n\t ", "one", "ONE", "a" * 400, "ab" * 300]
    for text in base:
        out += [text, text]
        for _ in range(12):
            new = text.split(" ")
            for at in random.integers(0, len(new), max(1, len(new) // random.integers(20, 90))):
                new[at] = "edit%d" % random.integers(0, 10**6)
            out.append("  ".join(new) + "\n")
    passage = " ".join(random.choice(words, 60))
    out += [" ".join(random.choice(words, 25)) + " " + passage for _ in range(40)]
    return out


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(5)
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    name = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), name[i]) for i, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(5, one), (5, two), (5, two), (7, one + " end"), (8, two + " end"), (None, one), (None, "a text of its own")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (7, 5), (8, 5)]


def test_sketches_rule_out_only_pairs_that_are_not_alike():
    random = np.random.default_rng(4)
    for size in (1, 5, 63, 64, 400, 3000):
        whole = np.unique(random.integers(0, 2**63, 2 * size, dtype=np.uint64))
        for shift in {0, size // 50, size // 9, size // 2, size}:
            a, b = whole[:size], whole[shift : shift + size + size // 5]
            assert least_differences(parity_sketch(a), parity_sketch(b)) <= len(np.setxor1d(a, b))
    # Two texts with half of their shingles in common need not be brought together, those with nine tenths do.
    sketches = [parity_sketch(whole[at : at + 400]) for at in (0, 133, 20)]
    columns = [[0, 0], [1, 2], [400, 400], [400, 400], [sketches[0]] * 2, sketches[1:]]
    pairs = pa.record_batch([pa.array(c) for c in columns], names=["a", "b", "n_a", "n_b", "sketch_a", "sketch_b"])
    assert [r for batch in _close(iter([pairs])) for r in batch.to_pylist()] == [{"a": 0, "b": 2}]


def test_shingling_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(500)) for i in range(1, 1500)])
    ids = pa.array(range(len(texts)))
    docs = pa.record_batch([ids, ids, texts], names=["doc_id", "row", "text"])
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in _profiles(iter([docs]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def test_finding_anchors_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(500)) for i in range(1, 1500)])
    ids = pa.array(range(len(texts)))
    docs = pa.record_batch([ids, ids, texts], names=["id", "row", "text"])
    tracemalloc.start()
    try:
        assert {i for batch in _anchors(iter([docs])) for i in batch["id"].to_pylist()} == set(range(len(texts)))
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("together", [SORTED, 20, 1])
def test_repeats_equal_brute_force(spark, texts, together):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int").repartition(5)
    rows = remove_repeats(docs, together).withColumn("sha", F.sha2("kept", 256)).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in rows}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p + 1 : p + 101] = True
            seen.add(data[p : p + 100])
        left = bytes(b for b, g in zip(data, gone[1:]) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        assert found[i] == (len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeats_among_rows_without_an_id_of_their_own(spark):
    random = np.random.default_rng(3)
    a, b, c, d = (" ".join(f"{letter}{n}" for n in random.integers(0, 10**6, 60)) for letter in "abcd")
    # Made up: no id, an id that several rows share, and rows that come twice.
    rows = [(None, a), (None, b * 3), (None, c), (None, c), (3, "short"), (3, "short"), (4, d), (4, "x" + a), (4, d), (5, d + "!" + a[:200])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row int").repartition(3)
    found = sorted((r.doc_id or 0, r.kept.decode(), r.n_removed) for r in remove_repeats(docs).collect())
    left = [(0, a), (0, b), (0, c), (0, ""), (3, "short"), (3, "short"), (4, d), (4, "x"), (4, ""), (5, "!")]
    gone = [0, 2 * len(b), 0, len(c), 0, 0, 0, len(a), len(d), len(d) + 200]
    assert found == sorted((i, t, n) for (i, t), n in zip(left, gone))
