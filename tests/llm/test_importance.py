"""Importance resampling against the same formulas in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from lantern.llm import importance
from lantern.llm.importance import draw_by_score, joined_crc32, score_importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_joined_checksums():
    random = np.random.default_rng(1)
    heads = [random.bytes(int(n)) for n in random.integers(0, 20, 200)]
    tails = [random.bytes(int(n)) for n in random.integers(0, 3000, 200)]
    crc = lambda texts: np.array([zlib.crc32(t) for t in texts], np.uint32)
    joined = joined_crc32(crc(heads), crc(tails), np.array([len(t) for t in tails]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(heads, tails)]


def test_scores_and_draw_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(importance, "SLICE_BYTES", 300)  # long texts span several blocks
    random = np.random.default_rng(2)
    vocabulary = ["The", "the", "Ünder", "under", "a1", "日本", "x" * 90, "Zoë's", "b"]
    texts = [" ".join(random.choice(vocabulary, n)) for n in random.integers(0, 60, 300)]
    texts += [None, "", "...", "one", "İstanbul\x00K two", "a,b;c" * 500, texts[0], texts[0]]
    targets = ["the under a1", "Zoë's b b b", None, ""]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, place string, score int")
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    scored = score_importance(docs.repartition(3), target)
    assert scored.columns == ["doc_id", "text", "place", "n_words", "n_features", "weight", "score"]
    got = {r.doc_id: r for r in draw_by_score(scored).collect()}

    own = [features(t) for t in texts]
    s, t = (Counter(b for _, f in side for b in f) for side in (own, map(features, targets)))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    expected = {}
    for i, (words, found) in enumerate(own):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected[i] = words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    enough = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    ranks = {i: rank for rank, i in enumerate(enough[: 5 * len(enough) // 100], 1)}
    assert ranks and len(got) == len(texts)
    for i, r in got.items():
        assert (r.n_words, r.n_features, r.weight, r.score) == expected[i], r.text
        assert r.rank == ranks.get(i)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, None)], "doc_id long, text string")
    none = draw_by_score(score_importance(docs.limit(0), docs))
    assert none.count() == 0
    rows = draw_by_score(score_importance(docs, docs.limit(0)), percent=100, least_words=0).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3] and len({r.score for r in rows if r.doc_id is None}) == 1
