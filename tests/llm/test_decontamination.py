"""Benchmark passages against a plain search by word lists."""

import re

import pytest

from lantern.llm import decontamination
from lantern.llm.decontamination import WINDOW, find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain(text, items):
    words = list(WORD.finditer(lowered(text)))
    own, hit, met = [m[0] for m in words], set(), set()
    for item, other in items:
        theirs = WORD.findall(lowered(other))
        size = min(WINDOW, len(theirs))
        for i in range(len(theirs) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == theirs[i : i + size]:
                    hit.update(range(j, j + size))
                    met.add(str(item))
    return len(own), len(hit), sorted(met), [own[i] for i in sorted(hit)]


ITEMS = [
    (1, "What is the Capital of Norway, and how large is it by area?"),
    (12, "capital of norway and how large is it by area indeed so"),
    (3, "ÜBER Café 42"),
    (4, "a a a"),
    (5, None),
    (6, " .,"),
    (7, "日本 語"),
    (7, "zz yy"),
    (None, "without an id"),
]
DOCS = [
    None,
    "",
    "...",
    "ÜBER Café 42 x über café 42 ÜBER CAFÉ-42",
    "so: what is the capital of Norway and how large; is it by area (indeed) so?",
    "the capital of norway and how large is it by areas",
    "a A a a b a a",
    "é日本 語 日本 語",
    "日本 語",
    "語",
    "a a",
    "a zz yy zz",
    "without an id",
    "capital of norway and how large is it by area " * 300,
]


@pytest.mark.parametrize("bound", [None, 150])
def test_passages_equal_a_plain_search(spark, monkeypatch, bound):
    if bound:  # several automata, one after another
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARACTERS", bound)
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(DOCS * 2)], "doc_id long, text string, items string, window array<int>")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_benchmark_passages(docs.repartition(3), items)
    assert found.columns == ["doc_id", "text", "window", "n_words", "n_hit", "spans", "items"]
    rows = found.collect()
    assert len(rows) == 2 * len(DOCS)
    for r in rows:
        words, hits, met, hit_words = plain(r.text, [i for i in ITEMS if i[0] is not None])
        assert (r.n_words, r.n_hit, r["items"]) == (words, hits, met), r.text
        assert [w for a, b in r.spans for w in WORD.findall(lowered(r.text[a:b]))] == hit_words


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    r = find_benchmark_passages(docs, items.limit(0)).first()
    assert (r.n_words, r.n_hit, r.spans, r["items"]) == (2, 0, [], [])
