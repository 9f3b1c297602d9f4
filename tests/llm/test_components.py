"""Connected components against a plain union of sets."""

import numpy as np

from lantern.llm.components import connected_components, merge_components


def groups(pairs):
    of = {}
    for a, b in pairs:
        whole = of.get(a, {a}) | of.get(b, {b})
        of |= dict.fromkeys(whole, whole)
    return {frozenset(g) for g in of.values()}


def found_groups(rows):
    out = {}
    for node, component in rows:
        assert node not in out.setdefault(component, set())
        out[component].add(node)
    return {frozenset(g) for g in out.values()}


def test_components_and_later_links(spark):
    random = np.random.default_rng(4)
    first = [(i, i + 1) for i in range(50)] + random.integers(-300, 300, (120, 2)).tolist()
    more = random.integers(-500, 500, (80, 2)).tolist()
    first, more = ([(a, b) for a, b in pairs if a != b] for pairs in (first, more))
    frame = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    found = connected_components(frame(first))
    assert found_groups(found.collect()) == groups(first)
    assert found_groups(merge_components(found, frame(more)).collect()) == groups(first + more)
    assert merge_components(found, frame([])).count() == found.count()
    assert connected_components(frame([])).count() == 0
