"""Connected components against union-find on made-up graphs."""

import random

import pytest

from patentscope.operators.components import component_labels


def brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {(x, find(x)) for x in list(parent)}


def chain(ids):
    return list(zip(ids, ids[1:]))


shuffled = random.Random(5).sample(range(1000, 1300), 300)


@pytest.mark.parametrize("edges", [
    chain(list(range(200, 0, -1))) + [(500, 501), (501, 500), (7, 7), (None, 3)],
    chain(shuffled) + [(2000, x) for x in range(2001, 2100)],
    [],
], ids=["smallest at the far end", "shuffled chain and a hub", "no edges"])
def test_components_match_union_find(spark, edges):
    got = component_labels(spark.createDataFrame(edges, "x long, y long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute(edges)
