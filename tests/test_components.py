"""Connected components against a small union-find, on chains, hubs and odd rows."""

import random

from panelcast.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def _labels(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.label for r in rows}


def test_long_chain_settles(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    assert _labels(spark, chain) == {n: 0 for n in ids}


def test_random_graph_with_hub_lone_nodes_repeats_and_nulls(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(500, n) for n in range(501, 560)] + [(7, 7), (999, 999), (None, 4), (4, None)] + edges[:20]
    assert _labels(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _labels(spark, []) == {}
