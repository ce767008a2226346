"""Cheapest routes on small made-up networks, against a search of every route."""

import random

import pytest

from roadpulse.operators.routes import open_segments, routes_between

SEGMENTS = "u long, v long, length double, cost double"


def best(edges, source, weight):
    """Least weight of a route from ``source`` to each node it reaches (Bellman-Ford)."""
    zero = (0.0, 0.0)
    found = {source: zero}
    for _ in range(len(edges)):
        for u, v, length, cost in edges:
            if u in found:
                w = tuple(a + b for a, b in zip(found[u], weight(length, cost)))
                if v not in found or w < found[v]:
                    found[v] = w
    return found


def test_routes_equal_an_exhaustive_search(spark, tmp_path):
    rng = random.Random(5)
    # Whole lengths and costs, so that ties are frequent and sums exact.
    edges = [(rng.randrange(14), rng.randrange(14), float(rng.randrange(4)), float(rng.randrange(1, 9)))
             for _ in range(45)]
    closed = [(0, 13, -1.0, 0.0), (0, 12, float("nan"), 0.0), (0, 11, None, 0.0), (0, 10, float("inf"), 0.0)]
    ends = [0, 3, 7, 12, 13, 99]
    got = routes_between(open_segments(spark.createDataFrame(edges + closed, SEGMENTS)),
                         spark.createDataFrame([(e,) for e in ends], "id long"), str(tmp_path / "routes")).collect()
    want = {}
    for s in ends:
        cheap = best(edges, s, lambda length, cost: (cost, 0.0))
        short = best(edges, s, lambda length, cost: (length, cost))
        want |= {(s, t): (cheap[t][0], short[t][1]) for t in ends if t != s and t in cheap}
    assert {(r.source, r.target): (r.cost, r.usual_cost) for r in got} == want
    assert len(got) == len(want) > 5
    cost_of = {}
    for u, v, _, cost in edges:
        cost_of[u, v] = min(cost, cost_of.get((u, v), cost))
    for r in got:
        assert r.path[0] == r.source and r.path[-1] == r.target
        assert sum(cost_of[a, b] for a, b in zip(r.path, r.path[1:])) == r.cost


def test_tables_stay_as_small_as_the_network(spark, tmp_path):
    # Four rows of twelve nodes, each node joined to every one of the next row.
    edges = [(12 * row + a, 12 * row + 12 + b, 1.0, 1.0) for row in range(3) for a in range(12) for b in range(12)]
    got = routes_between(open_segments(spark.createDataFrame(edges, SEGMENTS)),
                         spark.createDataFrame([(0,), (47,)], "id long"), str(tmp_path / "routes")).collect()
    assert [(r.source, r.target, r.cost, len(r.path)) for r in got] == [(0, 47, 3.0, 4)]
    assert max(spark.read.parquet(str(table)).count() for table in (tmp_path / "routes").iterdir()) <= 2 * len(edges)


def test_no_nodes_no_routes(spark, tmp_path):
    segments = open_segments(spark.createDataFrame([(1, 2, 1.0, 1.0)], SEGMENTS))
    nodes = spark.createDataFrame([], "id long")
    assert routes_between(segments, nodes, str(tmp_path / "routes")).count() == 0
