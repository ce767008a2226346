"""Road-graph operators on small hand-made networks."""

import numpy as np
import pytest

from roadpulse.operators import graph as G
from roadpulse.plans.online import add_neighbor_congestion


@pytest.fixture
def avenue_links(spark):
    # A -> B, B -> C, C -> D and B -> A, as avenue links.
    return spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "D"), ("B", "A")], "src string, dst string")


def test_two_hop_reach(spark, avenue_links):
    keys = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",)], "avenue string")
    got = {(r.avenue, r.member): r.hop for r in G.k_hop_reach(avenue_links, keys, 2).collect()}
    assert got == {("A", "A"): 0, ("A", "B"): 1, ("A", "C"): 2,
                   ("B", "B"): 0, ("B", "A"): 1, ("B", "C"): 1, ("B", "D"): 2,
                   ("C", "C"): 0, ("C", "D"): 1, ("D", "D"): 0, ("E", "E"): 0}


def test_neighbor_congestion_worked_example(spark, avenue_links):
    readings = spark.createDataFrame(
        [(1, "D", 1.0, 90.0), (2, "C", 2.0, 60.0), (3, "A", 3.0, 10.0), (4, "B", 4.0, 20.0),
         (5, "A", 5.0, 50.0)],
        "reading_id long, avenue string, timestamp double, congestion_index double")
    keys = readings.select("avenue").distinct()
    reach = G.k_hop_reach(avenue_links, keys, 2)
    got = {r.reading_id: r.neighbor_congestion
           for r in add_neighbor_congestion(readings, reach, bucket_seconds=2).collect()}
    assert got == pytest.approx({1: 0.0, 2: 45.0, 3: 30.0, 4: 40.0, 5: 30.0})


def test_avenue_adjacency_spelling_and_self_links(spark):
    # Made-up road segments: names with spaces, a shared junction, a self loop, an unnamed edge.
    edges = spark.createDataFrame(
        [(1, 2, ["Rue A"]), (2, 3, ["Rue B", "Rue A"]), (3, 3, ["Rue C"]), (3, 1, None), (2, 4, [])],
        "u long, v long, names array<string>")
    got = sorted((r.src, r.dst) for r in G.avenue_adjacency(edges).collect())
    assert got == [("Rue_A", "Rue_B"), ("Rue_A", "Rue_C"), ("Rue_B", "Rue_C")]


def test_named_edges_exact_match(spark):
    edges = spark.createDataFrame(
        [(1, 2, ["Avenue 1"]), (2, 3, ["Avenue 10"]), (3, 4, ["avenue 1"]), (4, 5, None),
         (5, 6, ["X", "Avenue 1"])], "u long, v long, names array<string>")
    watched = spark.createDataFrame([("Avenue 1", 1), ("Avenue 1 ", 2)], "road_name string, priority int")
    got = sorted((r.u, r.v) for r in G.named_edges(edges, watched).collect())
    assert got == [(1, 2), (5, 6)]


def test_adjacency_keeps_repeats_and_self_loops(spark):
    links = spark.createDataFrame([(1, 3), (1, 2), (1, 3), (2, 2)], "src long, dst long")
    got = {r.src: list(r.neighbors) for r in G.adjacency_list(links).collect()}
    assert got == {1: [2, 3, 3], 2: [2]}


def test_pagerank_matches_power_iteration(spark):
    # Parallel edges, a self loop, a dangling node (4) and an isolated node (5).
    links = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (2, 4), (1, 4)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    got = {r.id: r.rank for r in G.pagerank(
        nodes, spark.createDataFrame(links, "src long, dst long")).collect()}
    n = 5
    m = np.zeros((n, n))
    deg = np.zeros(n)
    for s, d in links:
        m[d - 1, s - 1] += 1
        deg[s - 1] += 1
    r = np.full(n, 1 / n)
    for _ in range(2000):
        spread = m @ np.where(deg > 0, r / np.maximum(deg, 1), 0)
        r = 0.15 / n + 0.85 * (spread + r[deg == 0].sum() / n)
    assert sum(got.values()) == pytest.approx(1.0)
    for i in range(1, n + 1):
        assert got[i] == pytest.approx(r[i - 1], rel=1e-9)


def test_hop_rings_worked_example(spark, avenue_links):
    from roadpulse.operators.neighbors import reach_sums

    readings = spark.createDataFrame(
        [(1, "D", 1.0, 90.0, 0), (2, "C", 2.0, 60.0, 0), (3, "A", 3.0, 10.0, 1),
         (4, "B", 4.0, 20.0, 1), (5, "A", 5.0, 50.0, 2)],
        "reading_id long, avenue string, timestamp double, congestion_index double, _bucket long")
    reach = G.k_hop_reach(avenue_links, readings.select("avenue").distinct(), 2)
    rows = {r.reading_id: r for r in reach_sums(readings, reach, "_bucket").collect()}

    def ring(r, h):
        return None if r[f"seen_{h}"] == 0 else r[f"sum_{h}"] / r[f"seen_{h}"]

    assert [ring(rows[4], 1), ring(rows[4], 2)] == [pytest.approx(35.0), pytest.approx(90.0)]
    assert [ring(rows[5], 1), ring(rows[5], 2)] == [pytest.approx(20.0), pytest.approx(60.0)]
    assert [ring(rows[1], 1), ring(rows[1], 2)] == [None, None]
    # The avenue's own previous value, the hop-0 ring.
    assert rows[5]["seen_0"] == 1 and rows[5]["sum_0"] == pytest.approx(10.0)


def test_no_rank_passes_through_the_driver(spark, capsys):
    ranks = spark.createDataFrame([(1, 1.0), (2, 1.0)], "id long, rank double")
    weights = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5)], "id long, dst long, _w double")
    step = G._rank_step(ranks, weights, 0.5)
    step.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r.id: r.rank for r in step.collect()} == {1: 1.25, 2: 1.5}
