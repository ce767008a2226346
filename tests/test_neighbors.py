"""Neighbour congestion is the plain mean of the latest values, also after extreme ones."""
import math
import random

from roadpulse.operators import neighbors
from roadpulse.operators.neighbors import even_slices
from roadpulse.plans.online import add_neighbor_congestion


def test_extreme_values_leave_no_trace(spark):
    # Readings made up for the test: (id, avenue, time, index).
    rows = [(1, "A", 0.0, 10.0), (2, "B", 10.0, math.inf), (3, "A", 20.0, 30.1), (4, "B", 30.0, 1e15), (5, "A", 40.0, 20.0),
            (6, "B", 50.0, 30.1), (7, "A", 60.0, 5.0), (8, "B", 100_000.0, -math.inf), (9, "B", 100_001.0, 7.0), (10, "A", 100_002.0, 0.0)]
    readings = spark.createDataFrame(rows, "reading_id long, avenue string, timestamp double, congestion_index double")
    reach = spark.createDataFrame([("A", "A", 0), ("A", "B", 1), ("B", "B", 0)], "avenue string, member string, hop int")
    got = {r.reading_id: r.neighbor_congestion for r in add_neighbor_congestion(readings, reach).collect()}
    latest, want = {}, {}
    for k, avenue, _, index in rows:
        seen = [latest[m] for m in ("AB" if avenue == "A" else "B") if m in latest]
        want[k] = sum(seen) / (len(seen) + (avenue not in latest)) if seen else 0.0
        latest[avenue] = index
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want), (got, want)


def test_a_reading_is_sent_once_however_many_neighbours_it_has(spark, capsys):
    rng = random.Random(1)
    names = [f"R{k}" for k in range(30)]
    # Readings made up for the test; most fall into the same minute.
    rows = [(k, rng.choice(names), float(rng.choice([rng.randrange(60), rng.randrange(90_000)])), float(rng.randrange(100))) for k in range(600)]
    readings = spark.createDataFrame(rows, "reading_id long, avenue string, timestamp double, congestion_index double")
    reach = spark.createDataFrame([(a, b, min(2, (k - j) % 30)) for j, a in enumerate(names) for k, b in enumerate(names)],
                                  "avenue string, member string, hop int")
    cut = even_slices(readings, readings.select("timestamp"), 6, "_slice")
    sizes = [r["count"] for r in cut.groupBy("_slice").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 200
    sums = neighbors.reach_sums(cut, reach, "_slice", tasks=3)
    sums.explain()
    assert "Join" not in capsys.readouterr().out.split("FlatMapCoGroupsInArrow")[1].split("_latest")[0]
    got = {r.reading_id: r for r in sums.collect()}
    latest = {}
    for k, avenue, _, index in sorted(rows, key=lambda r: (r[2], r[0])):
        for hop in range(3):
            members = [latest[b] for j, b in enumerate(names) if b in latest and min(2, (j - names.index(avenue)) % 30) == hop]
            assert (got[k][f"sum_{hop}"], got[k][f"seen_{hop}"]) == (sum(members), len(members))
        latest[avenue] = index
    assert len(got) == len(rows)
