"""The replayed linear model takes exactly one gradient step per batch."""

import datetime as dt

import numpy as np
import pytest

from roadpulse.plans.online import FEATURES, replay_weights


def _moments(x, y, date):
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    row = {"batch_date": date, "rows": len(y)}
    g = x.T @ x / len(y)
    b = x.T @ y / len(y)
    for i in range(len(FEATURES)):
        for j in range(len(FEATURES)):
            row[f"g_{i}_{j}"] = g[i, j]
        row[f"b_{i}"] = b[i]
    return row


def _pad(rows):
    return [list(r) + [0.0] * (len(FEATURES) - len(r)) for r in rows]


def test_one_step_matches_hand_calculation():
    row = _moments(_pad([(1, 2), (3, 1), (0, 4)]), [1, 2, 3], dt.date(2024, 1, 1))
    (_, rows, before, after), = replay_weights([row], 0.01, start=[0.5, -0.25, 0, 0, 0, 0])
    assert rows == 3 and before[:2] == [0.5, -0.25]
    assert after[:2] == pytest.approx([0.510833333, -0.1875])


def test_steps_chain_and_start_from_zero():
    rng = np.random.default_rng(3)
    batches = [_moments(rng.normal(size=(20, 6)), rng.normal(size=20), dt.date(2024, 1, d))
               for d in (1, 2, 3)]
    folded = replay_weights(batches)
    assert folded[0][2] == [0.0] * 6
    for prev, nxt in zip(folded, folded[1:]):
        assert prev[3] == nxt[2]


def test_predicted_map_layer_agrees_with_shadow_predictions(spark, small_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from roadpulse.plans import online

    layer = online.predicted_map_layer(spark, small_root).toPandas().set_index("reading_id")
    shadow = online.shadow_predictions(spark, small_root)
    feats = online.online_features(spark, small_root)
    w = Window.partitionBy("avenue").orderBy(F.desc("event_ts"), F.desc("reading_id"))
    latest = (feats.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
                   .join(shadow, "reading_id").toPandas().set_index("reading_id"))
    assert sorted(layer.index) == sorted(latest.index)
    for rid, row in layer.iterrows():
        assert row.predicted_congestion == pytest.approx(latest.loc[rid, "prediction"], rel=1e-9, abs=1e-12)
        assert row.congestion_index == pytest.approx(latest.loc[rid, "label"])
        assert row.elevation == pytest.approx(row.congestion_index * 50)
        assert list(row.predicted_color)[3] == online.GHOST_ALPHA


def test_more_neighbours_mean_more_tasks(spark, small_root):
    from roadpulse.plans.online import fanned_tasks
    from roadpulse.sources import tables

    # C is in reach but never read, so two avenues get three events between them.
    reach = spark.createDataFrame([("A", "A", 0), ("A", "B", 1), ("A", "C", 1), ("B", "B", 0)],
                                  "avenue string, member string, hop int")
    assert fanned_tasks(spark, small_root, reach, rows=20) == tables.task_count(spark, small_root, "speed_history", rows=10)
