"""The sliced series operators equal plain, single-pass computations."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import compare
from roadpulse.operators.ordered import (first_value_from, last_value_before, rolling_sums,
                                         series_lags, time_bucket)


def _series(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", "lonely"]) if i else "lonely"
        # Times collide often, and some slices stay empty.
        t = float(rnd.choice(range(0, 200, 3)) + rnd.choice([0, 0, 0.5]))
        rows.append((key, t, i, float(rnd.randint(-5, 50)) if rnd.random() > 0.1 else None))
    return rows


@pytest.fixture(scope="module")
def series_df(spark):
    df = spark.createDataFrame(_series(), "k string, t double, id long, x double")
    return df.withColumn("b", time_bucket(F.col("t"), 7))


def test_series_lags_match_shift(series_df):
    got = series_lags(series_df, ["k"], ["t", "id"], "b", ["x"], 3).toPandas()
    pdf = series_df.toPandas().sort_values(["k", "t", "id"])
    for i in (1, 2, 3):
        pdf[f"x_lag_{i}"] = pdf.groupby("k")["x"].shift(i)
    got = got.set_index("id").sort_index()
    pdf = pdf.set_index("id").sort_index()
    assert len(got) == len(pdf)
    for i in (1, 2, 3):
        pd.testing.assert_series_equal(got[f"x_lag_{i}"], pdf[f"x_lag_{i}"], check_names=False)


def test_rolling_sums_match_global_window(series_df):
    df = series_df.withColumn("v", F.coalesce("x", F.lit(0.0)))
    got = rolling_sums(df, [], ["t", "id"], "b", ["v"], 5).toPandas().set_index("id").sort_index()
    pdf = df.toPandas().sort_values(["t", "id"])
    pdf["want"] = pdf["v"].rolling(5, min_periods=1).sum()
    pdf["rows"] = pdf["v"].rolling(5, min_periods=1).count()
    pdf = pdf.set_index("id").sort_index()
    assert (got["v_sum"] - pdf["want"]).abs().max() < 1e-9
    assert (got["window_rows"] == pdf["rows"]).all()


def _brute_last_before(obs, probes):
    out = {}
    for pid, k, t, oid in probes:
        earlier = [(ot, oi, v) for (ok, ot, oi, v) in obs if ok == k and (ot, oi) < (t, oid)]
        out[pid] = max(earlier)[2] if earlier else None
    return out


def test_last_value_before_matches_brute_force(spark):
    rows = [r for r in _series(11, 300) if r[3] is not None]
    obs = spark.createDataFrame(rows, "k string, t double, id long, x double")
    probe_rows = [(1000 + i, k, t, oid) for i, (k, t, oid, _) in enumerate(_series(12, 200))]
    probes = spark.createDataFrame(probe_rows, "pid long, k string, t double, id long")
    got = last_value_before(probes.withColumn("b", time_bucket(F.col("t"), 9)),
                            obs.withColumn("b", time_bucket(F.col("t"), 9)),
                            ["k"], ["t", "id"], "b", "x", "seen")
    got = {r.pid: r.seen for r in got.collect()}
    assert got == _brute_last_before(rows, probe_rows)


def test_first_value_from_matches_brute_force(spark):
    rows = _series(21, 300)
    obs = spark.createDataFrame(rows, "k string, t double, id long, x double")
    probe_rows = [(5000 + i, k, t) for i, (k, t, _, _) in enumerate(_series(22, 150))]
    probes = (spark.createDataFrame(probe_rows, "pid long, k string, t double")
                   .withColumn("id", F.lit(-(2 ** 63)).cast("long")))
    got = first_value_from(probes.withColumn("b", time_bucket(F.col("t"), 5)),
                           obs.withColumn("b", time_bucket(F.col("t"), 5)),
                           ["k"], ["t", "id"], "b", ["x"], "nxt")
    got = {r.pid: (None if r.nxt is None else (r.nxt.t, r.nxt.id)) for r in got.collect()}
    for pid, k, t in probe_rows:
        later = sorted((ot, oi) for (ok, ot, oi, _) in rows if ok == k and ot >= t)
        assert got[pid] == (later[0] if later else None)


@pytest.mark.parametrize("width", [600, 3600, 10 ** 9])
def test_series_results_do_not_depend_on_slice_width(spark, small_root, width):
    from roadpulse.plans import series

    want = series.speed_lags(spark, small_root).toPandas().set_index("reading_id").sort_index()
    got = (series.add_speed_lags(series.keyed_history(
               spark, small_root, ["avenue", "timestamp", "current_speed"], width), width)
           .select("reading_id", "avenue", "current_speed", "speed_lag_1", "speed_lag_2", "trend")
           .toPandas().set_index("reading_id").sort_index())
    pd.testing.assert_frame_equal(got, want)


def test_rolling_kpis_do_not_depend_on_slice_width(spark, small_root):
    from roadpulse.plans import topic

    a = topic.rolling_kpis(spark, small_root, bucket_seconds=60).toPandas()
    b = topic.rolling_kpis(spark, small_root, bucket_seconds=10 ** 9).toPandas()
    key = ["msg_partition", "msg_offset"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True),
                                  b.sort_values(key).reset_index(drop=True))


def test_half_hour_mean_does_not_depend_on_slices(spark, small_root):
    from roadpulse.plans.series import half_hour_congestion

    daily, short = (half_hour_congestion(spark, small_root, bucket_seconds=width).toPandas() for width in (86400, 600))
    assert not compare(daily, short)


def test_series_are_shared_by_as_many_tasks_as_they_need(spark, small_root):
    from roadpulse.plans import series
    from roadpulse.sources import tables

    rows = tables.read_table(spark, small_root, "speed_history").count()
    assert tables.task_count(spark, small_root, "speed_history", rows=10) == -(-rows // 10)
    assert (series.keyed_history(spark, small_root).rdd.getNumPartitions()
            == tables.task_count(spark, small_root, "speed_history"))
