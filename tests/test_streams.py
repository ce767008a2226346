"""Streaming jobs equal their batch twins, across micro-batches and a restart."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import scale_dir
from frames import compare, duckdb_run
from replay import ONCE, PIECES, cut, replay
from roadpulse.plans import models, reference_sql, topic
from roadpulse.session import finished_batches, read_batch, write_batch
from roadpulse.sources import tables
from roadpulse.streaming import jobs

SQL = reference_sql()


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The smallest topic cut into PIECES files in arrival order, landed one by one."""
    root = scale_dir("sf0.001")
    paths = cut(spark, root, tmp_path_factory.mktemp("staged"))
    return root, paths


def test_expected_speeds_equal_scoring_the_whole_topic_at_once(spark, tmp_path, landed):
    root, paths = landed
    models.train_speed_model(spark, root, str(tmp_path / "model")).rows.unpersist()
    replay(spark, tmp_path, paths, lambda s, p: jobs.start_expected_speed(
        s, str(p / "model"), str(p / "out"), str(p / "ckpt"), ONCE))
    got = jobs.read_batches(spark, str(tmp_path / "out")).drop("batch_id")

    w = Window.partitionBy("avenue").orderBy(*topic.ARRIVAL_ORDER)
    when = F.timestamp_seconds(F.floor("timestamp"))
    rows = (topic.usable_readings(tables.traffic_messages(spark, root))
            .withColumns({f"speed_lag_{i}": F.lag("current_speed", i).over(w) for i in (1, 2)})
            .withColumns({"trend": F.expr("speed_lag_1 - speed_lag_2"), "hour": F.hour(when), "day_of_week": F.dayofweek(when)})
            .where("speed_lag_2 is not null"))
    want = (models.load_model(spark, str(tmp_path / "model")).transform(rows)
            .withColumnRenamed("prediction", "expected_speed").select(got.columns))
    problems = compare(got.toPandas(), want.toPandas(), ["msg_partition", "msg_offset"])
    assert not problems and not got.isEmpty(), problems[:3]


def test_neighbor_congestion_survives_restart(spark, tmp_path, landed):
    root, paths = landed
    reach = jobs.full_reach(spark, root)
    replay(spark, tmp_path, paths, lambda s, p: jobs.start_neighbor_congestion(
        s, reach, str(p / "out"), str(p / "ckpt"), ONCE))
    got = jobs.read_batches(spark, str(tmp_path / "out")).drop("batch_id").toPandas()
    assert spark.read.parquet(str(tmp_path / "out")).select("batch_id").distinct().count() == PIECES
    problems = compare(got, duckdb_run(root, SQL["stream_neighbor_congestion"]))
    assert not problems, problems[:3]


def test_live_forecast_equals_batch_scoring(spark, tmp_path, landed):
    root, paths = landed
    path = str(tmp_path / "forest")
    models.train_forest_model(spark, root, path)
    replay(spark, tmp_path, paths, lambda s, p: jobs.start_live_forecast(
        s, path, str(p / "out"), str(p / "ckpt"), ONCE))
    got = spark.read.parquet(str(tmp_path / "out"))
    batch = jobs.forecast_stream(tables.traffic_messages(spark, root), models.load_model(spark, path))
    problems = compare(got.toPandas(), batch.select(*got.columns).toPandas())
    assert not problems, problems[:3]


def test_alerts_announce_every_forecast_once(spark, tmp_path, landed):
    root, paths = landed
    path = str(tmp_path / "forest")
    models.train_forest_model(spark, root, path)
    model = models.load_model(spark, path)
    replay(spark, tmp_path, paths, lambda s, p: jobs.start_forecast_alerts(
        s, model, str(p / "ckpt"), str(p / "alerts"), trigger=ONCE))
    published = spark.read.text(str(tmp_path / "alerts"))
    got = jobs.read_alerts(published.union(published.limit(5)))  # five alerts delivered twice
    batch = jobs.forecast_stream(tables.traffic_messages(spark, root), model)
    problems = compare(got.drop("predicted_status").toPandas(), batch.toPandas())
    assert not problems, problems[:3]
    assert {r[0] for r in got.select("predicted_status").distinct().collect()} <= {"Fluide", "Modere", "Embouteillage"}


def test_preview_prints_batches_and_streams(spark, landed, capsys):
    root, paths = landed
    assert jobs.preview(tables.road_points(spark, root), rows=3) is None
    q = jobs.preview(jobs.read_topic(spark, paths[0]).select("msg_offset"), rows=2,
                     trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


def test_a_batch_retried_after_a_crash_counts_once(spark, tmp_path):
    """An attempt that left files but no marker is never read, and a finished one is kept."""
    rows, out = spark.range(10), str(tmp_path / "out")
    write_batch(rows, out, 0)
    [attempt] = (tmp_path / "out" / "batch_id=0").iterdir()
    (attempt / "_SUCCESS").unlink()
    assert finished_batches(spark, out) == []
    for _ in range(2):
        write_batch(rows, out, 0)
    write_batch(rows, out, 1)
    assert read_batch(spark, out, 0).count() == 10
    assert [tuple(r) for r in jobs.read_batches(spark, out).groupBy("batch_id").count().orderBy("batch_id").collect()] == [(0, 10), (1, 10)]


def test_a_message_without_an_avenue_is_forecast(spark, tmp_path):
    models.train_forest_model(spark, scale_dir("sf0.001"), str(tmp_path / "forest"))
    # A message made up for the test.
    value = bytearray(b'{"timestamp": 1756700000.5, "current_speed": 20, "free_flow_speed": 50}')
    messages = spark.createDataFrame([(0, 1, value)], "msg_partition int, msg_offset long, value binary")
    [r] = jobs.forecast_stream(messages, models.load_model(spark, str(tmp_path / "forest"))).collect()
    assert r.avenue is None and r.predicted_speed_30_min > 0


def test_neighbour_readings_are_decoded_once_per_batch(spark):
    # Messages made up for the test.
    batch = spark.createDataFrame(
        [(0, k, bytearray(b'{"avenue": "%s", "timestamp": %d, "current_speed": 20, "free_flow_speed": 40}' % (a, k))) for k, a in enumerate([b"A", b"B", b"A"])],
        "msg_partition int, msg_offset long, value binary").withColumn("publish_ts", F.timestamp_seconds("msg_offset"))
    reach = spark.createDataFrame([("A", "A", 0), ("A", "B", 1), ("B", "B", 0)], "avenue string, member string, hop int")
    result, latest, readings = jobs.neighbor_batch(batch, None, reach)
    assert readings.is_cached
    assert [r.neighbor_congestion for r in result.orderBy("msg_offset").collect()] == [0.0, 0.0, 50.0]
    readings.unpersist()
