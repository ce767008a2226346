"""Live watch jobs give the same result in pieces, with a restart, as over the whole topic at once."""

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from frames import compare
from replay import ONCE, PIECES, cut, replay
from roadpulse.plans import models, reference_sql
from roadpulse.session import read_batch, read_batches
from roadpulse.sources import tables
from roadpulse.streaming import monitors

SQL = reference_sql()
JOBS = {
    "silent_avenues": (monitors.silence_writer, lambda s, p: read_batches(s, f"{p}/alerts").drop("batch_id")),
    "live_jam_sessions": (monitors.jam_writer, monitors.read_jams),
    "live_hourly_profile": (monitors.hourly_writer, monitors.read_hours),
    "resend_filter": (monitors.resend_writer, lambda s, p: read_batches(s, f"{p}/messages").drop("batch_id")),
}


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory):
    return cut(spark, scale_dir("sf0.001"), tmp_path_factory.mktemp("staged"))


def test_forecast_checks_equal_a_batch_check_of_timely_messages(spark, tmp_path, pieces):
    root = scale_dir("sf0.001")
    models.train_forest_model(spark, root, str(tmp_path / "forest"))
    model = models.load_model(spark, str(tmp_path / "forest"))
    replay(spark, tmp_path, pieces, lambda s, p: monitors.start(
        s, monitors.forecast_check_writer(str(p / "out"), model), str(p / "ckpt"), ONCE))
    checks = monitors.read_checks(spark, str(tmp_path / "out"))
    untimely = read_batches(spark, str(tmp_path / "out" / "untimely"))
    timely = tables.traffic_messages(spark, root).join(untimely, ["msg_partition", "msg_offset"], "left_anti")
    got = checks.groupBy("avenue").agg(F.count("*").alias("forecasts"), F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"))
    want = models.forecast_errors(timely, model).select("avenue", "forecasts", "rmse")
    problems = compare(got.toPandas(), want.toPandas())
    assert not problems and untimely.count() and checks.count(), problems[:3]
    # What is remembered spans the last readings only, not the whole topic.
    kept = read_batch(spark, str(tmp_path / "out" / "readings"), PIECES - 1)
    span = kept.agg(F.max("timestamp") - F.min("timestamp")).first()[0]
    assert span <= 2 * 3600 + 2400 and kept.count() < timely.count() / 4


def messages(spark, rows):
    """Messages made up for the test: (offset, seconds, avenue)."""
    return spark.createDataFrame([(0, k, bytearray(b'{"avenue": "%s"}' % a.encode() if a else b"?"), at) for k, at, a in rows],
                                 "msg_partition int, msg_offset long, value binary, at long").withColumn("publish_ts", F.timestamp_seconds("at"))


def test_a_silence_is_reported_while_it_lasts(spark, tmp_path):
    write = monitors.silence_writer(str(tmp_path))
    alerts = lambda b: sorted((r.avenue, r.at, r.alert) for r in read_batch(spark, str(tmp_path / "alerts"), b)
                              .select("avenue", F.unix_seconds("alert_ts").alias("at"), "alert").collect())
    batches = [[(1, 0, "A"), (2, 540, "A"), (3, 500, "B")], [(4, 1080, None)], [(5, 1081, None)], [(6, 2000, None)], [(7, 3000, "A")]]
    for b, rows in enumerate(batches):
        write(messages(spark, rows), b)
    assert [alerts(b) for b in range(5)] == [[], [("B", 1040, "silent")], [("A", 1080, "silent")], [], [("A", 3000, "back")]]


def test_resent_values_pass_again_after_the_window_and_are_moved_once(spark, tmp_path, monkeypatch):
    at = [0, 3600, 28_799, 28_801, 32_401, 36_002]  # slices of the values begin at 0 and 28,800
    rows = messages(spark, [(k, t, "A") for k, t in enumerate(at)])
    monitors.resend_writer(str(tmp_path))(rows, 0)
    assert sorted(r.msg_offset for r in read_batch(spark, str(tmp_path / "messages"), 0).collect()) == [0, 2, 5]
    plans = {}
    monkeypatch.setattr(monitors, "write_batch", lambda df, folder, b: plans.update({folder: df._jdf.queryExecution().toString()}))
    monitors.resend_writer(str(tmp_path))(rows, 0)
    assert plans[f"{tmp_path}/messages"].count("Exchange hashpartitioning") == 1


def test_forecasts_are_checked_on_digests_that_are_sorted_out_once(spark, tmp_path, monkeypatch):
    class Seen(Exception):
        pass

    def look(firsts, *args, **kwargs):
        assert firsts.is_cached and firsts.schema["said"].dataType.typeName() == "binary"
        raise Seen

    monkeypatch.setattr(monitors, "add_future_speed", look)
    with pytest.raises(Seen):
        monitors.forecast_check_writer(str(tmp_path), None)(messages(spark, [(1, 0, "A")]), 0)
