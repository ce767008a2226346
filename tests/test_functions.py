"""Hand-worked cases for the column functions."""

import math

import pytest
from pyspark.sql import functions as F
from roadpulse.functions import timefeatures as T
from roadpulse.functions.congestion import (bar_color, classify_status, congestion_index,
                                            status_color)


@pytest.mark.parametrize("free, cur, idx, status", [
    (50.0, 50.0, 0.0, "Fluide"),
    (50.0, 41.0, 18.0, "Fluide"),
    (50.0, 40.0, 20.0, "Modere"),
    (50.0, 26.0, 48.0, "Modere"),
    (50.0, 25.0, 50.0, "Embouteillage"),
    (50.0, 0.0, 100.0, "Embouteillage"),
    (50.0, 60.0, -20.0, "Fluide"),
    (0.0, 30.0, 0.0, "Fluide"),
    (None, 30.0, 0.0, "Fluide"),
    (50.0, None, None, "Embouteillage"),
    (50.0, -1.0, 102.0, "Embouteillage"),
])
def test_congestion_and_status(spark, free, cur, idx, status):
    df = spark.createDataFrame([(free, cur)], "free_flow_speed double, current_speed double")
    row = df.select(congestion_index().alias("i")).select(
        "i", classify_status("i").alias("s")).first()
    if idx is None:
        assert row.i is None
    else:
        assert row.i == pytest.approx(idx)
    assert row.s == status


def test_nan_index_is_a_jam(spark):
    df = spark.createDataFrame([(50.0, float("nan"))], "free_flow_speed double, current_speed double")
    row = df.select(classify_status(congestion_index()).alias("s")).first()
    assert row.s == "Embouteillage"


def test_thresholds_are_parameters(spark):
    df = spark.createDataFrame([(15.0,)], "congestion_index double")
    assert df.select(classify_status("congestion_index", 10, 40).alias("s")).first().s == "Modere"


def test_colours(spark):
    df = spark.createDataFrame([("Embouteillage",), ("Modere",), ("Fluide",), (None,)], "status string")
    rows = df.select(status_color().alias("c"), bar_color().alias("b")).collect()
    assert [list(r.c) for r in rows] == [[220, 20, 60, 160], [255, 165, 0, 160],
                                        [34, 139, 34, 160], [34, 139, 34, 160]]
    assert [r.b for r in rows] == ["red", "orange", "green", "green"]


def test_event_time_drops_fraction_and_timestamp_keeps_it(spark):
    df = spark.createDataFrame([(1704067199.9,), (None,)], "timestamp double")
    rows = df.select(T.event_time_string().alias("s"),
                     F.unix_micros(T.event_timestamp()).alias("us")).collect()
    assert rows[0].s == "2023-12-31 23:59:59"
    assert rows[0].us == 1704067199900000
    assert rows[1].s is None and rows[1].us is None


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704067199.9,)], "timestamp double")
        row = df.select(T.event_time_string().alias("s"), T.hour_of_day().alias("h")).first()
        assert row.s == "2023-12-31 23:59:59" and row.h == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_and_weekend(spark):
    # 6, 7 and 8 January 2024 at noon UTC: Saturday, Sunday, Monday.
    days = [(1704542400.0,), (1704628800.0,), (1704715200.0,), (None,)]
    df = T.calendar_features(spark.createDataFrame(days, "timestamp double"))
    rows = df.select("day_of_week", "is_weekend").collect()
    assert [(r.day_of_week, r.is_weekend) for r in rows] == [(7, 1), (1, 1), (2, 0), (None, 0)]


def test_other_zone_shifts_the_hour(spark):
    df = spark.createDataFrame([(1704067199.9,)], "timestamp double")
    row = df.select(T.hour_of_day("timestamp", "Europe/Paris").alias("h"),
                    T.calendar_date("timestamp", "Asia/Tokyo").alias("d")).first()
    assert row.h == 0 and str(row.d) == "2024-01-01"


def test_cyclic_hour_ignores_seconds(spark):
    # 06:00:59 UTC on 1 January 2024.
    df = T.cyclic_hour(spark.createDataFrame([(1704088859.0,)], "timestamp double"))
    row = df.first()
    assert row.hour_sin == pytest.approx(1.0) and row.hour_cos == pytest.approx(0.0, abs=1e-12)
    assert math.isclose(row.hour_sin ** 2 + row.hour_cos ** 2, 1.0)
