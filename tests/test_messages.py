"""Decoding and encoding of topic messages."""

import json

from pyspark.sql import functions as F

from roadpulse.plans import polling
from roadpulse.sources.messages import decode_readings, encode_json


def _decode(spark, values):
    rows = [(0, i, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, value binary")
    return decode_readings(df).orderBy("msg_offset").collect()


def test_decode_cases(spark):
    # Made-up messages for the test, including truncated JSON and invalid UTF-8 bytes.
    rows = _decode(spark, [
        b'{"avenue": "A", "coords": "1,2", "timestamp": 10.5, "current_speed": 30,'
        b' "free_flow_speed": 50, "confidence": 0.9, "debug": "x"}',
        b'{"avenue": "B", "current_speed": "45", "free_flow_speed": 60}',
        b'{"avenue": "C", "coo',
        b'',
        None,
        b'{"avenue": "\xff\xfeD", "current_speed": 3}',
        b'{"avenue": "Chemin_des_M\\u00fbriers"}',
        b'{"avenue": 12, "coords": true, "current_speed": 7}',
    ])
    a = rows[0]
    assert (a.avenue, a.coords, a.timestamp, a.current_speed, a.free_flow_speed, a.confidence) == \
        ("A", "1,2", 10.5, 30.0, 50.0, 0.9)
    assert rows[1].avenue == "B" and rows[1].current_speed is None and rows[1].free_flow_speed == 60.0
    for r in rows[2:5]:
        assert all(r[f] is None for f in ("avenue", "coords", "timestamp", "current_speed"))
    assert rows[5].avenue == "��D" and rows[5].current_speed == 3.0
    assert rows[6].avenue == "Chemin_des_Mûriers"
    assert rows[7].avenue is None and rows[7].coords is None and rows[7].current_speed == 7.0


# Bodies made up for the test: none is one complete JSON value.
BROKEN = ['%s x', '%s%s', '%s,%s', '%s}', '[%s', '%s, "x": 1', "{'flowSegmentData': {'currentSpeed': 5}, 'current_speed': 5}", "", " "]


def test_only_complete_json_counts(spark):
    good = '{"current_speed": 5, "flowSegmentData": {"currentSpeed": 5, "confidence": "NaN"}}'
    texts = [text.replace("%s", good) for text in BROKEN] + [good, f" {good} \n"]
    whole = [False] * len(BROKEN) + [True, True]
    assert [r.current_speed == 5 for r in _decode(spark, [t.encode() for t in texts])] == whole
    polls = spark.createDataFrame([(k, 200, t) for k, t in enumerate(texts)], "k int, http_status int, body string")
    rows = polls.select("k", polling.poll_succeeded().alias("ok"), polling.flow_fields()).orderBy("k").collect()
    assert [r.ok for r in rows] == [r.current_speed == 5 for r in rows] == whole
    assert all(r.confidence is None for r in rows)  # a quoted number is no number
    assert [r.ok for r in polls.selectExpr("k", "200 http_status", "'[1, null]' body").select(polling.poll_succeeded().alias("ok")).take(1)] == [True]


def test_encode_omits_nulls_and_round_trips(spark):
    df = spark.createDataFrame([("A", None, 1.5), (None, "x", None)], "a string, b string, c double")
    values = [json.loads(r.value) for r in df.select(encode_json(df)).collect()]
    assert values == [{"a": "A", "c": 1.5}, {"b": "x"}]


def test_encode_timestamp_to_the_microsecond(spark):
    df = spark.range(1).select(F.timestamp_micros(F.lit(1756684813560752)).alias("t"))
    value = json.loads(df.select(encode_json(df)).first().value)
    assert value == {"t": "2025-09-01T00:00:13.560752Z"}


def test_encode_timestamp_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.range(1).select(F.timestamp_micros(F.lit(1756684813560752)).alias("t"))
        value = json.loads(df.select(encode_json(df)).first().value)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == {"t": "2025-09-01T00:00:13.560752Z"}
