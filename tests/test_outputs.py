"""Written outputs: quarantine, published messages, gold table versions, graph export."""

import json

from pyspark.sql import functions as F

from roadpulse.plans import archive, polling, topic
from roadpulse.session import child_names, latest_version
from roadpulse.sources import tables


def test_quarantine_holds_every_invalid_message_with_its_first_rule(spark, small_root, tmp_path):
    base = str(tmp_path / "quarantine")
    valid = topic.valid_readings(spark, small_root, quarantine=base)
    bad = spark.read.parquet(latest_version(spark, base))
    total = tables.traffic_messages(spark, small_root).count()
    assert valid.count() + bad.count() == total
    rules = {r.failed_rule for r in bad.select("failed_rule").distinct().collect()}
    assert rules <= {name for name, _, _ in topic.VALIDITY_RULES}
    # A message with no parseable value fails on its avenue first.
    empty = bad.filter(F.col("value").isNull() | (F.length("value") == 0))
    assert empty.filter(F.col("failed_rule") != "missing_avenue").count() == 0


def test_published_messages_round_trip(spark, small_root, tmp_path):
    target = str(tmp_path / "published")
    readings = polling.poll_ingest(spark, small_root, target=target)
    folder = latest_version(spark, target)
    sent = [json.loads(r.value) for r in spark.read.text(folder).collect()]
    want = {r.response_id: r.asDict() for r in readings.collect()}
    assert len(sent) == len(want)
    for msg in sent:
        row = want[msg["response_id"]]
        assert msg == {k: v for k, v in row.items() if v is not None}


def test_gold_rebuild_replaces_without_duplicates(spark, small_root, tmp_path):
    base = str(tmp_path / "gold")
    first = archive.gold_analytics(spark, small_root, base).count()
    second = archive.gold_analytics(spark, small_root, base).count()
    assert first == second == tables.speed_history(spark, small_root).count()
    assert len(child_names(spark, base)) == 2
