"""Outputs kept day by day: compaction and summaries equal plain results, also after late readings."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import compare
from roadpulse.plans import archive, daily
from roadpulse.session import finished_versions
from roadpulse.sources import tables

DAY = 86400


@pytest.fixture
def archived(spark, small_root):
    """The small archive spread over forty days, with rows made up for the test: no poll time, no avenue, an empty one."""
    rows = tables.read_table(spark, small_root, "speed_history").withColumn(
        "timestamp", F.col("timestamp") + F.pmod("reading_id", F.lit(40)) * F.lit(float(DAY)))
    odd = rows.limit(3).withColumns({
        "reading_id": -F.row_number().over(Window.orderBy("reading_id")).cast("long"), "current_speed": F.lit(1.0), "free_flow_speed": F.lit(50.0)})
    return rows.unionByName(odd.withColumns({
        "timestamp": F.when(F.col("reading_id") != -1, F.col("timestamp")),
        "avenue": F.when(F.col("reading_id") == -2, F.lit(""))}))


def land(rows, root):
    rows.write.mode("append").parquet(f"{root}/speed_history.parquet")


def test_compaction_keeps_each_reading_once_and_takes_in_late_rows(spark, tmp_path, archived):
    root, base = str(tmp_path), str(tmp_path / "compacted")
    late = F.pmod(F.xxhash64("reading_id"), F.lit(50)) == 0
    newest = archived.agg(F.max("timestamp")).first()[0]
    days = F.col("timestamp") < newest - newest % DAY  # late rows belong to all days but the last
    land(archived.where(~F.coalesce(late & days, F.lit(False))).repartition(12), root)
    daily.archive_compaction(spark, root, base)
    land(archived.where(late & days), root)
    report = daily.archive_compaction(spark, root, base).toPandas()
    assert report.archived_rows.sum() == archived.count()
    assert report.readings.sum() == archived.select("reading_id").distinct().count()
    assert report.reading_date.isna().sum() == 1 and not report.reading_date.duplicated().any()

    got = daily.read_compacted(spark, base)
    want = archived.dropDuplicates(["reading_id"])
    assert not compare(got.select(want.columns).toPandas(), want.toPandas(), ["reading_id"], tol=0)
    wrong = got.where(~F.make_date("year", "month", "day").eqNullSafe(F.to_date(F.timestamp_seconds(F.floor("timestamp")))))
    assert wrong.isEmpty()

    versions = finished_versions(spark, f"{base}/readings")
    assert len(versions) == 2
    last_day = spark.read.parquet(versions[1]).where(F.col("timestamp") >= newest - newest % DAY)
    assert last_day.isEmpty()  # a day without new rows isn't written again
    daily.archive_compaction(spark, root, base)
    assert finished_versions(spark, f"{base}/readings") == versions


def test_a_broken_compaction_is_not_seen(spark, tmp_path, archived):
    root, base = str(tmp_path), str(tmp_path / "compacted")
    land(archived, root)
    daily.archive_compaction(spark, root, base)
    before = daily.read_compacted(spark, base).count()
    archived.limit(5).write.parquet(f"{base}/readings/v=99999999999999-made-up")  # readings without their list of days
    assert daily.read_compacted(spark, base).count() == before


def test_ranges_answered_from_summaries_are_close_to_exact_ones(spark, tmp_path, archived):
    root, base = str(tmp_path), str(tmp_path / "summaries")
    late = F.pmod(F.xxhash64("reading_id"), F.lit(50)) == 0
    land(archived.where(~late), root)
    daily.period_congestion(spark, root, base=base)
    land(archived.where(late), root)
    first = archived.agg(F.min(F.to_date(F.timestamp_seconds("timestamp")))).first()[0]
    ranges = [(first, first), (first, first + dt.timedelta(400)), (dt.date(1, 1, 1), dt.date(9999, 12, 31)),
              (first - dt.timedelta(9), first - dt.timedelta(1)), (first, first - dt.timedelta(1))]
    got = daily.period_congestion(spark, root, spark.createDataFrame(ranges, "from_date date, to_date date"), base).collect()
    assert {(r.from_date, r.to_date) for r in got} == set(ranges[:3])

    rows = archive.scored_history(spark, root).where("timestamp is not null").toPandas()
    rows["date"] = [dt.datetime.fromtimestamp(t, dt.timezone.utc).date() for t in rows.timestamp]
    for r in got:
        inside = rows[(rows.date >= r.from_date) & (rows.date <= r.to_date)]
        index = np.sort(inside.congestion_index.dropna())
        assert r.readings == len(inside)
        for q, value in ((0.5, r.p50), (0.85, r.p85)):
            low, high = np.searchsorted(index, value, "left"), np.searchsorted(index, value, "right")
            assert low < high and low - 0.01 * len(index) - 1 <= q * len(index) <= high + 0.01 * len(index) + 1
        assert r.jammed_avenues == inside[inside.status == "Embouteillage"].avenue.nunique()


def test_an_archive_without_readings(spark, tmp_path, archived):
    land(archived.limit(0), str(tmp_path))
    assert daily.period_congestion(spark, str(tmp_path)).isEmpty()
    assert daily.archive_compaction(spark, str(tmp_path)).isEmpty()
