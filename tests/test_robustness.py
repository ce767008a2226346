"""Inputs and failures that must not pass silently."""
import pytest
from pyspark.sql import functions as F
from roadpulse.operators import graph as G
from roadpulse.session import latest_version, new_version
from roadpulse.sources import tables
from roadpulse.sources.messages import decode_readings
from roadpulse.streaming import jobs


def test_topic_folder_given_as_uri_is_read_whole(spark, small_root, tmp_path):
    topic = tables.read_table(spark, small_root, "traffic_messages")
    topic.repartition(3).write.parquet(str(tmp_path / "traffic_messages.parquet"))
    stream = jobs.read_topic(spark, f"file://{tmp_path}/traffic_messages.parquet")
    query = stream.writeStream.format("memory").queryName("whole_topic").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("whole_topic").count() == topic.count()
    with pytest.raises(FileNotFoundError):
        jobs.read_topic(spark, f"file://{tmp_path}/nothing.parquet")


def test_unreadable_state_stops_the_dashboard(spark, small_root, tmp_path):
    write = jobs.dashboard_writer(str(tmp_path))
    batch = tables.read_table(spark, small_root, "traffic_messages").limit(60)
    write(batch, 0)
    write(batch, 1)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        write(batch, 3)  # the snapshot of batch 2 is missing


def test_unfinished_versions_are_not_read(spark, tmp_path):
    base = str(tmp_path / "table")
    done = new_version(base)
    spark.range(3).write.parquet(done)
    (tmp_path / "table" / "v=99999999999999-half").mkdir()
    assert latest_version(spark, base) == done


def test_values_that_are_not_json_numbers_are_null(spark):
    values = ['{"avenue": "a", "current_speed": "NaN"}', '{"avenue": "a", "current_speed": NaN}', "{'avenue': 'a'}"]
    df = spark.createDataFrame([(0, k, bytearray(v, "utf8")) for k, v in enumerate(values)],
                               "msg_partition int, msg_offset long, value binary")
    got = decode_readings(df).orderBy("msg_offset").collect()
    assert [r.current_speed for r in got] == [None] * 3 and got[2].avenue is None


def test_empty_road_names_match_nothing(spark):
    edges = spark.createDataFrame([(1, 2, ["", "A"]), (2, 3, [""]), (3, 4, None)], "u long, v long, names array<string>")
    watched = spark.createDataFrame([("",), ("A",), (None,)], "road_name string")
    assert [r.u for r in G.named_edges(edges, watched).collect()] == [1]


def test_pagerank_that_does_not_converge_is_an_error(spark):
    ids = spark.range(4).select(F.col("id"))
    links = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, 1)], "src long, dst long")
    with pytest.raises(RuntimeError, match="still changes"):
        G.pagerank(ids, links, max_iter=5)
