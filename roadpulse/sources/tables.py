"""Readers for the project's tables.

Each table is one Parquet dataset below a root folder.  Readers declare the
columns they need so the scan prunes everything else, and they remove the
copies the tables are known to carry (replayed archive batches, re-sent
provider replies) with a key-based distinct that aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

HISTORY_COLUMNS = ("reading_id", "avenue", "coords", "timestamp", "current_speed",
                   "free_flow_speed", "confidence", "archived_at")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def task_count(spark: SparkSession, root: str, name: str, rows: int = 250_000) -> int:
    """How many tasks share table ``name``, so that none gets much more than ``rows`` of its rows.

    Packed rows tell little about the memory that they take, so tasks go by their
    number, which Parquet keeps beside the data.
    """
    return max(spark.sparkContext.defaultParallelism, -(-read_table(spark, root, name).count() // rows))


def speed_history(spark: SparkSession, root: str, columns=None, where: Column | None = None) -> DataFrame:
    """The reading archive with replayed copies removed: one row per reading_id.

    ``where`` is applied before copies are removed, so that only the rows it
    keeps are shuffled; copies are equal in all columns.
    """
    cols = list(columns) if columns else list(HISTORY_COLUMNS)
    if "reading_id" not in cols:
        cols = ["reading_id", *cols]
    rows = read_table(spark, root, "speed_history", cols)
    return (rows if where is None else rows.where(where)).dropDuplicates(["reading_id"])


def poll_responses(spark: SparkSession, root: str, columns=None, where: Column | None = None) -> DataFrame:
    """Raw provider replies with duplicates removed: one row per response_id.

    ``where`` is applied before duplicates are removed.
    """
    cols = list(columns) if columns else ["response_id", "point_id", "fetched_at",
                                          "http_status", "body"]
    if "response_id" not in cols:
        cols = ["response_id", *cols]
    rows = read_table(spark, root, "poll_responses", cols)
    return (rows if where is None else rows.where(where)).dropDuplicates(["response_id"])


def road_points(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Monitored points (unique point_id)."""
    return read_table(spark, root, "road_points", columns)


def road_nodes(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Junctions of the exported road network (unique osmid)."""
    return read_table(spark, root, "road_nodes", columns)


def road_edges(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Directed road segments, parallel edges and self loops kept."""
    return read_table(spark, root, "road_edges", columns)


def watched_roads(spark: SparkSession, root: str) -> DataFrame:
    """Watch list of road names with priorities (fixed, small)."""
    return read_table(spark, root, "watched_roads", ["road_name", "priority"])


def traffic_messages(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The raw reading topic as landed; every message counts, copies included."""
    cols = list(columns) if columns else ["msg_partition", "msg_offset", "publish_ts", "value"]
    return read_table(spark, root, "traffic_messages", cols)
