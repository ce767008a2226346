"""Cheapest routes between chosen nodes of a directed, weighted network.

Labels (the best route known from a source to a node) improve in rounds: the
labels that got better in one round are extended along the network in the next,
until none gets better.  A round is one join and one aggregation, and its labels
are written before the next one reads them, so a lost executor repeats one round
only.  A label names the node before its own instead of the whole way, and only
the paths asked for are put together in the end.  The work grows with the sources
times the nodes that they reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lengths are added exactly, so that routes of equal length tie whatever their order of segments.
LENGTH = "decimal(30,9)"


def open_segments(edges: DataFrame) -> DataFrame:
    """Segments (u, v, length, cost) that routes may use; a null, negative, NaN or infinite length closes one."""
    length = F.col("length").try_cast(LENGTH)
    return (edges.select("u", "v", length.alias("length"), "cost")
                 .where((F.col("length") >= 0) & F.col("cost").isNotNull()))


def _by_both(rows: DataFrame, *columns) -> DataFrame:
    """Each row once for the search by cost alone and once for that by length, then cost."""
    return rows.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("by_length"), *columns)


def routes_between(segments: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """Cheapest route of every ordered pair of different ``nodes`` (id) that any route joins.

    ``segments`` come from :func:`open_segments`; rounds are written below
    ``folder``, which must be new.  Returns source, target, cost, usual_cost (cost
    of the shortest route; of the cheapest of them if several are as short) and
    path (node ids from source to target).
    """
    spark = segments.sparkSession
    length = F.when(F.col("by_length"), F.col("length")).otherwise(F.lit(0).cast(LENGTH))
    best = F.min(F.struct("length", "cost")).alias("_best")
    (_by_both(segments, "u", "v", "length", "cost").withColumn("length", length).where("u != v")
     .groupBy("by_length", "u", "v").agg(best).select("by_length", "u", "v", "_best.*")
     .write.parquet(f"{folder}/segments"))
    steps = spark.read.parquet(f"{folder}/segments").withColumnsRenamed({"length": "_length", "cost": "_cost"})
    nodes = nodes.select("id").distinct()
    labels = _by_both(nodes, F.col("id").alias("source"), F.col("id").alias("node"), F.lit(0).cast(LENGTH).alias("length"),
                      F.lit(0.0).alias("cost"), F.lit(True).alias("better"), F.col("id").alias("before"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/round-{step}")
        labels = spark.read.parquet(f"{folder}/round-{step}")
        better = labels.where("better")
        if better.isEmpty():
            break
        tried = (better.withColumnRenamed("node", "u").join(steps, ["by_length", "u"])
                       .select("by_length", "source", F.col("v").alias("node"),
                               (F.col("length") + F.col("_length")).cast(LENGTH).alias("length"),
                               (F.col("cost") + F.col("_cost")).alias("cost"), "better", F.col("u").alias("before")))
        # A known label wins a tie, so only real improvements are extended again.
        labels = (labels.withColumn("better", F.lit(False)).unionByName(tried).groupBy("by_length", "source", "node")
                        .agg(F.min(F.struct("length", "cost", "better", "before")).alias("_best"))
                        .select("by_length", "source", "node", "_best.*"))
        step += 1
    ends = (labels.where("source != node").withColumnRenamed("node", "target")
                  .join(nodes.withColumnRenamed("id", "target"), "target", "left_semi"))
    usual = ends.where("by_length").select("source", "target", F.col("cost").alias("usual_cost"))
    found = (ends.where("not by_length").join(usual, ["source", "target"])
                 .select("source", "target", F.least("cost", "usual_cost").alias("cost"), "usual_cost"))
    return found.join(_paths(labels.where("not by_length"), ends.where("not by_length"), folder), ["source", "target"])


def _paths(labels: DataFrame, ends: DataFrame, folder: str) -> DataFrame:
    """The path of each of ``ends`` (source, target), followed back from its target node by node."""
    spark = labels.sparkSession
    before = labels.select("source", "node", "before")
    paths = ends.select("source", "target", F.col("before").alias("node"), F.array("before", "target").alias("path"))
    step = 0
    while True:
        paths.write.parquet(f"{folder}/paths-{step}")
        paths = spark.read.parquet(f"{folder}/paths-{step}")
        if paths.where("source != node").isEmpty():
            return paths.drop("node")
        # A source comes before itself, so finished paths stay as they are.
        paths = (paths.join(before, ["source", "node"])
                      .select("source", "target", F.col("before").alias("node"),
                              F.when(F.col("source") == F.col("node"), F.col("path"))
                               .otherwise(F.concat(F.array("before"), "path")).alias("path")))
        step += 1
