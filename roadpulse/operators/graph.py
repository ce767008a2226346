"""Road-network operators: watched-road filtering, adjacency, avenue graph, reach.

The network is two plain DataFrames, nodes and directed edges (``u -> v``,
parallel edges and self loops kept).  Traversals are expressed as repeated
equi-joins of a frontier against the edge list, with anti-joins against the
visited set, so no graph is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def named_edges(edges: DataFrame, watched: DataFrame) -> DataFrame:
    """Edges carrying at least one watched road name (exact match).

    Case, padding and Unicode form must match exactly; null or empty name
    lists never match.  The watch list is a short hand-typed list that does
    not grow with the data, so it is broadcast and the edges are filtered in
    place without a shuffle.
    """
    names = watched.select(F.col("road_name").alias("_watched")).filter(F.col("_watched") != "")
    return edges.join(F.broadcast(names), F.array_contains(F.col("names"), F.col("_watched")),
                      "left_semi")


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Distinct node ids that start or end an edge."""
    return (edges.select(F.col("u").alias("id"))
                 .union(edges.select(F.col("v").alias("id")))
                 .distinct())


def incident_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that are an endpoint of some edge in ``edges``."""
    return nodes.join(edge_endpoints(edges), nodes["osmid"] == F.col("id"), "left_semi")


def road_graph(nodes: DataFrame, edges: DataFrame):
    """(vertices(id), edges(src, dst)) of a filtered edge list."""
    vertices = incident_nodes(nodes, edges).select(F.col("osmid").alias("id"))
    links = edges.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    return vertices, links


def adjacency_list(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Successors of every node with an outgoing edge, sorted, repeats kept."""
    return (links.groupBy(F.col(src).alias("src"))
                 .agg(F.sort_array(F.collect_list(F.col(dst))).alias("neighbors")))


def edge_avenues(edges: DataFrame) -> DataFrame:
    """(u, v, avenue) per edge name, spaces turned into underscores."""
    return (edges.select("u", "v", F.explode("names").alias("_name"))
                 .filter(F.col("_name").isNotNull())
                 .select("u", "v", F.replace(F.col("_name"), F.lit(" "), F.lit("_")).alias("avenue")))


def avenue_adjacency(edges: DataFrame) -> DataFrame:
    """Directed avenue links: A -> B when an edge of A ends where an edge of B starts.

    Each side is first reduced to distinct (avenue, junction) pairs, so the
    join at a junction pairs avenues, not parallel segments.
    """
    named = edge_avenues(edges)
    ends = named.select(F.col("avenue").alias("src"), F.col("v").alias("node")).distinct()
    starts = named.select(F.col("avenue").alias("dst"), F.col("u").alias("node")).distinct()
    return (ends.join(starts, "node")
                .filter(F.col("src") != F.col("dst"))
                .select("src", "dst").distinct())


def k_hop_reach(links: DataFrame, keys: DataFrame, hops: int = 2) -> DataFrame:
    """(avenue, member, hop): members reachable from each key in at most ``hops`` steps.

    The key itself is included at hop 0; ``hop`` is the fewest steps; cycles
    and repeated links add nothing.  ``links`` is (src, dst); ``keys`` has one
    column ``avenue``.
    """
    keys = keys.select("avenue").distinct()
    visited = keys.select("avenue", F.col("avenue").alias("member"), F.lit(0).alias("hop"))
    frontier = visited.select("avenue", "member")
    links = links.select("src", "dst").distinct()
    for step in range(1, hops + 1):
        nxt = (frontier.join(links, frontier["member"] == links["src"])
                       .select("avenue", F.col("dst").alias("member")).distinct()
                       .join(visited, ["avenue", "member"], "left_anti"))
        visited = visited.unionByName(nxt.withColumn("hop", F.lit(step)))
        frontier = nxt
    return visited.withColumn("hop", F.col("hop").cast("int"))


def _rank_step(ranks: DataFrame, weights: DataFrame, damping: float) -> DataFrame:
    """Ranks after one more step; both sides meet where they lie, as a broadcast would send all ranks through the driver."""
    return (ranks.hint("merge").join(weights, "id").groupBy(F.col("dst").alias("id"))
                 .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("rank") * F.col("_w"))).alias("rank")))


def pagerank(node_ids: DataFrame, links: DataFrame, damping: float = 0.85,
             tol: float = 1e-11, max_iter: int = 500, checkpoint_every: int = 5) -> DataFrame:
    """Stationary PageRank of every node (ranks sum to 1).

    Links count with multiplicity; the rank of nodes without out-links is spread
    evenly over all nodes.  That even share is the same number for every node, so
    it only scales the ranks: the steps leave it out and the end result is divided
    by its sum.  No step needs a row that all nodes share.  Every
    ``checkpoint_every`` steps the ranks are checkpointed to the session's
    checkpoint folder (cutting lineage) and their L1 change is checked against
    ``tol``; an error is raised if it is still larger after ``max_iter`` steps.
    """
    spark = node_ids.sparkSession
    nodes = node_ids.select("id").distinct().checkpoint()
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    real = (links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_mult"))
                 .join(out_deg, "src")
                 .select(F.col("src").alias("id"), "dst", (F.col("_mult") / F.col("_deg")).alias("_w")))
    # A weight of 0 from each node to itself keeps nodes without in-links in the result.
    weights = real.unionByName(nodes.select("id", F.col("id").alias("dst"), F.lit(0.0).alias("_w")))
    # Partition count for the loop: about a million weights per partition,
    # at most the session's shuffle partitions.
    conf_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(conf_parts, -(-links.count() // 1_000_000)))
    # Weights are hash-partitioned by source like the rank vector (which the
    # aggregation by destination leaves partitioned by id), so each step's
    # join needs no shuffle of the edges: one shuffle per step, of ranks.
    weights = weights.repartition(parts, "id").sortWithinPartitions("id").checkpoint()
    ranks = previous = nodes.withColumn("rank", F.lit(1.0)).repartition(parts, "id").checkpoint()
    # Adaptive execution re-plans the whole remaining block after every stage,
    # which is quadratic in the block depth; the block's joins and
    # aggregations are uniform, so plan them once.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    total = 1.0
    try:
        for it in range(1, max_iter + 1):
            ranks = _rank_step(ranks, weights, damping)
            if it % checkpoint_every == 0 or it == max_iter:
                ranks = ranks.checkpoint()
                total, change = (ranks.join(previous.withColumnRenamed("rank", "_old"), "id")
                                      .agg(F.sum("rank"), F.sum(F.abs(F.col("rank") - F.col("_old")))).first())
                previous = ranks
                if total is None or change < tol * total:
                    break
        else:
            raise RuntimeError(f"PageRank still changes by {change / total} after {max_iter} steps")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", str(conf_parts))
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
