"""Online congestion model: neighbour features and replayed linear SGD.

For every reading, the neighbour feature averages the latest congestion of
each avenue within two steps on the avenue graph, as known strictly before
the reading.  Time slices with about as many readings each are worked on side
by side, and every reading is sent once (:mod:`roadpulse.operators.neighbors`).

The linear model takes one gradient step per daily batch.  Each step only
needs the batch's ``mean(x x^T)`` and ``mean(x y)``, which one distributed
aggregation computes for all days at once; the driver folds those few
numbers per day into the weight sequence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import timefeatures as TF
from roadpulse.operators import graph as G
from roadpulse.operators.neighbors import even_slices, mean_latest, reach_sums
from roadpulse.operators.ordered import series_lags
from roadpulse.plans.series import DAY, SERIES_ORDER, congestion_readings, with_bucket
from roadpulse.session import work_root
from roadpulse.sources import tables

FEATURES = ["lag1", "lag2", "lag3", "neighbor_congestion", "hour_sin", "hour_cos"]
SCALED = FEATURES[:4]
STEP = 0.01
SCALE = 100.0


def reach_of(spark: SparkSession, root: str, keys: DataFrame, hops: int = 2) -> DataFrame:
    """(avenue, member, hop) on the avenue graph of the road network.

    The avenue graph and the reach are small (they grow with the road
    network, not with readings) and each is used several times, so each is
    checkpointed once.
    """
    work_root(spark)
    links = G.avenue_adjacency(tables.road_edges(spark, root, ["u", "v", "names"])).checkpoint()
    return G.k_hop_reach(links, keys.select("avenue").distinct(), hops).checkpoint()


def fanned_tasks(spark: SparkSession, root: str, reach: DataFrame, rows: int = 8_000_000) -> int:
    """How many tasks share the archive's readings so that none looks up much more than ``rows`` latest values.

    A reading needs the values of all avenues in its reach, so a task's
    share of the archive is smaller by their number.
    """
    read = reach.select("avenue").distinct()
    targets = reach.join(read.withColumnRenamed("avenue", "member"), "member", "left_semi").count()
    fan = 1 + targets // max(1, read.count())
    return tables.task_count(spark, root, "speed_history", max(1, rows // fan))


def archive_sums(spark: SparkSession, root: str, readings: DataFrame, keep=()) -> DataFrame:
    """Sums and counts of latest values by hop for every reading of the archive.

    A time slice holds half a million readings at most, fewer where each has many neighbours.
    """
    reach = reach_of(spark, root, readings)
    slices = max(fanned_tasks(spark, root, reach), tables.task_count(spark, root, "speed_history", 500_000))
    cut = even_slices(readings, tables.read_table(spark, root, "speed_history", ["timestamp"]), slices, "_slice")
    return reach_sums(cut, reach, "_slice", keep=keep, tasks=slices)


def _bucketed(readings: DataFrame, bucket_seconds: int) -> DataFrame:
    cols = ["reading_id", "avenue", "timestamp", "congestion_index"]
    if "_bucket" in readings.columns:
        cols.append("_bucket")
    return with_bucket(readings.select(*cols), bucket_seconds)


def add_neighbor_congestion(readings: DataFrame, reach: DataFrame,
                            bucket_seconds: int = DAY) -> DataFrame:
    """(reading_id, neighbor_congestion): mean latest index over the reach.

    Members not yet seen are skipped, except the reading's own avenue,
    which counts as 0 until it has been seen.
    """
    sums = reach_sums(_bucketed(readings, bucket_seconds), reach, "_bucket")
    return sums.select("reading_id", mean_latest().alias("neighbor_congestion"))


def neighbor_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Mean latest congestion of each reading's two-hop road neighbourhood."""
    sums = archive_sums(spark, root, congestion_readings(spark, root))
    return sums.select("reading_id", "avenue", mean_latest().alias("neighbor_congestion"))


def hop_split_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour congestion split into one-hop and two-hop rings."""
    sums = archive_sums(spark, root, congestion_readings(spark, root))

    def ring(h):
        return F.when(F.col(f"seen_{h}") > 0, F.col(f"sum_{h}") / F.col(f"seen_{h}"))

    return sums.select("reading_id", ring(1).alias("hop1_congestion"),
                       ring(2).alias("hop2_congestion"))


def examples(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Labelled examples: three lags, neighbour congestion, cyclic hour."""
    sums = archive_sums(spark, root, congestion_readings(spark, root), keep=["congestion_index"])
    known = with_bucket(sums.withColumn("neighbor_congestion", mean_latest())
                            .select("reading_id", "avenue", "timestamp", "congestion_index", "neighbor_congestion"))
    # One shuffle by (avenue, day) feeds the lags and what each day carries over from those before.
    known = known.repartition(tables.task_count(spark, root, "speed_history"), "avenue", "_bucket")
    df = series_lags(known, ["avenue"], SERIES_ORDER, "_bucket", ["congestion_index"], 3)
    df = df.withColumns({f"lag{i}": F.coalesce(F.col(f"congestion_index_lag_{i}"), F.lit(0.0)) for i in (1, 2, 3)})
    df = TF.cyclic_hour(df, "timestamp", tz)
    return df.select("reading_id", "avenue", "timestamp", TF.event_timestamp("timestamp").alias("event_ts"),
                     F.col("congestion_index").alias("label"), *FEATURES)


def online_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples for the online congestion model."""
    return examples(spark, root).drop("timestamp")


def _scaled(df: DataFrame, scale: float) -> DataFrame:
    for c in SCALED:
        df = df.withColumn(c, F.col(c) / F.lit(scale))
    return df.withColumn("label", F.col("label") / F.lit(scale))


def batch_moments(df: DataFrame) -> DataFrame:
    """Per batch: row count, mean(x x^T) (36 terms) and mean(x y) (6 terms)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            aggs.append(F.avg(F.col(a) * F.col(b)).alias(f"g_{i}_{j}"))
        aggs.append(F.avg(F.col(a) * F.col("label")).alias(f"b_{i}"))
    return df.groupBy("batch_date").agg(*aggs)


def replay_weights(moments, step: float = STEP, start=None):
    """Fold per-batch moments into weights: ``w <- w - step (G w - b)`` per batch.

    ``moments`` are rows ordered by batch_date.  Returns a list of
    ``(batch_date, rows, weights_before, weights_after)``.
    """
    k = len(FEATURES)
    w = np.zeros(k) if start is None else np.asarray(start, dtype=float)
    out = []
    for r in moments:
        g = np.array([[r[f"g_{i}_{j}"] for j in range(k)] for i in range(k)])
        b = np.array([r[f"b_{i}"] for i in range(k)])
        new = w - step * (g @ w - b)
        out.append((r["batch_date"], r["rows"], w.tolist(), new.tolist()))
        w = new
    return out


def _weights_frame(spark: SparkSession, folded) -> DataFrame:
    schema = T.StructType([T.StructField("batch_date", T.DateType()),
                           T.StructField("rows", T.LongType())]
                          + [T.StructField(f"b{i + 1}", T.DoubleType()) for i in range(6)]
                          + [T.StructField(f"w{i + 1}", T.DoubleType()) for i in range(6)])
    rows = [(d, int(n), *map(float, before), *map(float, after)) for d, n, before, after in folded]
    return spark.createDataFrame(rows, schema)


def sgd_replay(spark: SparkSession, root: str, scale: float = SCALE, step: float = STEP,
               tz: str = "UTC"):
    """(scaled examples with batch_date, weights per batch before and after its step)."""
    ex = _scaled(examples(spark, root, tz), scale) \
        .withColumn("batch_date", TF.calendar_date("timestamp", tz))
    work_root(spark)  # checkpoints go below the shared work folder
    ex = ex.checkpoint()
    moments = batch_moments(ex).orderBy("batch_date").collect()
    return ex, _weights_frame(spark, replay_weights(moments, step))


def online_sgd_replay(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the online linear model after each daily batch."""
    _, weights = sgd_replay(spark, root)
    return weights.select("batch_date", "rows", *[f"w{i}" for i in range(1, 7)])


def shadow_predictions(spark: SparkSession, root: str, scale: float = SCALE) -> DataFrame:
    """Each example's prediction with the weights as they stood before its batch."""
    ex, weights = sgd_replay(spark, root, scale)
    # One row per day: a small table, broadcast to the examples.
    dot = sum(F.col(f) * F.col(f"b{i + 1}") for i, f in enumerate(FEATURES))
    return (ex.join(F.broadcast(weights.select("batch_date", *[f"b{i}" for i in range(1, 7)])),
                    "batch_date")
              .select("reading_id", "batch_date", (F.lit(scale) * dot).alias("prediction")))


# Alpha of the predicted ("ghost") map columns, drawn over the observed ones.
GHOST_ALPHA = 80


def predicted_map_layer(spark: SparkSession, root: str, scale: float = SCALE,
                        elevation_scale: float = 50.0) -> DataFrame:
    """Map columns of each avenue's latest reading: observed and predicted congestion.

    The observed column is the reading's congestion index; the translucent
    "ghost" column is the online model's shadow prediction for it, made with
    the weights from before its day's step.  Heights are the index times
    ``elevation_scale``; colours follow the status of each value.
    """
    from roadpulse.functions.congestion import classify_status, status_color
    from roadpulse.functions.coords import split_coords

    ex, weights = sgd_replay(spark, root, scale)
    dot = sum(F.col(f) * F.col(f"b{i + 1}") for i, f in enumerate(FEATURES))
    # One row per day in the weights table.
    scored = (ex.join(F.broadcast(weights.select("batch_date", *[f"b{i}" for i in range(1, 7)])),
                      "batch_date")
                .select("reading_id", "avenue", "timestamp",
                        (F.col("label") * F.lit(scale)).alias("congestion_index"),
                        (F.lit(scale) * dot).alias("predicted_congestion")))
    latest = (scored.groupBy("avenue")
                    .agg(F.max_by(F.struct("reading_id", "congestion_index", "predicted_congestion"),
                                  F.struct("timestamp", "reading_id")).alias("r"))
                    .select("avenue", "r.*"))
    coords = tables.speed_history(spark, root, ["coords"]).join(latest.select("reading_id"),
                                                                "reading_id", "left_semi")
    df = split_coords(latest.join(coords, "reading_id"))
    ghost = status_color(classify_status("predicted_congestion"))
    return df.select(
        "avenue", "reading_id", "lat", "lon", "congestion_index", "predicted_congestion",
        (F.col("congestion_index") * F.lit(elevation_scale)).alias("elevation"),
        (F.col("predicted_congestion") * F.lit(elevation_scale)).alias("predicted_elevation"),
        status_color(classify_status("congestion_index")).alias("color"),
        F.concat(F.slice(ghost, 1, 3), F.array(F.lit(GHOST_ALPHA))).alias("predicted_color"))
