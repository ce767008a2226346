"""Per-avenue time-series features over the archive.

A series is one avenue's distinct readings ordered by ``(timestamp,
reading_id)``.  Lags, forward labels and as-of lookups are computed with the
sliced operators of :mod:`roadpulse.operators.ordered`: each avenue is cut
into time slices (``bucket_seconds``, one day by default) that are processed
in parallel, so the busiest avenue spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import timefeatures as T
from roadpulse.functions.congestion import JAM_AT, congestion_index, is_missing
from roadpulse.operators.graph import avenue_adjacency
from roadpulse.operators.ordered import series_lags, time_bucket, walk_slices
from roadpulse.sources import tables

SERIES_ORDER = ["timestamp", "reading_id"]
DAY = 86400


def keyed_history(spark: SparkSession, root: str, columns=None,
                  bucket_seconds: int = DAY) -> DataFrame:
    """Distinct readings that belong to a series (non-null avenue and timestamp).

    Rows carry their time slice ``_bucket`` and come hash-partitioned by
    ``(avenue, _bucket)``.  Replayed copies share avenue and timestamp, so they
    are removed inside that same shuffle: the archive is moved once for both
    the copy removal and the series windows that follow.
    """
    cols = list(columns) if columns else list(tables.HISTORY_COLUMNS)
    cols = ["reading_id", *[c for c in cols if c != "reading_id"]]
    for c in ("avenue", "timestamp"):
        if c not in cols:
            cols.append(c)
    df = (tables.read_table(spark, root, "speed_history", cols)
                .filter(F.col("avenue").isNotNull() & F.col("timestamp").isNotNull()))
    return (with_bucket(df, bucket_seconds)
            .repartition(tables.task_count(spark, root, "speed_history"), "avenue", "_bucket")
            .dropDuplicates(["avenue", "_bucket", "reading_id"]))


def with_bucket(df: DataFrame, bucket_seconds: int = DAY, seconds: str = "timestamp") -> DataFrame:
    """Add the time slice ``_bucket`` unless the rows already carry it."""
    if "_bucket" in df.columns:
        return df
    return df.withColumn("_bucket", time_bucket(F.col(seconds), bucket_seconds))


# ------------------------------------------------------------ speed lags

def add_speed_lags(df: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Append speed_lag_1, speed_lag_2 and trend (= lag 1 - lag 2) per avenue series."""
    out = series_lags(with_bucket(df, bucket_seconds), ["avenue"], SERIES_ORDER, "_bucket",
                      ["current_speed"], 2)
    return (out.withColumnRenamed("current_speed_lag_1", "speed_lag_1")
               .withColumnRenamed("current_speed_lag_2", "speed_lag_2")
               .withColumn("trend", F.col("speed_lag_1") - F.col("speed_lag_2"))
               .drop("_bucket"))


def speed_lags(spark: SparkSession, root: str, bucket_seconds: int = DAY) -> DataFrame:
    """Previous two speeds and their trend for every archived reading."""
    df = keyed_history(spark, root, ["avenue", "timestamp", "current_speed"])
    return add_speed_lags(df, bucket_seconds).select(
        "reading_id", "avenue", "current_speed", "speed_lag_1", "speed_lag_2", "trend")


def training_rows(spark: SparkSession, root: str, tz: str = "UTC",
                  bucket_seconds: int = DAY) -> DataFrame:
    """Speed-model feature rows: whole history columns plus calendar and lag features.

    Rows with a null or NaN in any column are dropped after the lags are
    taken, so each avenue loses its first two readings.
    """
    df = add_speed_lags(keyed_history(spark, root), bucket_seconds)
    df = df.withColumn("hour", T.hour_of_day("timestamp", tz)) \
           .withColumn("day_of_week", T.day_of_week("timestamp", tz))
    return df.dropna()


def gbt_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Feature table for the speed model, incomplete rows removed."""
    return training_rows(spark, root).select(
        "reading_id", "avenue", "hour", "day_of_week", "speed_lag_1", "speed_lag_2", "trend",
        "current_speed")


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Per avenue, the error of forecasting each speed by the previous one."""
    df = training_rows(spark, root)
    return (df.groupBy("avenue")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sqrt(F.avg(F.pow(F.col("current_speed") - F.col("speed_lag_1"), 2)))
                   .alias("rmse")))


def avenue_index(spark: SparkSession, root: str) -> DataFrame:
    """Avenues numbered from 0 by descending reading count, ties by name."""
    counts = (tables.speed_history(spark, root, ["avenue"])
                    .filter(F.col("avenue").isNotNull())
                    .groupBy("avenue").agg(F.count(F.lit(1)).alias("readings")))
    # One row per avenue: the ranking window runs over the (small) avenue list only.
    w = Window.orderBy(F.col("readings").desc(), F.col("avenue"))
    return counts.withColumn("avenue_index", (F.row_number().over(w) - 1).cast("int"))


def split_flag(reading_id: str = "reading_id", train_percent: int = 80) -> F.Column:
    """True for training: MD5 of the id's decimal text, first 8 hex digits, mod 100."""
    h = F.conv(F.substring(F.md5(F.col(reading_id).cast("string")), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(100)) < train_percent


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 80/20 assignment of distinct readings to training or test."""
    return (tables.read_table(spark, root, "speed_history", ["reading_id"]).distinct()
                  .select("reading_id", split_flag().alias("is_train")))


# ----------------------------------------------------- 30-minute label

def add_future_speed(df: DataFrame, horizon: float = 1800.0, tolerance: float = 600.0,
                     bucket_seconds: int = DAY, row_id: str = "reading_id") -> DataFrame:
    """Append label_speed and label_<row_id>: the avenue's first reading in
    ``[t + horizon, t + horizon + tolerance]`` (ties to the smaller ``row_id``).

    Every reading yields, in one pass, a probe at ``t + horizon`` (carrying
    the reading's own columns) and an observation at ``t``; one forward walk
    per (avenue, slice) then finds each probe's next observation.  An observation
    also goes to the slices before that it can be in range of, so each slice is
    complete in itself and the readings are moved once.
    """
    own = [c for c in df.columns if c != "_bucket"]
    shifted = F.col("timestamp") + F.lit(float(horizon))
    seen = F.struct("timestamp", row_id, "current_speed")
    types = df.select(F.col(row_id).alias("id"), seen.alias("seen")).schema
    probe = F.struct(F.lit(1).alias("_kind"), shifted.alias("_t"),
                     F.lit(None).cast(types["id"].dataType).alias("_id"),  # sorts before every id
                     time_bucket(shifted, bucket_seconds).alias("_bucket"),
                     F.lit(None).cast(types["seen"].dataType).alias("_obs"),
                     F.struct(*[F.col(c) for c in own]).alias("_row"))
    no_row = F.lit(None).cast(df.select(F.struct(*[F.col(c) for c in own]).alias("r")).schema["r"].dataType)
    # A millisecond more than the tolerance makes up for rounding at the edge of a slice.
    slices = [F.coalesce(time_bucket(t, bucket_seconds), F.lit(0).cast("long"))
              for t in (F.col("timestamp") - F.lit(tolerance + 0.001), F.col("timestamp"))]
    obs = F.transform(F.sequence(*slices), lambda b: F.struct(
        F.lit(0).alias("_kind"), F.col("timestamp").alias("_t"), F.col(row_id).alias("_id"), b.alias("_bucket"),
        seen.alias("_obs"), no_row.alias("_row")))
    u = df.select("avenue", F.inline(F.concat(F.array(probe), obs)))
    hit = walk_slices(u.repartition("avenue", "_bucket"), ["avenue"], ["_t", "_id"], "_bucket", "_next").where("_kind = 1")
    in_range = F.col("_next.timestamp") <= F.col("_t") + F.lit(float(tolerance))
    return hit.select("_row.*",
                      F.when(in_range, F.col("_next.current_speed")).alias("label_speed"),
                      F.when(in_range, F.col("_next").getField(row_id)).alias(f"label_{row_id}"))


def speed_30min_label(spark: SparkSession, root: str, tolerance: float = 600.0) -> DataFrame:
    """Each reading with the speed its avenue showed about thirty minutes later."""
    df = keyed_history(spark, root, ["avenue", "timestamp", "current_speed"])
    return (add_future_speed(df, 1800.0, tolerance)
            .select("reading_id", "avenue", T.event_timestamp("timestamp").alias("event_ts"),
                    "current_speed", "label_speed", "label_reading_id"))


def forest_training_set(spark: SparkSession, root: str, tolerance: float = 600.0,
                        tz: str = "UTC") -> DataFrame:
    """Examples for the 30-minute forecaster with complete features and label."""
    df = keyed_history(spark, root, ["avenue", "timestamp", "current_speed", "free_flow_speed"])
    df = (add_future_speed(df, 1800.0, tolerance)
          .withColumn("hour", T.hour_of_day("timestamp", tz))
          .withColumn("day_of_week", T.day_of_week("timestamp", tz)))
    complete = ~(is_missing("current_speed") | is_missing("free_flow_speed")
                 | is_missing("label_speed") | F.col("hour").isNull()
                 | F.col("day_of_week").isNull())
    return df.filter(complete).select("reading_id", "avenue", "hour", "day_of_week",
                                      "current_speed", "free_flow_speed", "label_speed")


# ------------------------------------------------------ congestion lags

def congestion_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keyed readings with a usable speed and congestion index."""
    df = keyed_history(spark, root, ["avenue", "timestamp", "current_speed", "free_flow_speed"])
    df = df.withColumn("congestion_index", congestion_index())
    return df.filter(~is_missing("current_speed") & ~is_missing("congestion_index"))


def add_congestion_lags(df: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Append lag1..lag3: the previous three indexes of the avenue, 0 where none."""
    out = series_lags(with_bucket(df, bucket_seconds), ["avenue"], SERIES_ORDER, "_bucket",
                      ["congestion_index"], 3)
    for i in (1, 2, 3):
        out = out.withColumn(f"lag{i}", F.coalesce(F.col(f"congestion_index_lag_{i}"),
                                                   F.lit(0.0))).drop(f"congestion_index_lag_{i}")
    return out.drop("_bucket")


def congestion_lags(spark: SparkSession, root: str) -> DataFrame:
    """Previous three congestion values per avenue, zero-filled."""
    return add_congestion_lags(congestion_readings(spark, root)).select(
        "reading_id", "avenue", "congestion_index", "lag1", "lag2", "lag3")


def half_hour_congestion(spark: SparkSession, root: str, span: int = 1800, bucket_seconds: int = DAY) -> DataFrame:
    """Mean congestion of each reading's avenue over the ``span`` seconds up to it, readings of the same time included.

    Besides its own time slice a reading goes to the later ones that it still counts
    in, so each slice is complete in itself and the archive is shuffled once.
    """
    df = tables.read_table(spark, root, "speed_history", ["reading_id", "avenue", "timestamp", "current_speed", "free_flow_speed"])
    df = df.withColumn("congestion_index", congestion_index()).where(
        F.col("avenue").isNotNull() & F.col("timestamp").isNotNull() & ~is_missing("current_speed") & ~is_missing("congestion_index"))
    own = time_bucket(F.col("timestamp"), bucket_seconds)
    # A millisecond more than the span makes up for rounding at the edge of a slice.
    last = time_bucket(F.col("timestamp") + F.lit(span + 0.001), bucket_seconds)
    df = (df.select("reading_id", "avenue", "timestamp", "congestion_index", own.alias("_own"), F.explode(F.sequence(own, last)).alias("_bucket"))
            .repartition("avenue", "_bucket").dropDuplicates(["avenue", "_bucket", "reading_id"]))
    window = Window.partitionBy("avenue", "_bucket").orderBy("timestamp").rangeBetween(-span, Window.currentRow)
    return (df.withColumns({"window_readings": F.count(F.lit(1)).over(window), "avg_congestion": F.avg("congestion_index").over(window)})
              .where("_own = _bucket").select("reading_id", "avenue", "window_readings", "avg_congestion"))


# ---------------------------------------------------------------- jams

def jam_runs(df: DataFrame, jam: float = JAM_AT) -> DataFrame:
    """Unbroken runs of jammed readings per avenue, however long or hot the avenue.

    ``df`` comes from :func:`congestion_readings`.  The readings of a run, and the
    clear one that ends it, share the number of clear readings before them.  That
    number is counted within each time slice and raised by the totals of the
    slices before, so no task holds a whole avenue.
    """
    df = df.withColumn("_clear", (F.col("congestion_index") < jam).cast("long"))
    before = (Window.partitionBy("avenue", "_bucket").orderBy(*SERIES_ORDER)
                    .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("avenue").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    slices = (df.groupBy("avenue", "_bucket").agg(F.sum("_clear").alias("_n"))
                .select("avenue", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")))
    run = F.col("_earlier") + F.coalesce(F.col("_within"), F.lit(0))
    jammed = F.col("_clear") == 0
    return (df.withColumn("_within", F.sum("_clear").over(before)).join(slices, ["avenue", "_bucket"])
              .groupBy("avenue", run.alias("_run"))
              .agg(F.min(F.when(jammed, F.struct("timestamp", "reading_id"))).alias("_first"),
                   F.min(F.when(~jammed, F.col("timestamp"))).alias("_end"),
                   F.count_if(jammed).alias("readings"),
                   F.max(F.when(jammed, F.col("congestion_index"))).alias("peak_congestion"))
              .where("readings > 0"))


def jam_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every jam of the archive: first reading, start, end (null while it lasts), length and peak."""
    return jam_runs(congestion_readings(spark, root)).select(
        F.col("_first.reading_id").alias("first_reading_id"), "avenue",
        T.event_timestamp("_first.timestamp").alias("started_at"),
        T.event_timestamp("_end").alias("cleared_at"), "readings", "peak_congestion")


def jam_propagation(spark: SparkSession, root: str, slot_seconds: int = 900, jam: float = JAM_AT) -> DataFrame:
    """Per link between read avenues, how often a jam is followed by one on the next avenue a slot later.

    Readings shrink to one row per avenue and slot before they meet the links.
    """
    slots = (congestion_readings(spark, root)
             .groupBy("avenue", time_bucket(F.col("timestamp"), slot_seconds).alias("slot"))
             .agg(F.max(F.col("congestion_index") >= jam).alias("jammed")))
    read = slots.select("avenue").distinct()
    links = (avenue_adjacency(tables.road_edges(spark, root, ["u", "v", "names"]))
             .join(read.withColumnRenamed("avenue", "src"), "src", "left_semi")
             .join(read.withColumnRenamed("avenue", "dst"), "dst", "left_semi"))
    now = slots.select(F.col("avenue").alias("src"), (F.col("slot") + 1).alias("slot"), F.col("jammed").alias("_src"))
    then = slots.select(F.col("avenue").alias("dst"), "slot", F.col("jammed").alias("_dst"))
    counts = (links.join(now, "src").join(then, ["dst", "slot"]).groupBy("src", "dst")
                   .agg(F.count(F.lit(1)).alias("slots"), F.count_if("_src").alias("src_jams"),
                        F.count_if("_dst").alias("dst_jams"),
                        F.count_if(F.col("_src") & F.col("_dst")).alias("followed")))
    return links.join(counts, ["src", "dst"], "left").na.fill(0).select(
        "src", "dst", "slots", "src_jams", "dst_jams", "followed")
