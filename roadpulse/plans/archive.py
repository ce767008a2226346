"""Batch jobs over the reading archive (``speed_history``).

Every job starts from the archive with replayed copies removed (one row per
``reading_id``), derives what it needs with native column expressions, and
aggregates with partial (map-side) aggregation, so a hot avenue never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import coords as C
from roadpulse.functions import timefeatures as T
from roadpulse.functions.congestion import (EMBOUTEILLAGE, FLUIDE, JAM_AT, MODERATE_AT, MODERE,
                                            bar_color, classify_status, congestion_index,
                                            is_missing, status_color as status_rgba)
from roadpulse.session import latest_version, new_version, work_path
from roadpulse.sources import tables
from roadpulse.sources.messages import encode_json

SCORE_COLUMNS = ["reading_id", "avenue", "timestamp", "current_speed", "free_flow_speed"]


def scored_history(spark: SparkSession, root: str, columns=SCORE_COLUMNS,
                   moderate: float = MODERATE_AT, jam: float = JAM_AT, where: Column | None = None) -> DataFrame:
    """Distinct archive readings with ``congestion_index`` and ``status``."""
    return (tables.speed_history(spark, root, columns, where)
                  .withColumn("congestion_index", congestion_index())
                  .withColumn("status", classify_status("congestion_index", moderate, jam)))


def _valid_index() -> F.Column:
    return F.when(~is_missing("congestion_index"), F.col("congestion_index"))


def keyed_history(spark: SparkSession, root: str) -> DataFrame:
    """Scored readings that have an avenue and a poll time."""
    return scored_history(spark, root, where=F.col("avenue").isNotNull() & F.col("timestamp").isNotNull())


# ---------------------------------------------------------------- per reading

def congestion_index_report(spark: SparkSession, root: str) -> DataFrame:
    """Congestion index of every distinct archived reading."""
    return (tables.speed_history(spark, root, ["current_speed", "free_flow_speed"])
                  .select("reading_id", congestion_index().alias("congestion_index")))


def classify_status_report(spark: SparkSession, root: str, moderate: float = MODERATE_AT,
                           jam: float = JAM_AT) -> DataFrame:
    """Congestion index and status label of every distinct archived reading."""
    return (tables.speed_history(spark, root, ["current_speed", "free_flow_speed"])
                  .withColumn("congestion_index", congestion_index())
                  .select("reading_id", "congestion_index",
                          classify_status("congestion_index", moderate, jam).alias("status")))


def status_color_report(spark: SparkSession, root: str) -> DataFrame:
    """Status with its map colour and bar colour for every distinct reading."""
    return (scored_history(spark, root, ["current_speed", "free_flow_speed"])
            .select("reading_id", "status", status_rgba("status").alias("color"),
                    bar_color("status").alias("bar_color")))


def event_time_report(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Poll time of each reading as 'yyyy-MM-dd HH:mm:ss' (fraction dropped)."""
    return (tables.speed_history(spark, root, ["timestamp"])
                  .select("reading_id", T.event_time_string("timestamp", tz).alias("event_time")))


def event_timestamp_report(spark: SparkSession, root: str) -> DataFrame:
    """Poll time of each reading as a timestamp, to the nearest microsecond."""
    return (tables.speed_history(spark, root, ["timestamp"])
                  .select("reading_id", T.event_timestamp("timestamp").alias("event_ts")))


def date_partitions_report(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Year, month and day of each reading's poll time (the archive partitions)."""
    df = tables.speed_history(spark, root, ["timestamp"])
    return T.date_parts(df, "timestamp", tz).select("reading_id", "year", "month", "day")


def calendar_features_report(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Hour, weekday (1 = Sunday) and weekend flag of each reading's poll time."""
    df = tables.speed_history(spark, root, ["timestamp"])
    return (T.calendar_features(df, "timestamp", tz)
             .select("reading_id", "hour", "day_of_week", "is_weekend"))


def cyclic_hour_report(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Time of day of each reading on the unit circle."""
    df = tables.speed_history(spark, root, ["timestamp"])
    return T.cyclic_hour(df, "timestamp", tz).select("reading_id", "hour_sin", "hour_cos")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct reading as one JSON message, null fields omitted."""
    df = tables.speed_history(spark, root)
    payload = [c for c in tables.HISTORY_COLUMNS if c != "reading_id"]
    return df.select("reading_id", encode_json(df, payload))


def bounding_box_readings(spark: SparkSession, root: str, lat_min: float, lat_max: float,
                          lon_min: float, lon_max: float) -> DataFrame:
    """Distinct readings whose coordinates fall inside the box, bounds included."""
    inside = (C.latitude().between(float(lat_min), float(lat_max))
              & C.longitude().between(float(lon_min), float(lon_max)))
    df = tables.speed_history(spark, root, ["avenue", "coords", "current_speed"], where=inside)
    return (C.split_coords(df)
              .select("reading_id", "avenue", "lat", "lon", "current_speed"))


# -------------------------------------------------------------- gold table

def gold_table(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """The whole archive, one row per reading, plus event_ts and calendar columns."""
    df = tables.speed_history(spark, root)
    df = df.withColumn("event_ts", T.event_timestamp("timestamp"))
    df = T.calendar_features(df, "timestamp", tz)
    return df.select(*tables.HISTORY_COLUMNS, "event_ts", "hour", "day_of_week", "is_weekend")


def write_gold(df: DataFrame, base: str) -> str:
    """Write a new version of the gold table below ``base``; returns its folder.

    Readers take the newest version (:func:`read_gold`), so a rebuild replaces
    the table for them and a rerun never duplicates rows.
    """
    target = new_version(base)
    df.write.parquet(target)
    return target


def read_gold(spark: SparkSession, base: str) -> DataFrame:
    """The current (newest) version of the gold table."""
    return spark.read.parquet(latest_version(spark, base))


def gold_analytics(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Rebuild the gold table from the whole archive and return the current version."""
    target = base or work_path(spark, "gold", "speed_gold")
    write_gold(gold_table(spark, root), target)
    return read_gold(spark, target)


# ------------------------------------------------------------ aggregations

def status_census(spark: SparkSession, root: str) -> DataFrame:
    """Readings per status, with counts of null/NaN and negative indexes."""
    df = scored_history(spark, root, ["current_speed", "free_flow_speed"])
    return (df.groupBy("status")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(is_missing("congestion_index")).alias("null_index"),
                   F.count_if(F.col("congestion_index") < 0).alias("negative_index")))


def hourly_congestion_profile(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Mean index and jam share per avenue, weekday and hour of day."""
    df = keyed_history(spark, root)
    df = df.withColumn("day_of_week", T.day_of_week("timestamp", tz)) \
           .withColumn("hour", T.hour_of_day("timestamp", tz))
    return (df.groupBy("avenue", "day_of_week", "hour")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.avg(_valid_index()).alias("avg_congestion"),
                   (F.count_if(F.col("status") == EMBOUTEILLAGE) / F.count(F.lit(1)))
                   .alias("jam_share")))


def congestion_cube(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Congestion by every choice of avenue, weekday and hour, from all three to the whole city.

    The archive is added up once, at the finest level; all other levels come from those
    sums.  ``by_<column>`` tells a subtotal from a group whose value is null.
    """
    levels = ["avenue", "day_of_week", "hour"]
    finest = (scored_history(spark, root).withColumn("day_of_week", T.day_of_week("timestamp", tz))
              .withColumn("hour", T.hour_of_day("timestamp", tz)).groupBy(*levels)
              .agg(F.count(F.lit(1)).alias("n"), F.count(_valid_index()).alias("indexes"), F.sum(_valid_index()).alias("total"),
                   F.count_if(F.col("status") == EMBOUTEILLAGE).alias("jams")))
    return (finest.cube(*levels)
            .agg(*((F.grouping(c) == 0).alias(f"by_{c}") for c in levels), F.sum("n").alias("readings"),
                 F.try_divide(F.sum("total"), F.sum("indexes")).alias("avg_congestion"), (F.sum("jams") / F.sum("n")).alias("jam_share"))
            .where("readings > 0").select(*(f"by_{c}" for c in levels), *levels, "readings", "avg_congestion", "jam_share"))


def daily_status_summary(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Readings per status and mean index, per avenue and poll date."""
    df = keyed_history(spark, root)
    df = df.withColumn("reading_date", T.calendar_date("timestamp", tz))
    return (df.groupBy("avenue", "reading_date")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(F.col("status") == FLUIDE).alias("fluide"),
                   F.count_if(F.col("status") == MODERE).alias("modere"),
                   F.count_if(F.col("status") == EMBOUTEILLAGE).alias("embouteillage"),
                   F.avg(_valid_index()).alias("avg_congestion")))


def avenue_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each avenue's latest reading (ties to the larger reading_id), scored."""
    df = keyed_history(spark, root)
    latest = F.max_by(F.struct("reading_id", "timestamp", "current_speed", "free_flow_speed",
                               "congestion_index", "status"),
                      F.struct("timestamp", "reading_id"))
    return (df.groupBy("avenue").agg(latest.alias("r"))
              .select("avenue", "r.reading_id",
                      T.event_timestamp("r.timestamp").alias("event_ts"),
                      "r.current_speed", "r.free_flow_speed", "r.congestion_index", "r.status"))


def congestion_percentiles(spark: SparkSession, root: str, accuracy: int = 10000,
                           tz: str = "UTC") -> DataFrame:
    """Approximate median and 85th percentile of the index per avenue and hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates map-side; rank error is at most ``count / accuracy``.
    """
    df = keyed_history(spark, root).withColumn("hour", T.hour_of_day("timestamp", tz))
    q = F.percentile_approx(_valid_index(), [0.5, 0.85], accuracy)
    return (df.groupBy("avenue", "hour")
              .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
              .select("avenue", "hour", "readings",
                      F.get("q", 0).alias("p50"), F.get("q", 1).alias("p85")))


def distinct_jammed_avenues(spark: SparkSession, root: str, rsd: float = 0.01,
                            tz: str = "UTC") -> DataFrame:
    """Per poll date, readings and the approximate number of distinct jammed avenues."""
    df = keyed_history(spark, root).withColumn("reading_date",
                                                        T.calendar_date("timestamp", tz))
    jammed = F.when(F.col("status") == EMBOUTEILLAGE, F.col("avenue"))
    return (df.groupBy("reading_date")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.approx_count_distinct(jammed, rsd).alias("jammed_avenues")))


def critical_zones(spark: SparkSession, root: str, size: str = "0.01") -> DataFrame:
    """Readings, mean index and jam share per grid cell of ``size`` degrees."""
    df = scored_history(spark, root, ["coords", "current_speed", "free_flow_speed"])
    df = (df.withColumn("_clat", C.grid_cell("coords", 0, size))
            .withColumn("_clon", C.grid_cell("coords", 1, size))
            .filter(F.col("_clat").isNotNull() & F.col("_clon").isNotNull()))
    step = F.lit(size).cast(C.COORD_DECIMAL)
    return (df.groupBy("_clat", "_clon")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.avg(_valid_index()).alias("avg_congestion"),
                   (F.count_if(F.col("status") == EMBOUTEILLAGE) / F.count(F.lit(1)))
                   .alias("jam_share"))
              .select((F.col("_clat") * step).cast("double").alias("cell_lat"),
                      (F.col("_clon") * step).cast("double").alias("cell_lon"),
                      "readings", "avg_congestion", "jam_share"))


def watched_axes_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Archive congestion summary for every watched road, matched by avenue spelling."""
    watched = (tables.watched_roads(spark, root)
                     .withColumn("avenue", F.replace(F.col("road_name"), F.lit(" "), F.lit("_"))))
    # Only readings of the few watched roads are shuffled to remove copies.
    df = (tables.read_table(spark, root, "speed_history", ["reading_id", "avenue", "current_speed", "free_flow_speed"])
                .join(F.broadcast(watched.select("avenue").distinct()), "avenue", "left_semi")
                .dropDuplicates(["reading_id"])
                .withColumn("congestion_index", congestion_index())
                .withColumn("status", classify_status("congestion_index")))
    per_avenue = (df.groupBy("avenue")
                    .agg(F.count(F.lit(1)).alias("readings"),
                         F.avg(_valid_index()).alias("avg_congestion"),
                         F.count_if(F.col("status") == EMBOUTEILLAGE).alias("jam_readings")))
    return (watched.join(per_avenue, "avenue", "left")
                   .select("road_name", "priority", "avenue",
                           F.coalesce("readings", F.lit(0)).alias("readings"),
                           "avg_congestion",
                           F.coalesce("jam_readings", F.lit(0)).alias("jam_readings")))
