"""Batch jobs over the raw reading topic (``traffic_messages``).

Messages are decoded with a declared schema, scored, and either kept whole
(decoding, validity), reduced to the newest ``n`` in arrival order (the
dashboard buffer, via a bounded top-N that never sorts the topic), or
windowed over arrival order with time-sliced partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import coords as C
from roadpulse.functions import timefeatures as T
from roadpulse.functions.congestion import (EMBOUTEILLAGE, bar_color, classify_status,
                                            congestion_index, is_missing, status_color)
from roadpulse.operators.ordered import rolling_sums, time_bucket
from roadpulse.session import new_version, work_path
from roadpulse.sources import tables
from roadpulse.sources.messages import WIRE_FIELDS, decode_readings, encode_json

ARRIVAL_ORDER = ["publish_ts", "msg_partition", "msg_offset"]
MESSAGE_KEY = ["msg_partition", "msg_offset"]


def scored_messages(messages: DataFrame, keep=("msg_partition", "msg_offset", "publish_ts")) -> DataFrame:
    """Decode each message and add congestion index and status."""
    df = decode_readings(messages, keep=keep)
    return (df.withColumn("congestion_index", congestion_index())
              .withColumn("status", classify_status()))


def usable_readings(messages: DataFrame) -> DataFrame:
    """Decoded, scored messages that have avenue, time, speed and index."""
    return scored_messages(messages).filter(
        F.col("avenue").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("current_speed").isNotNull() & F.col("congestion_index").isNotNull())


def recent_messages(messages: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` messages in arrival order (all of them if fewer).

    Planned as a top-N: each partition keeps its own best ``n`` rows and only
    those reach the final merge, so the topic is never sorted or moved whole.
    """
    order = [F.col(c).desc() for c in ARRIVAL_ORDER]
    return messages.orderBy(*order).limit(n)


def decode_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into the six-field wire reading."""
    msgs = tables.traffic_messages(spark, root, ["msg_partition", "msg_offset", "value"])
    return decode_readings(msgs)


def recent_readings(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest ``n`` messages, decoded and scored, as the dashboard buffers them."""
    msgs = recent_messages(tables.traffic_messages(spark, root), n)
    return (scored_messages(msgs)
            .select("msg_partition", "msg_offset", "publish_ts", "avenue", "coords",
                    "current_speed", "congestion_index", "status"))


def kpis(recent: DataFrame) -> DataFrame:
    """Mean index, jam count and latest avenue over a scored recent set (one row)."""
    valid = F.when(~is_missing("congestion_index"), F.col("congestion_index"))
    latest = F.max_by(F.col("avenue"), F.struct(*ARRIVAL_ORDER))
    return (recent.agg(F.avg(valid).alias("avg_congestion"),
                       F.count_if(F.col("status") == EMBOUTEILLAGE).alias("jam_count"),
                       latest.alias("latest_avenue"))
                  .select("avg_congestion",
                          F.when(F.col("avg_congestion").isNotNull(),
                                 F.format_string("%.1f%%", F.col("avg_congestion"))
                                 ).alias("avg_label"),
                          "jam_count", "latest_avenue"))


def dashboard_kpis(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Headline numbers over the newest ``n`` messages."""
    return kpis(recent_readings(spark, root, n))


def slowest(recent: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest speeds of a scored recent set; nulls last, ties by arrival."""
    order = [F.col("current_speed").asc_nulls_last(), *[F.col(c) for c in ARRIVAL_ORDER]]
    top = recent.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "avenue", "current_speed", "status",
                         bar_color("status").alias("bar_color"))


def slowest_readings(spark: SparkSession, root: str, n: int = 50, k: int = 10) -> DataFrame:
    """Ten slowest readings among the newest fifty messages, ranked."""
    return slowest(recent_readings(spark, root, n), k)


def map_columns(recent: DataFrame, scale: float = 50.0) -> DataFrame:
    """Map layer columns for a scored recent set: position, height, colour, tooltip."""
    idx_text = F.when(F.col("congestion_index").isNull(), F.lit("null")).otherwise(
        F.col("congestion_index").cast("string"))
    return (C.split_coords(recent)
            .select("msg_partition", "msg_offset", "avenue", "lat", "lon",
                    (F.col("congestion_index") * F.lit(float(scale))).alias("elevation"),
                    status_color("status").alias("color"),
                    F.concat(F.coalesce(F.col("avenue"), F.lit("")), F.lit(": "), idx_text,
                             F.lit("%")).alias("tooltip")))


def map_layer(spark: SparkSession, root: str, n: int = 50, scale: float = 50.0) -> DataFrame:
    """Map columns for the newest ``n`` messages."""
    return map_columns(recent_readings(spark, root, n), scale)


def rolling_kpis(spark: SparkSession, root: str, n: int = 50,
                 bucket_seconds: int = 3600) -> DataFrame:
    """KPIs after every message over it and the ``n - 1`` messages before it.

    Arrival order is global, so the topic is cut into time slices of
    ``bucket_seconds`` by publish time; each slice is windowed in its own
    task and its first rows borrow the tail of the slices before it.
    """
    msgs = tables.traffic_messages(spark, root)
    df = scored_messages(msgs)
    valid = ~is_missing("congestion_index")
    df = (df.select(*ARRIVAL_ORDER,
                    F.when(valid, F.col("congestion_index")).otherwise(F.lit(0.0)).alias("idx"),
                    valid.cast("long").alias("idx_n"),
                    (F.col("status") == EMBOUTEILLAGE).cast("long").alias("jam"))
            .withColumn("_bucket", time_bucket(F.unix_micros("publish_ts") / 1_000_000,
                                               bucket_seconds)))
    out = rolling_sums(df, [], ARRIVAL_ORDER, "_bucket", ["idx", "idx_n", "jam"], n)
    return out.select("msg_partition", "msg_offset", "window_rows",
                      F.when(F.col("idx_n_sum") > 0, F.col("idx_sum") / F.col("idx_n_sum"))
                      .alias("avg_congestion"),
                      F.col("jam_sum").cast("int").alias("jam_count"))


# --------------------------------------------------------------- archive audit

def differing_counts(sent: DataFrame, kept: DataFrame) -> DataFrame:
    """Readings that ``sent`` and ``kept`` don't hold equally often, with both counts.

    Both sides are added up in one aggregation, in which null equals null and NaN
    equals NaN; copies shrink before they are shuffled.
    """
    count = lambda side: F.count_if(F.col("_kept") == side)
    both = sent.select(*WIRE_FIELDS, F.lit(False).alias("_kept")).unionAll(kept.select(*WIRE_FIELDS, F.lit(True)))
    return (both.groupBy(*WIRE_FIELDS).agg(count(False).alias("in_topic"), count(True).alias("in_archive"))
                .where("in_topic <> in_archive"))


def topic_archive_audit(spark: SparkSession, root: str) -> DataFrame:
    """Readings that the archive of the topic lost or holds too often."""
    sent = decode_readings(tables.traffic_messages(spark, root, ["value"]), keep=())
    return differing_counts(sent, tables.read_table(spark, root, "topic_archive", list(WIRE_FIELDS)))


# --------------------------------------------------------------- validity

# Validity rules in the order they are checked: (name, column name, test).
VALIDITY_RULES = (
    ("missing_avenue", "avenue", "null"),
    ("missing_timestamp", "timestamp", "null"),
    ("missing_current_speed", "current_speed", "null"),
    ("missing_free_flow_speed", "free_flow_speed", "null"),
    ("negative_current_speed", "current_speed", "negative"),
    ("non_positive_free_flow_speed", "free_flow_speed", "non_positive"),
)


def _broken(column: str, test: str) -> F.Column:
    c = F.col(column)
    return {"null": c.isNull(), "negative": c < 0, "non_positive": c <= 0}[test]


def first_failed_rule() -> F.Column:
    """Name of the first validity rule a decoded reading breaks, null if none."""
    expr = F.lit(None).cast("string")
    for name, column, test in reversed(VALIDITY_RULES):
        expr = F.when(_broken(column, test), F.lit(name)).otherwise(expr)
    return expr


def split_valid(messages: DataFrame):
    """Split messages into (scored valid readings, quarantined raw messages)."""
    decoded = decode_readings(messages, keep=(*MESSAGE_KEY, "value")) \
                      .withColumn("failed_rule", first_failed_rule())
    valid = (decoded.filter(F.col("failed_rule").isNull())
                    .drop("value", "failed_rule")
                    .withColumn("congestion_index", congestion_index())
                    .withColumn("status", classify_status()))
    invalid = decoded.filter(F.col("failed_rule").isNotNull()) \
                     .select(*MESSAGE_KEY, "value", "failed_rule")
    return valid, invalid


def valid_readings(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Scorable decoded readings; the rest is written to a quarantine folder."""
    msgs = tables.traffic_messages(spark, root, ["msg_partition", "msg_offset", "value"])
    valid, invalid = split_valid(msgs)
    invalid.write.parquet(new_version(quarantine or work_path(spark, "quarantine", "readings")))
    return valid


# ------------------------------------------------------- served messages

def serve(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Enrich decoded readings as the speed layer serves them (no rows dropped)."""
    df = (df.withColumn("congestion_index", congestion_index())
            .withColumn("status", classify_status())
            .withColumn("event_time", T.event_time_string("timestamp", tz)))
    return T.date_parts(df, "timestamp", tz)


def decode_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Serve every message as JSON, parse it back, keep the learner's four fields.

    A message missing any of avenue, time, index or speed is dropped.
    """
    from roadpulse.sources.messages import SERVED_SCHEMA

    msgs = tables.traffic_messages(spark, root, ["msg_partition", "msg_offset", "value"])
    served = serve(decode_readings(msgs))
    payload = [f.name for f in SERVED_SCHEMA.fields]
    wire = served.select(*MESSAGE_KEY, encode_json(served, payload))
    back = decode_readings(wire.withColumn("value", F.col("value").cast("binary")), SERVED_SCHEMA)
    return (back.dropna(subset=["avenue", "timestamp", "congestion_index", "current_speed"])
                .select(*MESSAGE_KEY, "avenue", T.event_timestamp("timestamp").alias("event_ts"),
                        "congestion_index", "current_speed"))
