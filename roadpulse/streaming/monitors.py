"""Live watch over the reading topic: silent avenues, checked forecasts, jams, hourly congestion, re-sent messages.

Each job is a ``foreachBatch`` function.  Its output and what it has to remember are
stored once under the batch id, so a restart or a retried batch gives the same rows,
and the result doesn't depend on how the stream is cut.  Messages are expected in
the order of their ``publish_ts``; the readings in them may be as late as they like.

Readings are first summed up by avenue and a time slot as wide as the gap that
matters.  No gap fits into a slot, so all that follows works on a few rows for each
avenue, however many readings it has.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import timefeatures as TF
from roadpulse.functions.congestion import JAM_AT, is_missing
from roadpulse.operators.ordered import time_bucket
from roadpulse.plans import models, topic
from roadpulse.plans.series import add_future_speed
from roadpulse.session import finished_batches, fresh_path, read_batch, read_batches, write_batch
from roadpulse.sources import tables
from roadpulse.sources.messages import WIRE_SCHEMA, decode_readings
from roadpulse.streaming.jobs import read_topic, run_to_end

ARRIVAL = topic.ARRIVAL_ORDER
KEY = topic.MESSAGE_KEY


def start(stream: DataFrame, writer, checkpoint: str, trigger: dict | None = None):
    """Run a ``foreachBatch`` function on the stream; returns the query."""
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def _replayed(spark: SparkSession, root: str, name: str, writer_to) -> str:
    """Replay the landed topic through ``writer_to(folder)``; returns the folder."""
    run = fresh_path(spark, "streams", name)
    stream = read_topic(spark, tables.table_path(root, "traffic_messages"))
    run_to_end(start(stream, writer_to(run), f"{run}/checkpoint", {"availableNow": True}))
    return run


def _before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What the previous batch left to remember; only the first batch starts with nothing."""
    return read_batch(spark, folder, batch_id - 1) if batch_id else None


def _with(rows: DataFrame, remembered: DataFrame | None) -> DataFrame:
    return rows if remembered is None else rows.unionByName(remembered)


# ----------------------------------------------------------------- silent avenues

def silence_writer(folder: str, limit: float = 540.0):
    """Alerts when an avenue has sent nothing for more than ``limit`` seconds, and when it is back.

    Remembers each avenue's last message and whether its silence was reported.  The row
    without an avenue holds the last of the other messages, which also move the clock.
    """
    wide = int(limit * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("publish_ts")
        seen = (decode_readings(batch, T.StructType([WIRE_SCHEMA["avenue"]]), keep=["publish_ts"])
                .groupBy("avenue", F.floor(at / F.lit(max(wide, 1))).alias("_slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
                .select("avenue", "first", "last", F.lit(False).alias("reported")))
        rows = _with(seen, _before(batch.sparkSession, f"{folder}/last", batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        clock = rows.agg(F.max("last")).first()[0]
        order = Window.partitionBy("avenue").orderBy("first", "last")
        following = rows.withColumns({"_next": F.lead("first").over(order), "_newest": F.lead("first").over(order).isNull()})
        silent = F.coalesce("_next", F.lit(clock)) - F.col("last") > wide
        alert = lambda when, at, name: F.when(when, F.struct(F.timestamp_micros(at).alias("alert_ts"), F.lit(name).alias("alert")))
        alerts = following.where(silent & F.col("avenue").isNotNull()).select("avenue", F.inline(F.array_compact(F.array(
            alert(~F.col("reported"), F.col("last") + wide, "silent"), alert(F.col("_next").isNotNull(), F.col("_next"), "back")))))
        write_batch(alerts, f"{folder}/alerts", batch_id)
        write_batch(following.where("_newest").select("avenue", F.col("last").alias("first"), "last", silent.alias("reported")),
                    f"{folder}/last", batch_id)
        rows.unpersist()

    return write


def silent_avenues(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic; every silence of an avenue and its end."""
    return read_batches(spark, f"{_replayed(spark, root, 'silent_avenues', silence_writer)}/alerts").drop("batch_id")


# --------------------------------------------------------------- checked forecasts

def forecast_check_writer(folder: str, model, max_delay: float = 3600.0, horizon: float = 1800.0, tolerance: float = 600.0,
                          tz: str = "UTC"):
    """Each forecast beside the speed that came true ``horizon`` to ``horizon + tolerance`` seconds later.

    A message takes part if it was published within ``max_delay`` seconds of its reading;
    all others go to ``untimely`` with their raw value.  A forecast is checked as soon as
    a later reading is there, and once more if an earlier one turns up, so its row in the
    newest batch counts.  Readings are remembered until no timely message can concern them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        delay = F.unix_micros("publish_ts") / 1_000_000 - F.col("timestamp")
        fields = ["avenue", "timestamp", "current_speed", "free_flow_speed"]
        # A digest stands for the bytes of a timely message, so that whole values are neither kept nor moved.
        decoded = (decode_readings(batch, keep=[*ARRIVAL, "value"])
                   .withColumn("_timely", F.coalesce(delay.between(0, max_delay), F.lit(False)))
                   .select(*ARRIVAL, *fields, "_timely", F.when(~F.col("_timely"), F.col("value")).alias("value"),
                           F.when(F.col("_timely"), F.unhex(F.sha2("value", 256))).alias("said")).persist(StorageLevel.MEMORY_AND_DISK))
        write_batch(decoded.where("not _timely").select(*ARRIVAL, "value"), f"{folder}/untimely", batch_id)

        arrival = F.struct(*ARRIVAL)
        fresh = decoded.where("_timely and avenue is not null").select(
            "said", arrival.alias("arrival"), *fields, F.lit(None).cast(decoded.select(arrival.alias("a")).schema["a"].dataType).alias("checked"))
        before = _before(batch.sparkSession, f"{folder}/readings", batch_id)
        known = _with(fresh, None if before is None else before.withColumn("said", F.unhex("said")))
        # Of messages with the same bytes the first to arrive counts.
        firsts = known.groupBy("said").agg(F.min_by(F.struct(*[c for c in known.columns if c != "said"]), "arrival").alias("r"))
        firsts = firsts.select("said", "r.*").persist(StorageLevel.MEMORY_AND_DISK)
        rows = add_future_speed(firsts, horizon, tolerance, bucket_seconds=3600, row_id="arrival").persist(StorageLevel.MEMORY_AND_DISK)

        new = rows.where(~(is_missing("label_speed") | is_missing("current_speed") | is_missing("free_flow_speed"))
                         & ~F.col("label_arrival").eqNullSafe(F.col("checked")))
        scored = model.transform(new.withColumn("hour", TF.hour_of_day("timestamp", tz)).withColumn("day_of_week", TF.day_of_week("timestamp", tz)))
        write_batch(scored.select(*(f"arrival.{c}" for c in KEY), "avenue", F.col("prediction").alias("predicted_speed_30_min"),
                                  F.col("label_speed").alias("actual_speed"), (F.col("prediction") - F.col("label_speed")).alias("error")),
                    f"{folder}/checks", batch_id)
        clock = rows.agg(F.max(F.unix_micros("arrival.publish_ts")) / 1_000_000).first()[0]
        write_batch(rows.where(F.col("timestamp") >= F.lit((clock or 0.0) - max_delay - horizon - tolerance))
                        .select(F.hex("said").alias("said"), "arrival", *fields, F.col("label_arrival").alias("checked")), f"{folder}/readings", batch_id)
        for held in (rows, firsts, decoded):
            held.unpersist()

    return write


def read_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The newest check of every forecast."""
    checks = read_batches(spark, f"{folder}/checks")
    values = [c for c in checks.columns if c not in (*KEY, "batch_id")]
    return checks.groupBy(*KEY).agg(F.max_by(F.struct(*values), "batch_id").alias("c")).select(*KEY, "c.*")


def live_forecast_check(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic; every forecast of the saved forest that a later reading settles."""
    model = models.saved_forest(spark, root)
    return read_checks(spark, _replayed(spark, root, "forecast_check", lambda folder: forecast_check_writer(folder, model)))


# --------------------------------------------------------------------------- jams

def merged_jams(parts: DataFrame, gap: float) -> DataFrame:
    """Join jams of an avenue (avenue, first, last, peak) that lie at most ``gap`` seconds apart."""
    order = Window.partitionBy("avenue").orderBy("first", "last")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first") - F.max("last").over(before) > gap, F.lit(True))
    return (parts.withColumn("_new", apart.cast("int")).withColumn("_jam", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("avenue", "_jam").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("peak").alias("peak")).drop("_jam"))


def jam_writer(folder: str, gap: float = 1800.0, jam: float = JAM_AT):
    """The list of all jams after every batch; a late reading can lengthen a jam or join two."""

    def write(batch: DataFrame, batch_id: int) -> None:
        jammed = topic.usable_readings(batch).where(F.col("congestion_index") >= jam)
        parts = (jammed.groupBy("avenue", F.floor(F.col("timestamp") / F.lit(gap)).alias("_slot"))
                       .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("congestion_index").alias("peak")).drop("_slot"))
        write_batch(merged_jams(_with(parts, _before(batch.sparkSession, f"{folder}/jams", batch_id)), gap), f"{folder}/jams", batch_id)

    return write


def read_jams(spark: SparkSession, folder: str) -> DataFrame:
    """The newest list of jams."""
    jams = read_batch(spark, f"{folder}/jams", finished_batches(spark, f"{folder}/jams")[-1])
    return jams.select("avenue", TF.event_timestamp("first").alias("started_at"), TF.event_timestamp("last").alias("last_jammed_at"),
                       F.col("peak").alias("peak_congestion"))


def live_jam_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic; every jam with its first and latest jammed reading and its peak."""
    return read_jams(spark, _replayed(spark, root, "jams", jam_writer))


# ---------------------------------------------------------------- hourly congestion

def hourly_writer(folder: str, jam: float = JAM_AT):
    """Adds each batch's share to the sums of the hours its readings were taken in."""

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = time_bucket(F.col("timestamp"), 3600)
        late = F.unix_micros("publish_ts") >= (F.col("_hour") + 1) * 3_600_000_000
        write_batch(topic.usable_readings(batch).withColumn("_hour", hour).groupBy("avenue", "_hour")
                         .agg(F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late_readings"),
                              F.count_if(F.col("congestion_index") >= jam).alias("jam_readings"), F.sum("congestion_index").alias("total")),
                    f"{folder}/hours", batch_id)

    return write


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The table as of the newest batch: the shares of all batches added up."""
    counts = ["readings", "late_readings", "jam_readings"]
    return (read_batches(spark, f"{folder}/hours").groupBy("avenue", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"))
            .agg(*(F.sum(c).alias(c) for c in counts), (F.sum("total") / F.sum("readings")).alias("avg_congestion"))
            .select("avenue", "hour_start", *counts, "avg_congestion"))


def live_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic; congestion per avenue and clock hour, late readings included."""
    return read_hours(spark, _replayed(spark, root, "hours", hourly_writer))


# ----------------------------------------------------------------- re-sent messages

def resend_writer(folder: str, window: float = 3600.0):
    """Publishes messages whose bytes weren't sent in the ``window`` seconds before.

    Remembers the last time that a value was sent, for as long as the window lasts.
    Null and empty values always pass.

    Values are compared within time slices of eight windows.  A message goes to the next
    slice as well if it still counts there, so each slice is complete in itself and the
    values are moved once.
    """
    wide = int(window * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEY, "publish_ts", "value", F.unix_micros("publish_ts").alias("_at"), F.lit(True).alias("_new"))
        telling = F.coalesce(F.length("value") > 0, F.lit(False))
        rows = _with(rows.where(telling), _before(batch.sparkSession, f"{folder}/sent", batch_id))
        own, last = (F.floor(at / F.lit(max(8 * wide, 1))) for at in (F.col("_at"), F.col("_at") + wide))
        sliced = rows.drop("publish_ts").withColumn("_slice", F.explode_outer(F.sequence(own, last)))
        before = F.lag("_at").over(Window.partitionBy("value", "_slice").orderBy("_at", *KEY))
        repeat = F.coalesce(F.col("_at") - F.col("_before") <= wide, F.lit(False))
        first = sliced.withColumn("_before", before).where(F.col("_new") & ~repeat & own.eqNullSafe(F.col("_slice")))
        write_batch(first.select(*KEY, F.timestamp_micros("_at").alias("publish_ts"), "value")
                         .unionByName(batch.where(~telling).select(*KEY, "publish_ts", "value")),
                    f"{folder}/messages", batch_id)
        clock = rows.agg(F.max("_at")).first()[0]
        newest = F.max(F.struct("_at", *KEY, "publish_ts")).alias("s")
        write_batch(rows.where(F.col("_at") >= F.lit((clock or 0) - wide)).groupBy("value").agg(newest)
                        .select(*(f"s.{c}" for c in KEY), "s.publish_ts", "value", "s._at", F.lit(False).alias("_new")),
                    f"{folder}/sent", batch_id)

    return write


def resend_filter(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic without the messages that were sent again."""
    return read_batches(spark, f"{_replayed(spark, root, 'resends', resend_writer)}/messages").drop("batch_id")
