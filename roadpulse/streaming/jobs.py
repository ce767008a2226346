"""Structured Streaming jobs over the reading topic.

The topic is read either from Kafka or, offline, from landed Parquet files
with the same columns.  Each job has a declared schema, its own checkpoint,
and an exactly-once file sink (or ``foreachBatch`` writes keyed by batch id),
so a restart neither loses nor repeats rows.  Stateful operators keep
per-avenue state in the checkpoint and never expire it.

Every job comes as a ``start_*`` function that returns the running query
(paths and trigger are parameters) and as a ``(spark, root)`` function that
replays the landed topic to the end with an ``availableNow`` trigger and
returns the sink contents.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import timefeatures as TF
from roadpulse.functions.congestion import classify_status, congestion_index, is_missing
from roadpulse.plans import archive, models, topic
from roadpulse.operators.neighbors import even_slices, mean_latest, reach_sums
from roadpulse.operators.ordered import series_lags
from roadpulse.plans.online import reach_of
from roadpulse.session import finished_batches, fresh_path, is_folder, read_batch, read_batches, write_batch
from roadpulse.sources import tables
from roadpulse.sources.messages import (SCORING_SCHEMA, TOPIC_SCHEMA, WIRE_FIELDS,
                                        decode_readings, encode_json)

ARRIVAL = topic.ARRIVAL_ORDER
KEY = topic.MESSAGE_KEY
ARCHIVE_TRIGGER = "3 minutes"


# ------------------------------------------------------------------ source

def read_topic(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading topic as a stream with the landed-topic columns.

    ``kafka`` holds reader options (``kafka.bootstrap.servers``,
    ``subscribe``, ...); the stream starts from the earliest offset and
    tolerates data loss, as the speed layer requires.  Otherwise ``path`` is a
    folder of landed Parquet files, or one ``<name>.parquet`` file.
    """
    if kafka:
        reader = (spark.readStream.format("kafka")
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
            "topic", F.col("timestamp").alias("publish_ts"), F.col("key").alias("msg_key"),
            "value")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _topic_path(root: str) -> str:
    return tables.table_path(root, "traffic_messages")


def run_to_end(query) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception():
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by=None,
               output_mode: str = "append"):
    w = (df.writeStream.format("parquet").outputMode(output_mode)
           .option("path", path).option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def preview(df: DataFrame, rows: int = 20, trigger: dict | None = None):
    """Print a DataFrame for a person to look at: ``show`` in batch, a console sink on a stream.

    Returns the streaming query (or None in batch).
    """
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


# ------------------------------------------------------------- speed layer

ENRICHED_SCHEMA = T.StructType(
    [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
    + [T.StructField(f, T.StringType() if f in ("avenue", "coords") else T.DoubleType())
       for f in WIRE_FIELDS]
    + [T.StructField("congestion_index", T.DoubleType()), T.StructField("status", T.StringType()),
       T.StructField("event_time", T.StringType()), T.StructField("event_ts", T.TimestampType()),
       T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
       T.StructField("day", T.IntegerType())])


def enrich(stream: DataFrame, tz: str = "UTC") -> DataFrame:
    """Decode and enrich every message; nothing is dropped or deduplicated."""
    df = topic.serve(decode_readings(stream, keep=KEY), tz)
    return df.withColumn("event_ts", TF.event_timestamp("timestamp")).select(
        *[f.name for f in ENRICHED_SCHEMA.fields])


def start_speed_layer(stream: DataFrame, archive: str, serving: str, checkpoints: str,
                      archive_trigger: dict | None = None, serving_trigger: dict | None = None,
                      kafka_serving: dict | None = None):
    """Start the archive and serving sinks of the speed layer; returns both queries.

    The archive appends Parquet partitioned by year, month and day (the
    reading's own poll date, so late rows land in their own partition) on a
    3-minute trigger.  Serving publishes each row as one JSON message (null
    fields omitted) to Kafka or to a text folder.  Each sink has its own
    checkpoint and advances independently.
    """
    enriched = enrich(stream)
    archive_q = _file_sink(enriched, archive, f"{checkpoints}/archive",
                           archive_trigger or {"processingTime": ARCHIVE_TRIGGER},
                           partition_by=["year", "month", "day"])
    payload = [c for c in ENRICHED_SCHEMA.fieldNames() if c not in KEY + ["event_ts"]]
    served = enriched.select(encode_json(enriched, payload))
    writer = served.writeStream.option("checkpointLocation", f"{checkpoints}/serving")
    if serving_trigger:
        writer = writer.trigger(**serving_trigger)
    if kafka_serving:
        writer = writer.format("kafka")
        for k, v in kafka_serving.items():
            writer = writer.option(k, v)
        serving_q = writer.start()
    else:
        serving_q = writer.format("text").option("path", serving).start()
    return archive_q, serving_q


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The speed-layer archive as a batch DataFrame (partition columns typed)."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path).select(
        *[c for c in ENRICHED_SCHEMA.fieldNames() if c not in ("event_ts", "year", "month", "day")],
        "year", "month", "day", "event_ts")


def speed_layer(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the speed layer and return the archive."""
    run = fresh_path(spark, "streams", "speed_layer")
    once = {"availableNow": True}
    queries = start_speed_layer(read_topic(spark, _topic_path(root)), f"{run}/archive",
                                f"{run}/serving", f"{run}/checkpoints", once, once)
    for q in queries:
        run_to_end(q)
    return read_archive(spark, f"{run}/archive")


# ------------------------------------------------------- live forecasting

FORECAST = [*KEY, "avenue", "current_speed", "predicted_speed_30_min"]
ALERT_SCHEMA = ("msg_partition int, msg_offset bigint, avenue string, current_speed double, "
                "predicted_speed_30_min double, predicted_status string")


def forecasts(stream: DataFrame, model, tz: str = "UTC") -> DataFrame:
    """Messages with all features of the forest, and its speed in 30 minutes; the avenue may be missing."""
    df = decode_readings(stream, SCORING_SCHEMA, keep=KEY)
    df = (df.withColumn("hour", TF.hour_of_day("timestamp", tz))
            .withColumn("day_of_week", TF.day_of_week("timestamp", tz)))
    complete = ~(F.col("timestamp").isNull() | is_missing("current_speed") | is_missing("free_flow_speed"))
    return model.transform(df.filter(complete)).withColumnRenamed("prediction", "predicted_speed_30_min")


def forecast_stream(stream: DataFrame, model, tz: str = "UTC") -> DataFrame:
    """Observed speed beside the forest's 30-minute forecast for each message."""
    return forecasts(stream, model, tz).select(*FORECAST)


def start_live_forecast(stream: DataFrame, model_base: str, output: str, checkpoint: str,
                        trigger: dict | None = None):
    """Load the newest saved forest once and score the stream into an exactly-once sink."""
    model = models.load_model(stream.sparkSession, model_base)
    return _file_sink(forecast_stream(stream, model), output, checkpoint,
                      trigger or {"processingTime": "0 seconds"})


def live_speed_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the live forecaster and return its output."""
    models.saved_forest(spark, root)
    run = fresh_path(spark, "streams", "live_forecast")
    q = start_live_forecast(read_topic(spark, _topic_path(root)), models.forest_model_path(spark, root),
                            f"{run}/out", f"{run}/checkpoint", {"availableNow": True})
    run_to_end(q)
    return spark.read.parquet(f"{run}/out")


def start_forecast_alerts(stream: DataFrame, model, checkpoint: str, folder: str | None = None,
                          kafka: dict | None = None, trigger: dict | None = None):
    """Publish every forecast with the status it announces, as one JSON message each.

    Messages go to the Kafka topic that the writer options ``kafka`` name, or
    else to text files in ``folder``, which a stream can read as well.
    """
    alerts = (forecasts(stream, model)
              .withColumn("_index", congestion_index("free_flow_speed", "predicted_speed_30_min"))
              .select(*FORECAST, classify_status("_index").alias("predicted_status")))
    writer = (alerts.select(encode_json(alerts)).writeStream.option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"processingTime": "0 seconds"})))
    if kafka:
        return writer.format("kafka").options(**kafka).start()
    return writer.format("text").option("path", folder).start()


def read_alerts(messages: DataFrame) -> DataFrame:
    """Published alerts (JSON text in ``value``); one delivered again counts once."""
    return (messages.select(F.from_json(F.col("value").cast("string"), ALERT_SCHEMA).alias("_a")).select("_a.*")
                    .dropDuplicates(KEY))


def forecast_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the alert publisher and read the alerts back."""
    run = fresh_path(spark, "streams", "forecast_alerts")
    run_to_end(start_forecast_alerts(read_topic(spark, _topic_path(root)), models.saved_forest(spark, root),
                                      f"{run}/checkpoint", f"{run}/alerts", trigger={"availableNow": True}))
    return read_alerts(spark.read.text(f"{run}/alerts"))


# --------------------------------------------------------------- dashboard

RECENT_COLUMNS = ["msg_partition", "msg_offset", "publish_ts", "avenue", "coords",
                  "current_speed", "congestion_index", "status"]


def dashboard_writer(folder: str, n: int = 50, k: int = 10):
    """foreachBatch function keeping the newest ``n`` messages and their views.

    The recent set of batch ``b`` is the top ``n`` of the batch-(b-1)
    snapshot plus batch ``b``'s messages.  Every view is written under
    ``batch_id=b`` once; a retried batch keeps the snapshot that it finished before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = topic.scored_messages(batch).select(*RECENT_COLUMNS)
        candidates = topic.recent_messages(scored, n)
        if batch_id:  # only the first batch has no earlier snapshot
            candidates = candidates.unionByName(read_batch(spark, f"{folder}/recent", batch_id - 1))
        write_batch(topic.recent_messages(candidates, n), f"{folder}/recent", batch_id)
        recent = read_batch(spark, f"{folder}/recent", batch_id)
        write_batch(topic.kpis(recent), f"{folder}/kpis", batch_id)
        write_batch(topic.slowest(recent, k), f"{folder}/slowest", batch_id)
        write_batch(topic.map_columns(recent), f"{folder}/map", batch_id)

    return write


def start_live_dashboard(stream: DataFrame, folder: str, checkpoint: str, n: int = 50,
                         trigger: dict | None = None):
    """Keep the dashboard snapshots current, one set per micro-batch."""
    w = (stream.writeStream.foreachBatch(dashboard_writer(folder, n))
               .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def latest_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The newest batch's snapshot of view ``name``."""
    return read_batch(spark, f"{folder}/{name}", finished_batches(spark, f"{folder}/{name}")[-1])


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the dashboard; return the final KPIs."""
    run = fresh_path(spark, "streams", "dashboard")
    q = start_live_dashboard(read_topic(spark, _topic_path(root)), f"{run}/views",
                             f"{run}/checkpoint", trigger={"availableNow": True})
    run_to_end(q)
    return latest_snapshot(spark, f"{run}/views", "kpis").select(
        "avg_congestion", "jam_count", "latest_avenue")


# ------------------------------------------------- stateful congestion lags

SLICE_SECONDS = 3600
_FIRST = -(2 ** 63)


def continued_readings(batch: DataFrame, recent: DataFrame | None, value: str = "congestion_index", k: int = 3) -> DataFrame:
    """Readings of one micro-batch, led by the last values from before it.

    ``recent`` (avenue, recent) carries each avenue's last ``k`` values (newest
    first) from earlier batches.  They are placed before this batch's messages,
    as rows with ``_probe`` false.
    """
    readings = topic.usable_readings(batch).select(
        "avenue", value, "timestamp", *KEY, F.unix_micros("publish_ts").alias("_pos"),
        F.struct(*KEY).alias("_mid"), F.lit(True).alias("_probe"))
    if recent is not None:
        none = [F.lit(-1).alias("msg_partition"), F.lit(-1).cast("long").alias("msg_offset")]
        readings = readings.unionByName(
            recent.select("avenue", F.posexplode("recent").alias("_i", value))
                  .select("avenue", value, F.lit(None).cast("double").alias("timestamp"), *none,
                          (F.lit(_FIRST) + F.lit(k) - F.col("_i")).alias("_pos"),
                          F.struct(*none).alias("_mid"), F.lit(False).alias("_probe")))
    return readings


def with_lags(readings: DataFrame, bucket_seconds: int = SLICE_SECONDS, value: str = "congestion_index", k: int = 3) -> DataFrame:
    """Append the ``k`` values of the avenue before each reading of :func:`continued_readings`."""
    readings = readings.withColumn(
        "_bucket", F.floor(F.col("_pos") / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    return series_lags(readings.repartition("avenue", "_bucket"), ["avenue"], ["_pos", *KEY], "_bucket", [value], k)


def recent_values(lagged: DataFrame, value: str = "congestion_index", k: int = 3) -> DataFrame:
    """Each avenue's last ``k`` values after a batch, newest first."""
    values = [value, *(f"{value}_lag_{i}" for i in range(1, k))]
    return (lagged.groupBy("avenue").agg(F.max_by(F.array(*values), F.struct("_pos", *KEY)).alias("recent"))
                  .select("avenue", F.array_compact("recent").alias("recent")))


def zero_filled_lags() -> list:
    return [F.coalesce(F.col(f"congestion_index_lag_{i}"), F.lit(0.0)).alias(f"lag{i}") for i in (1, 2, 3)]


def congestion_lag_columns(lagged: DataFrame) -> DataFrame:
    return lagged.select(*KEY, "avenue", "congestion_index", *zero_filled_lags())


def lags_writer(output: str, state: str, value: str = "congestion_index", k: int = 3, result=congestion_lag_columns):
    """foreachBatch function: what ``result`` makes of readings with their lags, and the values the next batch needs.

    Both are stored once under the batch id; a retried batch keeps what it finished before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        recent = None
        if batch_id:  # only the first batch starts with nothing seen
            recent = read_batch(batch.sparkSession, state, batch_id - 1)
        lagged = with_lags(continued_readings(batch, recent, value, k), value=value, k=k).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(recent_values(lagged, value, k), state, batch_id)
        write_batch(result(lagged.where("_probe")), output, batch_id)
        lagged.unpersist()

    return write


def start_congestion_lags(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Per-avenue last three congestion values, kept beside the checkpoint across micro-batches."""
    return (stream.writeStream.foreachBatch(lags_writer(output, f"{checkpoint}/recent"))
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def stream_congestion_lags(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the stateful lag operator; return its output."""
    run = fresh_path(spark, "streams", "congestion_lags")
    q = start_congestion_lags(read_topic(spark, _topic_path(root)), f"{run}/out",
                              f"{run}/checkpoint", {"availableNow": True})
    run_to_end(q)
    return read_batches(spark, f"{run}/out").drop("batch_id")


# ------------------------------------------------------------- expected speed

def expected_speeds(lagged: DataFrame, model, tz: str = "UTC") -> DataFrame:
    """The speed that the boosted trees expect after an avenue's last two; its own speed plays no part.

    The first two messages of an avenue have no such speeds and are left out.
    """
    known = (lagged.withColumnsRenamed({f"current_speed_lag_{i}": f"speed_lag_{i}" for i in (1, 2)})
                   .where(F.col("speed_lag_2").isNotNull())
                   .withColumns({"trend": F.col("speed_lag_1") - F.col("speed_lag_2"),
                                 "hour": TF.hour_of_day("timestamp", tz), "day_of_week": TF.day_of_week("timestamp", tz)}))
    return model.transform(known).select(*KEY, "avenue", "current_speed", "speed_lag_1", "speed_lag_2",
                                         F.col("prediction").alias("expected_speed"))


def start_expected_speed(stream: DataFrame, model_base: str, output: str, checkpoint: str, trigger: dict | None = None):
    """Load the newest saved speed model once and score the stream with it.

    Each avenue's last two speeds are kept beside the checkpoint across micro-batches.
    """
    model = models.load_model(stream.sparkSession, model_base)
    writer = lags_writer(output, f"{checkpoint}/recent", "current_speed", 2, lambda lagged: expected_speeds(lagged, model))
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def live_expected_speed(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the saved speed model and return the expected speeds."""
    models.saved_speed_model(spark, root)
    run = fresh_path(spark, "streams", "expected_speed")
    run_to_end(start_expected_speed(read_topic(spark, _topic_path(root)), models.gbt_model_path(spark, root),
                                    f"{run}/out", f"{run}/checkpoint", {"availableNow": True}))
    return read_batches(spark, f"{run}/out").drop("batch_id")


# ------------------------------------------------------- congestion against usual

def against_usual(stream: DataFrame, profile: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each usable message beside the usual congestion of its avenue, weekday and hour.

    ``profile`` has the columns of the archive's hourly profile.  Where it has no
    row, the usual congestion is null and rests on 0 readings.
    """
    when = ["avenue", "day_of_week", "hour"]
    live = topic.usable_readings(stream).select(
        *KEY, "avenue", TF.day_of_week("timestamp", tz).alias("day_of_week"),
        TF.hour_of_day("timestamp", tz).alias("hour"), "congestion_index")
    usual = profile.select(*when, F.col("avg_congestion").alias("usual_congestion"),
                           F.col("readings").alias("usual_readings"))
    return live.join(usual, when, "left").select(
        *KEY, *when, "congestion_index", "usual_congestion",
        F.coalesce("usual_readings", F.lit(0).cast("long")).alias("usual_readings"))


def congestion_vs_usual(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic against the archive's hourly profile, which is computed once."""
    run = fresh_path(spark, "streams", "against_usual")
    archive.hourly_congestion_profile(spark, root).write.parquet(f"{run}/profile")
    live = against_usual(read_topic(spark, _topic_path(root)), spark.read.parquet(f"{run}/profile"))
    run_to_end(_file_sink(live, f"{run}/out", f"{run}/checkpoint", {"availableNow": True}))
    return spark.read.parquet(f"{run}/out")


# ------------------------------------------- stateful neighbour congestion

def full_reach(spark: SparkSession, root: str, hops: int = 2) -> DataFrame:
    """Reach of every named avenue of the road network, computed once."""
    from roadpulse.operators.graph import edge_avenues

    keys = edge_avenues(tables.road_edges(spark, root, ["u", "v", "names"])).select("avenue").distinct()
    return reach_of(spark, root, keys, hops)


def batch_sums(readings: DataFrame, reach: DataFrame, keep=(), probe: str | None = "_probe", rows: int = 250_000) -> DataFrame:
    """Sums and counts of latest values by hop for the readings of one micro-batch.

    The batch is cut into time slices of about ``rows`` readings.  They are read
    several times, so the caller should have persisted them.
    """
    times = readings.where("_probe").select("_pos")
    slices = -(-times.count() // rows)
    cut = even_slices(readings, times, slices, "_slice")
    return reach_sums(cut, reach, "_slice", order=["_pos", *KEY], key="_mid", probe=probe, keep=keep, tasks=slices)


def neighbor_batch(batch: DataFrame, latest: DataFrame | None, reach: DataFrame):
    """Neighbour congestion of one micro-batch and the latest values after it.

    ``latest`` (avenue, congestion_index) is the state carried in from the
    previous batch: each avenue's latest value, placed before every message
    of this batch.  Returns (results, new latest, the persisted readings behind them).
    """
    readings = topic.usable_readings(batch).select(
        "avenue", "congestion_index", "msg_partition", "msg_offset",
        F.unix_micros("publish_ts").alias("_pos"),
        F.struct("msg_partition", "msg_offset").alias("_mid"), F.lit(True).alias("_probe"))
    if latest is not None:
        carried = latest.select(
            "avenue", "congestion_index", F.lit(-1).alias("msg_partition"),
            F.lit(-1).cast("long").alias("msg_offset"), F.lit(_FIRST).alias("_pos"),
            F.struct(F.lit(-1).alias("msg_partition"), F.lit(-1).cast("long").alias("msg_offset"))
             .alias("_mid"), F.lit(False).alias("_probe"))
        readings = readings.unionByName(carried)
    # Decoding takes most of the time, and the readings are needed several times.
    readings = readings.persist(StorageLevel.MEMORY_AND_DISK)
    result = batch_sums(readings, reach).select(
        "_mid.msg_partition", "_mid.msg_offset", "avenue", mean_latest().alias("neighbor_congestion"))
    order = F.struct("_pos", "msg_partition", "msg_offset")
    new_latest = (readings.groupBy("avenue")
                          .agg(F.max_by("congestion_index", order).alias("congestion_index")))
    return result, new_latest, readings


def neighbor_writer(output: str, state: str, reach: DataFrame):
    """foreachBatch function: results and latest values stored under the batch id.

    Batch ``b`` reads the latest values saved by batch ``b - 1``; its writes
    go to ``batch_id=b`` once; a retried batch keeps what it finished before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only the first batch starts with nothing seen; state that can't be read stops the query.
        latest = read_batch(batch.sparkSession, state, batch_id - 1) if batch_id else None
        result, new_latest, held = neighbor_batch(batch, latest, reach)
        write_batch(new_latest, state, batch_id)
        write_batch(result, output, batch_id)
        held.unpersist()

    return write


def start_neighbor_congestion(stream: DataFrame, reach: DataFrame, output: str,
                              checkpoint: str, trigger: dict | None = None):
    """Neighbour congestion over the stream; latest values kept beside the checkpoint."""
    w = (stream.writeStream.foreachBatch(neighbor_writer(output, f"{checkpoint}/latest", reach))
               .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def stream_neighbor_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the neighbour operator; return its output."""
    run = fresh_path(spark, "streams", "neighbor_congestion")
    reach = full_reach(spark, root)
    q = start_neighbor_congestion(read_topic(spark, _topic_path(root)), reach, f"{run}/out",
                                  f"{run}/checkpoint", {"availableNow": True})
    run_to_end(q)
    return read_batches(spark, f"{run}/out").drop("batch_id")


# ------------------------------------------------------ online congestion model

def learner_batch(batch: DataFrame, recent: DataFrame | None, weights, reach: DataFrame,
                  scale: float = 100.0, step: float = 0.01, tz: str = "UTC",
                  bucket_seconds: int = SLICE_SECONDS):
    """Features, shadow predictions and one SGD step for one micro-batch.

    ``recent`` (avenue, recent) carries each avenue's last three congestion
    values (most recent first) from earlier batches; they are placed before
    this batch's messages, so lags and neighbour values continue across
    batches.  ``weights`` are the six weights before this batch.  Returns
    (predictions, moments row, new recent values, the persisted frames behind them).
    """
    from roadpulse.plans.online import FEATURES, SCALED

    readings = continued_readings(batch, recent).persist(StorageLevel.MEMORY_AND_DISK)
    sums = batch_sums(readings, reach, keep=["timestamp", "congestion_index", "_probe"], probe=None)
    known = sums.withColumn("neighbor_congestion", mean_latest()).select(*readings.columns, "neighbor_congestion")
    # The lags read the sums several times; predictions, moments and the next batch's values
    # all read the lags: compute each once per batch.
    known = known.persist(StorageLevel.MEMORY_AND_DISK)
    lagged = with_lags(known, bucket_seconds).persist(StorageLevel.MEMORY_AND_DISK)
    ex = TF.cyclic_hour(lagged.filter("_probe").select("*", *zero_filled_lags(), F.col("congestion_index").alias("label")),
                        "timestamp", tz)
    for c in SCALED:
        ex = ex.withColumn(c, F.col(c) / F.lit(scale))
    ex = ex.withColumn("label", F.col("label") / F.lit(scale))

    dot = sum(F.col(f) * F.lit(float(w)) for f, w in zip(FEATURES, weights))
    predictions = ex.select("_mid.msg_partition", "_mid.msg_offset", "avenue",
                            (F.lit(scale) * dot).alias("prediction"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            aggs.append(F.avg(F.col(a) * F.col(b)).alias(f"g_{i}_{j}"))
        aggs.append(F.avg(F.col(a) * F.col("label")).alias(f"b_{i}"))
    moments = ex.agg(*aggs)
    return predictions, moments, recent_values(lagged), [lagged, known, readings]


WEIGHT_SCHEMA = T.StructType([T.StructField("rows", T.LongType())]
                             + [T.StructField(f"w{i}", T.DoubleType()) for i in range(1, 7)])


def learner_writer(folder: str, state: str, reach: DataFrame, scale: float = 100.0,
                   step: float = 0.01):
    """foreachBatch function of the online learner.

    Batch ``b`` reads the recent values and weights saved by batch ``b - 1``,
    writes its shadow predictions (made with those weights), takes one
    gradient step over its rows and saves recent values and weights under
    ``batch_id=b``.  A retried batch rewrites exactly what it wrote before.
    """
    from roadpulse.plans.online import replay_weights

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recent, weights = None, [0.0] * 6
        if batch_id:  # only the first batch starts with nothing seen and zero weights
            recent = read_batch(spark, f"{state}/recent", batch_id - 1)
            before = read_batch(spark, f"{state}/weights", batch_id - 1).first()
            weights = [before[f"w{i}"] for i in range(1, 7)]
        predictions, moments, new_recent, held = learner_batch(batch, recent, weights, reach, scale,
                                                             step)
        write_batch(predictions, f"{folder}/predictions", batch_id)
        row = moments.first()
        after = weights
        if row["rows"]:
            after = replay_weights([{**row.asDict(), "batch_date": None}], step, start=weights)[0][3]
        write_batch(spark.createDataFrame([(int(row["rows"]), *map(float, after))], WEIGHT_SCHEMA), f"{state}/weights", batch_id)
        write_batch(new_recent, f"{state}/recent", batch_id)
        for rows in held:
            rows.unpersist()

    return write


def start_online_learner(stream: DataFrame, reach: DataFrame, folder: str, checkpoint: str,
                         trigger: dict | None = None):
    """Train the online congestion model on the stream, one step per micro-batch.

    The reference cadence is one micro-batch a minute (``{"processingTime":
    "60 seconds"}``).  Recent values and weights are kept beside the
    checkpoint, under each batch id.
    """
    w = (stream.writeStream.foreachBatch(learner_writer(folder, f"{checkpoint}/state", reach))
               .option("checkpointLocation", checkpoint)
               .trigger(**(trigger or {"processingTime": "60 seconds"})))
    return w.start()


def read_weights(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Weights after every micro-batch of an online learner run."""
    return read_batches(spark, f"{checkpoint}/state/weights")


def stream_online_learning(spark: SparkSession, root: str) -> DataFrame:
    """Replay the topic through the online learner; return the weights after each batch."""
    run = fresh_path(spark, "streams", "online_learner")
    q = start_online_learner(read_topic(spark, _topic_path(root)), full_reach(spark, root),
                             f"{run}/out", f"{run}/checkpoint", {"availableNow": True})
    run_to_end(q)
    return read_weights(spark, f"{run}/checkpoint").select(
        "batch_id", "rows", *[f"w{i}" for i in range(1, 7)])
