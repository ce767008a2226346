"""Jobs over raw provider responses (``poll_responses``) and monitored points.

The provider answers each point poll with a JSON body holding
``flowSegmentData``.  These jobs keep the successful polls, extract the three
numbers the pipeline uses, label each reply with its monitored point and
publish wire readings as JSON messages for the speed layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import coords as C
from roadpulse.functions import timefeatures as TF
from roadpulse.session import new_version, work_path
from roadpulse.sources import tables
from roadpulse.sources.messages import WIRE_FIELDS, complete_json, encode_json, sole_value

# The part of a provider body that the pipeline reads.
BODY_SCHEMA = T.StructType([
    T.StructField("flowSegmentData", T.StructType([
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("freeFlowSpeed", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
    ])),
])


def poll_succeeded(status: str = "http_status", body: str = "body") -> Column:
    """A poll succeeds when its status is 200 and its body parses as JSON."""
    parses = F.exists(F.array(complete_json(F.col(body), T.VariantType())), lambda p: sole_value(p).isNotNull())
    return F.coalesce((F.col(status) == 200) & parses, F.lit(False))


FLOW_FIELDS = T.StructType([T.StructField("current_speed", T.DoubleType()),
                            T.StructField("free_flow_speed", T.DoubleType()),
                            T.StructField("confidence", T.DoubleType())])


def flow_fields(body: str = "body") -> Column:
    """Generator of current_speed, free_flow_speed and confidence from a provider body.

    The body is parsed once; ``inline`` over a one-element array keeps the
    optimizer from copying the parser into each field or pushed-down filter.
    """
    def fields(parsed: Column) -> Column:
        flow = sole_value(parsed)["flowSegmentData"]
        return F.struct(*[flow[name].alias(f.name) for name, f in zip(BODY_SCHEMA[0].dataType.names, FLOW_FIELDS)])

    return F.inline(F.transform(F.array(complete_json(F.col(body), BODY_SCHEMA)), fields))


def drop_failed_polls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct successful responses with their point, fetch time and body."""
    return (tables.poll_responses(spark, root, where=poll_succeeded())
                  .select("response_id", "point_id", "fetched_at", "body"))


def normalize_responses(spark: SparkSession, root: str) -> DataFrame:
    """Speed fields of every distinct response; failed or empty bodies give nulls."""
    return (tables.poll_responses(spark, root)
                  .select("response_id", "point_id", "http_status",
                          F.col("fetched_at").alias("timestamp"), flow_fields()))


def attach_points(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct response of a known point, labelled with its avenue and coords."""
    points = tables.road_points(spark, root, ["point_id", "avenue", "coords"])
    return (tables.poll_responses(spark, root, ["point_id"])
                  .join(points, "point_id")
                  .select("response_id", "point_id", "avenue", "coords"))


def poll_health(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Polls, successes, quota refusals and failures per point and fetch date."""
    df = (tables.poll_responses(spark, root)
                .withColumn("poll_date", TF.calendar_date("fetched_at", tz))
                .withColumn("_ok", poll_succeeded()))
    return (df.groupBy("point_id", "poll_date")
              .agg(F.count(F.lit(1)).alias("polls"),
                   F.count_if("_ok").alias("ok_polls"),
                   F.count_if(F.col("http_status") == 429).alias("quota_errors"))
              .withColumn("failed", F.col("polls") - F.col("ok_polls")))


def wire_readings(responses: DataFrame, points: DataFrame) -> DataFrame:
    """Successful responses of known points as wire readings (keyed by response_id)."""
    ok = responses.filter(poll_succeeded())
    return (ok.join(points.select("point_id", "avenue", "coords"), "point_id")
              .select("response_id", "avenue", "coords", F.col("fetched_at").alias("timestamp"),
                      flow_fields()))


def publish_readings(readings: DataFrame, path: str) -> None:
    """Write one JSON message per reading (null fields omitted) as text files.

    A file-stream reader (``readStream.text``) or a topic bridge can consume
    the folder; ``response_id`` makes each message traceable to its reply.
    """
    readings.select(encode_json(readings, ["response_id", *WIRE_FIELDS])).write.text(path)


def poll_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn successful polls of monitored points into wire readings and publish them."""
    points = tables.road_points(spark, root, ["point_id", "avenue", "coords"])
    readings = wire_readings(tables.poll_responses(spark, root, where=poll_succeeded()), points)
    publish_readings(readings, new_version(target or work_path(spark, "published", "readings")))
    return readings


def split_coords(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude of every monitored point, tolerating bad text."""
    return C.split_coords(tables.road_points(spark, root, ["point_id", "coords"])) \
            .select("point_id", "lat", "lon")
