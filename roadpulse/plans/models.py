"""Tree models of speed: the boosted-tree speed model and the 30-minute forest.

Both are MLlib pipelines fitted on DataFrames built from the whole archive.
The training set is persisted once and reused for fitting and evaluation;
the deterministic MD5 split keeps train and test stable across reruns.
Saved models live below the shared work folder; each training run saves a
new version and loaders take the newest, so retraining replaces the model
for its users without deleting the previous one.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import timefeatures as TF
from roadpulse.plans.series import add_future_speed, forest_training_set, gbt_training_set, split_flag
from roadpulse.plans.topic import ARRIVAL_ORDER
from roadpulse.session import finish, latest_version, new_version, work_path
from roadpulse.sources import tables
from roadpulse.sources.messages import decode_readings

GBT_FEATURES = ["avenue_index", "hour", "day_of_week", "speed_lag_1", "speed_lag_2", "trend"]
FOREST_FEATURES = ["hour", "day_of_week", "current_speed", "free_flow_speed"]
REPORT_SCHEMA = T.StructType([T.StructField("split", T.StringType()),
                              T.StructField("rows", T.LongType()),
                              T.StructField("rmse", T.DoubleType()),
                              T.StructField("mean_rmse", T.DoubleType())])


def _model_path(spark: SparkSession, root: str, name: str) -> str:
    """Models of different data folders are kept apart."""
    return work_path(spark, "models", f"{name}-{crc32(root.rstrip('/').encode()):08x}")


def gbt_model_path(spark: SparkSession, root: str) -> str:
    return _model_path(spark, root, "gbt_speed")


def forest_model_path(spark: SparkSession, root: str) -> str:
    return _model_path(spark, root, "forest_speed_30min")


class Trained(NamedTuple):
    """A fitted pipeline, its scored rows and the persisted rows it was fitted on."""
    model: PipelineModel
    scored: DataFrame
    rows: DataFrame


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("is_train", split_flag("reading_id"))


def speed_pipeline(avenues: int, max_iter: int = 20, seed: int = 42) -> Pipeline:
    """Avenue index -> feature vector -> gradient-boosted trees on current_speed.

    Avenues are numbered by descending frequency (ties alphabetical); unseen
    avenues get an extra index.  ``maxBins`` covers every avenue index.
    """
    indexer = StringIndexer(inputCol="avenue", outputCol="avenue_index",
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=GBT_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="current_speed", maxIter=max_iter,
                       maxDepth=5, stepSize=0.1, lossType="squared",
                       maxBins=max(32, avenues + 1), seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt])


def forest_pipeline(num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> Pipeline:
    """Feature vector (hour, weekday, speed, free flow) -> random forest on label_speed."""
    assembler = VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label_speed",
                                   numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, forest])


def error_report(spark: SparkSession, scored: DataFrame, label: str) -> DataFrame:
    """rows, model RMSE and training-mean RMSE per split of a scored DataFrame."""
    train_mean = scored.filter("is_train").agg(F.avg(label)).first()[0]
    report = (scored.groupBy(F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
                             .alias("split"))
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse"),
                         F.sqrt(F.avg(F.pow(F.col(label) - F.lit(train_mean), 2))).alias("mean_rmse")))
    return spark.createDataFrame(report.collect(), REPORT_SCHEMA)


def _same_predictions(rows: DataFrame, a: PipelineModel, b: PipelineModel) -> bool:
    """Whether both models predict the same for every row; each row is scored by one after the other, without a join."""
    first = a.transform(rows).select(*rows.columns, F.col("prediction").alias("_first"))
    diff = b.transform(first).agg(F.max(F.abs(F.col("_first") - F.col("prediction")))).first()[0]
    return diff is None or diff == 0.0


def train_speed_model(spark: SparkSession, root: str, path: str | None = None):
    """Fit the speed model on the training split and save a new version of it.

    The training rows are persisted for fitting and scoring; the caller
    releases them (``Trained.rows.unpersist()``) when done.
    """
    # Each step of the trees runs a task per partition and merges their sums, which hold a bin for every avenue:
    # few well-filled partitions pay off.
    rows = (with_split(gbt_training_set(spark, root))
            .repartition(tables.task_count(spark, root, "speed_history", 2_000_000), "reading_id").persist(StorageLevel.MEMORY_AND_DISK))
    train = rows.filter("is_train")
    avenues = train.select("avenue").distinct().count()
    model = speed_pipeline(avenues).fit(train)
    target = new_version(path or gbt_model_path(spark, root))
    model.write().save(target)
    finish(spark, target)
    if not _same_predictions(rows, model, PipelineModel.load(target)):
        raise RuntimeError("reloaded speed model predicts differently")
    return Trained(model, model.transform(rows), rows)


def gbt_speed_training(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate and save the boosted-tree speed model; one row per split."""
    trained = train_speed_model(spark, root)
    report = error_report(spark, trained.scored, "current_speed")
    trained.rows.unpersist()
    return report


def load_model(spark: SparkSession, base: str) -> PipelineModel:
    """The newest model saved below ``base``."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no model saved below {base}")
    return PipelineModel.load(path)


def load_or_train(spark: SparkSession, base: str, train) -> PipelineModel:
    """Load the newest model below ``base``; train and save one first if there is none."""
    if latest_version(spark, base) is None:
        train()
    return load_model(spark, base)


def saved_speed_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved speed model; it is trained and saved first if there is none."""
    return load_or_train(spark, gbt_model_path(spark, root),
                         lambda: train_speed_model(spark, root).rows.unpersist())


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Held-out training-set rows scored by the saved speed model."""
    model = saved_speed_model(spark, root)
    test = with_split(gbt_training_set(spark, root)).filter(~F.col("is_train"))
    return model.transform(test).select("reading_id", "avenue", "current_speed", "prediction")


def train_forest_model(spark: SparkSession, root: str, path: str | None = None):
    """Fit the 30-minute forest on the training split and save a new version of it."""
    rows = with_split(forest_training_set(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    model = forest_pipeline().fit(rows.filter("is_train"))
    target = new_version(path or forest_model_path(spark, root))
    model.write().save(target)
    finish(spark, target)
    if not _same_predictions(rows, model, PipelineModel.load(target)):
        raise RuntimeError("reloaded forest predicts differently")
    return Trained(model, model.transform(rows), rows)


def forest_forecast_training(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate and save the 30-minute forest; one row per split."""
    trained = train_forest_model(spark, root)
    report = error_report(spark, trained.scored, "label_speed")
    trained.rows.unpersist()
    return report


def saved_forest(spark: SparkSession, root: str) -> PipelineModel:
    """The newest 30-minute forest of this data folder, trained first if there is none."""
    return load_or_train(spark, forest_model_path(spark, root),
                         lambda: train_forest_model(spark, root).rows.unpersist())


def forecast_errors(messages: DataFrame, model: PipelineModel, tz: str = "UTC") -> DataFrame:
    """Per avenue, error of the 30-minute forecast and of "speed stays as it is".

    Messages with the same bytes count once, as of their first arrival.
    """
    firsts = messages.groupBy("value").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
    readings = (decode_readings(firsts, keep=["arrival"])
                .where(F.col("avenue").isNotNull() & F.col("timestamp").isNotNull())
                .select("arrival", "avenue", "timestamp", "current_speed", "free_flow_speed"))
    checked = (add_future_speed(readings, row_id="arrival")
               .dropna(subset=["label_speed", "current_speed", "free_flow_speed"])
               .withColumn("hour", TF.hour_of_day("timestamp", tz))
               .withColumn("day_of_week", TF.day_of_week("timestamp", tz)))

    def error(guess: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("label_speed"), 2)))

    return (model.transform(checked).groupBy("avenue")
                 .agg(F.count(F.lit(1)).alias("forecasts"), error("prediction").alias("rmse"),
                      error("current_speed").alias("naive_rmse")))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How the saved forest's forecasts of the topic compare with the speeds that came true."""
    return forecast_errors(tables.traffic_messages(spark, root), saved_forest(spark, root))
