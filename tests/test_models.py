"""Model invariants: finite predictions, a reloaded model agrees, models beat the mean."""

import math

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import models, series
from roadpulse.sources import tables


@pytest.fixture(scope="module")
def root():
    from conftest import scale_dir

    return scale_dir("sf0.01")


def test_speed_model(spark, root, tmp_path):
    path = str(tmp_path / "gbt")
    model, scored, _ = models.train_speed_model(spark, root, path)
    report = {r.split: r for r in models.error_report(spark, scored, "current_speed").collect()}
    assert set(report) == {"train", "test"}
    assert math.isfinite(report["test"].rmse) and report["test"].rmse < report["test"].mean_rmse
    assert scored.filter(~F.isnan("prediction") & F.col("prediction").isNotNull()).count() == scored.count()
    again = models.load_model(spark, path).transform(scored.drop("prediction", "features", "avenue_index"))
    diff = (scored.select("reading_id", F.col("prediction").alias("a"))
                  .join(again.select("reading_id", F.col("prediction").alias("b")), "reading_id")
                  .agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0])
    assert diff == 0.0


def test_speed_model_features_in_order(spark, root):
    stages = models.speed_pipeline(avenues=40).getStages()
    assert stages[1].getInputCols() == ["avenue_index", "hour", "day_of_week", "speed_lag_1",
                                        "speed_lag_2", "trend"]
    assert stages[2].getMaxBins() == 41 and stages[2].getMaxIter() == 20
    assert stages[0].getHandleInvalid() == "keep"


def test_forest_model(spark, root, tmp_path):
    path = str(tmp_path / "forest")
    _, scored, _ = models.train_forest_model(spark, root, path)
    report = {r.split: r for r in models.error_report(spark, scored, "label_speed").collect()}
    assert report["test"].rmse < report["test"].mean_rmse
    assert report["train"].rows + report["test"].rows == series.forest_training_set(spark, root).count()


def test_split_is_stable_and_close_to_eighty_percent(spark, root):
    a = series.train_test_split(spark, root)
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.75 < share < 0.85
    assert a.exceptAll(series.train_test_split(spark, root)).count() == 0


class SameSpeed:
    """Stands in for a trained model: forecasts the current speed plus one."""

    def transform(self, df):
        return df.withColumn("prediction", F.col("current_speed") + 1)


def test_forecast_errors_use_the_first_message_in_range(spark):
    # Made-up readings of one avenue: time in seconds, speed.
    rows = [(0, 0.0, 30), (1, 1799.0, 99), (2, 1800.0, 33), (3, 1800.0, 50), (4, 4201.0, 10)]
    messages = spark.createDataFrame(rows, "msg_offset long, timestamp double, current_speed int").select(
        F.lit(0).alias("msg_partition"), "msg_offset", F.timestamp_seconds("msg_offset").alias("publish_ts"),
        F.to_json(F.struct(F.lit("Rue_A").alias("avenue"), "timestamp", "current_speed",
                           F.lit(40).alias("free_flow_speed"))).cast("binary").alias("value"))
    again = messages.withColumn("msg_offset", F.col("msg_offset") + 100)
    for sent in (messages, messages.union(again)):
        got = models.forecast_errors(sent, SameSpeed()).collect()
        # Only the first reading has a successor 30 to 40 minutes later: 33, the earlier of the two at 1800 s.
        assert [(r.avenue, r.forecasts, r.rmse, r.naive_rmse) for r in got] == [("Rue_A", 1, 2.0, 3.0)]


def test_trees_grow_on_few_well_filled_partitions(spark, small_root):
    tasks = tables.task_count(spark, small_root, "speed_history")
    trained = models.train_speed_model(spark, small_root)
    assert trained.rows.rdd.getNumPartitions() == tasks
    trained.rows.unpersist()


def test_models_are_compared_row_by_row_even_where_ids_repeat(spark):
    rows = spark.createDataFrame([(1, 8, 1, float(v), 50.0, v + 1.0) for v in range(40)],
                                 "reading_id long, hour int, day_of_week int, current_speed double, free_flow_speed double, label_speed double")
    one, other = (models.forest_pipeline(num_trees=n).fit(rows) for n in (2, 3))
    assert models._same_predictions(rows, one, one)
    assert not models._same_predictions(rows, one, other)
