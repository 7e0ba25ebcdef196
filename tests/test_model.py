"""Laws of the duration-model jobs whose results are not fixed by SQL."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from ridewise.operators import training as TR
from ridewise.plans import model


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def test_split_covers_every_row_once(spark, data_dir):
    sides = {r["side"]: r["rows"] for r in model.train_validation_split(spark, data_dir).collect()}
    n = model.model_features(spark, data_dir).count()
    assert set(sides) == {"train", "validation"}
    assert sides["train"] + sides["validation"] == n
    assert abs(sides["train"] / n - 0.8) <= 4 * math.sqrt(0.16 / n)


@pytest.mark.parametrize("job", ["train_duration_model", "train_linear_duration_model",
                                 "train_tree_duration_model"])
def test_hold_out_errors(spark, data_dir, tmp_path, job):
    row = getattr(model, job)(spark, data_dir, str(tmp_path / job)).first()
    assert row["n_train"] + row["n_validation"] == model.model_features(spark, data_dir).count()
    assert 0 <= row["mae"] <= row["rmse"]
    assert row["r2"] <= 1
    # Saving again overwrites the earlier models.
    again = getattr(model, job)(spark, data_dir, str(tmp_path / job)).first()
    assert again == row


def test_scores_in_label_range_and_stable_after_reload(spark, data_dir, tmp_path):
    directory = str(tmp_path / "forest")
    model.train_duration_model(spark, data_dir, directory)
    scored = model.score_trip_history(spark, data_dir, directory)
    assert scored.columns == ["features", "duration", "prediction"]
    assert scored.count() == model.model_features(spark, data_dir).count()
    low, high = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert 500 <= low <= high <= 2500
    again = model.score_trip_history(spark, data_dir, directory)
    assert sorted(r["prediction"] for r in scored.collect()) == sorted(r["prediction"] for r in again.collect())


def test_unseen_and_null_categories_still_score(spark, data_dir, tmp_path):
    directory = str(tmp_path / "forest-unseen")
    model.train_duration_model(spark, data_dir, directory)
    stages, forest = model.saved_duration_model(spark, data_dir, directory)
    rows = model.model_features(spark, data_dir).limit(3)
    # Made-up bike numbers and a null station, never seen in training.
    odd = rows.withColumn("bike_number", F.lit("no-such-bike")).withColumn("start_station", F.lit(None).cast("string"))
    got = model.score_trips(stages, forest, odd).collect()
    assert len(got) == 3
    assert all(500 <= r["prediction"] <= 2500 for r in got)


def test_pca_components_are_orthonormal(spark, data_dir):
    rows = model.pca_trip_features(spark, data_dir).orderBy("component").collect()
    assert [r["component"] for r in rows] == list(range(1, 11))
    shares = [r["explained_variance"] for r in rows]
    assert all(a >= b - 1e-12 for a, b in zip(shares, shares[1:]))
    assert abs(sum(shares) - 1) < 1e-9
    v = np.array([r["vector"] for r in rows])
    assert np.allclose(v @ v.T, np.eye(10), atol=1e-8)


@pytest.mark.parametrize("learner", ["forest", "decision_tree", "linear"])
def test_learners_recover_a_learnable_rule(spark, learner):
    # Made-up rows with a known rule: duration grows with the start hour, and
    # casual riders (every fifth row) ride 800 s longer.
    rows = spark.range(2400).select(
        F.col("id"), (F.col("id") % 24).cast("double").alias("hour"),
        F.when(F.col("id") % 5 == 0, 1.0).otherwise(0.0).alias("casual"))
    rows = rows.withColumn("duration", (F.lit(600) + F.col("hour") * 30 + F.col("casual") * 800).cast("int"))
    vectors = VectorAssembler(inputCols=["hour", "casual"], outputCol="features").transform(rows)
    train, hold_out = vectors.where(F.col("id") < 1920), vectors.where(F.col("id") >= 1920)
    fitted = getattr(TR, learner)().fit(train)
    r2 = TR.regression_metrics(fitted.transform(hold_out)).first()["r2"]
    assert r2 > 0.85


@pytest.mark.parametrize("job", ["train_duration_model", "train_linear_duration_model",
                                 "train_tree_duration_model"])
def test_trains_on_more_bikes_than_any_bin_limit(spark, tmp_path, job):
    # Made-up trips, each on a bike of its own.
    trips = spark.range(12_000).selectExpr(
        "CAST(500 + id % 2000 AS INT) AS duration",
        "timestamp_seconds(1456000000 + id * 60) AS start_date", "timestamp_seconds(1456001000 + id * 60) AS end_date",
        "CAST(31000 + id % 50 AS INT) AS start_station_number", "concat('Dock ', id % 50) AS start_station",
        "CAST(31000 + id % 40 AS INT) AS end_station_number", "concat('Dock ', id % 40) AS end_station",
        "concat('W', id) AS bike_number", "'Member' AS member_type")
    trips.write.parquet(str(tmp_path / "trip_history.parquet"))
    row = getattr(model, job)(spark, str(tmp_path), str(tmp_path / "model")).first()
    assert row["n_train"] + row["n_validation"] == 12_000


def test_no_task_holds_most_training_rows(spark):
    rows = spark.range(10_000, numPartitions=1)
    spread = TR.spread(rows, 1000)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1300
    assert spread.distinct().count() == 10_000
    assert TR.spread(rows) is rows


def test_training_tasks_stay_below_a_hundred_megabytes(spark):
    # A forest keeps up to 180 bytes a row.
    rows = TR.spread(spark.range(900_000, numPartitions=1))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 900_000 and max(sizes) * 180 < 100_000_000


@pytest.mark.parametrize("job", ["train_duration_model", "train_linear_duration_model",
                                 "train_tree_duration_model"])
def test_training_deals_out_large_tasks(spark, data_dir, tmp_path, monkeypatch, job):
    fitted = []
    learner = {"train_duration_model": "forest", "train_linear_duration_model": "linear",
               "train_tree_duration_model": "decision_tree"}[job]
    estimator = getattr(TR, learner)()
    fit = estimator.fit
    estimator.fit = lambda rows: fitted.append(rows) or fit(rows)
    monkeypatch.setattr(TR, learner, lambda: estimator)
    monkeypatch.setattr(TR.spread, "__defaults__", (100,))
    getattr(model, job)(spark, data_dir, str(tmp_path / job))
    sizes = [r["count"] for r in fitted[0].groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 200


def test_a_damaged_model_raises_and_stays_as_it_is(spark, data_dir, tmp_path):
    model.train_duration_model(spark, data_dir, str(tmp_path))
    metadata = next(tmp_path.glob("*/forest/metadata/part-*"))
    metadata.write_text("damaged for this test")
    with pytest.raises(Exception):
        model.saved_duration_model(spark, data_dir, str(tmp_path))
    assert metadata.read_text() == "damaged for this test"
    assert spark.read.parquet(str(tmp_path / "versions")).count() == 1
