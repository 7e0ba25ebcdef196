"""Training, evaluation and persistence of the trip-duration models.

Every learner is a Spark ML estimator, so fitting runs as distributed
aggregations over the feature vectors; the driver only holds the fitted
model.  Hold-out errors are computed in one aggregate pass instead of one
pass per metric.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA, StandardScaler, StandardScalerModel
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor, LinearRegression,
                                   LinearRegressionModel, RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.operators.features import LABEL

SPLIT_SEED = 123
TRAIN_SHARE = 0.8
MODEL_SEED = 42

# Learner settings of the duration models.  Bike indexes run into the thousands, so trees need
# as many bins to tell single bikes apart.
FOREST = {"numTrees": 10, "maxDepth": 5, "maxBins": 10_000}
TREE = {"maxDepth": 5, "maxBins": 5_000}
LINEAR = {"maxIter": 5}

# Most training rows for one task, about 90 MB as a forest keeps them.
TASK_ROWS = 500_000


def with_side(rows: DataFrame, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``is_train``: true with probability ``share``, independently per row.

    The draw is a seeded column over a deterministic scan, so the two sides
    are disjoint and cover every row, and a recomputed partition draws the
    same values.
    """
    return rows.withColumn("is_train", F.rand(seed) < F.lit(share))


def split(rows: DataFrame, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    sided = with_side(rows, share, seed)
    return (sided.where(F.col("is_train")).drop("is_train"),
            sided.where(~F.col("is_train")).drop("is_train"))


def spread(rows: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """Deal ``rows`` out to more tasks if one of them has more than ``most``.

    Learners keep each task's rows and read them again in every step.  Files hold so many
    trips per megabyte that their splits alone don't keep a task small.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("task")).count().agg(
        F.max("count").alias("largest"), F.sum("count").alias("total")).first()
    if (sizes["largest"] or 0) <= most:
        return rows
    return rows.repartition(math.ceil(sizes["total"] / most), F.rand(MODEL_SEED))


def side_counts(rows: DataFrame, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows on each side of the split: ``train`` and ``validation``."""
    sided = with_side(rows, share, seed)
    side = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("validation"))
    return sided.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("rows"))


def forest() -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=LABEL, seed=MODEL_SEED, **FOREST)


def decision_tree() -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, seed=MODEL_SEED, **TREE)


def linear() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=LABEL, **LINEAR)


LOADERS = {
    "forest": RandomForestRegressionModel,
    "tree": DecisionTreeRegressionModel,
    "linear": LinearRegressionModel,
}


def save(model, path: str) -> None:
    """Persist a fitted model or pipeline, replacing any earlier one."""
    model.write().overwrite().save(path)


def load_learner(kind: str, path: str):
    return LOADERS[kind].load(path)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """RMSE, R² and MAE of ``prediction`` against ``label``, in one pass.

    R² is ``1 - SSres / SStot`` with SStot from the sums of the label and of
    its square, the same definition Spark's evaluator uses.
    """
    y = F.col(label).cast("double")
    err = F.col(prediction) - y
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("ss_res"),
                     F.sum(F.abs(err)).alias("abs_err"), F.sum(y).alias("sum_y"), F.sum(y * y).alias("sum_yy"))
    ss_tot = F.col("sum_yy") - F.col("sum_y") * F.col("sum_y") / F.col("n")
    return agg.select(
        F.sqrt(F.col("ss_res") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("ss_res") / ss_tot).alias("r2"),
        (F.col("abs_err") / F.col("n")).alias("mae"))


def fit_pca(vectors: DataFrame, k: int = 10):
    """Principal components of the feature vectors (one covariance aggregate)."""
    return PCA(k=k, inputCol="features", outputCol="components").fit(vectors)


def fit_scaler(vectors: DataFrame, input_col: str = "features", output_col: str = "scaled") -> StandardScalerModel:
    """Unit sample standard deviation per feature, no centring; zero deviation maps to 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True).fit(vectors)
