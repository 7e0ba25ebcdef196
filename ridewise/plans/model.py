"""Trip-duration model jobs: training rows, features, training and scoring.

The model predicts a trip's duration from six parts of its start time and the
frequency indexes of its start station, end station, member type and bike.
Training rows are history trips with a duration in the 500 to 2500 s band and
a start time.  ``train_duration_model`` fits the deployed random forest and
saves the category indexes and the forest below the shared folder; scoring
jobs, batch and streaming, load those saved models.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.operators import features as FE
from ridewise.operators import filters as FP
from ridewise.operators import training as TR
from ridewise.plans.trip_sql import TRIP_SELECT
from ridewise.session import run_dir, shared_dir
from ridewise.sources.tables import read_trip_history


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.model_features(read_trip_history(spark, data_dir))


def model_dir(spark: SparkSession, data_dir: str, kind: str = "forest") -> str:
    """Where the models trained on ``data_dir`` live, below the shared folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/models/duration-{kind}-{digest}"


# ------------------------------------------------------------ training rows

def cleaned_training_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete trips in the duration band.

    The band filter runs first so it reaches the Parquet scan; the distinct
    is one shuffle on all nine columns, after the map-side partial dedup.
    """
    trips = read_trip_history(spark, data_dir)
    banded = trips.where(F.col("duration").between(FE.BAND_LOW, FE.BAND_HIGH))
    return FP.drop_duplicates(FP.drop_incomplete(banded))


CLEANED_TRAINING_TRIPS_SQL = f"""
SELECT DISTINCT {TRIP_SELECT} FROM trip_history
WHERE duration BETWEEN 500 AND 2500 AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_station_number IS NOT NULL AND start_station IS NOT NULL AND end_station_number IS NOT NULL
  AND end_station IS NOT NULL AND bike_number IS NOT NULL AND member_type IS NOT NULL
"""


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir)


_TRAINING_ROWS = """r AS (
  SELECT duration, start_date AT TIME ZONE 'UTC' AS s, start_station, end_station, member_type, bike_number
  FROM trip_history WHERE duration BETWEEN 500 AND 2500 AND start_date IS NOT NULL
)"""

MODEL_FEATURES_SQL = f"""WITH {_TRAINING_ROWS}
SELECT year(s)::INTEGER AS start_year, month(s)::INTEGER AS start_month, day(s)::INTEGER AS start_day,
  hour(s)::INTEGER AS start_hour, minute(s)::INTEGER AS start_minute, second(s)::INTEGER AS start_second,
  start_station, end_station, member_type, bike_number, duration
FROM r
"""


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.category_indexes(_rows(spark, data_dir))


_INDEX_CTES = _TRAINING_ROWS + ",\nc AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS feature, {c} AS value, count(*) AS trips FROM r WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in FE.CATEGORIES) + """
),
idx AS (
  SELECT feature, value,
    (row_number() OVER (PARTITION BY feature ORDER BY trips DESC, value ASC) - 1)::INTEGER AS index, trips
  FROM c
),
n AS (SELECT feature, count(*)::INTEGER AS free FROM idx GROUP BY feature)"""

CATEGORY_INDEXES_SQL = f"WITH {_INDEX_CTES}\nSELECT feature, value, index, trips FROM idx"


def _index_sql(c: str, k: int) -> str:
    return (f"coalesce(i{k}.index, (SELECT free FROM n WHERE feature = '{c}'))")


_FEATURE_CTES = _INDEX_CTES + ",\nfv AS (\n  SELECT year(s) AS f1, month(s) AS f2, day(s) AS f3, hour(s) AS f4, " \
    "minute(s) AS f5, second(s) AS f6,\n    " + ", ".join(
        f"{_index_sql(c, k)} AS f{k + 7}" for k, c in enumerate(FE.CATEGORIES)) + \
    ", r.duration\n  FROM r\n" + "\n".join(
        f"  LEFT JOIN idx i{k} ON i{k}.feature = '{c}' AND i{k}.value = r.{c}"
        for k, c in enumerate(FE.CATEGORIES)) + "\n)"

_FEATURE_LIST = ", ".join(f"f{i}" for i in range(1, 11))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    stages = FE.fit_feature_stages(rows, _index_dir(spark))
    return FE.as_arrays(FE.feature_vectors(stages, rows))


FEATURE_VECTORS_SQL = f"WITH {_FEATURE_CTES}\nSELECT [{_FEATURE_LIST}]::DOUBLE[] AS features, duration FROM fv"


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.side_counts(_rows(spark, data_dir))


# ----------------------------------------------------------------- training

def _index_dir(spark: SparkSession) -> str:
    return f"{run_dir(spark, 'category-indexes')}/table"


def _deploy(spark: SparkSession, directory: str, version: str) -> None:
    """Switch to a saved version by appending one row, which readers see whole or not at
    all.  Earlier versions stay, so jobs that run on them aren't disturbed."""
    row = [(version, time.time_ns())]
    spark.createDataFrame(row, "version string, at long").coalesce(1).write.mode("append").parquet(
        f"{directory}/versions")


def _deployed(spark: SparkSession, directory: str) -> str | None:
    """The current version; None only if none was ever saved."""
    try:
        versions = spark.read.schema("version string, at long").parquet(f"{directory}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return versions.orderBy(F.desc("at")).first()["version"]


def _load(spark: SparkSession, directory: str, version: str, kind: str):
    return (FE.CategoryIndexes.load(spark, f"{directory}/{version}/indexes"),
            TR.load_learner(kind, f"{directory}/{version}/{kind}"))


def _train(spark: SparkSession, data_dir: str, kind: str, estimator, directory: str | None) -> DataFrame:
    """Fit indexes on all training rows, fit ``estimator`` on the 80 % side, save both
    as one version, reload it and report its hold-out errors."""
    directory = directory or model_dir(spark, data_dir, kind)
    version = uuid.uuid4().hex
    rows = _rows(spark, data_dir)
    stages = FE.fit_feature_stages(rows, f"{directory}/{version}/indexes")
    train, _ = TR.split(rows)
    TR.save(estimator.fit(stages.transform(TR.spread(train))), f"{directory}/{version}/{kind}")
    _deploy(spark, directory, version)

    stages, learner = _load(spark, directory, version, kind)
    scored = learner.transform(stages.transform(TR.with_side(rows)))
    is_train = F.col("is_train")
    counts = scored.agg(F.count(F.when(is_train, 1)).alias("n_train"),
                        F.count(F.when(~is_train, 1)).alias("n_validation"))
    metrics = TR.regression_metrics(scored.where(~is_train))
    row = {**counts.first().asDict(), **metrics.first().asDict()}
    schema = T.StructType([T.StructField("n_train", T.LongType()), T.StructField("n_validation", T.LongType()),
                           T.StructField("rmse", T.DoubleType()), T.StructField("r2", T.DoubleType()),
                           T.StructField("mae", T.DoubleType())])
    return spark.createDataFrame([tuple(row[f.name] for f in schema)], schema)


def train_duration_model(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """The deployed model: a seeded random forest of 10 trees, depth 5."""
    return _train(spark, data_dir, "forest", TR.forest(), directory)


def train_linear_duration_model(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    return _train(spark, data_dir, "linear", TR.linear(), directory)


def train_tree_duration_model(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    return _train(spark, data_dir, "tree", TR.decision_tree(), directory)


def saved_duration_model(spark: SparkSession, data_dir: str, directory: str | None = None):
    """The saved indexes and forest for ``data_dir``, training them if none are saved yet.

    A saved model that can't be read is an error and stays as it is.
    """
    directory = directory or model_dir(spark, data_dir, "forest")
    if _deployed(spark, directory) is None:
        train_duration_model(spark, data_dir, directory)
    return _load(spark, directory, _deployed(spark, directory), "forest")


def score_trips(stages, forest, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``features`` and ``prediction`` to model-feature rows, keeping ``keep`` columns."""
    scored = forest.transform(stages.transform(rows))
    return scored.select(*(keep or []), "features", FE.LABEL, "prediction")


def score_trip_history(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    stages, forest = saved_duration_model(spark, data_dir, directory)
    return FE.as_arrays(score_trips(stages, forest, _rows(spark, data_dir)))


# --------------------------------------------------- dormant feature studies

def pca_trip_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Principal components of the feature vectors, largest variance first.

    Fitting is one distributed covariance aggregate (10 x 10); the result is
    the k components, built from the fitted model.
    """
    rows = _rows(spark, data_dir)
    vectors = FE.feature_vectors(FE.fit_feature_stages(rows, _index_dir(spark)), rows)
    model = TR.fit_pca(vectors, k)
    pc = model.pc.toArray()
    shares = model.explainedVariance.toArray()
    out = [(j + 1, float(shares[j]), [float(x) for x in pc[:, j]]) for j in range(k)]
    schema = T.StructType([T.StructField("component", T.IntegerType()),
                           T.StructField("explained_variance", T.DoubleType()),
                           T.StructField("vector", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(out, schema)


def scaled_trip_features(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """Feature vectors divided by each feature's sample deviation; the scaler is saved for streams."""
    rows = _rows(spark, data_dir)
    vectors = FE.feature_vectors(FE.fit_feature_stages(rows, _index_dir(spark)), rows)
    scaler = TR.fit_scaler(vectors)
    TR.save(scaler, f"{directory or model_dir(spark, data_dir, 'scaler')}/scaler")
    return scaler.transform(vectors).select(vector_to_array("scaled").alias("scaled"), FE.LABEL)


SCALED_TRIP_FEATURES_SQL = f"WITH {_FEATURE_CTES},\nsd AS (SELECT " + ", ".join(
    f"stddev_samp(f{i}) AS s{i}" for i in range(1, 11)) + " FROM fv)\nSELECT [" + ", ".join(
    f"CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 0 ELSE f{i} / s{i} END" for i in range(1, 11)) + \
    "]::DOUBLE[] AS scaled, duration FROM fv, sd"


def model_feature_importances(spark: SparkSession, data_dir: str, directory: str | None = None) -> DataFrame:
    """The saved forest's importance of each of the ten features (they sum to
    one), to explain what the duration model relies on."""
    _, forest = saved_duration_model(spark, data_dir, directory)
    shares = forest.featureImportances.toArray()
    rows = [(i + 1, name, float(shares[i])) for i, name in enumerate(FE.FEATURE_COLUMNS)]
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
