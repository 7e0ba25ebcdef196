"""Ingestion, publishing and live scoring of trip messages."""

import datetime as dt
import json
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ridewise.functions.messages import decode_permissive, decode_strict
from ridewise.operators import features as FE
from ridewise.plans import model
from ridewise.plans.messages import DECODE_MESSAGES_STRICT_SQL
from ridewise.plans.publish import publish_trip_messages
from ridewise.schema import MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_HEADERS
from ridewise.sources.tables import read_trip_history, read_trip_messages
from ridewise.streaming import ingest, scoring
from ridewise.streaming.runner import run_to_end
from ridewise.streaming.topic import replay_stream
from tests.compare import assert_same, normalised


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def models(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    model.train_duration_model(spark, odd, folder)
    return folder


# ---------------------------------------------------------------- ingestion

def test_ingest_matches_strict_decoding(spark, odd, tmp_path):
    assert_same(ingest.ingest_trip_messages(spark, odd, output=str(tmp_path / "i")), DECODE_MESSAGES_STRICT_SQL, odd)


def test_ingest_across_restart_writes_each_record_once(spark, odd, tmp_path):
    topic = str(tmp_path / "topic")
    folder = str(tmp_path / "ingest")
    first, second = read_trip_messages(spark, odd).randomSplit([1.0, 1.0], seed=5)
    first.repartition(3).write.parquet(topic)
    q, schema = ingest.ingest_query(replay_stream(spark, topic, files_per_trigger=1), folder)
    run_to_end(q)
    second.repartition(2).write.mode("append").parquet(topic)
    q, _ = ingest.ingest_query(replay_stream(spark, topic, files_per_trigger=1), folder)
    run_to_end(q)
    table = spark.read.schema(schema).parquet(f"{folder}/table")
    assert_same(table, DECODE_MESSAGES_STRICT_SQL, odd)


# --------------------------------------------------------------- publishing

def test_published_messages_decode_back_to_the_history(spark, odd, tmp_path):
    sent = dt.datetime(2024, 5, 1, 12, 0, 7, tzinfo=dt.timezone.utc)
    out = str(tmp_path / "topics")
    pairs = publish_trip_messages(spark, odd, sent_at=sent, output=out)
    history = read_trip_history(spark, odd)
    n = history.count()
    assert pairs.columns == ["topic", "value"]
    by_topic = {r["topic"]: r["count"] for r in pairs.groupBy("topic").count().collect()}
    assert by_topic == {"trips-live": n, "trips-mirror": n}

    for value in pairs.limit(50).collect():
        obj = json.loads(value["value"])
        assert sorted(obj) == sorted([*TRIP_HEADERS, "ts"])
        assert obj["ts"] == int(sent.timestamp())

    records = spark.read.schema(MESSAGE_SCHEMA).parquet(out).where(F.col("topic") == "trips-live")
    decoded = decode_strict(records).select(*TRIP_COLUMNS)
    assert normalised(decoded.collect()) == normalised(history.collect())


def test_second_send_takes_new_positions(spark, odd, tmp_path):
    for _ in range(2):
        publish_trip_messages(spark, odd, topics=["trips-live"], output=str(tmp_path / "topic"))
    records = spark.read.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "topic"))
    assert records.count() == records.select("partition", "offset").distinct().count() == 2 * read_trip_history(
        spark, odd).count()


def test_published_topic_replays_through_the_stream(spark, odd, tmp_path):
    out = str(tmp_path / "topics")
    publish_trip_messages(spark, odd, topics=["trips-live"], output=out)
    folder = str(tmp_path / "ingest")
    q, schema = ingest.ingest_query(replay_stream(spark, out), folder)
    run_to_end(q)
    ingested = spark.read.schema(schema).parquet(f"{folder}/table").select(*TRIP_COLUMNS)
    assert normalised(ingested.collect()) == normalised(read_trip_history(spark, odd).collect())


# ------------------------------------------------------------------ scoring

def _kept_count(spark, data_dir):
    live = read_trip_messages(spark, data_dir).where(F.col("topic") == "trips-live")
    return scoring.kept_records(decode_permissive(live)).count()


def test_prediction_points_one_per_kept_record(spark, odd, models, tmp_path):
    folder = str(tmp_path / "points")
    q, schema = scoring.points_query(spark, odd, replay_stream(spark, f"{odd}/trip_messages.parquet"), folder,
                                     scoring.prediction_points, model_folder=models)
    run_to_end(q)
    points = spark.read.schema(schema).parquet(f"{folder}/points")
    assert points.columns == ["partition", "offset", "measurement", "measure", "time", "start_datetime",
                              "start_station", "end_station", "member_type", "bike_number", "duration",
                              "prediction"]
    assert points.count() == _kept_count(spark, odd)
    assert points.select("partition", "offset").distinct().count() == points.count()
    bounds = read_trip_history(spark, odd).where(F.col("duration").between(500, 2500)).agg(
        F.min("duration").alias("lo"), F.max("duration").alias("hi")).first()
    assert points.where(~F.col("prediction").between(bounds["lo"], bounds["hi"])).count() == 0
    assert points.where(~F.col("bike_number").rlike(r"^[0-9]+\.0$")).count() == 0
    assert points.where(~F.col("start_datetime").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$")).count() == 0


def test_stream_prediction_equals_batch_prediction(spark, odd, models, tmp_path):
    folder = str(tmp_path / "scored")
    stages, forest = model.saved_duration_model(spark, odd, models)
    topic = str(tmp_path / "topic")
    publish_trip_messages(spark, odd, topics=["trips-live"], output=topic)
    records = replay_stream(spark, topic)
    scored = scoring.score_records(stages, forest, decode_permissive(records)).select(
        F.to_json(vector_to_array("features")).alias("f"), F.col("prediction").cast("int").alias("p"))
    run_to_end(scored.writeStream.format("parquet").option("path", f"{folder}/t")
               .option("checkpointLocation", f"{folder}/c").trigger(availableNow=True).start())
    stream = spark.read.parquet(f"{folder}/t")
    batch = model.score_trips(stages, forest, FE.model_features(read_trip_history(spark, odd))).select(
        F.to_json(vector_to_array("features")).alias("f"), F.col("prediction").cast("int").alias("q")).distinct()
    joined = stream.join(batch, "f")
    assert joined.count() == stream.count() > 0
    assert joined.where(F.col("p") != F.col("q")).count() == 0


def test_unseen_bike_takes_the_next_free_index(spark, odd, models, tmp_path):
    stages, forest = model.saved_duration_model(spark, odd, models)
    # A made-up message with a bike number no training trip used.
    value = json.dumps({"Duration": 900, "Start date": "2017-03-01 08:00:00", "End date": "2017-03-01 08:15:00",
                        "Start station number": 31000, "Start station": "Made Up Station",
                        "End station number": 31001, "End station": "Another Made Up Station",
                        "Bike number": "ZZ-NEVER-SEEN", "Member type": "Member", "ts": 1488355200})
    rows = [("trips-live", 0, 1, dt.datetime(2017, 3, 1, 8, 0), 0, None, bytearray(value.encode()))]
    topic = str(tmp_path / "topic")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(topic)
    folder = str(tmp_path / "p")
    q, schema = scoring.points_query(spark, odd, replay_stream(spark, topic), folder, scoring.prediction_points,
                                     model_folder=models)
    run_to_end(q)
    point = spark.read.schema(schema).parquet(f"{folder}/points").first()
    assert point["bike_number"] == f"{float(stages.free['bike_number'])}"
    assert point["start_station"] == f"{float(stages.free['start_station'])}"
    assert point["prediction"] is not None


def test_trip_points_carry_raw_fields(spark, odd, models, tmp_path):
    folder = str(tmp_path / "trips")
    q, schema = scoring.points_query(spark, odd, replay_stream(spark, f"{odd}/trip_messages.parquet"), folder,
                                     scoring.trip_points_of, model_folder=models)
    run_to_end(q)
    points = spark.read.schema(schema).parquet(f"{folder}/points")
    assert points.count() == _kept_count(spark, odd)
    assert points.where(F.col("start_epoch") != F.unix_seconds("time")).count() == 0
    assert points.where(F.col("measurement") != "tabela").count() == 0


def test_prediction_errors_add_up_across_a_restart(spark, odd, models, tmp_path):
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "errors")
    for part in read_trip_messages(spark, odd).randomSplit([1.0, 1.0], seed=3):
        part.repartition(2).write.mode("append").parquet(topic)
        query, table = scoring.prediction_errors_query(
            spark, odd, replay_stream(spark, topic, files_per_trigger=1), folder, model_folder=models)
        run_to_end(query)
    stages, forest = model.saved_duration_model(spark, odd, models)
    live = read_trip_messages(spark, odd).where(F.col("topic") == "trips-live")
    hours = {}
    for row in scoring.prediction_points(scoring.score_records(stages, forest, decode_permissive(live))).collect():
        hours.setdefault(row["time"].replace(minute=0, second=0, microsecond=0), []).append(
            (row["duration"], row["prediction"]))
    found = {row["window_start"]: row for row in table.latest(spark).collect()}
    assert set(found) == set(hours)
    for hour, pairs in hours.items():
        row, n = found[hour], len(pairs)
        errors = [p - d for d, p in pairs]
        assert row["trips"] == n
        assert row["window_end"] - hour == dt.timedelta(hours=1)
        assert row["mean_duration"] == pytest.approx(sum(d for d, _ in pairs) / n)
        assert row["mean_prediction"] == pytest.approx(sum(p for _, p in pairs) / n)
        assert row["bias"] == pytest.approx(sum(errors) / n)
        assert row["mae"] == pytest.approx(sum(map(abs, errors)) / n)
        assert row["rmse"] == pytest.approx((sum(e * e for e in errors) / n) ** 0.5)


def test_prediction_series_is_the_points_over_time(spark, odd, tmp_path):
    points = scoring.score_trip_stream(spark, odd, str(tmp_path / "p"))
    expected = sorted((r["time"], r["partition"], r["offset"], r["duration"], r["prediction"]) for r in points.collect())
    series = scoring.prediction_series(spark, odd, str(tmp_path / "p")).collect()
    assert [(r["time"], r["partition"], r["offset"], r["duration"], r["prediction"]) for r in series] == expected != []
