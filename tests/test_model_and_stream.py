"""Training, persistence, batch scoring and the scoring stream."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fledge.plans import jobs, model, scoring, validation
from fledge.session import shared_dir
from fledge.sources import schemas
from fledge.streaming import requests as streams

NAMES = schemas.model_inputs()


def _features(spark, n=120):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        q = [rng.randint(300, 6000) for _ in range(4)]
        w = [rng.randint(200, 500) for _ in range(4)]
        # About one item in ten is a top seller, as with a 90th-percentile bar.
        rows.append((f"item-{i}", *q, 0, 0, 0, 0, *w, int(q[0] > 5430)))
    return spark.createDataFrame(rows, schemas.feature_table_schema())


@pytest.fixture(scope="module")
def run(spark):
    out = os.path.join(shared_dir(spark), f"model-test-{uuid.uuid4().hex[:8]}")
    features = _features(spark)
    return model.train_and_evaluate(spark, features, out, n_iter=2), features


def test_training_run_outputs(spark, run):
    trained, features = run
    n = features.count()
    assert trained.n_test == math.ceil(0.25 * n)
    search = trained.search.collect()
    assert len(search) == 2 and sum(r["is_best"] for r in search) == 1
    lines = [r[0] for r in spark.read.text(trained.scores_path).collect()]
    assert len(lines) == 1
    scores = json.loads(lines[0])
    assert set(scores) == {"accuracy", "roc_auc"} and scores["roc_auc"] > 0.5
    train_csv = spark.read.option("header", "true").csv(trained.train_path)
    assert train_csv.count() + trained.n_test == n


def test_model_roundtrip_and_determinism(spark, run):
    trained, features = run
    frame = model.model_frame(features)
    before = model.prediction_columns(trained.fitted.transform(frame)).select("ItemDescription", "prediction")
    after = model.prediction_columns(PipelineModel.load(trained.model_path).transform(frame)) \
        .select("ItemDescription", F.col("prediction").alias("again"))
    joined = before.join(after, "ItemDescription")
    assert joined.count() == frame.count() and joined.where("prediction <> again").count() == 0


def test_train_forest_probability_rule(spark):
    frame = model.model_frame(_features(spark, 60))
    _, scored = model.train_forest(frame, num_trees=5, max_depth=2, seed=1)
    rows = scored.collect()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in rows)
    _, again = model.train_forest(frame.repartition(3), num_trees=5, max_depth=2, seed=1)
    assert sorted(rows) == sorted(again.collect())


def _requests(spark, folder):
    base = {n: (1000 if n.startswith("Quantity") else 300) for n in NAMES}
    t = dt.datetime(2020, 5, 4, 9, 0)
    rows = [(1, t, t, "api", json.dumps(base), None),
            (2, t, t, "api", json.dumps({**base, "QuantitySold_Week1": 5000}), "c"),
            (2, t, t, "api", json.dumps({**base, "QuantitySold_Week1": 5000}), "c"),
            (3, t, t, "form", "&".join(f"{k}={v}" for k, v in base.items()), None),
            (4, t, t, "api", json.dumps({**base, "QuantitySold_Week1": 1}), None),
            (5, t, t, "api", '{"QuantitySold_Week1": 10', None)]
    df = spark.createDataFrame(rows, schemas.REQUESTS)
    df.coalesce(1).write.parquet(os.path.join(folder, "batch1"))
    return df


def test_stream_jobs_read_a_folder_and_go_on_with_new_files(spark, run):
    trained, _ = run
    root = os.path.join(shared_dir(spark), f"stream-job-test-{uuid.uuid4().hex[:8]}")
    requests = _requests(spark, os.path.join(root, "first"))
    table = os.path.join(root, "score_requests.parquet")
    requests.repartition(3).write.parquet(table)
    spark.createDataFrame([(n, 300.0, 6000.0) if n.startswith("Quantity") else (n, 200.0, 500.0) for n in NAMES],
                          schemas.BOUNDS).write.parquet(os.path.join(root, "request_bounds.parquet"))
    out = os.path.join(root, "out")
    assert jobs.score_stream_job(spark, root, trained.model_path, out).count() == requests.count()
    requests.coalesce(1).write.mode("append").parquet(table)
    streamed = jobs.score_stream_job(spark, root, trained.model_path, out)
    assert sorted(streamed.collect(), key=str) == sorted(jobs.score_batch_job(spark, root, trained.model_path).collect(), key=str)
    assert jobs.rejection_stream_job(spark, root).count() == 4


def test_stream_equals_batch_and_restarts_cleanly(spark, run):
    trained, _ = run
    folder = os.path.join(shared_dir(spark), f"stream-test-{uuid.uuid4().hex[:8]}")
    requests = _requests(spark, folder)
    bounds = validation.Bounds.from_table(spark.createDataFrame(
        [(n, 300.0, 6000.0) if n.startswith("Quantity") else (n, 200.0, 500.0) for n in NAMES], schemas.BOUNDS))
    batch = scoring.score_requests(requests, bounds, PipelineModel.load(trained.model_path))
    sink, checkpoint = os.path.join(folder, "sink"), os.path.join(folder, "checkpoint")
    source = os.path.join(folder, "batch1")
    streams.score_stream(spark, source, "*.parquet", schemas.REQUESTS, bounds, trained.model_path, sink, checkpoint)
    first = spark.read.parquet(sink).select(*scoring.RESULT_COLUMNS)
    assert sorted(first.collect()) == sorted(batch.collect())
    streams.score_stream(spark, source, "*.parquet", schemas.REQUESTS, bounds, trained.model_path, sink, checkpoint)
    assert spark.read.parquet(sink).count() == requests.count()
    statuses = {r["request_id"]: (r["status"], r["prediction"]) for r in first.collect()}
    assert statuses[4][0] == "NotInRange" and statuses[4][1] is None
    assert statuses[5][0] == "InvalidPayload" and statuses[1][1] in (0, 1)
    rejected = os.path.join(folder, "rejected")
    streams.rejection_stream(spark, source, "*.parquet", schemas.REQUESTS, bounds, rejected,
                             os.path.join(folder, "rejected-checkpoint"))
    assert sorted(r["request_id"] for r in spark.read.parquet(rejected).collect()) == [4, 5]
