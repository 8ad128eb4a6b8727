"""Model and scoring jobs on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from fledge.operators.sampling import split_quotas
from fledge.plans import jobs


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_split_folds_and_weights(spark, sf001):
    features = jobs.staged_features(spark, sf001)
    n = features.count()
    sizes = features.groupBy("SalesSuccess").agg(F.count("*").alias("n"))
    quotas = dict(map(tuple, split_quotas(sizes, "SalesSuccess", 0.25).collect()))
    split = jobs.stratified_split_job(spark, sf001).collect()
    assert len(split) == n and len({r["ItemDescription"] for r in split}) == n
    test = Counter(r["SalesSuccess"] for r in split if r["split"] == "test")
    assert dict(test) == quotas and sum(test.values()) == math.ceil(0.25 * n)
    train_items = {r["ItemDescription"] for r in split if r["split"] == "train"}
    folds = jobs.stratified_folds_job(spark, sf001).collect()
    assert {r["ItemDescription"] for r in folds} == train_items
    for cls in quotas:
        per_fold = Counter(r["fold"] for r in folds if r["SalesSuccess"] == cls)
        assert set(per_fold) <= set(range(5)) and max(per_fold.values()) - min(per_fold.values()) <= 1
    weights = jobs.class_weights_job(spark, sf001).collect()
    assert {r["ItemDescription"] for r in weights} == train_items
    assert all(r["weight"] == (8.3 if r["SalesSuccess"] == 1 else 1.0) for r in weights)


def test_search_evaluation_and_roundtrip(spark, sf001):
    search = jobs.random_search_job(spark, sf001).collect()
    assert len(search) == 10 and sum(r["is_best"] for r in search) == 1
    assert len({(r["num_trees"], r["max_features"], r["max_depth"]) for r in search}) == 10
    best = [r for r in search if r["is_best"]][0]
    assert best["mean_cv_accuracy"] == max(r["mean_cv_accuracy"] for r in search)
    scores = jobs.train_and_evaluate_job(spark, sf001).collect()[0]
    evals = {r["split"]: r for r in jobs.evaluate_splits_job(spark, sf001).collect()}
    assert scores["n_test"] == evals["test"]["n_rows"]
    assert abs(scores["accuracy"] - evals["test"]["accuracy"]) < 1e-12
    roundtrip = jobs.model_roundtrip_job(spark, sf001)
    assert roundtrip.count() == jobs.staged_features(spark, sf001).count()
    assert roundtrip.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    predicted = jobs.predict_features_job(spark, sf001).collect()
    assert len(predicted) == scores["n_test"] and {r["prediction"] for r in predicted} <= {0, 1}


def test_batch_and_stream_scores_agree(spark, sf001):
    batch = jobs.score_batch_job(spark, sf001).collect()
    statuses = Counter((r["request_id"], r["status"]) for r in jobs.validate_requests_job(spark, sf001).collect())
    assert Counter((r["request_id"], r["status"]) for r in batch) == statuses
    for r in batch:
        assert (r["prediction"] is None) == (r["status"] != "ok")
        assert r["outcome"] == {None: None, 0: "Failure", 1: "Success"}[r["prediction"]]
    stream = jobs.score_stream_job(spark, sf001).collect()
    assert Counter(map(tuple, stream)) == Counter(map(tuple, batch))
    rejected = jobs.rejection_stream_job(spark, sf001).collect()
    report = jobs.rejection_report_job(spark, sf001).collect()
    assert Counter(map(_hashable, rejected)) == Counter(map(_hashable, report))


def test_train_forest_job(spark, sf001):
    first = sorted(jobs.train_forest_job(spark, sf001).collect())
    assert first == sorted(jobs.train_forest_job(spark, sf001).collect())
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in first)
