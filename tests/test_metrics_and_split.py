"""Metrics, exact stratified splits, folds and exact percentiles."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fledge.operators.metrics import classification_metrics, outcome_label
from fledge.operators.quantiles import approx_percentiles, exact_percentiles
from fledge.operators.sampling import stratified_folds, stratified_split, split_quotas


def test_recorded_scores_from_confusion_counts(spark):
    rows = [(1, 1)] * 2 + [(0, 0)] * 14 + [(0, 1)]
    m = classification_metrics(spark.createDataFrame(rows, "label int, prediction int")).collect()[0]
    assert m["n_rows"] == 17
    assert m["accuracy"] == pytest.approx(16 / 17)
    assert m["roc_auc"] == pytest.approx(29 / 30)


def test_auc_is_null_without_both_classes(spark):
    m = classification_metrics(spark.createDataFrame([(0, 0), (0, 1)], "label int, prediction int")).collect()[0]
    assert m["roc_auc"] is None


def test_outcome_labels(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "p int")
    assert [r[0] for r in df.select(outcome_label("p")).collect()] == ["Success", "Failure", "Unexpected Result", None]


def quotas(spark, sizes):
    return dict(map(tuple, split_quotas(spark.createDataFrame(list(sizes.items()), "c int, n long"), "c", 0.25).collect()))


def test_split_quotas_follow_largest_remainder(spark):
    assert quotas(spark, {0: 50, 1: 18}) == {0: 13, 1: 4}
    assert sum(quotas(spark, {0: 7, 1: 3, 2: 5}).values()) == math.ceil(0.25 * 15)
    with pytest.raises(ValueError):
        quotas(spark, {0: 10, 1: 1})


def test_every_one_of_many_classes_is_split(spark):
    rows = spark.range(4 * 1001).select((F.col("id") % 1001).alias("label"), F.col("id").alias("key"))
    tested = stratified_split(rows, "key", "label").where("split = 'test'").groupBy("label").count().collect()
    assert len(tested) == 1001 and {r["count"] for r in tested} == {1}


def test_split_sizes_folds_and_partition_independence(spark):
    rng = random.Random(3)
    rows = [(f"item-{i}", int(rng.random() < 0.12)) for i in range(997)]
    df = spark.createDataFrame(rows, "ItemDescription string, SalesSuccess int")
    n1 = sum(r[1] for r in rows)
    split = stratified_split(df, "ItemDescription", "SalesSuccess", 0.25, 0)
    test = split.where(F.col("split") == "test")
    got = {r[0]: r[1] for r in test.groupBy("SalesSuccess").count().collect()}
    assert got == quotas(spark, {0: len(rows) - n1, 1: n1}) and test.count() == math.ceil(0.25 * len(rows))
    again = stratified_split(df.repartition(11), "ItemDescription", "SalesSuccess", 0.25, 0)
    assert sorted(test.select("ItemDescription").collect()) == sorted(
        again.where(F.col("split") == "test").select("ItemDescription").collect())
    folds = stratified_folds(split, 5).groupBy("SalesSuccess", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in folds if r["SalesSuccess"] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("accuracy", [10000, 50])
def test_exact_percentiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    groups = {"small": rng.integers(0, 5, 9).astype(float), "ties": np.repeat([1.0, 2.0, 2.0, 9.0], 400),
              "wide": rng.normal(50, 20, 3000), "one": np.array([4.25])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    fracs = [0.25, 0.5, 0.75, 0.9]
    got = {(r["g"], r["fraction"]): r["percentile"] for r in exact_percentiles(df, ["g"], "v", fracs, accuracy).collect()}
    for g, vals in groups.items():
        for f in fracs:
            assert got[(g, f)] == pytest.approx(float(np.percentile(vals, f * 100)), rel=1e-12, abs=1e-12)


def test_global_exact_percentiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    got = sorted((r["fraction"], r["percentile"]) for r in exact_percentiles(df, [], "v", [0.25, 0.5, 0.75]).collect())
    assert got == [(0.25, 1.75), (0.5, 2.5), (0.75, 4.75)]


def test_approx_percentile_is_a_value_near_the_rank(spark):
    vals = list(range(1, 2001))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").withColumn("g", F.lit("x"))
    p = approx_percentiles(df, ["g"], "v", [0.9], 10000).collect()[0]["percentile"]
    j = vals.index(int(p))
    assert abs(j - 0.9 * (len(vals) - 1)) <= 0.01 * len(vals) + 1
