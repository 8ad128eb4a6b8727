"""Training, tuning, evaluation and persistence of the launch-success forest.

The per-item feature table is split into exact-size stratified train and test
sets, training rows get five stratified folds and class weights, a random
forest grid is sampled and cross-validated with all fits submitted
concurrently as Spark jobs, the best settings are refitted on all training rows, and the
model is saved as a ``PipelineModel`` (assembler + forest) that scoring jobs
load by path.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import classification_metrics
from ..operators.sampling import stratified_folds, stratified_split
from ..sources.schemas import model_inputs
from ..sources.models import load_model, publish_model
from ..sources.tables import csv_sink, metrics_sink, stage_table

ITEM = "ItemDescription"
LABEL = "SalesSuccess"
# Class weights used in fitting only: top sellers are rare.
CLASS_WEIGHTS = {0: 1.0, 1: 8.3}
# Search space: trees 5..10, features per split, depth.
TREE_COUNTS = tuple(range(5, 11))
FEATURES_PER_SPLIT = ("1", "2", "sqrt")
DEPTHS = (1, 2)
SEARCH_DRAWS = 10
FOLDS = 5


def model_frame(features: DataFrame, weeks: int = 4, extra: tuple[str, ...] = ()) -> DataFrame:
    """The item key, ``extra`` columns, the model inputs as doubles (quantities then waste) and ``label``."""
    return features.select(ITEM, *extra, *[F.col(c).cast("double").alias(c) for c in model_inputs(weeks)],
                           F.col(LABEL).cast("int").alias("label"))


def class_weights(df: DataFrame, label: str = LABEL, weights: dict | None = None) -> DataFrame:
    """Add ``weight``: 1.0 for class 0 and 8.3 for class 1 unless given otherwise."""
    weights = CLASS_WEIGHTS if weights is None else weights
    expr = None
    for cls, w in weights.items():
        expr = (F.when(F.col(label) == cls, F.lit(float(w))) if expr is None
                else expr.when(F.col(label) == cls, F.lit(float(w))))
    return df.withColumn("weight", expr.otherwise(F.lit(1.0)))


def subset_strategy(max_features: str, n_features: int) -> str:
    """Spark's ``featureSubsetStrategy`` for a features-per-split setting.

    ``sqrt`` is the floor of the square root of the feature count, as an integer
    count, so that 8 inputs try 2 features per split.
    """
    if max_features == "sqrt":
        return str(max(1, int(n_features ** 0.5)))
    return str(max_features)


def forest(num_trees: int = 10, max_depth: int = 2, max_features: str = "sqrt", seed: int = 0,
           weeks: int = 4) -> Pipeline:
    """Assembler plus a seeded, class-weighted random forest."""
    inputs = model_inputs(weeks)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                numTrees=num_trees, maxDepth=max_depth,
                                featureSubsetStrategy=subset_strategy(max_features, len(inputs)), seed=seed)
    return Pipeline(stages=[assembler, rf])


def search_space() -> list[tuple[int, str, int]]:
    """All grid points (trees, features per split, depth), in a fixed order."""
    return [(t, f, d) for t in TREE_COUNTS for f in FEATURES_PER_SPLIT for d in DEPTHS]


def draw_points(n_iter: int = SEARCH_DRAWS, seed: int = 0,
                space: list[tuple[int, str, int]] | None = None) -> list[tuple[int, str, int]]:
    """``n_iter`` distinct points of ``space`` (by default the whole grid) drawn with ``seed``."""
    space = space or search_space()
    return random.Random(seed).sample(space, min(n_iter, len(space)))


# Training rows per partition: item-grain tables are small, and every partition adds
# a task to each of the many small jobs a forest fit runs.
ROWS_PER_TRAINING_PARTITION = 100_000


def partitions_for(n_rows: int) -> int:
    """Partitions for fitting: one for so many rows, so that a seed gives the same model on any cluster."""
    return max(1, -(-n_rows // ROWS_PER_TRAINING_PARTITION))


def stable_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition by item and sort within partitions, so seeded fits repeat exactly."""
    return df.repartition(partitions, ITEM).sortWithinPartitions(ITEM)


def prediction_columns(scored: DataFrame) -> DataFrame:
    """Integer prediction and the probability of class 1."""
    return (scored.withColumn("prediction", F.col("prediction").cast("int"))
                  .withColumn("probability", vector_to_array("probability")[1]))


def train_forest(train: DataFrame, num_trees: int = 10, max_depth: int = 2, max_features: str = "sqrt",
                 seed: int = 0, partitions: int | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit one forest on weighted training rows; return it and its training predictions."""
    partitions = partitions or partitions_for(train.count())
    rows = stable_partitions(class_weights(train, "label"), partitions)
    model = forest(num_trees, max_depth, max_features, seed).fit(rows)
    scored = prediction_columns(model.transform(rows))
    return model, scored.select(ITEM, "label", "prediction", "probability")


@dataclass
class SearchResult:
    model: PipelineModel
    table: DataFrame


def random_search(train_folds: DataFrame, n_iter: int = SEARCH_DRAWS, seed: int = 0,
                  parallelism: int | None = None, partitions: int | None = None,
                  space: list[tuple[int, str, int]] | None = None) -> SearchResult:
    """Cross-validate sampled grid points on the given folds; refit the best on all rows.

    ``train_folds`` holds model-frame rows with a ``fold`` column.  Every
    (grid point, fold) fit is submitted to one thread pool, so fits of all folds
    run concurrently as Spark jobs; accuracy on the held-out fold is unweighted,
    weights only steer fitting.  Ties go to the earlier drawn point.
    """
    spark = train_folds.sparkSession
    partitions = partitions or partitions_for(train_folds.count())
    parallelism = parallelism or 2 * max(1, spark.sparkContext.defaultParallelism)
    rows = stable_partitions(class_weights(train_folds, "label"), partitions).persist()
    points = draw_points(n_iter, seed, space)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())

    def fit_and_score(point: tuple[int, str, int], k: int) -> float:
        trees, features, depth = point
        fitted = forest(trees, depth, features, seed).fit(rows.where(F.col("fold") != k))
        return evaluator.evaluate(fitted.transform(rows.where(F.col("fold") == k)))

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {(i, k): pool.submit(inheritable_thread_target(spark)(fit_and_score), p, k)
                       for i, p in enumerate(points) for k in folds}
            scores = {key: f.result() for key, f in futures.items()}
        metrics = [sum(scores[(i, k)] for k in folds) / len(folds) for i in range(len(points))]
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        trees, features, depth = points[best]
        best_model = forest(trees, depth, features, seed).fit(rows)
    finally:
        rows.unpersist()
    table = spark.createDataFrame(
        [(t, f, d, float(m), i == best) for i, ((t, f, d), m) in enumerate(zip(points, metrics))],
        "num_trees int, max_features string, max_depth int, mean_cv_accuracy double, is_best boolean")
    return SearchResult(best_model, table)


@dataclass
class TrainingRun:
    """Everything one training run wrote, by path, plus its in-memory results."""

    root: str
    model_path: str
    train_path: str
    test_path: str
    scores_path: str
    search: DataFrame
    split: DataFrame
    model: PipelineModel
    fitted: PipelineModel
    n_test: int

    def load_model(self) -> PipelineModel:
        return PipelineModel.load(self.model_path)


def split_features(features: DataFrame, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Per-item split labels: ``ItemDescription, SalesSuccess, split`` plus fold ranks."""
    return stratified_split(features, ITEM, LABEL, test_size, seed)


def train_and_evaluate(spark: SparkSession, features: DataFrame, out_dir: str, test_size: float = 0.25,
                       seed: int = 0, n_iter: int = SEARCH_DRAWS, space: list[tuple[int, str, int]] | None = None) -> TrainingRun:
    """Split, search ``space`` (by default the whole grid), refit, save the model and write test scores.

    The split is stored once and everything is read from there; train and test are also written as CSV for other tools.
    """
    split = stage_table(split_features(features, test_size, seed), os.path.join(out_dir, "split"))
    train_path, test_path = os.path.join(out_dir, "train"), os.path.join(out_dir, "test")
    csv_sink(split.where(F.col("split") == "train").select(*features.columns), train_path)
    csv_sink(split.where(F.col("split") == "test").select(*features.columns), test_path)

    search = random_search(model_frame(stratified_folds(split, FOLDS), extra=("fold",)), n_iter, seed, space=space)
    model_path = os.path.join(out_dir, "model")
    search.model.save(model_path)
    loaded = PipelineModel.load(model_path)
    scored = prediction_columns(loaded.transform(model_frame(split.where(F.col("split") == "test"))))
    metrics = stage_table(classification_metrics(scored, "label", "prediction"), os.path.join(out_dir, "test_metrics"))
    scores_path = os.path.join(out_dir, "scores")
    metrics_sink(metrics.select("accuracy", "roc_auc"), scores_path)
    return TrainingRun(out_dir, model_path, train_path, test_path, scores_path, stage_table(search.table, os.path.join(out_dir, "search")),
                       split, loaded, search.model, int(metrics.first()["n_rows"]))


def evaluate_splits(run: TrainingRun, features: DataFrame) -> DataFrame:
    """Accuracy and hard-prediction AUC of the saved model on train and test."""
    scored = prediction_columns(run.load_model().transform(
        model_frame(features).join(run.split.select(ITEM, "split"), ITEM)))
    return classification_metrics(scored, "label", "prediction", ["split"])


def compare_and_publish(run: TrainingRun, saved_path: str) -> DataFrame:
    """Score the model saved at ``saved_path`` and the new one on the new test items; publish the new one there if it is better.

    The saved model is used as it is, and it stays unless the new one's accuracy is strictly higher.
    """
    spark = run.split.sparkSession
    test = model_frame(run.split.where(F.col("split") == "test"))
    saved, new = (prediction_columns(fitted.transform(test)).select(F.lit(name).alias("model"), "label", "prediction")
                  for name, fitted in (("saved", load_model(spark, saved_path)), ("new", run.model)))
    rows = {row["model"]: row for row in classification_metrics(saved.union(new), "label", "prediction", ["model"]).collect()}
    better = "new" if rows["new"]["accuracy"] > rows["saved"]["accuracy"] else "saved"
    if better == "new":
        publish_model(spark, run.model, saved_path)
    return spark.createDataFrame([(name, row["n_rows"], row["accuracy"], row["roc_auc"], name == better) for name, row in rows.items()],
                                 "model string, n_test bigint, accuracy double, roc_auc double, published boolean")


def backtest(features: DataFrame, period: str, stage_dir: str, seed: int = 0) -> DataFrame:
    """Per value of ``period`` (a column of launch dates): how well a forest fitted on earlier items alone predicts its items.

    Periods without earlier items of both classes are left out.  The fits of all periods run at the same time.
    """
    spark = features.sparkSession
    rows = model_frame(features, extra=(period,)).persist()
    try:
        # One row for each period and class.
        sizes = rows.groupBy(period, "label").agg(F.count(F.lit(1)).alias("n")).collect()
        periods = sorted({row[period] for row in sizes})
        earlier = {one: Counter() for one in periods}
        for one in periods:
            for row in sizes:
                earlier[one][row["label"]] += row["n"] * (row[period] < one)
        tested = [one for one in periods if min(earlier[one][0], earlier[one][1]) > 0]

        def predict(one: dt.date) -> DataFrame:
            partitions = partitions_for(sum(earlier[one].values()))  # later items must not even change how rows are dealt
            fitted, _ = train_forest(rows.where(F.col(period) < F.lit(one)), seed=seed, partitions=partitions)
            scored = prediction_columns(fitted.transform(rows.where(F.col(period) == F.lit(one))))
            return stage_table(scored.select(period, "label", "prediction"), os.path.join(stage_dir, str(one)))

        with ThreadPoolExecutor(max_workers=max(1, spark.sparkContext.defaultParallelism)) as pool:
            predicted = list(pool.map(inheritable_thread_target(spark)(predict), tested))
    finally:
        rows.unpersist()
    known = spark.createDataFrame([(one, sum(earlier[one].values())) for one in tested], f"{period} date, n_train bigint")
    if not predicted:
        return known.selectExpr(period, "n_train", "0L n_test", "0L n_success", "0D accuracy", "0D roc_auc")
    scored = reduce(DataFrame.union, predicted)
    successes = scored.groupBy(period).agg(F.sum("label").cast("bigint").alias("n_success"))
    return (known.join(classification_metrics(scored, "label", "prediction", [period]), period).join(successes, period)
            .select(period, "n_train", F.col("n_rows").alias("n_test"), "n_success", "accuracy", "roc_auc"))
