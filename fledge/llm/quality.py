"""A quality classifier: support vectors over naive Bayes features.

A text is the set of its byte 4-grams and of one mark for each doubling of the number of words that repeat the word
before, hashed to ``FEATURES`` numbers.
Each feature is scaled by the log-ratio of its share in good and bad texts, and a linear model with hinge loss is
fitted by dual coordinate descent.  A logistic curve, fitted on labelled texts the model has not seen, turns margins
into scores from 0 to 1.

The model is fitted on at most ``sample_size`` labelled texts, chosen by the hash of their keys; every text is scored.
Null and empty texts have no features and get the score of a margin of 0.  Without labels of both classes, every score
is the share of label 1, or 0.5 if there is no label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm.words import hash_words, mix, release_memory, split_words
from fledge.sources.tables import read_table

FEATURES = 1 << 18
SAMPLE_SIZE = 8_000
ACCEPT = 0.3


def features(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text, in ascending order."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8).astype(np.uint64)
    if not len(data):
        return np.zeros(0, dtype=np.int32)
    data = np.concatenate([[np.uint64(32)], data, np.full(3, 32, dtype=np.uint64)])
    grams = data[:-3] << np.uint64(24) | data[1:-2] << np.uint64(16) | data[2:-1] << np.uint64(8) | data[3:]
    words = hash_words(split_words(text))
    repeated = np.count_nonzero(words[1:] == words[:-1])
    # One feature for each doubling of the number of words that repeat the word before.
    repeats = np.arange(int(repeated).bit_length(), dtype=np.uint64) + np.uint64(1 << 40)
    return np.unique(mix(np.concatenate([grams, repeats])) % np.uint64(FEATURES)).astype(np.int32)


@dataclass
class QualityModel:
    """Feature weights (already scaled by the log-ratios), and the logistic curve of the margins."""

    weights: np.ndarray
    scales: np.ndarray
    slope: float
    offset: float

    def margin(self, numbers: np.ndarray) -> float:
        length = np.linalg.norm(self.scales[numbers])
        return float(self.weights[numbers].sum() / length) if length else 0.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def descend(rows: list[np.ndarray], signs: np.ndarray, scales: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of the linear hinge-loss model by dual coordinate descent, one coefficient for each row."""
    weights = np.zeros(len(scales))
    dual = np.zeros(len(rows))
    units = [scales[row] / (np.linalg.norm(scales[row]) or 1) for row in rows]
    share = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    limits = cost * 0.5 / share  # both classes weigh the same in total
    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ units[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), limits[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * units[i]
                dual[i] = new
    return weights


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of the margins, by Newton's method with a little shrinkage."""
    slope_offset = np.zeros(2)
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ slope_offset, -30, 30)))
        gradient = inputs.T @ (chance - labels) + 1e-2 * slope_offset
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        slope_offset -= np.linalg.solve(curvature, gradient)
    return float(slope_offset[0]), float(slope_offset[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four of five rows and the curve on the fifth."""
    flat = np.zeros(FEATURES)
    if len(set(labels.tolist())) < 2:
        share = min(max(float(labels.mean()), 1e-6), 1 - 1e-6) if len(labels) else 0.5
        return QualityModel(flat, flat, 0.0, float(np.log(share / (1 - share))))
    ranked = np.empty(len(labels), dtype=np.int64)
    for label in (0, 1):  # each class gives a fifth of its rows to the curve
        ranked[labels == label] = np.arange(np.count_nonzero(labels == label))
    held = ranked % 5 == 4
    counts = {label: np.ones(FEATURES) for label in (0, 1)}
    for row, label, out in zip(rows, labels.tolist(), held):
        if not out:
            counts[label][row] += 1
    scales = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = descend([row for row, out in zip(rows, held) if not out], np.where(labels[~held] == 1, 1.0, -1.0), scales)
    model = QualityModel((weights * scales).astype(np.float32), scales.astype(np.float32), 1.0, 0.0)
    check = held if len(set(labels[held].tolist())) == 2 else ~held
    margins = np.array([model.margin(row) for row, out in zip(rows, check) if out])
    model.slope, model.offset = fit_curve(margins, labels[check])
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> QualityModel:
    """Fit the model on documents with a quality label (columns doc_id and quality)."""
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                                             ["doc_id", "quality", "features"])

    rows = texts.select("doc_id", F.col("quality").cast("int"), "text").mapInArrow(
        number, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, quality int, features binary")
    found = sorted(set(map(tuple, rows.dropDuplicates(["doc_id"]).collect())))
    return fit([np.frombuffer(row[2], dtype=np.int32) for row in found], np.array([row[1] for row in found], dtype=np.int64))


def score_quality(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The score of a text, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())
        release_memory()
        return scores

    return F.arrow_udf(score_batch, "double")(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score_quality(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
