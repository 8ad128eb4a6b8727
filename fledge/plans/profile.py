"""Profiles of the feature table and the input bounds learnt from it.

Statistics are computed per column on a long (column, value) view of the
table, so every column's work is spread by column name and value rather than
held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quantiles import approx_percentiles, exact_percentiles
from ..sources.schemas import feature_columns, model_inputs
from .validation import utc_day

QUARTILES = (0.25, 0.5, 0.75)
PROFILE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
BOUNDS_DOCUMENT_SCHEMA = "map<string,struct<min:double,max:double>>"


def numeric_columns(weeks: int = 4) -> list[str]:
    """The feature table's numeric columns: the weekly measures and the label."""
    return [*feature_columns(weeks), "SalesSuccess"]


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value`` rows, one per cell of the given columns."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def _quartile_columns(quartiles: DataFrame) -> DataFrame:
    return quartiles.groupBy("column_name").agg(
        *[F.max(F.when(F.col("fraction") == q, F.col("percentile"))).alias(name)
          for q, name in zip(QUARTILES, ("q25", "q50", "q75"))])


def profile_features(features: DataFrame, weeks: int = 4) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    values = long_values(features, numeric_columns(weeks))
    quartiles = _quartile_columns(exact_percentiles(values, ["column_name"], "value", QUARTILES))
    return _moments(values).join(quartiles, "column_name").select(*PROFILE_COLUMNS)


def profile_features_approx(features: DataFrame, weeks: int = 4, accuracy: int = 10000) -> DataFrame:
    """As :func:`profile_features`, with sketch-based quartiles for very large tables."""
    values = long_values(features, numeric_columns(weeks))
    quartiles = _quartile_columns(approx_percentiles(values, ["column_name"], "value", QUARTILES, accuracy))
    return _moments(values).join(quartiles, "column_name").select(*PROFILE_COLUMNS)


def learn_bounds(features: DataFrame, weeks: int = 4) -> DataFrame:
    """Smallest and largest value of each model input, as doubles."""
    return (long_values(features, model_inputs(weeks)).groupBy("column_name")
            .agg(F.min("value").alias("min"), F.max("value").alias("max")))


def bounds_document(bounds: DataFrame) -> DataFrame:
    """The bounds as one JSON object ``{column: {"min": .., "max": ..}}`` in one row."""
    entries = F.collect_list(F.struct("column_name", F.struct("min", "max")))
    return bounds.agg(F.to_json(F.map_from_entries(entries)).alias("value"))


def save_bounds(bounds: DataFrame, path: str) -> None:
    """Write the bounds as one JSON document."""
    bounds_document(bounds).coalesce(1).write.mode("errorifexists").text(path)


def load_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved bounds document back as ``column_name, min, max`` rows."""
    doc = spark.read.text(path).select(F.from_json("value", BOUNDS_DOCUMENT_SCHEMA).alias("m"))
    return doc.select(F.explode("m").alias("column_name", "b")).select("column_name", "b.min", "b.max")


def bounds_coverage(features: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per bounded input: rows below, above and the share within the inclusive range."""
    names = [c for c in model_inputs() if c in features.columns]
    values = long_values(features, names).join(F.broadcast(bounds.select("column_name", "min", "max")),
                                               "column_name")
    return (values.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((F.col("value") < F.col("min")).cast("int")).cast("bigint").alias("n_below"),
                 F.sum((F.col("value") > F.col("max")).cast("int")).cast("bigint").alias("n_above"))
            .withColumn("share_within", (F.col("n_rows") - F.col("n_below") - F.col("n_above")) / F.col("n_rows")))


def score_drift(inputs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per UTC day and model input: the mean over accepted requests, and whether it lies outside the learnt bounds.

    ``inputs`` holds one wide row for each accepted request.  Without learnt bounds there is no verdict.
    """
    days = inputs.select(utc_day("received_at").alias("day"), *model_inputs())
    means = (days.unpivot(["day"], model_inputs(), "column_name", "value").groupBy("day", "column_name")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean_value")))
    # One row for each model input.
    return (means.join(F.broadcast(bounds.select("column_name", "min", "max")), "column_name", "left")
            .select("day", "column_name", "n_rows", "mean_value", "min", "max",
                    ((F.col("mean_value") < F.col("min")) | (F.col("mean_value") > F.col("max"))).alias("drifted")))
