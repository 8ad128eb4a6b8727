"""A pipeline that turns raw documents into token ids for training a language model.

Each stage takes a session, the documents that the stage before it left, and the folder of the tables, and returns the
documents that it leaves.  ``run`` writes every stage's result to the shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm import byte_bpe, decontaminate, quality, repeated_passages, shingle_join
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table


def with_lengths(documents: DataFrame) -> DataFrame:
    """Bring n_chars, where there is such a column, in line with the texts."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def accept_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the table of labels, rejects."""
    model = quality.learn_quality(documents, read_table(spark, folder, "labels"))
    return documents.where(quality.score_quality(spark, F.col("text"), model) >= quality.ACCEPT)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return shingle_join.drop_near_duplicates(documents)


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of more than 50 words, or of 400 bytes, that occur more than once."""
    return with_lengths(repeated_passages.drop_repeats(documents))


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark, and drop documents that are mostly benchmark text."""
    return with_lengths(decontaminate.remove_contamination(documents, read_table(spark, folder, "benchmark")))


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    encoded = documents.withColumn("token_ids", byte_bpe.encode(spark, F.col("text")))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("accept_quality", accept_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_repeated_passages", drop_repeated_passages),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stage_table(stage(spark, documents, folder), new_run_dir(spark, name))
    return documents
