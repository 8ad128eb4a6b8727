"""Exact-size stratified splits and folds that do not depend on partitioning.

Rows are ordered within their class by ``md5('<seed>:<key>')``.  To rank a
class without sending it to one task, rows are spread over hash buckets (the
first hex digits of the digest); bucket sizes are counted per class (a table
of at most ``classes x buckets`` rows), turned into running offsets, and added
to a row's rank inside its bucket.  The result equals a global rank by digest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 3


def _digest(key: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def class_rank(df: DataFrame, key: str, label: str, seed: int = 0) -> DataFrame:
    """Add ``class_rank`` (0-based rank within ``label`` by seeded digest) and ``class_size``."""
    hashed = (df.withColumn("_digest", _digest(key, seed))
                .withColumn("_bucket", F.conv(F.substring("_digest", 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")))
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_size"))
    by_bucket = Window.partitionBy(label).orderBy("_bucket")
    offsets = (sizes
               .withColumn("_offset", F.coalesce(F.sum("_bucket_size").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("class_size", F.sum("_bucket_size").over(Window.partitionBy(label)))
               .select(label, "_bucket", "_offset", "class_size"))
    within = Window.partitionBy(label, "_bucket").orderBy("_digest", key)
    return (hashed.join(offsets, [label, "_bucket"])
            .withColumn("class_rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_digest", "_bucket", "_offset"))


def split_quotas(sizes: DataFrame, label: str, test_size: float) -> DataFrame:
    """Test rows per class: ``ceil(test_size * n)`` shared by largest remainder.

    ``sizes`` holds one row per class with its row count ``n``; the result holds ``label`` and ``quota``.
    """
    too_small = sizes.where(F.col("n") < 2).first()
    if too_small is not None:
        raise ValueError(f"class {too_small[label]!r} has {too_small['n']} row(s); a stratified split needs at least two")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    wanted = math.ceil(test_size * total)
    exact = F.lit(float(wanted)) * F.col("n") / F.lit(float(max(total, 1)))
    shares = sizes.select(label, F.floor(exact).alias("whole"), (exact - F.floor(exact)).alias("rest"))
    leftover = wanted - (shares.agg(F.sum("whole")).first()[0] or 0)
    # One row per class, not per item.
    place = F.row_number().over(Window.orderBy(F.desc("rest"), label))
    return shares.select(label, (F.col("whole") + F.when(place <= leftover, 1).otherwise(0)).alias("quota"))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``class_rank`` with exact class-preserving sizes."""
    ranked = class_rank(df, key, label, seed)
    quotas = split_quotas(df.groupBy(label).agg(F.count(F.lit(1)).alias("n")), label, test_size)
    return (ranked.join(quotas, label)
            .withColumn("split", F.when(F.col("class_rank") < F.col("quota"), "test").otherwise("train"))
            .withColumn("train_rank", F.col("class_rank") - F.col("quota"))
            .select(*df.columns, "class_rank", "split", "train_rank"))


def stratified_folds(split_rows: DataFrame, folds: int = 5) -> DataFrame:
    """Training rows of a split with ``fold`` in 0..folds-1; class fold sizes differ by at most one."""
    return (split_rows.where(F.col("split") == "train")
            .withColumn("fold", (F.col("train_rank") % folds).cast("int")))
