"""Exact interpolated percentiles per group without holding a group in one task.

For a group with sorted values v0..v(n-1) and fraction f, the percentile is
``v(i) + (r - i) * (v(i+1) - v(i))`` with ``r = f * (n - 1)`` and
``i = floor(r)`` (just ``v(i)`` when ``i = n - 1``): linear interpolation
between closest ranks, as NumPy's default.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task.  Here a mergeable quantile sketch (``percentile_approx``, whose
returned value has a rank within ``n / accuracy`` of the probe) brackets each
wanted rank from both sides with a four-fold margin.  Groups of at most
``accuracy`` values use their whole range as the bracket.  One aggregation
then counts, per group and fraction, the values below the bracket and each
distinct value inside it; a running sum over those distinct values locates
``v(i)`` and ``v(i+1)`` exactly.  The rows handled per group are bounded by
the sketch error (about ``8 n / accuracy`` distinct values) or by
``accuracy``, never by the whole group.

The per-group bracket table has one row per group and fraction; adaptive
execution broadcasts it once its measured size is known, so rows of a hot
group are never gathered by a join on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import stage_table

GROUP_PLACEHOLDER = "__all__"


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      fractions: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group and fraction: ``*group_cols, fraction, n, percentile`` (n counts non-null values)."""
    groups = list(group_cols) or [GROUP_PLACEHOLDER]
    data = df if group_cols else df.withColumn(GROUP_PLACEHOLDER, F.lit(0))
    data = data.select(*groups, F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    fracs = [float(f) for f in fractions]
    margin = 4.0 / accuracy
    probes = [max(0.0, f - margin) for f in fracs] + [min(1.0, f + margin) for f in fracs]
    k = len(fracs)
    small = F.col("n") <= accuracy

    stats = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", probes, accuracy).alias("probe"),
    )
    brackets = stats.select(*groups, F.explode(F.array(*[F.struct(
        F.lit(j).alias("j"),
        F.lit(fracs[j]).alias("fraction"),
        F.col("n").alias("n"),
        F.when(small, F.lit(float("-inf"))).otherwise(F.col("probe")[j]).alias("lo"),
        F.when(small, F.lit(float("inf"))).otherwise(F.col("probe")[k + j]).alias("hi"),
    ) for j in range(k)])).alias("b")).select(*groups, "b.*")

    # Staged, so that their size is known and the data need not be shuffled to meet them.
    brackets = stage_table(brackets, new_run_dir(df.sparkSession, "percentile-brackets"))

    keys = [*groups, "j", "fraction", "n"]
    counted = (data.join(brackets, groups)
               .where(F.col("v") <= F.col("hi"))
               .withColumn("v", F.when(F.col("v") < F.col("lo"), F.lit(float("-inf"))).otherwise(F.col("v")))
               .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")))
    running = counted.withColumn(
        "cum", F.sum("c").over(Window.partitionBy(*keys).orderBy("v")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    r = F.col("fraction") * (F.col("n") - 1)
    i = F.floor(r)
    picked = running.groupBy(*keys).agg(
        F.min(F.when(F.col("cum") >= i + 1, F.col("v"))).alias("vi"),
        F.min(F.when(F.col("cum") >= i + 2, F.col("v"))).alias("vnext"),
    )
    out = picked.select(
        *groups, "fraction", "n",
        F.when(i >= F.col("n") - 1, F.col("vi"))
         .otherwise(F.col("vi") + (r - i) * (F.col("vnext") - F.col("vi"))).alias("percentile"),
    )
    return out if group_cols else out.drop(GROUP_PLACEHOLDER)


def approx_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                       fractions: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group and fraction, a sketch-based percentile that is one of the values.

    Its rank is within ``n / accuracy`` of the wanted position; memory per group
    is bounded by the accuracy, not by the group size.
    """
    fracs = [float(f) for f in fractions]
    agg = df.groupBy(*group_cols).agg(
        F.count(F.col(value_col)).alias("n"),
        F.percentile_approx(F.col(value_col).cast("double"), fracs, accuracy).alias("p"),
    )
    return agg.select(
        *group_cols, "n",
        F.explode(F.arrays_zip(F.array(*[F.lit(f) for f in fracs]).alias("fraction"), F.col("p").alias("percentile")))
         .alias("z"),
    ).select(*group_cols, "z.fraction", "n", "z.percentile")
