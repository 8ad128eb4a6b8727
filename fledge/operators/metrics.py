"""Classification metrics over scored rows, computed as aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                           group_cols: Sequence[str] = ()) -> DataFrame:
    """``n_rows``, unweighted ``accuracy`` and hard-prediction ``roc_auc`` per group.

    The AUC of 0/1 predictions is ``(TP / positives + TN / negatives) / 2``,
    NULL when a class is absent.
    """
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    agg = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((y == p).cast("int")).alias("correct"),
        F.sum(((y == 1) & (p == 1)).cast("int")).alias("tp"),
        F.sum((y == 1).cast("int")).alias("positives"),
        F.sum(((y == 0) & (p == 0)).cast("int")).alias("tn"),
        F.sum((y == 0).cast("int")).alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 (F.col("tp") / F.col("positives") + F.col("tn") / F.col("negatives")) / 2)
    return agg.select(*group_cols, "n_rows", (F.col("correct") / F.col("n_rows")).alias("accuracy"),
                      auc.alias("roc_auc"))


def outcome_label(prediction) -> F.Column:
    """1 becomes 'Success', 0 'Failure'; anything else 'Unexpected Result'."""
    col = F.col(prediction) if isinstance(prediction, str) else prediction
    return (F.when(col.isNull(), F.lit(None).cast("string"))
             .when(col == 1, "Success").when(col == 0, "Failure").otherwise("Unexpected Result"))
