"""Weekly waste, selling-week ordinals and the per-item feature table.

Waste is summed per item and week for every item; each selling week of a new
item gets that week's waste (waste in weeks without sales is not carried).  An
item's selling weeks are numbered from one in hierarchy-then-week order, the
first ``weeks`` are pivoted to one wide row, and the top-seller label is
attached by item name, zero-filling absent values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import week_label
from ..sources.schemas import WEEKLY_MEASURES, feature_columns
from .cohort import HIERARCHY, ITEM, item_order, label_counts, repeat_by_labels


def nonzero_adjustments(waste: DataFrame) -> DataFrame:
    """Waste lines that change stock: zero amounts dropped, negative and missing kept."""
    return waste.where(~F.col("AdjustmentAmount").eqNullSafe(0))


def weekly_waste(waste: DataFrame) -> DataFrame:
    """Units wasted per item and week (NULL amounts count as nothing).

    Lines without a usable date form a NULL week, dropped after aggregating.
    """
    return (nonzero_adjustments(waste).where(F.col(ITEM).isNotNull())
            .groupBy(ITEM, "WeekDate")
            .agg(F.coalesce(F.sum("AdjustmentAmount"), F.lit(0)).cast("bigint").alias("AdjustmentAmount"))
            .where(F.col("WeekDate").isNotNull()))


def weekly_waste_by_reason(waste: DataFrame) -> DataFrame:
    """Units wasted per item, week and adjustment reason; lines without a reason form a group of their own."""
    return (nonzero_adjustments(waste).where(F.col(ITEM).isNotNull())
            .groupBy(ITEM, "WeekDate", "AdjustmentReason")
            .agg(F.coalesce(F.sum("AdjustmentAmount"), F.lit(0)).cast("bigint").alias("AdjustmentAmount"))
            .where(F.col("WeekDate").isNotNull()))


def cumulative_waste(weekly: DataFrame) -> DataFrame:
    """Running waste per item over all of its waste weeks."""
    frame = Window.partitionBy(ITEM).orderBy("WeekDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("AdjustmentAmountCum", F.sum("AdjustmentAmount").over(frame))


def sales_with_waste(weekly_sales: DataFrame, waste_cum: DataFrame) -> DataFrame:
    """Each selling week with the waste of the same item and week, NULL when none."""
    return weekly_sales.join(waste_cum, [ITEM, "WeekDate"], "left").select(
        ITEM, *HIERARCHY, "WeekDate", "QuantitySold", "OnPromotion", "AdjustmentAmount", "AdjustmentAmountCum")


def lost_waste(weekly_sales: DataFrame, weekly: DataFrame, new_items: DataFrame) -> DataFrame:
    """Waste weeks of new items with no selling row, flagged when on or before launch."""
    sold_weeks = weekly_sales.select(ITEM, "WeekDate").distinct()
    return (weekly.join(new_items.select(ITEM, "ItemMinDate"), ITEM)
            .join(sold_weeks, [ITEM, "WeekDate"], "left_anti")
            .select(ITEM, "WeekDate", "AdjustmentAmount",
                    (F.col("WeekDate") <= F.col("ItemMinDate")).alias("before_launch")))


def sale_week_ordinal(weekly_sales: DataFrame, weekly_waste: DataFrame) -> DataFrame:
    """Number each item's selling weeks ``Week1``, ``Week2``, ... skipping gap weeks, with the waste of each.

    Weeks are numbered before they meet the waste, so that a reader of the first weeks joins no others.
    """
    numbered = weekly_sales.withColumn("week_ordinal", F.row_number().over(item_order()))
    return numbered.join(weekly_waste, [ITEM, "WeekDate"], "left").select(
        ITEM, *HIERARCHY, "WeekDate", "QuantitySold", "OnPromotion", "AdjustmentAmount", "week_ordinal")


def first_selling_weeks(ordinals: DataFrame, weeks: int = 4) -> DataFrame:
    """The first ``weeks`` selling weeks of every item (a per-item top-n)."""
    return (ordinals.where(F.col("week_ordinal") <= weeks)
            .select(ITEM, week_label("week_ordinal").alias("SaleWeek"), "QuantitySold", "OnPromotion",
                    "AdjustmentAmount"))


def with_sale_week(ordinals: DataFrame) -> DataFrame:
    """Ordinal rows with their ``SaleWeek`` label, as published."""
    return ordinals.select(ITEM, *HIERARCHY, "WeekDate", "QuantitySold", "OnPromotion", "AdjustmentAmount",
                           week_label("week_ordinal").alias("SaleWeek"))


def pivot_weeks(first_weeks: DataFrame, weeks: int = 4, measures=WEEKLY_MEASURES) -> DataFrame:
    """One row per item with ``<measure>_Week<k>`` columns, grouped by measure."""
    labels = [f"Week{k}" for k in range(1, weeks + 1)]
    wide = (first_weeks.groupBy(ITEM).pivot("SaleWeek", labels)
            .agg(*[F.first(m, ignorenulls=True).alias(m) for m in measures]))
    if len(measures) == 1:
        renamed = [F.col(lbl).alias(f"{measures[0]}_{lbl}") for lbl in labels]
    else:
        renamed = [F.col(f"{lbl}_{m}").alias(f"{m}_{lbl}") for m in measures for lbl in labels]
    return wide.select(ITEM, *renamed)


def fill_missing(df: DataFrame, columns: list[str], value: int = 0) -> DataFrame:
    """Zero-fill absent weeks and absent waste."""
    return df.fillna(value, subset=columns)


def launch_features(wide: DataFrame, totals_labelled_counts: DataFrame, weeks: int = 4) -> DataFrame:
    """Wide rows matched by item name with every labelled item-total row (fan-out kept)."""
    cols = feature_columns(weeks)
    factor = F.col("n_rows")
    counts = totals_labelled_counts
    joined = repeat_by_labels(wide.join(counts.select(ITEM, "n_rows"), ITEM),
                              counts.select(ITEM, "n_fail", "n_success"), factor)
    return fill_missing(joined.select(ITEM, *cols, F.col("SalesSuccess").cast("int").alias("SalesSuccess")), cols)


def labelled_counts(labels: DataFrame) -> DataFrame:
    """Per item: label-row counts by class and the number of its item-total rows."""
    return label_counts(labels).withColumn("n_rows", F.col("n_fail") + F.col("n_success"))


def launch_features_per_item(wide: DataFrame, labels: DataFrame, weeks: int = 4) -> DataFrame:
    """Exactly one row per item; the label is 1 when any of its label rows is 1."""
    cols = feature_columns(weeks)
    best = labels.groupBy(ITEM).agg(F.max("SalesSuccess").cast("int").alias("SalesSuccess"))
    return fill_missing(wide.join(best, ITEM).select(ITEM, *cols, "SalesSuccess"), cols)
