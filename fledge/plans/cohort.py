"""New-product cohort, weekly roll-up and top-seller labels.

An item is keyed by its description text.  It is *new* when its first sale
comes strictly after the first date of the sales history and its last sale
comes strictly after one calendar month past its first.  Its weeks strictly
after its first sale's date (so the launch week is always dropped), minus any
excluded weeks, form the cohort.  Sales are pooled over stores and codes.

The weekly roll-up aggregates lines to (item, hierarchy, week) *before*
anything is joined, so a hot item is reduced by map-side partial aggregation
and the lifespan is attached to weekly rows with a window instead of a join
over lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import maturity_date, week_start
from ..operators.quantiles import approx_percentiles, exact_percentiles
from ..session import new_run_dir
from ..sources.tables import stage_table

HIERARCHY = ["FamilyName", "CategoryName", "ClassName"]
ITEM = "ItemDescription"
DEFAULT_EXCLUDED_WEEKS = (dt.date(2020, 4, 27),)
SENSITIVITY_PERCENTILES = (50, 75, 80, 90, 95)

LIFESPAN_COLUMNS = ["ItemMinDate", "ItemMaxDate", "NewProductDate"]
LINE_COLUMNS = ["ID", ITEM, *HIERARCHY, "Date", "WeekDate", "QuantitySold", "OnPromotion"]


def _excluded(weeks: Sequence[dt.date] | None) -> list[dt.date]:
    return list(weeks) if weeks else []


def item_lifespan(sales: DataFrame) -> DataFrame:
    """First and last sale date of each item, and the date one month after the first.

    Lines without a usable date are ignored (an item with none has no row).
    """
    return (sales.where(F.col(ITEM).isNotNull())
            .groupBy(ITEM).agg(F.min("Date").alias("ItemMinDate"), F.max("Date").alias("ItemMaxDate"))
            .where(F.col("ItemMinDate").isNotNull())
            .withColumn("NewProductDate", maturity_date("ItemMinDate")))


def history_start(sales: DataFrame) -> DataFrame:
    """One row: first and last date of the history, over lines that name an item.

    Lines without a usable date are ignored.
    """
    return (sales.where(F.col(ITEM).isNotNull())
            .agg(F.min("Date").alias("history_start"), F.max("Date").alias("history_end")))


def history_start_value(sales: DataFrame) -> Column:
    """The history start as a scalar subquery, for comparisons against every row."""
    return sales.where(F.col(ITEM).isNotNull()).select(F.min("Date")).scalar()


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared folder and read back."""
    return stage_table(df, new_run_dir(df.sparkSession, label))


def sales_with_lifespan(sales: DataFrame, lifespan: DataFrame | None = None) -> DataFrame:
    """Every usable line naming an item, with its item's lifespan attached.

    The lifespan side has one row per item and must be a materialised table
    (it is staged when not given): then both join inputs are plain shuffles, so
    adaptive execution either broadcasts the measured-small side or splits the
    hot item's partition of the lines across tasks.
    """
    lifespan = staged(item_lifespan(sales), "lifespan") if lifespan is None else lifespan
    return (sales.where(F.col(ITEM).isNotNull()).select(*LINE_COLUMNS)
            .join(lifespan, ITEM).select(*LINE_COLUMNS, *LIFESPAN_COLUMNS))


def is_new(start: Column) -> Column:
    """Predicate over lifespan columns: launched after ``start`` with over a month of span."""
    return (F.col("ItemMinDate") > start) & (F.col("NewProductDate") < F.col("ItemMaxDate"))


def lifespan_from_weeks(per_week: DataFrame) -> DataFrame:
    """Item lifespans from :func:`lines_per_week` sums (equal to :func:`item_lifespan` of the lines)."""
    return (per_week.groupBy(ITEM)
            .agg(F.min("first_date").alias("ItemMinDate"), F.max("last_date").alias("ItemMaxDate"))
            .withColumn("NewProductDate", maturity_date("ItemMinDate")))


def new_items(sales: DataFrame | None, per_week: DataFrame | None = None) -> DataFrame:
    """Lifespans of the items that are new.

    With ``per_week`` (for instance staged :func:`lines_per_week` sums) the
    lifespans and the history start come from it instead of the lines.
    """
    lifespan = item_lifespan(sales) if per_week is None else lifespan_from_weeks(per_week)
    start = lifespan.select(F.min("ItemMinDate")).scalar()
    return lifespan.where(is_new(start))


def not_excluded(excluded_weeks: Sequence[dt.date] | None) -> Column:
    """Predicate: the week is none of the excluded weeks (for instance a partial last week)."""
    weeks = _excluded(excluded_weeks)
    return ~F.col("WeekDate").isin([F.lit(w) for w in weeks]) if weeks else F.lit(True)


def exclude_weeks(df: DataFrame, excluded_weeks: Sequence[dt.date] | None) -> DataFrame:
    """Rows whose ``WeekDate`` is not excluded."""
    return df.where(not_excluded(excluded_weeks))


def in_cohort_week(excluded_weeks: Sequence[dt.date] | None) -> Column:
    """Predicate: the week is after the launch date and not excluded."""
    return (F.col("WeekDate") > F.col("ItemMinDate")) & not_excluded(excluded_weeks)


def new_product_cohort(sales: DataFrame, excluded_weeks=DEFAULT_EXCLUDED_WEEKS,
                       news: DataFrame | None = None) -> DataFrame:
    """Usable lines of new items after their launch week, excluded weeks removed.

    ``news`` should be a materialised table (it is staged when not given), for
    the reason given in :func:`sales_with_lifespan`.
    """
    news = staged(new_items(sales), "new-items") if news is None else news
    return (sales.where(F.col(ITEM).isNotNull()).select(*LINE_COLUMNS)
            .join(news, ITEM).where(in_cohort_week(excluded_weeks))
            .select(*LINE_COLUMNS, *LIFESPAN_COLUMNS))


def lines_per_week(sales: DataFrame) -> DataFrame:
    """Lines summed per (item, hierarchy, week), null hierarchy included.

    ``QuantitySold`` and ``OnPromotion`` are sums (NULL when all inputs are
    NULL).  Lines without a usable date form a NULL week, dropped after the
    aggregation.
    """
    return (sales.where(F.col(ITEM).isNotNull())
            .groupBy(ITEM, *HIERARCHY, "WeekDate")
            .agg(F.sum("QuantitySold").alias("QuantitySold"),
                 F.sum("OnPromotion").alias("OnPromotion"),
                 F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
            .where(F.col("WeekDate").isNotNull()))


def weekly_lines(per_week: DataFrame) -> DataFrame:
    """Weekly line sums with each item's lifespan, from a window over its weekly rows.

    Null-hierarchy rows still count toward the lifespan.
    """
    item = Window.partitionBy(ITEM)
    return (per_week
            .withColumn("ItemMinDate", F.min("first_date").over(item))
            .withColumn("ItemMaxDate", F.max("last_date").over(item))
            .withColumn("NewProductDate", maturity_date("ItemMinDate")))


def weekly_sales(sales: DataFrame | None, excluded_weeks=DEFAULT_EXCLUDED_WEEKS,
                 per_week: DataFrame | None = None) -> DataFrame:
    """Units sold and promoted lines per new item, full hierarchy and cohort week.

    ``sales`` may include lines without a usable date; they are ignored.  The
    history start and the lifespans come from the per-week aggregate; pass it
    as ``per_week`` (for instance staged with :func:`lines_per_week`) to read
    the lines only once.
    """
    per_week = lines_per_week(sales) if per_week is None else per_week
    start = per_week.select(F.min("first_date")).scalar()
    weekly = weekly_lines(per_week)
    return (weekly.where(is_new(start) & in_cohort_week(excluded_weeks)
                         & F.col("FamilyName").isNotNull() & F.col("CategoryName").isNotNull()
                         & F.col("ClassName").isNotNull())
            .select(ITEM, *HIERARCHY, "WeekDate",
                    F.coalesce("QuantitySold", F.lit(0)).cast("bigint").alias("QuantitySold"),
                    F.coalesce("OnPromotion", F.lit(0)).cast("bigint").alias("OnPromotion")))


def item_order() -> Window:
    """An item's weekly rows ordered by hierarchy text, then week."""
    return Window.partitionBy(ITEM).orderBy(*HIERARCHY, "WeekDate")


def cumulative_sales(weekly: DataFrame) -> DataFrame:
    """Running units per item over its weekly rows in hierarchy-then-week order."""
    frame = item_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(ITEM, *HIERARCHY, "WeekDate", "QuantitySold",
                         F.sum("QuantitySold").over(frame).alias("CumulativeQuantitySold"))


def average_weekly_sales(total: Column | str = "TotalQuantitySold", weeks: Column | str = "WeeksCount") -> Column:
    """Total units over the number of weeks *with a sales row*, as a double."""
    total = F.col(total) if isinstance(total, str) else total
    weeks = F.col(weeks) if isinstance(weeks, str) else weeks
    return total.cast("double") / weeks


def item_totals(weekly: DataFrame) -> DataFrame:
    """Total units, selling-week count and average weekly units per item and hierarchy."""
    return (weekly.groupBy(*HIERARCHY, ITEM)
            .agg(F.sum("QuantitySold").alias("TotalQuantitySold"), F.count(F.lit(1)).alias("WeeksCount"))
            .withColumn("AverageSales", average_weekly_sales()))


def category_counts(totals: DataFrame) -> DataFrame:
    """Item-hierarchy rows per category."""
    return totals.groupBy("CategoryName").agg(F.count(F.lit(1)).alias("n_items"))


def category_threshold(totals: DataFrame, percentile: float = 90) -> DataFrame:
    """Exact interpolated percentile of average weekly sales per category."""
    return (exact_percentiles(totals, ["CategoryName"], "AverageSales", [percentile / 100.0])
            .select("CategoryName", F.col("percentile").alias("threshold"), F.col("n").alias("n_items")))


def category_threshold_approx(totals: DataFrame, percentile: float = 90, accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentile per category, for categories too large to rank exactly."""
    return (approx_percentiles(totals, ["CategoryName"], "AverageSales", [percentile / 100.0], accuracy)
            .select("CategoryName", F.col("percentile").alias("threshold"), F.col("n").alias("n_items")))


def success_labels(totals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``SalesSuccess`` = 1 when the average reaches the category threshold (ties succeed)."""
    return (totals.join(thresholds.select("CategoryName", "threshold"), "CategoryName")
            .select(*HIERARCHY, ITEM, "AverageSales", "threshold",
                    (F.col("AverageSales") >= F.col("threshold")).cast("int").alias("SalesSuccess")))


def label_counts(labels: DataFrame) -> DataFrame:
    """Per item: how many of its label rows say 0 and how many say 1."""
    return labels.groupBy(ITEM).agg(
        F.sum(1 - F.col("SalesSuccess")).alias("n_fail"), F.sum("SalesSuccess").alias("n_success"))


def repeat_by_labels(df: DataFrame, counts: DataFrame, factor: Column | None = None) -> DataFrame:
    """Give each row of ``df`` one copy per label row of its item, carrying that label.

    This is the join of ``df`` with the labels on the item alone, written as a
    one-to-one join with per-item label counts followed by a bounded explode,
    so no many-to-many join is planned.
    """
    factor = F.lit(1) if factor is None else factor
    joined = df.join(counts, ITEM)
    labels = F.concat(F.array_repeat(F.lit(0), (F.col("n_fail") * factor).cast("int")),
                      F.array_repeat(F.lit(1), (F.col("n_success") * factor).cast("int")))
    return joined.withColumn("SalesSuccess", F.explode(labels)).drop("n_fail", "n_success")


def item_totals_labelled(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Item totals with every label of the same item name attached (m x m rows per item)."""
    return repeat_by_labels(totals, label_counts(labels)).select(
        *HIERARCHY, ITEM, "TotalQuantitySold", "WeeksCount", "AverageSales",
        F.col("SalesSuccess").cast("int").alias("SalesSuccess"))


def category_success_summary(labels: DataFrame) -> DataFrame:
    """Per category: rows judged, successes, their share, the bar and the top average."""
    return (labels.groupBy("CategoryName")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("SalesSuccess").cast("bigint").alias("n_success"),
                 F.max("threshold").alias("threshold"), F.max("AverageSales").alias("max_average"))
            .withColumn("success_share", F.col("n_success") / F.col("n_rows"))
            .select("CategoryName", "n_rows", "n_success", "success_share", "threshold", "max_average"))


def label_sensitivity(totals: DataFrame, percentiles=SENSITIVITY_PERCENTILES) -> DataFrame:
    """Successes per category as the percentile bar moves."""
    bars = (exact_percentiles(totals, ["CategoryName"], "AverageSales", [p / 100.0 for p in percentiles])
            .select("CategoryName", F.round(F.col("fraction") * 100).cast("int").alias("p"),
                    F.col("percentile").alias("threshold")))
    bar_array = bars.groupBy("CategoryName").agg(F.collect_list(F.struct("p", "threshold")).alias("bars"))
    per_row = (totals.select("CategoryName", "AverageSales").join(bar_array, "CategoryName")
               .select("CategoryName", "AverageSales", F.explode("bars").alias("bar")))
    passed = (per_row.groupBy("CategoryName", F.col("bar.p").alias("p"), F.col("bar.threshold").alias("threshold"))
              .agg(F.sum((F.col("AverageSales") >= F.col("bar.threshold")).cast("int")).cast("bigint")
                   .alias("n_success")))
    return passed.select("CategoryName", "p", "threshold", "n_success")


def launch_calendar(per_week: DataFrame) -> DataFrame:
    """New launches per launch week and category (an item counts in each of its categories), from :func:`lines_per_week` sums."""
    news = new_items(None, per_week=per_week).select(ITEM, week_start("ItemMinDate").alias("launch_week"))
    pairs = per_week.select(ITEM, "CategoryName").distinct()
    item = Window.partitionBy(ITEM)
    tagged = (pairs.join(news, ITEM)
              .withColumn("has_category", F.max(F.col("CategoryName").isNotNull().cast("int")).over(item)))
    kept = tagged.where(F.col("CategoryName").isNotNull() | (F.col("has_category") == 0))
    return kept.groupBy("launch_week", "CategoryName").agg(F.count(F.lit(1)).alias("n_launches"))


def weekly_sales_all_items(sales: DataFrame) -> DataFrame:
    """Units, promoted lines and line count per item and week, for every item.

    Lines without a usable date form a NULL week, dropped after aggregating.
    """
    return (sales.where(F.col(ITEM).isNotNull()).groupBy(ITEM, "WeekDate")
            .agg(F.coalesce(F.sum("QuantitySold"), F.lit(0)).cast("bigint").alias("QuantitySold"),
                 F.coalesce(F.sum("OnPromotion"), F.lit(0)).cast("bigint").alias("OnPromotion"),
                 F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("WeekDate").isNotNull()))


def multi_hierarchy_items(labels: DataFrame) -> DataFrame:
    """New items under two or more hierarchies, their fan-out and whether labels conflict."""
    return (labels.groupBy(ITEM)
            .agg(F.count(F.lit(1)).alias("n_hierarchies"),
                 (F.min("SalesSuccess") != F.max("SalesSuccess")).alias("label_conflict"),
                 F.sort_array(F.collect_set("CategoryName")).alias("categories"))
            .where(F.col("n_hierarchies") >= 2)
            .select(ITEM, "n_hierarchies", (F.col("n_hierarchies") * F.col("n_hierarchies")).alias("n_feature_rows"),
                    "label_conflict", "categories"))


def category_item_count_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct items per category over all usable lines (HyperLogLog++).

    Lines without a usable date are ignored; ``sales`` may include them.
    """
    usable_item = F.when(F.col("Date").isNotNull(), F.col(ITEM))
    return (sales.where(F.col(ITEM).isNotNull() & F.col("CategoryName").isNotNull())
            .groupBy("CategoryName").agg(F.approx_count_distinct(usable_item, rsd).alias("n_items"),
                                         F.max(F.col("Date").isNotNull()).alias("usable"))
            .where(F.col("usable")).drop("usable"))


def category_launch_outcomes(labels: DataFrame, news: DataFrame) -> DataFrame:
    """Per category and launch month: judged new items and how many became top sellers.

    An item counts once per category it was judged in; it is a top seller there
    when any of its label rows in that category succeeded.
    """
    per_item = (labels.groupBy(ITEM, "CategoryName")
                .agg(F.max("SalesSuccess").alias("top_seller")))
    launched = news.select(ITEM, F.trunc("ItemMinDate", "month").alias("launch_month"))
    return (per_item.join(launched, ITEM)
            .groupBy("CategoryName", "launch_month")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("top_seller").cast("bigint").alias("n_top_sellers"))
            .withColumn("success_share", F.col("n_top_sellers") / F.col("n_items")))


def code_lifespans(sales: DataFrame) -> DataFrame:
    """First and last sale date of every item name under each of its codes (a missing code counts as one)."""
    return (sales.where(F.col(ITEM).isNotNull()).groupBy(ITEM, "ItemNumber")
            .agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
            .where(F.col("first_date").isNotNull()))


def renamed_items(per_code: DataFrame) -> DataFrame:
    """Items whose code was sold under other names before the item's own first sale.

    ``per_code`` holds :func:`code_lifespans`, best staged: the dates are compared per code and name, never line by line.
    """
    start = per_code.select(F.min("first_date")).scalar()
    items = weekly_lines(per_code).where(F.col("ItemNumber").isNotNull())
    sold = F.struct(ITEM, "first_date", "ItemMinDate", is_new(start).alias("in_new_items"))
    names = items.groupBy("ItemNumber").agg(F.collect_list(sold).alias("names"))
    earlier = F.filter("names", lambda other: other["first_date"] < F.col("item.ItemMinDate"))
    return (names.select("ItemNumber", "names", F.explode("names").alias("item")).withColumn("earlier", earlier)
            .where(F.size("earlier") > 0)
            .select(f"item.{ITEM}", "ItemNumber", "item.ItemMinDate",
                    F.array_sort(F.transform("earlier", lambda other: other[ITEM])).alias("earlier_names"),
                    F.array_min(F.transform("earlier", lambda other: other["first_date"])).alias("first_sold"),
                    "item.in_new_items"))


def store_weeks(sales: DataFrame) -> DataFrame:
    """Lines summed per item, store and week."""
    return (sales.where(F.col(ITEM).isNotNull()).groupBy(ITEM, "OrgUnitNumber", "WeekDate")
            .agg(F.sum("QuantitySold").alias("QuantitySold"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
            .where(F.col("WeekDate").isNotNull()))


def store_rollout(per_store: DataFrame) -> DataFrame:
    """Per new item and week from its launch on: the stores that sold it, those that have so far, and units per store.

    ``per_store`` holds :func:`store_weeks`, best staged.  A store counts as new in its first week with the item, so the number
    of stores so far is a running sum of weekly counts.
    """
    start = per_store.select(F.min("first_date")).scalar()
    first_week = F.min("WeekDate").over(Window.partitionBy(ITEM, "OrgUnitNumber"))
    weekly = (per_store.withColumn("is_first", (F.col("WeekDate") == first_week).cast("int")).groupBy(ITEM, "WeekDate")
              .agg(F.count(F.lit(1)).alias("n_stores"), F.sum("is_first").alias("n_first"),
                   F.coalesce(F.sum("QuantitySold"), F.lit(0)).alias("QuantitySold"),
                   F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
    so_far = Window.partitionBy(ITEM).orderBy("WeekDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (weekly_lines(weekly).withColumn("n_stores_so_far", F.sum("n_first").over(so_far)).where(is_new(start))
            .select(ITEM, "WeekDate", (F.date_diff("WeekDate", week_start("ItemMinDate")) / 7).cast("int").alias("weeks_since_launch"),
                    "n_stores", "n_stores_so_far", "QuantitySold", (F.col("QuantitySold") / F.col("n_stores")).alias("units_per_store")))


def promotion_vs_markdown(weekly: DataFrame, markdowns: DataFrame, excluded_weeks=DEFAULT_EXCLUDED_WEEKS) -> DataFrame:
    """Average weekly units of each item with a promotion, a price cut, both or neither, and the lift over neither.

    ``weekly`` holds :func:`weekly_sales_all_items`, ``markdowns`` price lines with parsed times.
    """
    cuts = (markdowns.where(F.col("MarkdownPrice") < F.col("RegularPrice")).where(F.col(ITEM).isNotNull() & F.col("WeekDate").isNotNull())
            .select(ITEM, "WeekDate", F.lit(True).alias("marked_down")).distinct())
    kinds = (exclude_weeks(weekly, excluded_weeks).join(cuts, [ITEM, "WeekDate"], "left")
             .groupBy(ITEM, (F.col("OnPromotion") > 0).alias("promoted"), F.coalesce("marked_down", F.lit(False)).alias("marked_down"))
             .agg(F.count(F.lit(1)).alias("WeeksCount"), F.sum("QuantitySold").alias("total"))
             .withColumn("AverageSales", average_weekly_sales("total", "WeeksCount")))
    neither = F.max(F.when(~F.col("promoted") & ~F.col("marked_down"), F.col("AverageSales"))).over(Window.partitionBy(ITEM))
    return kinds.select(ITEM, "promoted", "marked_down", "WeeksCount", "AverageSales",
                        F.when(neither > 0, F.col("AverageSales") / neither).alias("lift"))
