"""Ingest of raw sales and waste: parse times, quarantine, stage, audit.

Every line whose time text yields a date is *usable*; the others are
quarantined with their raw text so they can be fixed at the source.  Ingest
and quarantine together hold every input line exactly once per occurrence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import event_date, with_parsed_time, week_start
from ..sources.tables import open_partitions, stage_table

SALES_COLUMNS = ["ID", "ItemNumber", "ItemDescription", "FamilyName", "CategoryName", "ClassName",
                 "Timestamp", "Date", "WeekDate", "QuantitySold", "OnPromotion", "OrgUnitNumber"]
WASTE_COLUMNS = ["AdjustmentID", "ItemNumber", "ItemDescription", "OrgUnitNumber", "AdjustmentReason",
                 "Timestamp", "Date", "WeekDate", "AdjustmentAmount"]


def with_event_time(df: DataFrame, text_col: str) -> DataFrame:
    """Add parsed ``Timestamp``, ``Date`` and ``WeekDate`` next to the raw text in ``TimeText``."""
    return (with_parsed_time(df.withColumnRenamed(text_col, "TimeText"), "TimeText", "Timestamp")
              .withColumn("Date", event_date("Timestamp"))
              .withColumn("WeekDate", week_start("Date")))


def sales_with_time(raw_sales: DataFrame) -> DataFrame:
    """Typed sales lines with parsed times, unusable ones included (``Date`` NULL).

    Aggregating jobs read this and drop the NULL-date group after aggregating,
    so each time text is parsed once per line.
    """
    return with_event_time(raw_sales, "Timestamp").select(*SALES_COLUMNS)


def waste_with_time(raw_waste: DataFrame) -> DataFrame:
    """Typed waste lines with parsed times, unusable ones included (``Date`` NULL)."""
    return with_event_time(raw_waste, "TimeStamp").select(*WASTE_COLUMNS)


def markdowns_with_time(raw_markdowns: DataFrame) -> DataFrame:
    """Price markdown lines with parsed times, unusable ones included (``Date`` NULL)."""
    return with_event_time(raw_markdowns, "TimeStamp").drop("TimeText")


def usable_sales(raw_sales: DataFrame) -> DataFrame:
    """Typed sales lines whose time yields a date; raw export-only columns dropped."""
    return with_event_time(raw_sales, "Timestamp").where(F.col("Date").isNotNull()).select(*SALES_COLUMNS)


def usable_waste(raw_waste: DataFrame) -> DataFrame:
    """Typed waste lines whose time yields a date."""
    return with_event_time(raw_waste, "TimeStamp").where(F.col("Date").isNotNull()).select(*WASTE_COLUMNS)


def sales_time_quarantine(raw_sales: DataFrame) -> DataFrame:
    """Sales lines with no usable date: their ID and raw time text."""
    return (with_parsed_time(raw_sales.select("ID", F.col("Timestamp").alias("TimeText")), "TimeText", "parsed")
            .where(F.col("parsed").isNull())
            .select("ID", F.col("TimeText").alias("Timestamp")))


def parse_sale_times(raw_sales: DataFrame) -> DataFrame:
    """Each distinct non-null time text with its parsed timestamp, date and week."""
    texts = raw_sales.select("Timestamp").where(F.col("Timestamp").isNotNull()).distinct()
    return (with_parsed_time(texts, "Timestamp", "parsed")
            .withColumn("Date", event_date("parsed"))
            .withColumn("WeekDate", week_start("Date")))


def _ingest(raw: DataFrame, text_col: str, columns: list[str], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once, write usable and quarantined lines in one pass, read both back.

    The single write is partitioned by ``time_usable``; the usable partition is
    the staged typed table, the other is the quarantine with the raw text.
    """
    usable = F.col("time_usable")
    parsed = with_event_time(raw, text_col).withColumn("time_usable", F.col("Date").isNotNull())
    parsed = parsed.select(*columns, F.when(~usable, F.col("TimeText")).alias("TimeText"), usable)
    with open_partitions(raw.sparkSession, 2):
        staged = stage_table(parsed, out_dir, ["time_usable"])
    typed = staged.where(usable).select(*columns)
    key = columns[0]
    quarantine = staged.where(~usable).select(key, F.col("TimeText").alias(text_col))
    return typed, quarantine


def ingest_sales(raw_sales: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage typed sales under ``out_dir``; return (typed, quarantine) read back."""
    return _ingest(raw_sales, "Timestamp", SALES_COLUMNS, os.path.join(out_dir, "sales"))


def ingest_waste(raw_waste: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage typed waste under ``out_dir``; return (typed, quarantine) read back."""
    return _ingest(raw_waste, "TimeStamp", WASTE_COLUMNS, os.path.join(out_dir, "waste"))


def _checks_by_key(df: DataFrame, key: str, checks: dict) -> DataFrame:
    """Count each check over all lines, plus lines beyond the first per ``key``.

    One aggregate counts the defects; only the keys are shuffled, to find the repeated ones.
    """
    totals = df.agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("lines")).agg(
        F.coalesce(F.sum(F.col("lines") - 1), F.lit(0)).cast("bigint").alias("n"))
    return totals.unpivot([], ["lines", *checks], "check", "n").unionByName(
        repeated.select(F.lit("repeated_lines").alias("check"), "n"))


def sales_quality_report(raw_sales: DataFrame) -> DataFrame:
    """One row per defect kind in raw sales, with the number of lines showing it."""
    raw_sales = with_parsed_time(raw_sales, "Timestamp", "parsed")
    checks = {
        "unusable_time": F.col("parsed").isNull(),
        "null_item": F.col("ItemDescription").isNull(),
        "null_family": F.col("FamilyName").isNull(),
        "null_category": F.col("CategoryName").isNull(),
        "null_class": F.col("ClassName").isNull(),
        "null_quantity": F.col("QuantitySold").isNull(),
        "negative_quantity": F.col("QuantitySold") < 0,
        "null_promotion": F.col("OnPromotion").isNull(),
        "null_item_number": F.col("ItemNumber").isNull(),
    }
    return _checks_by_key(raw_sales, "ID", {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()})


def waste_quality_report(raw_waste: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """One row per defect kind in raw waste, including waste of never-sold items.

    Never-sold waste is found at item grain: waste lines are first counted per
    item (partial aggregation absorbs a hot item), and only those counts are
    matched against the distinct sold items, so no join runs over lines.
    """
    waste = with_parsed_time(raw_waste, "TimeStamp", "parsed")
    checks = {
        "unusable_time": F.col("parsed").isNull(),
        "null_item": F.col("ItemDescription").isNull(),
        "zero_amount": F.col("AdjustmentAmount") == 0,
        "negative_amount": F.col("AdjustmentAmount") < 0,
        "null_amount": F.col("AdjustmentAmount").isNull(),
        "null_reason": F.col("AdjustmentReason").isNull(),
    }
    report = _checks_by_key(waste, "AdjustmentID", {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()})
    sold = raw_sales.select("ItemDescription").where(F.col("ItemDescription").isNotNull()).distinct()
    unsold = (raw_waste.where(F.col("ItemDescription").isNotNull()).groupBy("ItemDescription")
              .agg(F.count(F.lit(1)).alias("n"))
              .join(sold, "ItemDescription", "left_anti")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
              .select(F.lit("unsold_item").alias("check"), "n"))
    return report.unionByName(unsold)


def item_code_conflicts(raw_sales: DataFrame) -> DataFrame:
    """Item names carrying two or more SKU codes, with the codes and line counts."""
    per_code = (raw_sales.where(F.col("ItemDescription").isNotNull() & F.col("ItemNumber").isNotNull())
                .groupBy("ItemDescription", "ItemNumber").agg(F.count(F.lit(1)).alias("n")))
    return (per_code.groupBy("ItemDescription")
            .agg(F.count(F.lit(1)).alias("n_codes"),
                 F.sort_array(F.collect_list("ItemNumber")).alias("codes"),
                 F.sum("n").alias("n_lines"))
            .where(F.col("n_codes") >= 2))


def store_by_date(sales: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write usable sales lines in date order, in a folder for each week; return them read back.

    No two files overlap in dates by more than one shared date.  A reader of one week opens that week's files only.  Lines of
    one date may be split, so a busy day does not make a long task.  ``files`` tasks write, by default as many as the session
    has shuffle partitions.
    """
    files = files or int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = sales.repartitionByRange(files, "Date", "ID").sortWithinPartitions("WeekDate", "Date")
    return stage_table(ordered, path, ["WeekDate"])


def stored_weeks(stored: DataFrame) -> DataFrame:
    """Per week of a stored sales table: its lines, first and last date, and the number of files that hold them."""
    per_file = (stored.groupBy("WeekDate", F.col("_metadata.file_path").alias("file"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date")))
    return per_file.groupBy("WeekDate").agg(
        F.sum("n").alias("n_lines"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_files"))
