"""Reports on launches, stores, promotions and requests, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fledge.plans import cohort, ingest, jobs, model, profile
from fledge.plans import expected_sql as sql
from fledge.session import new_run_dir
from fledge.sources import schemas

from .conftest import data_root
from .helpers import assert_same_rows, duckdb_rows


def sales_table(spark, lines):
    """Raw lines from (item, code, day text, quantity, promoted, store)."""
    rows = [(i, f"{day} 10:00", code, item, "F", "C", "K", quantity, 0.0, promoted, store, None, None, None, None)
            for i, (item, code, day, quantity, promoted, store) in enumerate(lines)]
    return ingest.sales_with_time(spark.createDataFrame(rows, schemas.SALES_RAW).repartition(3))


def test_renamed_items(spark):
    lines = [("OLD", 1, "02/09/2019", 1, 0, 1), ("OTHER", 9, "02/09/2019", 1, 0, 1),
             ("Older", 1, "03/09/2019", 1, 0, 1),
             ("NEW", 1, "07/10/2019", 1, 0, 1), ("NEW", 1, "07/10/2019", 1, 0, 1), ("NEW", 1, "20/12/2019", 1, 0, 1),
             ("NEW", 2, "08/10/2019", 1, 0, 1), ("LATE", 2, "08/10/2019", 1, 0, 1),
             ("SAME DAY", 1, "03/09/2019", 1, 0, 1),
             ("FIRST WITHOUT CODE", None, "02/09/2019", 1, 0, 1), ("FIRST WITHOUT CODE", 1, "09/12/2019", 1, 0, 1),
             (None, 1, "02/09/2019", 1, 0, 1), ("NEW", 3, "no date", 1, 0, 1)]
    rows = cohort.renamed_items(cohort.staged(cohort.code_lifespans(sales_table(spark, lines)), "codes")).collect()
    first = dt.date(2019, 9, 2)
    assert sorted(map(tuple, rows)) == [
        ("NEW", 1, dt.date(2019, 10, 7), ["OLD", "Older", "SAME DAY"], first, True),
        ("Older", 1, dt.date(2019, 9, 3), ["OLD"], first, False),
        ("SAME DAY", 1, dt.date(2019, 9, 3), ["OLD"], first, False)]


def test_store_rollout(spark):
    lines = [("BASE", 1, "02/09/2019", 1, 0, 1),
             ("NEW", 2, "11/09/2019", 4, 0, 1), ("NEW", 2, "12/09/2019", None, 0, 2), ("NEW", 2, "23/09/2019", 6, 0, 1),
             ("NEW", 2, "14/10/2019", None, 0, 3), ("NEW", 2, "14/10/2019", None, 0, 2), ("NEW", 2, "21/10/2019", -2, 0, 1)]
    rows = cohort.store_rollout(cohort.staged(cohort.store_weeks(sales_table(spark, lines)), "store-weeks")).collect()
    day = dt.date(2019, 9, 9)
    assert sorted(map(tuple, rows)) == [("NEW", day, 0, 2, 2, 4, 2.0), ("NEW", day + dt.timedelta(14), 2, 1, 2, 6, 6.0),
                                        ("NEW", day + dt.timedelta(35), 5, 2, 3, 0, 0.0), ("NEW", day + dt.timedelta(42), 6, 1, 3, -2, -2.0)]


def test_promotion_vs_markdown(spark):
    weeks = [("02/09/2019", 10, 0), ("09/09/2019", 30, 1), ("16/09/2019", 20, 0), ("23/09/2019", 60, 1), ("27/04/2020", 999, 0)]
    lines = [("A", 1, day, quantity, promoted, 1) for day, quantity, promoted in weeks] + [("B", 1, "02/09/2019", 5, 1, 1)]
    cuts = [("A", "17/09/2019", 100, 80), ("A", "17/09/2019", 100, 80), ("A", "24/09/2019", 100, 99), ("A", "03/09/2019", 100, 100),
            ("A", "04/09/2019", None, 1), ("A", "junk", 100, 1), (None, "04/09/2019", 100, 1), ("a", "04/09/2019", 100, 1)]
    raw = spark.createDataFrame([(i, day, 1, item, 1, regular, price) for i, (item, day, regular, price) in enumerate(cuts)], schemas.MARKDOWNS_RAW)
    weekly = cohort.weekly_sales_all_items(sales_table(spark, lines))
    rows = cohort.promotion_vs_markdown(weekly, ingest.markdowns_with_time(raw)).collect()
    assert sorted(map(tuple, rows)) == [("A", False, False, 1, 10.0, 1.0), ("A", False, True, 1, 20.0, 2.0), ("A", True, False, 1, 30.0, 3.0),
                                        ("A", True, True, 1, 60.0, 6.0), ("B", True, False, 1, 5.0, None)]


def test_weekly_waste_by_reason_adds_up_to_weekly_waste(spark, sf001):
    per_reason = jobs.weekly_waste_by_reason_job(spark, sf001).groupBy("ItemDescription", "WeekDate").agg(F.sum("AdjustmentAmount"))
    assert sorted(per_reason.collect()) == sorted(jobs.weekly_waste_job(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_drift_equals_means_of_accepted_requests(spark, folder):
    root = os.path.join(data_root(), folder)
    bounds = {row["column_name"]: (row["min"], row["max"]) for row in jobs.learn_bounds_job(spark, root).collect()}
    values = defaultdict(list)
    for row in jobs.request_inputs_wide_job(spark, root).withColumn("day", F.to_date("received_at")).collect():
        for name in schemas.model_inputs():
            values[row["day"], name].append(row[name])
    want = []
    for (day, name), found in values.items():
        mean, (low, high) = sum(found) / len(found), bounds[name]
        want.append((day, name, len(found), mean, low, high, not low <= mean <= high))
    assert want
    assert_same_rows(jobs.score_drift_job(spark, root), want)


def test_score_drift_without_learnt_bounds(spark):
    row = (1, dt.datetime(2020, 5, 4, 23, 30), *[2.5] * 8)
    inputs = spark.createDataFrame([row, row], "request_id long, received_at timestamp, " + ", ".join(f"{n} double" for n in schemas.model_inputs()))
    rows = profile.score_drift(inputs, spark.createDataFrame([], schemas.BOUNDS)).collect()
    assert {tuple(row)[2:] for row in rows} == {(2, 2.5, None, None, None)} and len(rows) == 8


def test_reading_one_week_of_stored_sales_opens_few_files(spark, sf001):
    stored = ingest.store_by_date(jobs.sales(spark, sf001), new_run_dir(spark, "by-date"), files=12)
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("Date").alias("first"), F.max("Date").alias("last")).collect()
    spans = sorted((row["first"], row["last"]) for row in files)
    assert len(spans) >= 12 and all(one[1] <= other[0] for one, other in zip(spans, spans[1:]))
    week = dt.date(2019, 12, 2)
    one_week = stored.where(F.col("WeekDate") == F.lit(week))
    read = one_week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(WeekDate" in read
    weeks = {row["WeekDate"]: row for row in ingest.stored_weeks(stored).collect()}
    assert one_week.count() == weeks[week]["n_lines"] and weeks[week]["n_files"] <= 3
    assert sum(row["n_files"] for row in weeks.values()) < len(files) + len(weeks)


def test_backtest_counts_equal_sql(spark, sf001):
    months = jobs.launch_month_backtest_job(spark, sf001)
    want = duckdb_rows(sf001, sql.LAUNCH_MONTHS_SQL, ["launch_month", "n_train", "n_test", "n_success"])
    assert len(want) > 2
    assert_same_rows(months.select("launch_month", "n_train", "n_test", "n_success"), want)
    assert all(0 <= row["accuracy"] <= 1 and (row["roc_auc"] is None) == (row["n_success"] in (0, row["n_test"])) for row in months.collect())


def launches(later_factor):
    """Made-up items of four months; those of the last month change with ``later_factor``."""
    months = [dt.date(2019, 10, 1), dt.date(2019, 11, 1), dt.date(2019, 12, 1), dt.date(2020, 1, 1)]
    rows = []
    for i in range(160):
        month, best = months[i % 4], i % 9 == 0
        quantity = ((900 if best else 100) + i) * (later_factor if month == months[-1] else 1)
        rows.append((month, f"item {i}", *[quantity] * 4, *[0] * 4, *[i % 5] * 4, int(best)))
    return rows


def test_later_launches_never_change_an_earlier_month(spark):
    schema = "launch_month date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.feature_table_schema())
    results = []
    for factor in (1, -50):
        table = spark.createDataFrame(launches(factor), schema).repartition(5)
        results.append({row["launch_month"]: row for row in model.backtest(table, "launch_month", new_run_dir(spark, "backtest")).collect()})
    first, second = results
    assert sorted(first) == [dt.date(2019, 11, 1), dt.date(2019, 12, 1), dt.date(2020, 1, 1)]
    assert all(first[month] == second[month] for month in sorted(first)[:2]) and first[dt.date(2019, 12, 1)]["accuracy"] > 0.9
    assert second[dt.date(2020, 1, 1)]["n_train"] == 120 and first[dt.date(2020, 1, 1)]["accuracy"] > second[dt.date(2020, 1, 1)]["accuracy"]
    one_month = spark.createDataFrame([row for row in launches(1) if row[0].month == 10], schema)
    assert model.backtest(one_month, "launch_month", new_run_dir(spark, "backtest")).count() == 0
