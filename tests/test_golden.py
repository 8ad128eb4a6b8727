"""Hand-made sales and waste rows with known features and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fledge.plans import cohort, features, ingest, jobs
from fledge.sources import schemas

SALES = [
    # item, family, category, class, time text, quantity, promotion
    (None, "F", "C1", "K", "01/01/2020 09:00", 9, 0),
    ("OLD", "F", "C1", "K", "06/01/2020 09:00", 5, 0),
    ("OLD", "F", "C1", "K", "16/03/2020 09:00", 5, 0),
    ("A", "F", "C1", "K", "13/01/2020 09:00", 100, 1),
    ("A", "F", "C1", "K", "19/01/2020 09:00", 50, 0),
    ("A", "F", "C1", "K", "20/01/2020 00:00", 10, 1),
    ("A", "F", "C1", "K", "26/01/2020 23:59", 5, 1),
    ("A", "F", "C1", "K", "03/02/2020 09:00", 20, 0),
    ("A", "F", "C1", "K", "10/02/2020 09:00", 30, 0),
    ("A", "F", "C1", "K", "17/02/2020 09:00", 40, 1),
    ("A", "F", "C1", "K", "24/02/2020 09:00", 45, 0),
    ("B", "F", "C1", "K", "15/01/2020 09:00", 1, 0),
    ("B", "F", "C1", "K", "22/01/2020 09:00", 8, 0),
    ("B", "F", "C1", "K", "28/04/2020 09:00", 999, 0),
    ("EDGE", "F", "C1", "K", "31/01/2020 09:00", 7, 0),
    ("EDGE", "F", "C1", "K", "29/02/2020 09:00", 7, 0),
    ("SOLO", "F", "C2", "K", "31/01/2020 09:00", 1, 0),
    ("SOLO", "F", "C2", "K", "01/03/2020 09:00", 2, 0),
    ("SOLO", "F", "C2", None, "09/03/2020 09:00", 77, 0),
    # an unusable time: month-first text
    ("A", "F", "C1", "K", "02/30/2020 09:00", 1000, 0),
]
WASTE = [
    ("A", "21/01/2020 09:00", 3),
    ("A", "22/01/2020 09:00", 4),
    ("A", "28/01/2020 09:00", 6),
    ("A", "04/02/2020 09:00", 0),
    ("A", "11/02/2020 09:00", -2),
    ("B", "23/01/2020 09:00", None),
]
EXCLUDED = [dt.date(2020, 4, 27)]


def _frames(spark):
    sales_rows = [(i, ts, None, item, fam, cat, cls, q, 0.0, p, 101, None, None, None, None)
                  for i, (item, fam, cat, cls, ts, q, p) in enumerate(SALES, start=1)]
    raw_sales = spark.createDataFrame(sales_rows, schemas.SALES_RAW)
    raw_waste = spark.createDataFrame([(i, ts, None, item, 101, "Expired", amt)
                                       for i, (item, ts, amt) in enumerate(WASTE, start=1)], schemas.WASTE_RAW)
    return ingest.usable_sales(raw_sales), ingest.usable_waste(raw_waste)


def test_cohort_and_weekly_counts(spark):
    sales, _ = _frames(spark)
    assert cohort.new_product_cohort(sales, EXCLUDED).count() == 9
    assert cohort.weekly_sales(sales, EXCLUDED).count() == 7
    news = {r["ItemDescription"] for r in cohort.new_items(sales).collect()}
    assert news == {"A", "B", "SOLO"}


def test_weekly_waste_and_running_total(spark):
    _, waste = _frames(spark)
    weekly = features.cumulative_waste(features.weekly_waste(waste))
    rows = {(r["ItemDescription"], r["WeekDate"]): (r["AdjustmentAmount"], r["AdjustmentAmountCum"])
            for r in weekly.collect()}
    a = [v for (item, _), v in sorted(rows.items(), key=lambda kv: kv[0][1]) if item == "A"]
    assert a == [(7, 7), (6, 13), (-2, 11)]
    assert [v for (item, _), v in rows.items() if item == "B"] == [(0, 0)]


def test_feature_rows_and_labels(spark):
    sales, waste = _frames(spark)
    parts = jobs.feature_parts(sales, waste, 90, 4, EXCLUDED)
    table = {r["ItemDescription"]: r for r in jobs.build_launch_features(parts).collect()}
    assert set(table) == {"A", "B", "SOLO"}
    a, b, solo = table["A"], table["B"], table["SOLO"]
    assert [a[f"QuantitySold_Week{k}"] for k in range(1, 5)] == [15, 20, 30, 40]
    assert [a[f"OnPromotion_Week{k}"] for k in range(1, 5)] == [2, 0, 0, 1]
    assert [a[f"AdjustmentAmount_Week{k}"] for k in range(1, 5)] == [7, 0, -2, 0]
    assert [b[f"QuantitySold_Week{k}"] for k in range(1, 5)] == [8, 0, 0, 0]
    assert [solo[f"QuantitySold_Week{k}"] for k in range(1, 5)] == [2, 0, 0, 0]
    assert (a["SalesSuccess"], b["SalesSuccess"], solo["SalesSuccess"]) == (1, 0, 1)
    thresholds = {r["CategoryName"]: r["threshold"] for r in parts.thresholds.collect()}
    assert abs(thresholds["C1"] - 27.8) < 1e-9 and thresholds["C2"] == 2.0


def test_two_hierarchies_fan_out(spark):
    rows = [("M", "F", "C1", "K1", "06/01/2020 09:00", 1, 0), ("X", "F", "C1", "K", "01/01/2020 09:00", 1, 0)]
    rows += [("M", "F", "C1", "K1", f"{d:02d}/01/2020 09:00", 10, 0) for d in (13, 20)]
    rows += [("M", "F", "C1", "K2", f"{d:02d}/02/2020 09:00", 1, 0) for d in (3, 10, 17)]
    raw = spark.createDataFrame([(i, ts, None, it, f, c, k, q, 0.0, p, 101, None, None, None, None)
                                 for i, (it, f, c, k, ts, q, p) in enumerate(rows, 1)], schemas.SALES_RAW)
    sales = ingest.usable_sales(raw)
    waste = spark.createDataFrame([], schemas.WASTE_RAW)
    parts = jobs.feature_parts(sales, ingest.usable_waste(waste), 90, 4, [])
    assert parts.totals.count() == 2
    assert jobs.build_launch_features(parts).count() == 4
    assert jobs.build_launch_features_per_item(parts).count() == 1
    ordinals = parts.ordinals.orderBy("week_ordinal").collect()
    assert [r["ClassName"] for r in ordinals] == ["K1", "K1", "K2", "K2", "K2"]
    audit = cohort.multi_hierarchy_items(parts.labels).collect()
    assert audit[0]["n_hierarchies"] == 2 and audit[0]["n_feature_rows"] == 4


def test_unusable_times_are_quarantined(spark):
    raw = spark.createDataFrame(
        [(1, "04/27/2020 09:00"), (2, "03/04/2020 09:00"), (3, None), (4, "31/02/2020"), (5, "01/01/20 07:03"),
         (6, " 1/1/2020 7:46 "), (7, "2020-4-9"), (8, "01-01-2020 06:22:00")], "ID long, Timestamp string")
    bad = {r["ID"] for r in ingest.sales_time_quarantine(raw).collect()}
    assert bad == {1, 3, 4, 5}
    parsed = {r["Timestamp"]: r["parsed"] for r in ingest.parse_sale_times(raw).collect()}
    assert parsed["03/04/2020 09:00"] == dt.datetime(2020, 4, 3, 9, 0)
    assert parsed[" 1/1/2020 7:46 "] == dt.datetime(2020, 1, 1, 7, 46)
    assert parsed["04/27/2020 09:00"] is None


def test_results_ignore_partitioning(spark):
    sales, waste = _frames(spark)
    base = sorted(jobs.build_launch_features(jobs.feature_parts(sales, waste, 90, 4, EXCLUDED)).collect())
    shuffled = sorted(jobs.build_launch_features(jobs.feature_parts(
        sales.repartition(7), waste.repartition(3).orderBy(F.rand(1)), 90, 4, EXCLUDED)).collect())
    assert base == shuffled
