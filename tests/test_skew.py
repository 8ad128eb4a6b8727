"""A hot item holding a third of all lines: results stay exact when its partition is split."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fledge.plans import cohort, ingest
from fledge.sources import schemas

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skew_session(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _lines():
    rng = random.Random(11)
    start = dt.date(2019, 9, 2)
    rows, i = [], 0
    items = ["HOT"] * 3000 + [f"ITEM{k}" for k in range(60) for _ in range(100)]
    for item in items:
        i += 1
        first = 40 if item == "HOT" else rng.randint(0, 120)
        d = start + dt.timedelta(days=rng.randint(first, 200))
        rows.append((i, d.strftime("%d/%m/%Y 10:00"), None, item, "F", f"C{i % 3}", "K", rng.randint(1, 9), 0.0,
                     rng.randint(0, 1), 101, None, None, None, None))
    return rows


def test_hot_item_join_is_exact(skew_session):
    spark = skew_session
    raw = spark.createDataFrame(_lines(), schemas.SALES_RAW).repartition(8)
    sales = ingest.usable_sales(raw)
    joined = cohort.sales_with_lifespan(sales)
    rows = joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan and "BroadcastHashJoin" not in plan
    expected = {}
    for r in sales.collect():
        lo, hi = expected.get(r["ItemDescription"], (r["Date"], r["Date"]))
        expected[r["ItemDescription"]] = (min(lo, r["Date"]), max(hi, r["Date"]))
    assert len(rows) == sales.count()
    assert sum(r["ItemDescription"] == "HOT" for r in rows) == 3000
    assert all((r["ItemMinDate"], r["ItemMaxDate"]) == expected[r["ItemDescription"]] for r in rows)


def test_hot_item_weekly_roll_up_is_exact(skew_session):
    spark = skew_session
    raw = spark.createDataFrame(_lines(), schemas.SALES_RAW).repartition(8)
    sales = ingest.usable_sales(raw)
    weekly = {(r["ItemDescription"], r["CategoryName"], r["WeekDate"]): r["QuantitySold"]
              for r in cohort.weekly_sales(sales, []).collect()}
    lines = cohort.new_product_cohort(sales, []).collect()
    want = {}
    for r in lines:
        key = (r["ItemDescription"], r["CategoryName"], r["WeekDate"])
        want[key] = want.get(key, 0) + r["QuantitySold"]
    assert weekly == want and any(k[0] == "HOT" for k in weekly)
