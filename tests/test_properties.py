"""Property tests: percentiles, running totals and labels on random inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fledge.operators.quantiles import exact_percentiles
from fledge.plans import cohort

groups = st.dictionaries(st.sampled_from(["a", "b", "c"]),
                         st.lists(st.integers(-50, 50).map(lambda x: x / 4), min_size=1, max_size=300),
                         min_size=1, max_size=3)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=groups, fraction=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]), accuracy=st.sampled_from([10, 10000]))
def test_exact_percentiles_equal_numpy(spark, data, fraction, accuracy):
    rows = [(g, float(v)) for g, vals in data.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r["g"]: r["percentile"] for r in exact_percentiles(df, ["g"], "v", [fraction], accuracy).collect()}
    for g, vals in data.items():
        assert abs(got[g] - float(np.percentile(vals, fraction * 100))) <= 1e-9


weekly_rows = st.lists(st.tuples(st.sampled_from(["i1", "i2", "i3", "i4"]), st.sampled_from(["C1", "C2"]),
                                 st.sampled_from(["K1", "K2"]), st.integers(0, 30), st.integers(-5, 500)),
                       min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1], t[2], t[3]))


@SETTINGS
@given(rows=weekly_rows)
def test_running_total_and_labels(spark, rows):
    import datetime as dt
    base = dt.date(2020, 1, 6)
    df = spark.createDataFrame([(i, "F", c, k, base + dt.timedelta(weeks=w), q, 0) for i, c, k, w, q in rows],
                               "ItemDescription string, FamilyName string, CategoryName string, ClassName string, "
                               "WeekDate date, QuantitySold long, OnPromotion long")
    cum = cohort.cumulative_sales(df)
    last = (cum.groupBy("ItemDescription").agg(F.max_by("CumulativeQuantitySold",
                                                        F.struct(*cohort.HIERARCHY, "WeekDate")).alias("last")))
    totals = df.groupBy("ItemDescription").agg(F.sum("QuantitySold").alias("total"))
    assert last.join(totals, "ItemDescription").where(F.col("last") != F.col("total")).count() == 0
    item_totals = cohort.item_totals(df)
    labels = cohort.success_labels(item_totals, cohort.category_threshold(item_totals))
    per_cat = labels.groupBy("CategoryName").agg(F.sum("SalesSuccess").alias("s")).collect()
    assert all(r["s"] >= 1 for r in per_cat)
