"""Approximate queries stay within their stated error bounds, checked by brute force."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from fledge.plans import jobs


def _rank_ok(sorted_values, value, position, n):
    return any(v == value and abs(j - position) <= 0.01 * n + 1 for j, v in enumerate(sorted_values))


def test_threshold_and_labels_approx(spark, sf001):
    totals = jobs.item_totals_job(spark, sf001).collect()
    by_cat = defaultdict(list)
    for r in totals:
        by_cat[r["CategoryName"]].append(r["AverageSales"])
    approx = {r["CategoryName"]: r for r in jobs.category_threshold_approx_job(spark, sf001).collect()}
    exact = {r["CategoryName"]: r["threshold"] for r in jobs.category_threshold_job(spark, sf001).collect()}
    assert set(approx) == set(by_cat)
    for cat, values in by_cat.items():
        vals = sorted(values)
        assert approx[cat]["n_items"] == len(vals)
        assert _rank_ok(vals, approx[cat]["threshold"], 0.9 * (len(vals) - 1), len(vals))
    exact_labels = {(r["ItemDescription"], r["FamilyName"], r["CategoryName"], r["ClassName"]): r["SalesSuccess"]
                    for r in jobs.success_labels_job(spark, sf001).collect()}
    successes = defaultdict(int)
    for r in jobs.success_labels_approx_job(spark, sf001).collect():
        key = (r["ItemDescription"], r["FamilyName"], r["CategoryName"], r["ClassName"])
        successes[r["CategoryName"]] += r["SalesSuccess"]
        if r["SalesSuccess"] != exact_labels[key]:
            lo, hi = sorted((exact[r["CategoryName"]], approx[r["CategoryName"]]["threshold"]))
            assert lo <= r["AverageSales"] <= hi
    assert all(successes[c] >= 1 for c in by_cat)


def test_profile_quartiles_approx(spark, sf001):
    exact = {r["column_name"]: r for r in jobs.profile_features_job(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in jobs.profile_features_approx_job(spark, sf001).collect()}
    table = jobs._launch_features(spark, sf001).collect()
    assert set(exact) == set(approx)
    for col, row in approx.items():
        vals = sorted(float(r[col]) for r in table)
        n = len(vals)
        for stat in ("count", "mean", "std", "min", "max"):
            assert row[stat] == exact[col][stat] or abs(row[stat] - exact[col][stat]) < 1e-9
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, row[name], q * (n - 1), n)


def test_distinct_items_per_category_approx(spark, sf001):
    lines = jobs.sales(spark, sf001).where(F.col("ItemDescription").isNotNull() & F.col("CategoryName").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy("CategoryName").agg(F.count_distinct("ItemDescription")).collect()}
    approx = {r["CategoryName"]: r["n_items"] for r in jobs.category_item_count_approx_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
