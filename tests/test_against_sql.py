"""Each job equals its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from fledge.plans import expected_sql as sql
from fledge.plans import jobs

from .conftest import data_root
from .helpers import assert_same_rows, duckdb_rows

CASES = {
    "sales_time_quarantine": (jobs.sales_time_quarantine_job, sql.SALES_TIME_QUARANTINE_SQL),
    "parse_sale_times": (jobs.parse_sale_times_job, sql.PARSE_SALE_TIMES_SQL),
    "ingest_sales": (jobs.ingest_sales_job, sql.INGEST_SALES_SQL),
    "ingest_waste": (jobs.ingest_waste_job, sql.INGEST_WASTE_SQL),
    "item_lifespan": (jobs.item_lifespan_job, sql.ITEM_LIFESPAN_SQL),
    "history_start": (jobs.history_start_job, sql.HISTORY_START_SQL),
    "sales_with_lifespan": (jobs.sales_with_lifespan_job, sql.SALES_WITH_LIFESPAN_SQL),
    "new_items": (jobs.new_items_job, sql.NEW_ITEMS_SQL),
    "new_product_cohort": (jobs.new_product_cohort_job, sql.NEW_PRODUCT_COHORT_SQL),
    "weekly_sales": (jobs.weekly_sales_job, sql.WEEKLY_SALES_SQL),
    "cumulative_sales": (jobs.cumulative_sales_job, sql.CUMULATIVE_SALES_SQL),
    "item_totals": (jobs.item_totals_job, sql.ITEM_TOTALS_SQL),
    "category_counts": (jobs.category_counts_job, sql.CATEGORY_COUNTS_SQL),
    "category_threshold": (jobs.category_threshold_job, sql.CATEGORY_THRESHOLD_SQL),
    "success_labels": (jobs.success_labels_job, sql.SUCCESS_LABELS_SQL),
    "item_totals_labelled": (jobs.item_totals_labelled_job, sql.ITEM_TOTALS_LABELLED_SQL),
    "category_success_summary": (jobs.category_success_summary_job, sql.CATEGORY_SUCCESS_SUMMARY_SQL),
    "label_sensitivity": (jobs.label_sensitivity_job, sql.LABEL_SENSITIVITY_SQL),
    "launch_calendar": (jobs.launch_calendar_job, sql.LAUNCH_CALENDAR_SQL),
    "weekly_sales_all_items": (jobs.weekly_sales_all_items_job, sql.WEEKLY_SALES_ALL_ITEMS_SQL),
    "item_code_conflicts": (jobs.item_code_conflicts_job, sql.ITEM_CODE_CONFLICTS_SQL),
    "multi_hierarchy_items": (jobs.multi_hierarchy_items_job, sql.MULTI_HIERARCHY_ITEMS_SQL),
    "sales_quality_report": (jobs.sales_quality_report_job, sql.SALES_QUALITY_REPORT_SQL),
    "waste_quality_report": (jobs.waste_quality_report_job, sql.WASTE_QUALITY_REPORT_SQL),
    "nonzero_adjustments": (jobs.nonzero_adjustments_job, sql.NONZERO_ADJUSTMENTS_SQL),
    "weekly_waste": (jobs.weekly_waste_job, sql.WEEKLY_WASTE_SQL),
    "cumulative_waste": (jobs.cumulative_waste_job, sql.CUMULATIVE_WASTE_SQL),
    "weekly_sales_with_waste": (jobs.weekly_sales_with_waste_job, sql.WEEKLY_SALES_WITH_WASTE_SQL),
    "lost_waste": (jobs.lost_waste_job, sql.LOST_WASTE_SQL),
    "sale_week_ordinal": (jobs.sale_week_ordinal_job, sql.SALE_WEEK_ORDINAL_SQL),
    "first_selling_weeks": (jobs.first_selling_weeks_job, sql.FIRST_SELLING_WEEKS_SQL),
    "weekly_features_wide": (jobs.weekly_features_wide_job, sql.WEEKLY_FEATURES_WIDE_SQL),
    "launch_features": (jobs.launch_features_job, sql.LAUNCH_FEATURES_SQL),
    "launch_features_per_item": (jobs.launch_features_per_item_job, sql.LAUNCH_FEATURES_PER_ITEM_SQL),
    "features_csv_roundtrip": (jobs.features_csv_roundtrip_job, sql.LAUNCH_FEATURES_PER_ITEM_SQL),
    "model_frame": (jobs.model_frame_job, sql.MODEL_FRAME_SQL),
    "profile_features": (jobs.profile_features_job, sql.PROFILE_FEATURES_SQL),
    "learn_bounds": (jobs.learn_bounds_job, sql.LEARN_BOUNDS_SQL),
    "bounds_coverage": (jobs.bounds_coverage_job, sql.BOUNDS_COVERAGE_SQL),
    "repeated_requests": (jobs.repeated_requests_job, sql.REPEATED_REQUESTS_SQL),
    "category_launch_outcomes": (jobs.category_launch_outcomes_job, sql.CATEGORY_LAUNCH_OUTCOMES_SQL),
    "stratified_split": (jobs.stratified_split_job, sql.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (jobs.stratified_folds_job, sql.STRATIFIED_FOLDS_SQL),
    "weekly_waste_by_reason": (jobs.weekly_waste_by_reason_job, sql.WEEKLY_WASTE_BY_REASON_SQL),
    "renamed_items": (jobs.renamed_items_job, sql.RENAMED_ITEMS_SQL),
    "store_rollout": (jobs.store_rollout_job, sql.STORE_ROLLOUT_SQL),
    "promotion_vs_markdown": (jobs.promotion_vs_markdown_job, sql.PROMOTION_VS_MARKDOWN_SQL),
    "sales_by_week": (lambda spark, root: jobs.chronological_job(spark, root).drop("n_files"), sql.SALES_BY_WEEK_SQL),
    "class_weights": (jobs.class_weights_job, sql.CLASS_WEIGHTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, sf001, name):
    job, query = CASES[name]
    df = job(spark, sf001)
    assert_same_rows(df, duckdb_rows(sf001, query, df.columns))


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_match_expected_sql(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables in the test data folder")
    job, query = CASES[name]
    df = job(spark, odd)
    assert_same_rows(df, duckdb_rows(odd, query, df.columns))
