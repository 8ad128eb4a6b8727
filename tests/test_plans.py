"""Physical plans stay on the JVM, windows are partitioned and scans are pruned."""

from __future__ import annotations

import re

import pytest

from fledge.plans import jobs

JOBS = [jobs.weekly_sales_job, jobs.cumulative_sales_job, jobs.weekly_sales_with_waste_job,
        jobs.sale_week_ordinal_job, jobs.weekly_features_wide_job, jobs.validate_requests_job,
        jobs.rejection_report_job, jobs.launch_calendar_job, jobs.sales_quality_report_job,
        jobs.item_totals_labelled_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_partitioned_windows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\]", line), f"unpartitioned window: {line}"


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.weekly_sales_all_items_job(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "WeightSold" not in schema and "OrgUnitNumber" not in schema and "ItemDescription" in schema


def test_roll_ups_combine_before_the_shuffle(spark, sf0001):
    for job in (jobs.weekly_sales_all_items_job, jobs.weekly_waste_job, jobs.item_code_conflicts_job):
        plan = _plan(job(spark, sf0001))
        lines = plan.splitlines()
        first_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        below = "\n".join(lines[first_exchange:])
        assert "partial_" in below, f"no map-side partial aggregation in {job.__name__}"


def test_first_weeks_are_a_per_item_top_n(spark, sf0001):
    plan = _plan(jobs.first_selling_weeks_job(spark, sf0001))
    assert "WindowGroupLimit [ItemDescription" in plan


@pytest.mark.parametrize("job", [jobs.validate_requests_job, jobs.rejection_report_job, jobs.request_inputs_wide_job], ids=lambda j: j.__name__)
def test_request_bodies_are_parsed_once(spark, sf0001, job):
    assert _plan(job(spark, sf0001)).count("from_json") == 1
