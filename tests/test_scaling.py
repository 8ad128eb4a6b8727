"""What large tables need: no sorting of staged lines, one shuffle of weekly sums by item, files of bounded size."""

from __future__ import annotations

import os
import re

from fledge.plans import ingest, jobs
from fledge.session import new_run_dir
from fledge.sources import tables

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_ingest_keeps_both_folders_open_instead_of_sorting(spark, sf0001, monkeypatch):
    before, during = spark.conf.get(OPEN_FILES), []

    def stage(*args):
        during.append(int(spark.conf.get(OPEN_FILES)))
        return tables.stage_table(*args)

    monkeypatch.setattr(ingest, "stage_table", stage)
    raw = jobs.raw_sales(spark, sf0001)
    typed, quarantine = ingest.ingest_sales(raw, new_run_dir(spark, "ingest-test"))
    assert during == [3] and spark.conf.get(OPEN_FILES) == before  # two folders stay below a limit of three
    assert typed.count() + quarantine.count() == raw.count()


def test_labels_and_features_read_staged_weekly_sales(spark, sf0001):
    parts = jobs.feature_parts(jobs.sales_lines(spark, sf0001), jobs.waste_lines(spark, sf0001),
                               stage_dir=new_run_dir(spark, "features-test"))
    for table in (parts.labels, parts.ordinals):
        assert not any("lines_per_week" in file for file in table.inputFiles())


def test_only_first_weeks_meet_the_waste(spark, sf0001):
    lines = jobs.first_selling_weeks_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if re.search(r"\w+Join \[", line))
    limit = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line)
    assert join < limit


def test_written_text_files_are_bounded(spark):
    path = new_run_dir(spark, "bounded-test")
    rows = spark.range(1000).selectExpr("id", "concat('line\\n', id) as text").coalesce(1)
    tables.csv_sink(rows, path, rows_per_file=300)
    assert len([name for name in os.listdir(path.removeprefix("file:")) if name.endswith(".csv")]) == 4
    assert sorted(tables.read_export(spark, path, rows.schema).collect()) == sorted(rows.collect())
