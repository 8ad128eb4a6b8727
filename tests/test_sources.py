"""Jobs on raw CSV, on tables without rows, and on tables that are replaced."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from fledge.plans import jobs
from fledge.session import shared_dir
from fledge.sources import schemas
from fledge.sources.tables import csv_scan, csv_sink, read_table


@pytest.fixture
def folder(spark):
    return os.path.join(shared_dir(spark), f"sources-test-{uuid.uuid4().hex[:8]}")


def test_features_are_the_same_from_csv(spark, sf0001, folder):
    for name, schema in (("item_movement", schemas.SALES_RAW), ("adjustment_details", schemas.WASTE_RAW)):
        csv_sink(read_table(spark, sf0001, name, schema), os.path.join(folder, f"{name}.csv"))
    want = jobs.launch_features_job(spark, sf0001).collect()
    assert want and sorted(jobs.launch_features_job(spark, folder).collect(), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("job", [jobs.features_csv_roundtrip_job, jobs.launch_features_job])
def test_line_breaks_in_descriptions_survive_csv(spark, sf0001, folder, job):
    want = [(f'{row[0]}\n"new", large', *row[1:]) for row in job(spark, sf0001).collect()]
    for name, schema in (("item_movement", schemas.SALES_RAW), ("adjustment_details", schemas.WASTE_RAW)):
        described = F.concat("ItemDescription", F.lit('\n"new", large'))  # made up: the tables hold no line breaks
        read_table(spark, sf0001, name, schema).withColumn("ItemDescription", described).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert want and sorted(map(tuple, job(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_one_csv_file_is_read_by_several_tasks(spark, sf0001, folder):
    csv_sink(read_table(spark, sf0001, "item_movement", schemas.SALES_RAW).coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert csv_scan(spark, folder, schemas.SALES_RAW).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_waste_and_a_replaced_table(spark, sf0001, folder):
    sales = read_table(spark, sf0001, "item_movement", schemas.SALES_RAW)
    path = os.path.join(folder, "item_movement.parquet")
    sales.where("ItemDescription < 'M'").write.parquet(path)
    spark.createDataFrame([], schemas.WASTE_RAW).write.parquet(os.path.join(folder, "adjustment_details.parquet"))
    assert jobs.launch_features_job(spark, folder).count() > 0
    first = jobs.model_frame_job(spark, folder).count()
    sales.write.mode("overwrite").parquet(path)
    assert jobs.model_frame_job(spark, folder).count() > first
