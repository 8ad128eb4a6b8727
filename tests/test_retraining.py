"""Training on names with line breaks, retraining from exports, publishing, and removing what a run staged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fledge.plans import jobs, model
from fledge.session import new_run_dir, recorded_run
from fledge.sources import models, schemas
from fledge.sources.tables import csv_scan, csv_sink, files_of, read_table

from .test_model_and_stream import _features

SMALL = [(2, "1", 1), (3, "2", 2)]


@pytest.fixture(scope="module")
def exports(spark):
    """The tables as exports, with made-up line breaks and quotes in a third of the names."""
    from .conftest import data_root

    folder = new_run_dir(spark, "exports")
    broken = F.when(F.crc32("ItemDescription") % 3 == 0, F.concat("ItemDescription", F.lit('\n"new", large'))).otherwise(F.col("ItemDescription"))
    for name, schema in (("item_movement", schemas.SALES_RAW), ("adjustment_details", schemas.WASTE_RAW)):
        table = read_table(spark, os.path.join(data_root(), "sf0.01"), name, schema).withColumn("ItemDescription", broken)
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
        csv_sink(table, os.path.join(folder, f"{name}.csv"))
    return folder


def test_training_keeps_items_whose_names_hold_line_breaks(spark):
    features = _features(spark).withColumn("ItemDescription", F.concat("ItemDescription", F.lit('\nsecond "line", large')))  # made up
    run = model.train_and_evaluate(spark, features, new_run_dir(spark, "line-breaks"), space=SMALL)
    assert run.n_test == 30 and run.split.where("split = 'train'").count() == 90
    assert {(row["num_trees"], row["max_features"], row["max_depth"]) for row in run.search.collect()} == set(SMALL)
    train = csv_scan(spark, run.train_path, features.schema, multi_line=True)
    assert sorted(train.collect()) == sorted(run.split.where("split = 'train'").select(*features.columns).collect())


def test_retraining_from_exports(spark, exports):
    features = jobs.staged_features(spark, exports)
    assert features.where(F.contains("ItemDescription", F.lit("\n"))).count() > 0
    n_test = jobs.stratified_split_job(spark, exports).where("split = 'test'").count()
    paths = [os.path.join(exports, f"{name}.csv") for name in ("item_movement", "adjustment_details")]
    # A saved model that takes every item for a top seller is easy to beat.
    poor = model.model_frame(features).withColumn("label", F.when(F.rand(1) < 0.001, 0).otherwise(1))
    saved, _ = model.train_forest(poor, num_trees=1, max_depth=1)
    path = new_run_dir(spark, "saved-model")
    saved.save(path)
    first = {row["model"]: row for row in jobs.retrain_from_exports(spark, *paths, path, space=SMALL).collect()}
    assert first["new"]["published"] and not first["saved"]["published"] and first["new"]["accuracy"] > first["saved"]["accuracy"]
    assert first["new"]["n_test"] == first["saved"]["n_test"] == n_test
    # The same training again is no better, so the model published before stays and is the one compared.
    published = models.current_model_path(spark, path)
    assert published != path
    second = {row["model"]: row for row in jobs.retrain_from_exports(spark, *paths, path, space=SMALL).collect()}
    assert second["saved"]["published"] and not second["new"]["published"] and models.current_model_path(spark, path) == published
    assert second["saved"]["accuracy"] == first["new"]["accuracy"] and second["saved"]["roc_auc"] == first["new"]["roc_auc"]


def test_readers_see_the_last_published_model(spark):
    frame = model.model_frame(_features(spark, 60))
    first, second = (model.train_forest(frame, num_trees=trees)[0] for trees in (2, 3))
    path = new_run_dir(spark, "published")
    first.save(path)
    assert models.load_model(spark, path).stages[-1].getNumTrees == 2
    for fitted in (second, first, second):
        models.publish_model(spark, fitted, path)
        assert models.load_model(spark, path).stages[-1].getNumTrees == fitted.stages[-1].getNumTrees
    second.save(os.path.join(path, models.VERSIONS, "unfinished"))  # written, but never published
    assert models.load_model(spark, path).stages[-1].getNumTrees == 3 and len(files_of(spark, os.path.join(path, models.PUBLISHED))) == 3


def test_a_finished_run_is_removed_and_others_stay(spark, sf0001):
    with recorded_run(spark) as finished:
        totals = jobs.category_threshold_job(spark, sf0001).collect()
        kept = jobs.launch_features_per_item_job(spark, sf0001)
    with recorded_run(spark) as other:
        table = jobs.staged_totals(spark, sf0001)
    n_kept, n_other = kept.count(), table.count()
    assert totals and len(finished.folders) >= 4 and not set(finished.folders) & set(other.folders)
    removed = finished.remove(keep=(kept,))
    assert len(removed) >= 3 and not any(files_of(spark, folder) for folder in removed)
    assert kept.count() == n_kept and table.count() == n_other
    assert len(finished.remove()) == 1 and finished.folders == [] and table.count() == n_other


def test_tables_shared_by_the_session_outlive_a_run(spark, sf001):
    with recorded_run(spark) as run:
        n = jobs.model_frame_job(spark, sf001).count()
    run.remove()
    assert jobs.model_frame_job(spark, sf001).count() == n
