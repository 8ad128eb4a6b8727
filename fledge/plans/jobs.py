"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the raw tables it needs with their declared schemas and
returns a lazy DataFrame; jobs that stage files write them to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import kept_for_session, new_run_dir
from ..sources import schemas
from ..sources.tables import csv_scan, csv_sink, files_of, read_export, read_table, stage_table
from ..streaming import requests as request_streams
from . import cohort, features, ingest, model, profile, scoring, validation


def raw_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales movement lines, read with their declared schema."""
    return read_table(spark, root, "item_movement", schemas.SALES_RAW)


def raw_waste(spark: SparkSession, root: str) -> DataFrame:
    """Raw waste adjustment lines, read with their declared schema."""
    return read_table(spark, root, "adjustment_details", schemas.WASTE_RAW)


def sales(spark: SparkSession, root: str) -> DataFrame:
    """Usable, typed sales lines."""
    return ingest.usable_sales(raw_sales(spark, root))


def waste(spark: SparkSession, root: str) -> DataFrame:
    """Usable, typed waste lines."""
    return ingest.usable_waste(raw_waste(spark, root))


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines with parsed times, for aggregating jobs (unusable dates kept as NULL)."""
    return ingest.sales_with_time(raw_sales(spark, root))


def waste_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed waste lines with parsed times, for aggregating jobs (unusable dates kept as NULL)."""
    return ingest.waste_with_time(raw_waste(spark, root))


# Ingest and audits -------------------------------------------------------

def sales_time_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose time text yields no usable date: ID and raw text."""
    return ingest.sales_time_quarantine(raw_sales(spark, root))


def parse_sale_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sales time text with its timestamp, date and Monday week start."""
    return ingest.parse_sale_times(raw_sales(spark, root))


def sales_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each defect kind in the raw sales lines."""
    return ingest.sales_quality_report(raw_sales(spark, root))


def waste_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each defect kind in the raw waste lines, including never-sold items."""
    return ingest.waste_quality_report(raw_waste(spark, root), raw_sales(spark, root))


def item_code_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Item names carrying two or more SKU codes."""
    return ingest.item_code_conflicts(raw_sales(spark, root))


# Cohort and labels -------------------------------------------------------

def item_lifespan_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale date per item, and one calendar month after the first."""
    return cohort.item_lifespan(sales_lines(spark, root))


def history_start_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last date of the sales history (lines naming an item)."""
    return cohort.history_start(sales_lines(spark, root))


def sales_with_lifespan_job(spark: SparkSession, root: str) -> DataFrame:
    """Every usable sales line naming an item, with that item's lifespan."""
    lifespan = cohort.staged(cohort.lifespan_from_weeks(staged_lines_per_week(spark, root)), "lifespan")
    return cohort.sales_with_lifespan(sales(spark, root), lifespan)


def new_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Lifespans of the items that count as new launches."""
    return cohort.new_items(None, per_week=staged_lines_per_week(spark, root))


def new_product_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines of new items after their launch week, excluded weeks removed."""
    news = cohort.staged(cohort.new_items(None, per_week=staged_lines_per_week(spark, root)), "new-items")
    return cohort.new_product_cohort(sales(spark, root), news=news)


def staged_lines_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines summed per item, hierarchy and week, written once to the shared folder."""
    return stage_table(cohort.lines_per_week(sales_lines(spark, root)), new_run_dir(spark, "lines-per-week"))


def weekly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Units and promoted lines per new item, hierarchy and cohort week."""
    return cohort.weekly_sales(None, per_week=staged_lines_per_week(spark, root))


def cumulative_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Running units per new item over its weekly rows."""
    return cohort.cumulative_sales(weekly_sales_job(spark, root))


def item_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Total units, selling weeks and average weekly units per new item and hierarchy."""
    return cohort.item_totals(weekly_sales_job(spark, root))


def category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of new item-hierarchy rows per category."""
    return cohort.category_counts(item_totals_job(spark, root))


def staged_totals(spark: SparkSession, root: str) -> DataFrame:
    """Item totals written once to the shared folder, for jobs that read them several times."""
    return stage_table(item_totals_job(spark, root), new_run_dir(spark, "item-totals"))


def category_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact 90th percentile of average weekly units per category: the top-seller bar."""
    return cohort.category_threshold(staged_totals(spark, root))


def category_threshold_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based category bar, for categories too large to rank exactly."""
    return cohort.category_threshold_approx(item_totals_job(spark, root))


def success_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Top-seller label of each new item-hierarchy row against its category bar."""
    totals = staged_totals(spark, root)
    return cohort.success_labels(totals, cohort.category_threshold(totals))


def success_labels_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Top-seller labels against the sketch-based category bar."""
    totals = staged_totals(spark, root)
    labels = cohort.success_labels(totals, cohort.category_threshold_approx(totals))
    return labels.select(*cohort.HIERARCHY, cohort.ITEM, "AverageSales", "SalesSuccess")


def item_totals_labelled_job(spark: SparkSession, root: str) -> DataFrame:
    """Item totals with every label of the same item name (m x m rows per item)."""
    totals = staged_totals(spark, root)
    return cohort.item_totals_labelled(totals, cohort.success_labels(totals, cohort.category_threshold(totals)))


def category_success_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per category: rows judged, successes, share, bar and top average."""
    return cohort.category_success_summary(success_labels_job(spark, root))


def label_sensitivity_job(spark: SparkSession, root: str) -> DataFrame:
    """Top sellers per category as the percentile bar moves (50 to 95)."""
    return cohort.label_sensitivity(staged_totals(spark, root))


def launch_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """New launches per launch week and category."""
    return cohort.launch_calendar(staged_lines_per_week(spark, root))


def weekly_sales_all_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units, promoted lines and line count for every item."""
    return cohort.weekly_sales_all_items(sales_lines(spark, root))


def multi_hierarchy_items_job(spark: SparkSession, root: str) -> DataFrame:
    """New items under two or more hierarchies, with fan-out and label conflicts."""
    return cohort.multi_hierarchy_items(success_labels_job(spark, root))


def renamed_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Apparent launches whose code was sold before under another name."""
    return cohort.renamed_items(cohort.staged(cohort.code_lifespans(sales_lines(spark, root)), "code-lifespans"))


def store_rollout_job(spark: SparkSession, root: str) -> DataFrame:
    """How fast each new item reaches the stores, and its weekly units per store."""
    return cohort.store_rollout(cohort.staged(cohort.store_weeks(sales_lines(spark, root)), "store-weeks"))


def promotion_vs_markdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Average weekly units of each item with a promotion, a price cut, both or neither."""
    markdowns = ingest.markdowns_with_time(read_table(spark, root, "markdowns", schemas.MARKDOWNS_RAW))
    return cohort.promotion_vs_markdown(weekly_sales_all_items_job(spark, root), markdowns)


def chronological_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the usable sales lines in date order; report the lines, dates and files of each week."""
    return ingest.stored_weeks(ingest.store_by_date(sales(spark, root), new_run_dir(spark, "sales-by-date")))


# Feature table -----------------------------------------------------------

@dataclass
class FeatureParts:
    """The intermediate tables of the feature job, all lazy."""

    weekly_sales: DataFrame
    totals: DataFrame
    thresholds: DataFrame
    labels: DataFrame
    weekly_waste: DataFrame
    cumulative_waste: DataFrame
    with_waste: DataFrame
    ordinals: DataFrame
    first_weeks: DataFrame
    wide: DataFrame


def feature_parts(sales_lines: DataFrame | None, waste_lines: DataFrame, percentile: float = 90, weeks: int = 4,
                  excluded_weeks=cohort.DEFAULT_EXCLUDED_WEEKS, stage_dir: str | None = None,
                  per_week: DataFrame | None = None) -> FeatureParts:
    """Compose the whole feature plan from typed sales and waste lines.

    With ``stage_dir`` the per-week line aggregate, the weekly sales and the
    item totals, which several branches read, are written there once and read
    back, so the lines are scanned and their sums shuffled by item only once.
    The aggregate may also be given as ``per_week``, without the lines.
    """
    def stage(rows: DataFrame, name: str) -> DataFrame:
        return stage_table(rows, os.path.join(stage_dir, name)) if stage_dir else rows

    if stage_dir:
        per_week = stage(cohort.lines_per_week(sales_lines), "lines_per_week")
    weekly = stage(cohort.weekly_sales(sales_lines, excluded_weeks, per_week), "weekly_sales")
    totals = stage(cohort.item_totals(weekly), "item_totals")
    thresholds = cohort.category_threshold(totals, percentile)
    labels = cohort.success_labels(totals, thresholds)
    waste_weekly = features.weekly_waste(waste_lines)
    waste_cum = features.cumulative_waste(waste_weekly)
    with_waste = features.sales_with_waste(weekly, waste_cum)
    ordinals = features.sale_week_ordinal(weekly, waste_weekly)
    first = features.first_selling_weeks(ordinals, weeks)
    wide = features.pivot_weeks(first, weeks)
    return FeatureParts(weekly, totals, thresholds, labels, waste_weekly, waste_cum, with_waste, ordinals, first,
                        wide)


def _parts(spark: SparkSession, root: str, **settings) -> FeatureParts:
    """The feature plan over the tables in ``root``, with the per-week sums staged."""
    return feature_parts(sales_lines(spark, root), waste_lines(spark, root),
                         stage_dir=new_run_dir(spark, "feature-stage"), **settings)


def build_launch_features(parts: FeatureParts, weeks: int = 4) -> DataFrame:
    """The labelled feature table with the item-name fan-out of multi-hierarchy items."""
    return features.launch_features(parts.wide, features.labelled_counts(parts.labels), weeks)


def build_launch_features_per_item(parts: FeatureParts, weeks: int = 4) -> DataFrame:
    """The labelled feature table with one row per item."""
    return features.launch_features_per_item(parts.wide, parts.labels, weeks)


def nonzero_adjustments_job(spark: SparkSession, root: str) -> DataFrame:
    """Usable waste lines that change stock (zero amounts dropped)."""
    return features.nonzero_adjustments(waste(spark, root))


def weekly_waste_job(spark: SparkSession, root: str) -> DataFrame:
    """Units wasted per item and week, for all items."""
    return features.weekly_waste(waste_lines(spark, root))


def weekly_waste_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    """Units wasted per item, week and adjustment reason."""
    return features.weekly_waste_by_reason(waste_lines(spark, root))


def cumulative_waste_job(spark: SparkSession, root: str) -> DataFrame:
    """Running waste per item over all of its waste weeks."""
    return features.cumulative_waste(weekly_waste_job(spark, root))


def weekly_sales_with_waste_job(spark: SparkSession, root: str) -> DataFrame:
    """Each selling week of a new item with that week's waste and running waste."""
    return _parts(spark, root).with_waste


def lost_waste_job(spark: SparkSession, root: str) -> DataFrame:
    """Waste of new items in weeks without sales, which never reaches the features."""
    per_week = staged_lines_per_week(spark, root)
    return features.lost_waste(cohort.weekly_sales(None, per_week=per_week),
                               features.weekly_waste(waste_lines(spark, root)),
                               cohort.new_items(None, per_week=per_week))


def sale_week_ordinal_job(spark: SparkSession, root: str) -> DataFrame:
    """Each new item's selling weeks numbered Week1, Week2, ... (gap weeks skipped)."""
    return features.with_sale_week(_parts(spark, root).ordinals)


def first_selling_weeks_job(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """The first selling weeks of each new item: the predictor window."""
    return _parts(spark, root, weeks=weeks).first_weeks


def weekly_features_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """First four selling weeks pivoted to one wide row per new item, gaps kept NULL."""
    return _parts(spark, root).wide


def launch_features_job(spark: SparkSession, root: str, percentile: float = 90, weeks: int = 4,
                        excluded_weeks=cohort.DEFAULT_EXCLUDED_WEEKS) -> DataFrame:
    """Ingest both sources, build the labelled feature table, write it as headed CSV.

    Returns the table read back from the CSV files with its declared schema.
    """
    run = new_run_dir(spark, "launch-features")
    sales_lines, _ = ingest.ingest_sales(raw_sales(spark, root), os.path.join(run, "ingest"))
    waste_lines, _ = ingest.ingest_waste(raw_waste(spark, root), os.path.join(run, "ingest"))
    parts = feature_parts(sales_lines, waste_lines, percentile, weeks, excluded_weeks, os.path.join(run, "stage"))
    path = os.path.join(run, "features_csv")
    csv_sink(build_launch_features(parts, weeks), path)
    return csv_scan(spark, path, schemas.feature_table_schema(weeks), multi_line=True)


def launch_features_per_item_job(spark: SparkSession, root: str, percentile: float = 90, weeks: int = 4,
                                 excluded_weeks=cohort.DEFAULT_EXCLUDED_WEEKS) -> DataFrame:
    """Build the one-row-per-item feature table and stage it as Parquet for training."""
    parts = _parts(spark, root, percentile=percentile, weeks=weeks, excluded_weeks=excluded_weeks)
    return stage_table(build_launch_features_per_item(parts, weeks), new_run_dir(spark, "features-per-item"))


def features_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-item feature table as headed CSV and read it back typed."""
    table = build_launch_features_per_item(_parts(spark, root))
    path = new_run_dir(spark, "features-csv")
    csv_sink(table, path)
    return csv_scan(spark, path, schemas.feature_table_schema(), multi_line=True)


def ingest_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage typed sales and quarantine unusable lines; return the typed lines read back."""
    typed, _ = ingest.ingest_sales(raw_sales(spark, root), new_run_dir(spark, "ingest"))
    return typed


def ingest_waste_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage typed waste and quarantine unusable lines; return the typed lines read back."""
    typed, _ = ingest.ingest_waste(raw_waste(spark, root), new_run_dir(spark, "ingest"))
    return typed


# Scoring requests --------------------------------------------------------

def requests_table(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests, read with their declared schema."""
    return read_table(spark, root, "score_requests", schemas.REQUESTS)


def request_bounds(spark: SparkSession, root: str) -> validation.Bounds:
    """The accepted input ranges, inlined as literals."""
    return validation.Bounds.from_table(read_table(spark, root, "request_bounds", schemas.BOUNDS))


def parse_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Each scoring request's names and raw values in payload order."""
    return validation.parse_requests(requests_table(spark, root))


def validate_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Unknown and missing input names per scoring request."""
    return validation.validate_columns(requests_table(spark, root), request_bounds(spark, root))


def validate_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    """Inputs that are not whole numbers or fall outside their bounds, per request."""
    return validation.validate_ranges(requests_table(spark, root), request_bounds(spark, root))


def validate_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """One status per scoring request: ok or the error that rejects it."""
    return validation.validate_requests(requests_table(spark, root), request_bounds(spark, root))


def rejection_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Each rejected request with its error, what was expected and a message."""
    bounds = request_bounds(spark, root)
    return validation.rejection_report(validation.with_status(requests_table(spark, root), bounds), bounds)


def request_inputs_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests as one wide row of model inputs, bound by name."""
    bounds = request_bounds(spark, root)
    return validation.request_inputs_wide(validation.with_status(requests_table(spark, root), bounds), bounds)


def request_outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day, channel and status."""
    bounds = request_bounds(spark, root)
    return validation.request_outcome_summary(validation.with_status(requests_table(spark, root), bounds))


def repeated_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Request ids delivered more than once."""
    return validation.repeated_requests(requests_table(spark, root))


# Profiles and bounds -----------------------------------------------------

def _launch_features(spark: SparkSession, root: str) -> DataFrame:
    """The labelled feature table (with fan-out), as a lazy plan."""
    return build_launch_features(_parts(spark, root))


def profile_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each feature column."""
    table = stage_table(_launch_features(spark, root), new_run_dir(spark, "profiled-features"))
    return profile.profile_features(table)


def profile_features_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """As the profile, with sketch-based quartiles for very large tables."""
    table = stage_table(_launch_features(spark, root), new_run_dir(spark, "profiled-features"))
    return profile.profile_features_approx(table)


def learn_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Learn the input bounds, save them as one JSON document and load them back."""
    path = new_run_dir(spark, "bounds")
    profile.save_bounds(profile.learn_bounds(_launch_features(spark, root)), path)
    return profile.load_bounds(spark, path)


def bounds_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per bounded input: feature rows below, above and within the request bounds."""
    bounds = read_table(spark, root, "request_bounds", schemas.BOUNDS)
    return profile.bounds_coverage(_launch_features(spark, root), bounds)


def score_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean of each accepted request input against the bounds learnt from the feature table."""
    return profile.score_drift(request_inputs_wide_job(spark, root), learn_bounds_job(spark, root))


def category_item_count_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct items sold per category over the whole history."""
    return cohort.category_item_count_approx(sales_lines(spark, root))


# Training and evaluation -------------------------------------------------

_RUNS: dict[tuple, tuple] = {}


def _sources(spark: SparkSession, root: str) -> tuple:
    """The state of the files that features are built from; it changes when a table is replaced."""
    return tuple(file for name in ("item_movement", "adjustment_details") for kind in ("parquet", "csv")
                 for file in files_of(spark, os.path.join(root, f"{name}.{kind}")))


def staged_features(spark: SparkSession, root: str) -> DataFrame:
    """The one-row-per-item feature table, staged once per session and state of its source tables."""
    key = ("features", spark.sparkContext.applicationId, _sources(spark, root))
    if key not in _RUNS:
        with kept_for_session():
            _RUNS[key] = (launch_features_per_item_job(spark, root),)
    return _RUNS[key][0]


def training_run(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 0,
                 n_iter: int = model.SEARCH_DRAWS, space: list[tuple[int, str, int]] | None = None) -> model.TrainingRun:
    """The training run for ``root``, trained once per session and state of its source tables."""
    key = ("training", spark.sparkContext.applicationId, _sources(spark, root), test_size, seed, n_iter,
           None if space is None else tuple(space))
    if key not in _RUNS:
        with kept_for_session():
            _RUNS[key] = (model.train_and_evaluate(spark, staged_features(spark, root), new_run_dir(spark, "training"),
                                                   test_size, seed, n_iter, space),)
    return _RUNS[key][0]


def stratified_split_job(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Split the per-item features and write train and test as headed CSV."""
    table = staged_features(spark, root)
    split = model.split_features(table, test_size, seed)
    out = new_run_dir(spark, "split")
    path = os.path.join(out, "split")
    split.write.parquet(path)
    split = spark.read.parquet(path)
    csv_sink(split.where(F.col("split") == "train").select(*table.columns), os.path.join(out, "train"))
    csv_sink(split.where(F.col("split") == "test").select(*table.columns), os.path.join(out, "test"))
    return split.select(model.ITEM, model.LABEL, "split")


def stratified_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """Training items with five stratified cross-validation folds."""
    split = model.split_features(staged_features(spark, root))
    return model.stratified_folds(split).select(model.ITEM, model.LABEL, "fold")


def class_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Training items with their fitting weight (1.0, or 8.3 for top sellers)."""
    split = model.split_features(staged_features(spark, root))
    train = split.where(F.col("split") == "train").select(model.ITEM, model.LABEL)
    return model.class_weights(train)


def model_frame_job(spark: SparkSession, root: str) -> DataFrame:
    """The eight model inputs as doubles and the label, per item."""
    return model.model_frame(staged_features(spark, root))


def train_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the default seeded forest on the training split; report its training predictions."""
    table = staged_features(spark, root)
    split = model.split_features(table)
    train = model.model_frame(table).join(split.where(F.col("split") == "train").select(model.ITEM), model.ITEM)
    _, scored = model.train_forest(train)
    return scored


def random_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated accuracy of the ten sampled grid points, best one flagged."""
    return training_run(spark, root).search


def model_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the refitted model in memory and after loading it from its path."""
    run = training_run(spark, root)
    frame = model.model_frame(staged_features(spark, root))
    before = model.prediction_columns(run.fitted.transform(frame)).select(
        model.ITEM, F.col("prediction").alias("prediction_before"))
    after = model.prediction_columns(run.load_model().transform(frame)).select(
        model.ITEM, F.col("prediction").alias("prediction_after"))
    return before.join(after, model.ITEM)


def predict_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The saved model's prediction for each test item, with its label."""
    run = training_run(spark, root)
    test = run.split.where(F.col("split") == "test").select(model.ITEM)
    frame = model.model_frame(staged_features(spark, root)).join(test, model.ITEM)
    scored = model.prediction_columns(run.load_model().transform(frame))
    return scored.select(model.ITEM, F.col("label").alias(model.LABEL), "prediction")


def evaluate_splits_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and hard-prediction AUC of the saved model on train and test."""
    return model.evaluate_splits(training_run(spark, root), staged_features(spark, root))


def train_and_evaluate_job(spark: SparkSession, root: str, space: list[tuple[int, str, int]] | None = None) -> DataFrame:
    """The test scores written by the training run, with the test row count.

    ``space`` lists the settings to choose from: trees, features per split and depth (by default the whole grid).
    """
    run = training_run(spark, root, space=space)
    scores = spark.read.schema("accuracy double, roc_auc double").json(run.scores_path)
    return scores.select("accuracy", "roc_auc", F.lit(run.n_test).cast("bigint").alias("n_test"))


def launch_month_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Per launch month: how well a model trained on earlier launches picks its top sellers."""
    per_week = staged_lines_per_week(spark, root)
    parts = feature_parts(None, waste_lines(spark, root), per_week=per_week)
    launched = cohort.lifespan_from_weeks(per_week).select(cohort.ITEM, F.trunc("ItemMinDate", "month").alias("launch_month"))
    table = build_launch_features_per_item(parts).join(launched, cohort.ITEM)
    return model.backtest(stage_table(table, new_run_dir(spark, "features-by-month")), "launch_month", new_run_dir(spark, "backtest"))


def retrain_from_exports(spark: SparkSession, sales_path: str, waste_path: str, model_path: str,
                         space: list[tuple[int, str, int]] | None = None) -> DataFrame:
    """Train a model on raw comma-separated exports; publish it at ``model_path`` if it beats the model there.

    Both models are scored on the same test items.  Scoring jobs that are given ``model_path`` use whichever is published.
    Export fields may hold line breaks, so each file is read by one task: large exports should come as folders of files.
    """
    run = new_run_dir(spark, "retraining")
    sales = ingest.sales_with_time(read_export(spark, sales_path, schemas.SALES_RAW))
    waste = ingest.waste_with_time(read_export(spark, waste_path, schemas.WASTE_RAW))
    parts = feature_parts(sales, waste, stage_dir=os.path.join(run, "stage"))
    table = stage_table(build_launch_features_per_item(parts), os.path.join(run, "features"))
    trained = model.train_and_evaluate(spark, table, os.path.join(run, "training"), space=space)
    return model.compare_and_publish(trained, model_path)


# Scoring -----------------------------------------------------------------

def score_batch_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Validate and score every request with the model at ``model_path``, or else with one trained on ``root``."""
    return scoring.score_batch(requests_table(spark, root), request_bounds(spark, root),
                               model_path or training_run(spark, root).model_path, new_run_dir(spark, "scored"))


def score_stream_job(spark: SparkSession, root: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Score the request table as a stream into a checkpointed sink; return the sink.

    A later call with the same ``out`` goes on where the last one stopped and scores only new files.
    """
    model_path, out = model_path or training_run(spark, root).model_path, out or new_run_dir(spark, "score-stream")
    sink, bounds = os.path.join(out, "sink"), request_bounds(spark, root)
    request_streams.score_stream(spark, *request_streams.table_source(spark, root, "score_requests"), schemas.REQUESTS,
                                 bounds, model_path, sink, os.path.join(out, "checkpoint"))
    return spark.read.schema(scoring.RESULT_SCHEMA).parquet(sink)


def rejection_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine rejected requests from a stream into a checkpointed sink; return the sink.

    A later call with the same ``out`` goes on where the last one stopped and reads only new files.
    """
    out = out or new_run_dir(spark, "rejection-stream")
    sink, bounds = os.path.join(out, "sink"), request_bounds(spark, root)
    request_streams.rejection_stream(spark, *request_streams.table_source(spark, root, "score_requests"), schemas.REQUESTS,
                                     bounds, sink, os.path.join(out, "checkpoint"))
    report = validation.rejection_report(validation.with_status(requests_table(spark, root), bounds), bounds)
    return spark.read.schema(report.schema).parquet(sink)


def category_launch_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Launch cohorts by category and month with their top-seller counts."""
    per_week = staged_lines_per_week(spark, root)
    totals = stage_table(cohort.item_totals(cohort.weekly_sales(None, per_week=per_week)),
                         new_run_dir(spark, "item-totals"))
    labels = cohort.success_labels(totals, cohort.category_threshold(totals))
    return cohort.category_launch_outcomes(labels, cohort.new_items(None, per_week=per_week))
