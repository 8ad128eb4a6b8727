"""Continuous scoring and quarantine of scoring requests.

Requests are independent, so both streams are stateless projections: no
watermark, no late-data rule, and late rows are handled like any other.  Each
stream appends to a Parquet sink with a checkpoint; the file sink's commit log
makes a restart from the checkpoint add no lost or duplicated rows.  The
model is loaded once when the query starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..plans import validation
from ..plans.scoring import score_requests
from ..sources.models import load_model
from ..sources.tables import files_of, table_path


def table_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream the table ``<root>/<name>.parquet``, one file or a folder of files."""
    path = table_path(root, name)
    if [file for file, _, _ in files_of(spark, path) if os.path.basename(file) == os.path.basename(path)]:
        return root, os.path.basename(path)
    return path, "*.parquet"


def request_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                   max_files_per_trigger: int = 100) -> DataFrame:
    """Scoring requests as a stream of the Parquet files in ``folder`` matching ``file_glob``."""
    return (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def run_to_sink(stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
                processing_time: str | None = None):
    """Append a stream to a Parquet sink with a checkpoint and run it.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running with the given trigger and the handle is returned.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def score_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, bounds: validation.Bounds,
                 model_path: str, sink_path: str, checkpoint_path: str, available_now: bool = True):
    """Score requests arriving in ``folder`` into ``sink_path``."""
    model = load_model(spark, model_path)
    scored = score_requests(request_stream(spark, folder, schema, file_glob), bounds, model)
    return run_to_sink(scored, sink_path, checkpoint_path, available_now)


def rejection_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                     bounds: validation.Bounds, sink_path: str, checkpoint_path: str, available_now: bool = True):
    """Quarantine rejected requests arriving in ``folder`` into ``sink_path``."""
    stream = request_stream(spark, folder, schema, file_glob)
    report = validation.rejection_report(validation.with_status(stream, bounds), bounds)
    return run_to_sink(report, sink_path, checkpoint_path, available_now)
