"""Batch scoring of requests with the saved launch-success model.

Every request is validated first.  Accepted rows have their eight inputs bound
by name; rejected rows get zero placeholders so the whole batch passes through
one ``transform`` (the assembler rejects NULLs), and their prediction is then
masked to NULL.  Predictions become ``Success`` / ``Failure`` outcomes.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.metrics import outcome_label
from ..sources.models import load_model
from . import validation

RESULT_SCHEMA = "request_id bigint, received_at timestamp, status string, prediction int, outcome string"
RESULT_COLUMNS = ["request_id", "received_at", "status", "prediction", "outcome"]


def score_requests(requests: DataFrame, bounds: validation.Bounds, model: PipelineModel) -> DataFrame:
    """Validate and score every request row: status, prediction and outcome."""
    validated = validation.request_inputs(validation.with_status(requests, bounds), bounds)
    accepted = F.col("status") == validation.OK
    ready = validated.select("request_id", "received_at", "status",
                             *[F.when(accepted, F.col(n)).otherwise(F.lit(0.0)).alias(n) for n in bounds.names])
    scored = model.transform(ready)
    prediction = F.when(accepted, F.col("prediction").cast("int"))
    return scored.select("request_id", "received_at", "status", prediction.alias("prediction"),
                         outcome_label(prediction).alias("outcome"))


def score_batch(requests: DataFrame, bounds: validation.Bounds, model_path: str, results_path: str) -> DataFrame:
    """Load the model published at ``model_path`` once, score the batch, write scored and rejected rows, return them."""
    model = load_model(requests.sparkSession, model_path)
    score_requests(requests, bounds, model).write.mode("errorifexists").parquet(results_path)
    return requests.sparkSession.read.parquet(results_path)
