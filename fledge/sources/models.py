"""Saved models and the switch from one to the next.

A model is saved once at a path.  A later one is published there by writing it to a folder of its own below that path and then
adding an empty marker file, numbered and named after that folder.  Readers take the model of the last marker, so they see
either the old model or the whole new one, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from .tables import files_of

VERSIONS, PUBLISHED = "versions", "published"


def current_model_path(spark: SparkSession, path: str) -> str:
    """Where the model now lies that scoring uses for ``path``: the last one published there, or else the one saved there."""
    markers = [os.path.basename(file) for file, _, _ in files_of(spark, os.path.join(path, PUBLISHED))]
    return os.path.join(path, VERSIONS, max(markers).split("-")[1]) if markers else path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model that is published at ``path``."""
    return PipelineModel.load(current_model_path(spark, path))


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Make ``model`` the one that scoring uses for ``path``; return where it lies."""
    version = uuid.uuid4().hex[:12]
    place = os.path.join(path, VERSIONS, version)
    model.save(place)
    number = len(files_of(spark, os.path.join(path, PUBLISHED))) + 1
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, PUBLISHED, f"{number:08d}-{version}"))
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()
    return place
