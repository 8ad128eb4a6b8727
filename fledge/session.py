"""Session helpers: a configured SparkSession, the shared work folder and the record of what a run staged there."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects: UTC wall clock, adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fledge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for staged tables, models and stream checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for staged tables")
        configured = tempfile.mkdtemp(prefix="fledge-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


class Run:
    """The folders that jobs staged tables in while this run was recorded."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def remove(self, keep: tuple[DataFrame, ...] = ()) -> list[str]:
        """Delete the folders of this run, except those that a table in ``keep`` reads; return what was deleted."""
        used = {part for table in keep for file in table.inputFiles() for part in file.split("/")}
        removed = []
        for folder in list(self.folders):
            if os.path.basename(folder) in used:
                continue
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.folders.remove(folder)
            removed.append(folder)
        return removed


_recorded: ContextVar[Run | None] = ContextVar("recorded", default=None)


@contextmanager
def recorded_run(spark: SparkSession) -> Iterator[Run]:
    """Record the folders that jobs make within the ``with`` block, so that the caller can remove them when done.

    Jobs return lazy tables that read those folders: call ``remove`` once their results are written elsewhere.
    """
    run = Run(spark)
    token = _recorded.set(run)
    try:
        yield run
    finally:
        _recorded.reset(token)


@contextmanager
def kept_for_session() -> Iterator[None]:
    """Leave what is staged within the ``with`` block out of any record: later jobs of the session read it again."""
    token = _recorded.set(None)
    try:
        yield
    finally:
        _recorded.reset(token)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared folder for one job run."""
    folder = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    run = _recorded.get()
    if run is not None:
        run.folders.append(folder)
    return folder
