"""Reading raw tables and writing staged ones.

Raw tables are read with a declared schema (Parquet by default, or headed
CSV).  Staged tables are written as Parquet and read back, which also cuts the
lineage of long plans.  CSV output has one header row and no index column;
fields holding commas, quotes or line breaks are quoted with doubled quotes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

ROWS_PER_FILE = 500_000


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def files_of(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of every file at or below ``path``; empty when there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    if system.exists(place):
        listed = system.listFiles(place, True)
        while listed.hasNext():
            status = listed.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read ``name`` under ``root`` with a declared schema when given.

    Without a format, Parquet is read unless only ``<root>/<name>.csv`` exists.  CSV fields that hold line breaks need
    ``multi_line``.
    """
    if fmt is None:
        csv_only = not files_of(spark, table_path(root, name)) and files_of(spark, os.path.join(root, f"{name}.csv"))
        fmt = "csv" if csv_only else "parquet"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    if fmt == "csv":
        return csv_scan(spark, os.path.join(root, f"{name}.csv"), schema, multi_line)
    raise ValueError(f"unknown format {fmt!r}")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read headed, comma-separated UTF-8 text; infer types only without a schema.

    Fields that hold line breaks need ``multi_line``, with which a file cannot be split between tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated text whose fields may hold commas, quotes and line breaks; empty fields, quoted or not, are null."""
    rows = csv_scan(spark, path, schema, multi_line=True)
    return rows.select(*[F.nullif(field.name, F.lit("")).alias(field.name) if field.dataType == T.StringType() else field.name
                         for field in schema.fields])


def csv_sink(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write headed comma-separated text, quoting fields that need it.

    Files with line breaks in fields are read whole by one task each, so none gets more than ``rows_per_file`` rows.
    """
    writer = df.write.options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", rows_per_file)
    writer.mode("errorifexists").csv(path)


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Let partitioned writes in the ``with`` block keep up to ``count`` folders open in a task, instead of sorting its rows by folder."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    saved = spark.conf.get(setting)
    spark.conf.set(setting, count + 1)  # a task that reaches the limit sorts the rest
    try:
        yield
    finally:
        spark.conf.set(setting, saved)


def stage_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a typed Parquet snapshot and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # a table without rows may have no file to tell it


def metrics_sink(metrics: DataFrame, path: str) -> None:
    """Write a one-row metrics frame as one JSON object (``write.json``), NULLs kept."""
    metrics.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
