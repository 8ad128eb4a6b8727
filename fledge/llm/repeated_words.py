"""Passages of more than 50 words that occur more than once in a corpus.

A passage is repeated when ``LENGTH`` words of it, as they stand between ASCII white space, also start anywhere else, in
the same text or another one.  Few windows of ``LENGTH`` words are repeated, so not all of them are shuffled.  Each window
is known by the smallest hash among its runs of ``CORE`` words.  Equal windows have the same one, so only windows whose
smallest hash occurs twice in the corpus are listed and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fledge.llm.words import hash_ngrams, hash_words, release_memory
from fledge.session import new_run_dir
from fledge.sources.tables import stage_table

LENGTH = 51
CORE = 17
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and last (end) byte of every word."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[np.frombuffer(data, np.uint8)], [True]])))
    return edges[::2], edges[1::2]


def smallest_cores(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``CORE`` words, and the smallest of them in every window of ``LENGTH`` words."""
    if len(words) < LENGTH:
        return words[:0], words[:0]
    cores = smallest = hash_ngrams(words, CORE)
    covered, width = 1, LENGTH - CORE + 1
    while covered < width:
        step = min(covered, width - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return cores, smallest


def joined(rows: list[tuple], names: dict[str, type]) -> pa.RecordBatch:
    """One batch of the arrays that each text adds to every column."""
    columns = zip(*rows) if rows else [[np.zeros(0)]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column).astype(kind)) for column, kind in zip(columns, names.values())], list(names))


def list_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From text_key and text: text_key, core and times, for every hash that is the smallest of a window."""
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            cores, smallest = smallest_cores(hash_words((text.as_py() or "").encode("utf-8", "replace").split()))
            found, times = np.unique(cores[np.isin(cores, smallest)], return_counts=True)
            rows.append((np.full(len(found), key, np.int64), found.view(np.int64), times))
        yield joined(rows, {"text_key": np.int64, "core": np.int64, "times": np.int64})
        del rows
        release_memory()


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From text_key, text and cores: text_key, first and last (end) byte and hash of every window with one of the cores."""
    for batch in batches:
        rows = []
        for key, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = text.as_py().encode("utf-8", "replace")
            words = hash_words(data.split())
            starts, ends = word_bounds(data)
            own = np.flatnonzero(np.isin(smallest_cores(words)[1], wanted.values.to_numpy().view(np.uint64)))
            rows.append((np.full(len(own), key, np.int64), starts[own], ends[own + LENGTH - 1], hash_ngrams(words, LENGTH)[own].view(np.int64)))
        yield joined(rows, {"text_key": np.int64, "first": np.int32, "last": np.int32, "window": np.int64})
        del rows
        release_memory()


def find_repeated_words(texts: DataFrame) -> DataFrame:
    """From text_key and text, for every text with repeated passages: text_key and spans, an array of first and last (end) bytes."""
    spark = texts.sparkSession
    cores = stage_table(texts.select("text_key", "text").mapInArrow(list_cores, "text_key long, core long, times long"),
                        new_run_dir(spark, "word-cores"))
    repeated = stage_table(cores.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1").select("core"),
                           new_run_dir(spark, "repeated-word-cores"))
    wanted = stage_table(cores.join(repeated, "core").groupBy("text_key").agg(F.collect_set("core").alias("cores")),
                         new_run_dir(spark, "texts-with-repeated-cores"))
    windows = stage_table(texts.join(wanted, "text_key").select("text_key", "text", "cores").mapInArrow(
        list_windows, "text_key long, first int, last int, window long"), new_run_dir(spark, "word-windows"))
    repeated = stage_table(windows.groupBy("window").count().where("count > 1").select("window"), new_run_dir(spark, "repeated-word-windows"))
    return windows.join(repeated, "window").groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
