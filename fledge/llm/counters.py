"""Counts of hashed numbers over all texts, in a table whose size does not grow with the input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64
SCHEMA = "slice int, counts binary"


def count_hashed(documents: DataFrame, places: Callable[[str | None], np.ndarray], size: int) -> np.ndarray:
    """How often ``places`` names each of ``size`` counters, over the column text of all documents.

    Every task adds up a table of its own; the tables are then summed slice by slice.
    """
    def packed(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(slices.keys(), pa.int32()), pa.array(
            [counts.tobytes() for counts in slices.values()], pa.binary())], ["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, places(text.as_py()), 1)
        yield packed(dict(enumerate(np.split(counts, SLICES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[number] = totals.get(number, 0) + np.frombuffer(counts.as_py(), dtype=np.int64)
        yield packed(totals)

    table = np.zeros((SLICES, size // SLICES), dtype=np.int64)
    for row in documents.select("text").mapInArrow(count, SCHEMA).repartition("slice").mapInArrow(add, SCHEMA).collect():
        table[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return table.reshape(-1)
