"""Links between vectors of many cells and blocks against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from fledge.llm import embedding_groups
from fledge.sources.tables import stage_table


def test_several_cells_and_blocks_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(900, 12))
    near = np.concatenate([base[i] + rng.normal(size=(size, 12)) * 0.25 for i, size in ((0, 900), (1, 500), (2, 40), *((k, 2) for k in range(3, 400)))])
    vectors = rng.permutation(np.concatenate([base, near, np.repeat(base[:3], 20, axis=0)]))
    units = embedding_groups.unit_rows(vectors.tolist())
    close = units @ units.T >= 0.9
    label = np.arange(len(units))
    while True:  # the smallest number within reach spreads along the links
        lower = np.where(close, label, len(units)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    rows = spark.createDataFrame([(i, vector) for i, vector in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = embedding_groups.link_embeddings(rows, block_size=150).orderBy("vec_id").collect()
    assert len(units) > 2 * embedding_groups.CELL
    assert [tuple(row) for row in got] == [(i, int(n) - 1, int(first), i == first) for i, (n, first) in enumerate(zip(close.sum(axis=1), label))]


def test_single_precision_vectors_are_not_widened(spark, monkeypatch):
    stored = []

    def stage(rows, path):
        stored.append(rows.schema)
        return stage_table(rows, path)

    monkeypatch.setattr(embedding_groups, "stage_table", stage)
    rows = [(1, [1.0, 0.1]), (2, [1.0, 0.2]), (3, [-1.0, 0.5]), (4, [0.0, 0.0]), (5, None)]
    got = embedding_groups.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [tuple(row) for row in got] == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]
    types = [schema["embedding"].dataType.simpleString() for schema in stored if "embedding" in schema.names]
    assert types == ["array<float>"] * 2
