"""Near-duplicate groups of embeddings, with spherical k-means cells.

Every vector belongs to the cell of its nearest centre and visits other cells near it.  Cosines are computed in blocks
within cells, between vectors of which one at least belongs to the cell.

No pair is missed.  Say x belongs to centre c and y to centre d.  The gaps x(c - d) and y(d - c), both at least 0, sum
to (x - y)(c - d), which is at most |x - y| |c - d|.  So one of the gaps is at most half of that, and a vector visits
every cell for which its own gap is: one of the two meets the other.

Equal vectors are compared once, and a cell larger than ``BLOCK`` vectors is compared block by block in separate tasks.
The centres are learnt from at most ``SAMPLE`` vectors; all vectors are compared.

Vectors of different lengths are grouped apart.  Vectors that are null or zero, or hold null or non-finite numbers, are
linked with nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm.components import connected_components
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

SIMILAR = 0.9
SAMPLE = 20_000
CELL = 1_000
FEW_CELLS = 16
MAX_CELLS = 1_000
BLOCK = 32_768
CHUNK = 256


def cell_count(vectors: int) -> int:
    """How many cells to make.

    Where vectors are not clustered, each visits most cells and is shuffled to all of them.  So cells first grow in number, then in
    size until they fill a block, and only then in number again.
    """
    return min(MAX_CELLS, max(min(FEW_CELLS, 1 + vectors // CELL), vectors // BLOCK))


def unit_rows(vectors: list | np.ndarray) -> np.ndarray:
    matrix = np.array(vectors, dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def learn_centres(sample: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Unit centres of spherical k-means."""
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:count]]
    for _ in range(turns):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def cells_of(units: np.ndarray, centres: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """For every unit vector: its cell, and for every cell whether the vector has to visit it."""
    reach = np.sqrt(2 - 2 * similar) / 2 + 1e-9
    apart = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))
    cosines = units @ centres.T
    home = np.argmax(cosines, axis=1)
    gaps = cosines[np.arange(len(units)), home][:, None] - cosines
    return home, gaps <= reach * apart[home] + 1e-9


def join_groups(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of linked vectors; ``group`` holds the first vector of each one's group."""
    while True:
        left, right = group[one], group[other]
        apart = left != right
        if not apart.any():
            return
        one, other, left, right = one[apart], other[apart], left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while (group[group] != group).any():
            group[:] = group[group]


def matrix_of(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length, as rows."""
    return np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in vectors.chunks]).reshape(len(vectors), -1)


def compare_block(rows: pa.Table, similar: float) -> pa.RecordBatch:
    """For every linked vector of one pair of blocks: its number, the vectors linked with it, and one of its group."""
    cell, first, second = (rows[name][0].as_py() for name in ("cell", "first", "second"))
    units = unit_rows(matrix_of(rows["embedding"]))
    number, home, copies, block = (rows[name].to_numpy() for name in ("number", "home", "copies", "block"))
    cells = rows["cells"].to_pylist()
    width = max(map(len, cells))
    visits = np.array([own + [-1] * (width - len(own)) for own in cells])
    links = np.zeros(len(number), dtype=np.int64)
    group = np.arange(len(number))
    lines, columns = np.flatnonzero(block == first), np.flatnonzero(block == second)
    for some in np.array_split(lines, 1 + len(lines) // CHUNK):
        one, other = np.nonzero(units[some] @ units[columns].T >= similar)
        one, other = some[one], columns[other]
        if first == second:
            one, other = one[one < other], other[one < other]
        # A vector of the cell and a guest may meet again in the guest's own cell; they count in the smaller of the two.
        meets_again = (visits[one] == home[other][:, None]).any(axis=1)
        counts = (home[other] == cell) | ~meets_again | (cell < home[other])
        one, other = one[counts], other[counts]
        np.add.at(links, one, copies[other])
        np.add.at(links, other, copies[one])
        join_groups(group, one, other)
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (number[linked], links[linked], number[group[linked]])],
                                      ["number", "links", "other"])


def link_distinct(distinct: DataFrame, count: int, similar: float, block_size: int = BLOCK) -> DataFrame:
    """From ``count`` distinct vectors of one length (number, embedding, copies, smallest): embedding, n_links and component_id."""
    spark = distinct.sparkSession
    sample = unit_rows([row[0] for row in distinct.orderBy(F.xxhash64("embedding")).select("embedding").limit(SAMPLE).collect()])
    centres = spark.sparkContext.broadcast(learn_centres(sample, min(len(sample), cell_count(count))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, near = cells_of(unit_rows(batch.column(1).to_pylist()), centres.value, similar)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(
                    [np.flatnonzero(own).tolist() for own in near], pa.list_(pa.int32()))], ["number", "embedding", "copies", "home", "cells"])

    schema = f"number long, embedding {distinct.schema['embedding'].dataType.simpleString()}, copies long, home int, cells array<int>"
    placed = stage_table(distinct.select("number", "embedding", "copies").mapInArrow(place, schema), new_run_dir(spark, "placed-vectors"))
    placed = placed.withColumn("cell", F.explode("cells"))
    # Guests of a cell need not meet each other there, so every task takes one block of the cell's own vectors and any other one.
    own = F.col("home") == F.col("cell")
    blocks = {name: F.ceil(F.count_if(which) / block_size).cast("int").alias(name) for name, which in (("own_blocks", own), ("guest_blocks", ~own))}
    sizes = placed.groupBy("cell").agg(*blocks.values()).where("own_blocks > 0")  # one row for each cell, of which there are MAX_CELLS at most
    number = F.xxhash64("number")
    placed = placed.join(F.broadcast(sizes), "cell").withColumn("block", F.when(own, F.pmod(number, F.col("own_blocks"))).otherwise(
        F.col("own_blocks") + F.pmod(number, F.greatest("guest_blocks", F.lit(1)))).cast("int"))
    placed = placed.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1 + F.when(own, F.col("guest_blocks")).otherwise(0))))
    placed = placed.withColumns({"first": F.least("block", "partner"), "second": F.greatest("block", "partner")})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(name).to_numpy() for name in task])
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                if rows and tuple(keys[start]) != last:
                    yield compare_block(pa.Table.from_batches(rows), similar)
                    rows = []
                rows.append(batch.slice(start, end - start))
                last = tuple(keys[start])
        if rows:
            yield compare_block(pa.Table.from_batches(rows), similar)

    task = ["cell", "first", "second"]
    # Most rows are guests; whether a pair meets again is read from the cells of its own vector, so guests leave theirs behind.
    cells = F.when(own, F.col("cells")).otherwise(F.array().cast("array<int>")).alias("cells")
    links = placed.select(*task, "number", "embedding", "copies", "home", cells, "block").repartition(*task).sortWithinPartitions(*task)
    links = stage_table(links.mapInArrow(compare, "number long, links long, other long"), new_run_dir(spark, "vector-links"))
    groups = connected_components(links.select(F.col("number").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "number")
    known = distinct.join(links.groupBy("number").agg(F.sum("links").alias("links")), "number", "left").join(groups, "number", "left")
    known = known.withColumn("component", F.coalesce("component", "number"))
    smallest = known.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return known.join(smallest, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")


def link_embeddings(embeddings: DataFrame, similar: float = SIMILAR, block_size: int = BLOCK) -> DataFrame:
    """For every row of embeddings (vec_id, embedding): vec_id, n_links, component_id and kept.

    Repeated rows count as vectors of their own.  Of each group, the vectors with the smallest vec_id are kept.
    """
    spark = embeddings.sparkSession
    # Single-precision vectors are stored and shuffled as they are; cosines are computed in double precision.
    single = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    numbers = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(numbers, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(sound, numbers).alias("embedding"))
    distinct = rows.where("embedding is not null").groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
    distinct = stage_table(distinct.select(F.monotonically_increasing_id().alias("number"), "*"), new_run_dir(spark, "distinct-vectors"))
    length = F.size("embedding")
    lengths = distinct.groupBy(length.alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect()
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    known = functools.reduce(DataFrame.unionByName, [link_distinct(distinct.where(length == row["length"]), row["n"], similar, block_size) for row in lengths])
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
