"""Sharding by size: every shard gets about the same number of bytes, and equal texts stay together.

Texts are dealt into a fixed number of ordered groups by their hash, so that equal texts share a group.  The smallest
shard capacity with which the groups, in order, fit into the shards is found by binary search, and the order is cut
there.  A group larger than a fair share gets a shard to itself first.  Only the group sizes, whose number is fixed,
reach the driver.

Null texts count as empty.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

GROUPS = 65_536
SLOT_CELLS = 1_024
ROW_OVERHEAD = 8


def greedy_ends(sizes: list[int], capacity: int) -> list[int]:
    """Where each shard ends when shards take groups in order up to ``capacity``."""
    totals = list(accumulate(sizes))
    ends, taken = [], 0
    while not ends or ends[-1] < len(sizes):
        ends.append(bisect_right(totals, taken + capacity))
        taken = totals[ends[-1] - 1]
    return ends


def minimax_ends(sizes: list[int], shards: int) -> list[int]:
    """Ends of at most ``shards`` runs of groups whose largest total is as small as possible."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_ends(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return greedy_ends(sizes, low)


def plan_shards(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Groups that fill a shard of their own, and the first group of every other shard but the first of them."""
    alone: dict[int, int] = {}
    total = sum(sizes.values())
    for group in sorted(sizes, key=lambda g: (-sizes[g], g))[:shards - 1]:
        if sizes[group] * (shards - len(alone)) <= total:
            break
        alone[group] = len(alone)
        total -= sizes[group]
    ordered = [group for group in sorted(sizes) if group not in alone]
    ends = minimax_ends([sizes[group] for group in ordered], shards - len(alone))
    return alone, [ordered[end] for end in ends[:-1]]


def shard_by_bytes(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents into shards; return key, size, text_crc32, shard and slot (the place in the shard, without gaps)."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key), (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.pmod(F.xxhash64(content), F.lit(GROUPS)).cast("int").alias("text_group"))
    rows = stage_table(rows, new_run_dir(documents.sparkSession, "shard-sizes"))
    sizes = {row["text_group"]: row["bytes"] for row in rows.groupBy("text_group").agg(F.sum("size").alias("bytes")).collect()}
    alone, starts = plan_shards(sizes, shards)
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("text_group") >= start).cast("int")
    for group, own in alone.items():
        shard = F.when(F.col("text_group") == group, own).otherwise(shard)
    cell = F.pmod(F.xxhash64(key, "text_crc32"), F.lit(SLOT_CELLS)).cast("int")
    rows = rows.select(key, "size", "text_crc32", shard.cast("int").alias("shard"), cell.alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    cells = cells.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(key, "text_crc32")) - 1
    # At most SLOT_CELLS rows for each shard, whatever the number of documents.
    return (rows.withColumn("place", place).join(F.broadcast(cells), ["shard", "cell"])
            .select(key, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    rows = shard_by_bytes(read_table(spark, folder, "documents"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
