"""Groups of near-duplicate texts: an exact Jaccard join on sets of five-word shingles.

All shingles have one global order, rare ones first.  Two sets that are similar enough must share a shingle among the
first quarter of either, so only those are compared, and a size and a parity bitmap of each set rule out most pairs that
share one by chance.  For the pairs that are left all shingles, ordered by number, are cut into fragments: overlaps are
counted within each fragment and summed per pair.

Large groups of copies do not give all their pairs.  Texts that share a shingle are first compared with one or two
neighbours.  Then only texts that are still in different groups, and share enough shingles with others to be linked at
all, are compared with each other, which loses no link between groups.

A text of fewer than five words is one shingle.  Null and empty texts have none and are linked with nothing.  Rows that
share a key stay separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm.components import connected_components
from fledge.llm.counters import count_hashed
from fledge.llm.words import hash_ngrams, hash_words, release_memory, split_words
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

WORDS = 5
SHARE = 75  # per cent of the union that the intersection must reach
COUNTERS = 1 << 20
COUNTER_SHIFT = np.uint64(44)
FRAGMENTS = 8
PLACES = 1 << 26  # bits, 8 MB
NEIGHBOURS = "shingle long, size int, row long, before_size int, before long, start_size int, start long"


def shingles(text: str | None, n: int = WORDS) -> np.ndarray:
    """The distinct shingle hashes of a text, in ascending order."""
    words = hash_words(split_words(text))
    numbers = np.sort(hash_ngrams(words, min(n, len(words)) or 1))  # several times as fast as np.unique
    return numbers[np.diff(numbers, prepend=~numbers[:1]) != 0]


def counter_places(text: str | None) -> np.ndarray:
    return (shingles(text) >> COUNTER_SHIFT).astype(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for hash ranges with a usual count, and more the further a count lies beyond what chance explains."""
    usual = np.median(counts)
    return np.minimum(np.maximum(counts - usual, 0) / (4 * np.sqrt(usual) + 1), 255).astype(np.uint8)


def parity_bitmap(numbers: np.ndarray) -> bytes:
    """One bit for each of as many hash values as the set is large: whether an odd number of shingles falls there.

    Bitmaps of two sets differ in at most as many bits as the sets differ in shingles.
    """
    bits = 1 << max(6, int(len(numbers)).bit_length())
    odd = np.bincount((numbers & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def row_key() -> Column:
    """The same for rows with equal doc_id and text only."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def describe_sets(documents: DataFrame, levels: Broadcast) -> DataFrame:
    """For every document: row, doc_id, size and digest of its set, the bitmap, and the shingles to compare."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bitmaps, firsts = [], [], [], []
            for text in batch.column("text"):
                numbers = shingles(text.as_py())
                order = np.lexsort((numbers, levels.value[(numbers >> COUNTER_SHIFT).astype(np.int64)]))
                kept = len(numbers) - -(-SHARE * len(numbers) // 100) + 1 if len(numbers) else 0
                sizes.append(len(numbers))
                digests.append(int(hash_words([numbers.tobytes()])[0].astype(np.int64)))
                bitmaps.append(parity_bitmap(numbers))
                firsts.append((numbers[order[:kept]] >> np.uint64(16)).astype(np.int64))
            offsets = np.cumsum([0, *map(len, firsts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int32()), pa.array(digests, pa.int64()),
                 pa.array(bitmaps, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(firsts or [np.zeros(0, np.int64)])))],
                ["row", "doc_id", "row_key", "size", "digest", "bitmap", "first"])
            del bitmaps, firsts
            release_memory()

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), row_key(), "text")
    described = rows.mapInArrow(describe, "row long, doc_id long, row_key long, size int, digest long, bitmap binary, first array<long>")
    return stage_table(described, new_run_dir(documents.sparkSession, "shingle-sets"))


def bitmaps_allow(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
    """Whether two sets with these bitmaps, and ``sizes`` shingles together, can still be similar enough."""
    possible = []
    for one, other, size in zip(left, right, sizes.to_pylist()):
        one, other = (np.frombuffer(bitmap.as_py(), dtype=np.uint8) for bitmap in (one, other))
        while len(one) != len(other):  # fold the longer one
            long, short = (one, other) if len(one) > len(other) else (other, one)
            one, other = long[:len(long) // 2] ^ long[len(long) // 2:], short
        differ = int(np.bitwise_count(one ^ other).sum())
        possible.append(differ * (100 + SHARE) <= size * (100 - SHARE))
    return pa.array(possible, pa.bool_())


def count_common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many numbers two packed fragments share."""
    return pa.array([len(np.intersect1d(np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64), True))
                     for one, other in zip(left, right)], pa.int64())


def texts_of(needed: DataFrame, documents: DataFrame) -> DataFrame:
    """The texts of the documents in ``needed`` (columns row_key and digest): digest and text.

    A table of ``PLACES`` bits, one set for the hash of every needed key, is joined to the documents first, so that few
    other texts are shuffled.  Repeated rows give one text.
    """
    place = F.pmod("row_key", F.lit(PLACES)) + 1
    bits = needed.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    texts = documents.select(row_key(), "text").withColumn("bucket", F.bitmap_bucket_number(place))
    texts = texts.join(F.broadcast(bits), "bucket").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return texts.select("row_key", "text").dropDuplicates(["row_key"]).join(needed, "row_key").select("digest", "text")


def link_pairs(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Those candidate pairs (rows a and b) whose sets are similar enough.  Equal sets are compared with others once."""
    spark = pairs.sparkSession
    known = sets.select("row", "row_key", "size", "digest", "bitmap")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(*(F.col(name).alias(side if name == "row" else f"{side}_{name}") for name in known.columns)), side)
    equal = (F.col("a_digest") == F.col("b_digest")) & (F.col("a_size") == F.col("b_size"))
    allowed = F.arrow_udf(bitmaps_allow, "boolean")("a_bitmap", "b_bitmap", F.col("a_size") + F.col("b_size"))
    pairs = stage_table(pairs.withColumn("equal", equal).withColumn("allowed", allowed).where("equal or allowed").drop("a_bitmap", "b_bitmap"),
                        new_run_dir(spark, "shingle-pairs"))
    open_pairs = pairs.where("not equal").withColumns({
        "one": F.least("a_digest", "b_digest"), "other": F.greatest("a_digest", "b_digest"), "total": F.col("a_size") + F.col("b_size")})
    ends = F.explode(F.array(*(F.struct(F.col(f"{side}_digest").alias("digest"), F.col(f"{side}_row_key").alias("row_key"))
                               for side in ("a", "b")))).alias("end")
    needed = stage_table(open_pairs.select(ends).groupBy("end.digest").agg(F.min("end.row_key").alias("row_key")),
                         new_run_dir(spark, "compared-sets"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, places, parts = [], [], []
            for digest, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = shingles(text.as_py())
                cuts = np.searchsorted(numbers, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61))
                for place, part in enumerate(np.split(numbers, cuts)):
                    if len(part):
                        digests.append(digest)
                        places.append(place)
                        parts.append(part.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(places, pa.int32()), pa.array(parts, pa.binary())],
                                             ["digest", "fragment", "numbers"])
            del parts
            release_memory()

    fragments = stage_table(texts_of(needed, documents).mapInArrow(cut, "digest long, fragment int, numbers binary"),
                            new_run_dir(spark, "shingle-fragments"))
    left = fragments.select(F.col("digest").alias("one"), "fragment", F.col("numbers").alias("one_numbers"))
    right = fragments.select(F.col("digest").alias("other"), "fragment", F.col("numbers").alias("other_numbers"))
    common = open_pairs.select("one", "other", "total").distinct().join(left, "one").join(right, ["other", "fragment"]).withColumn(
        "common", F.arrow_udf(count_common, "bigint")("one_numbers", "other_numbers"))
    overlap = common.groupBy("one", "other").agg(F.sum("common").alias("common"), F.first("total").alias("total"))
    similar = overlap.where(100 * F.col("common") >= SHARE * (F.col("total") - F.col("common"))).select("one", "other")
    linked = open_pairs.join(similar, ["one", "other"]).select("a", "b")
    return stage_table(linked.union(pairs.where("equal").select("a", "b")), new_run_dir(spark, "shingle-links"))


def close_in_size(one: str, other: str) -> Column:
    return ((100 * F.col(one) >= SHARE * F.col(other)) & (100 * F.col(other) >= SHARE * F.col(one)))


def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to rows sorted by shingle and size the one before and the first one of the same shingle.

    Shingles that only one row holds are left out.  The last row of a batch waits for the next batch.
    """
    waiting = None

    def found(rows: np.ndarray, followed: np.ndarray) -> pa.RecordBatch:
        shared = rows[:, (rows[0] == rows[3]) | followed]
        no_row_before = shared[0] != shared[3]
        return pa.RecordBatch.from_arrays(
            [pa.array(shared[0]), pa.array(shared[1], pa.int32()), pa.array(shared[2]),
             pa.array(shared[4], pa.int32(), mask=no_row_before), pa.array(shared[5], mask=no_row_before),
             pa.array(shared[6], pa.int32()), pa.array(shared[7])],
            ["shingle", "size", "row", "before_size", "before", "start_size", "start"])

    for batch in batches:
        if not batch.num_rows:
            continue
        own = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
        previous = np.concatenate([~own[:, :1] if waiting is None else waiting[:3], own[:, :-1]], axis=1)
        begins = own[0] != previous[0]
        first = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), -1))
        start = own[1:, first]
        if waiting is not None:
            start[:, first < 0] = waiting[6:]
            yield found(waiting, ~begins[:1])
        rows = np.concatenate([own, previous, start])
        yield found(rows[:, :-1], ~begins[1:])
        waiting = rows[:, -1:]
    if waiting is not None:
        yield found(waiting, np.zeros(1, dtype=bool))


def merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every row after new links between rows; only groups that a link touches can change."""
    for side in ("a", "b"):
        links = links.join(groups.toDF(side, "group"), side).drop(side).withColumnRenamed("group", side)
    joined = connected_components(links).toDF("component", "joined")
    return stage_table(groups.join(joined, "component", "left").select("row", F.coalesce("joined", "component").alias("component")),
                       new_run_dir(groups.sparkSession, "shingle-groups"))


def least_shared(one: Column, other: Column) -> Column:
    """How many of their first shingles similar sets of these sizes share: all but those that the sizes allow them to differ in.

    Most for equal sizes; with their distance it falls, but for steps of 1 that rounding adds.
    """
    return F.ceil(SHARE * (one + other) / (100 + SHARE)) - F.ceil(SHARE * F.greatest(one, other) / 100) + 1


def mixed_shingles(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Shingles that rows of different groups share, with the rows that can still be linked with another group.

    ``held`` is the number of such shingles that a row has.  A row with fewer than any other size of the list asks for is
    left out, so texts that only resemble a large group are not compared with all of it.
    """
    spark = lists.sparkSession
    grouped = lists.select("shingle", "row", "size").join(groups, "row")
    several = grouped.groupBy("shingle").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                             F.min("size").alias("shortest"), F.max("size").alias("longest"))
    # Stored first, so that the join does not take over the shuffle by shingle and a common shingle can be split.
    several = stage_table(several.where("first < last").drop("first", "last"), new_run_dir(spark, "several-groups"))
    mixed = stage_table(grouped.join(several, "shingle"), new_run_dir(spark, "mixed-shingles"))
    held = mixed.groupBy("row").agg(F.count("*").alias("held"))
    size = F.col("size")
    return stage_table(mixed.join(held, "row").where(
        F.col("held") >= F.least(least_shared(size, F.col("shortest")), least_shared(size, F.col("longest"))) - 1).drop("shortest", "longest"),
        new_run_dir(spark, "open-shingles"))


def pairs_across(mixed: DataFrame) -> DataFrame:
    """All pairs of rows in different groups that share enough of their first shingles."""
    counted = mixed.groupBy("shingle", "component").agg(F.count("*").alias("rows"))
    largest = counted.groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("largest"), F.count("*").alias("groups"))
    mixed = mixed.join(stage_table(largest.where("groups > 1").drop("groups"), new_run_dir(mixed.sparkSession, "largest-groups")), "shingle")
    others = mixed.where("component <> largest").select("shingle", *(F.col(name).alias(f"other_{name}") for name in ("row", "size", "component", "held")))
    least = least_shared(F.col("size"), F.col("other_size"))
    across = mixed.join(others, "shingle").where(
        (F.col("component") != F.col("other_component")) & close_in_size("size", "other_size") & (F.least("held", "other_held") >= least)
        & ((F.col("component") == F.col("largest")) | (F.col("row") < F.col("other_row"))))
    across = across.groupBy(F.least("row", "other_row").alias("a"), F.greatest("row", "other_row").alias("b")).agg(
        F.count("*").alias("shared"), F.first("size").alias("size"), F.first("other_size").alias("other_size"))
    return across.where(F.col("shared") >= least).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every document (columns doc_id and text): doc_id, row_key, n_shingles, component_id, and whether it is kept.

    ``component_id`` is the smallest doc_id of the texts linked with it, directly or through others.  Of every group one
    row is kept, the one with the smallest doc_id.
    """
    spark = documents.sparkSession
    levels = spark.sparkContext.broadcast(frequency_levels(count_hashed(documents, counter_places, COUNTERS)))
    sets = describe_sets(documents, levels)
    lists = sets.select(F.explode("first").alias("shingle"), "size", "row").repartition("shingle").sortWithinPartitions(
        "shingle", "size", "row").mapInArrow(find_neighbours, NEIGHBOURS)
    lists = stage_table(lists, new_run_dir(spark, "shared-shingles"))

    near = [lists.where(F.col("before").isNotNull() & close_in_size("size", f"{side}_size")).select(
        F.least("row", side).alias("a"), F.greatest("row", side).alias("b")) for side in ("before", "start")]
    groups = merge_groups(sets.select("row", F.col("row").alias("component")),
                          link_pairs(near[0].union(near[1]).where("a <> b").distinct(), sets, documents))

    groups = merge_groups(groups, link_pairs(pairs_across(mixed_shingles(lists, groups)), sets, documents))

    members = sets.select("row", "doc_id", "row_key", F.col("size").cast("long").alias("n_shingles")).join(groups, "row")
    smallest = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept_row"))
    return members.join(smallest, "component").select("doc_id", "row_key", "n_shingles", "component_id", (F.col("row") == F.col("kept_row")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, one of each group of near-duplicates."""
    kept = near_duplicates(documents).where("kept").select("row_key").distinct()
    chosen = documents.select(row_key(), F.struct("*").alias("document")).join(kept, "row_key")
    return chosen.dropDuplicates(["row_key"]).select("document.*")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("row_key")
