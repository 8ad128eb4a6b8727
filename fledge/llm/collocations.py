"""Frequent phrases of each language, scored by how much more often their parts meet than chance would have it.

Phrases grow by one word at a time, through relations of occurrences that Spark joins; that of single words is stored:

1. A relation lists, for blocks of text, which phrase starts at which place, in ascending order of places.
2. Every block counts its phrases; the counts are summed over all blocks, and only phrases that are frequent overall stay.
3. The frequent phrases go back to the blocks that hold them, where occurrences of others are dropped.
4. Occurrences at adjacent places of one piece of text are merge-joined: two phrases of n words that overlap in n - 1 are one
   of n + 1 words.  That is the relation of the next length.

What one task holds is bounded by a block (about four million characters of one language), however frequent a phrase is.

Texts are lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at blanks and tabs.
Null texts have no words, a null language counts as ``und``.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fledge.llm.words import slices
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

LONGEST = 3
LEAST = 10
TOP = 2000
SALTS = 64
BLOCK_SIZE = 4_000_000
# A-Z in lower case, and one mark for all that separates pieces.
LETTERS = bytes(ord(".") if chr(byte) in ".,;:!?\n\v\f\r" else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
NO_PHRASE = -1
RELATION = "lang string, block long, number int, phrase binary, n long, occurrences binary"


class Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def pack(occurrences: np.ndarray) -> bytes:
    return zstandard.compress(occurrences.astype("<i4").tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i4")


def block_rows(lang: str, block: int, phrases: pa.Array, occurrences: np.ndarray) -> pa.RecordBatch:
    """One block: a row for each different phrase with its count, and one with the number of the phrase at every place."""
    size = len(phrases)
    counts = np.bincount(occurrences[occurrences != NO_PHRASE], minlength=size)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, size + 1), pa.repeat(block, size + 1), pa.array([*range(size), None], pa.int32()),
         pa.concat_arrays([phrases, pa.nulls(1, pa.binary())]), pa.array([*counts.tolist(), None], pa.int64()),
         pa.concat_arrays([pa.nulls(size, pa.binary()), pa.array([pack(occurrences)])])],
        ["lang", "block", "number", "phrase", "n", "occurrences"])


def word_relation(documents: DataFrame, block_size: int) -> DataFrame:
    """The occurrences of single words, in blocks of one language."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = batch.column(1).filter(pa.array(langs == lang))
                for run in slices((text.as_py() or "" for text in texts), block_size):
                    numbers = Numbers({b".": 0})
                    words = ".".join(run).encode("utf-8", "replace").translate(LETTERS).replace(b".", b" . ").split()
                    occurrences = np.fromiter(map(numbers.__getitem__, words), np.int32) - 1
                    yield block_rows(lang, number, pa.array(list(numbers)[1:], pa.binary()), occurrences)
                    number += 1

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(read, RELATION)


def frequent_phrases(relation: DataFrame, least: int) -> DataFrame:
    """The phrases that occur ``least`` times or more in their language, once for each block that holds them."""
    phrase = Window.partitionBy("phrase", "lang")
    return (relation.where("occurrences is null").select("lang", "block", "number", "phrase", "n")
            .withColumn("total", F.sum("n").over(phrase)).where(F.col("total") >= least)
            .withColumn("first", F.col("block") == F.min("block").over(phrase)))


def extend(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The relation of phrases one word longer, both parts of which are frequent."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, occurrences, lang, kept = (column[row] for column in batch.columns)
                numbers, phrases = kept.values.flatten()
                occurrences = unpack(occurrences.as_py())
                stays = np.full(max(occurrences.max(), 0) + 2, NO_PHRASE)  # the last entry is that of NO_PHRASE
                stays[numbers.to_numpy()] = np.arange(len(phrases))
                occurrences = stays[occurrences]
                places = np.flatnonzero(occurrences != NO_PHRASE)
                # Both sides of the join are in order of places, so partners lie side by side.
                left = places[np.flatnonzero(np.diff(places) == 1)]
                pairs, numbers = np.unique(occurrences[left] * len(phrases) + occurrences[left + 1], return_inverse=True)
                longer = np.full(len(occurrences), NO_PHRASE)
                longer[left] = numbers
                last_words = pa.array([phrase.rsplit(b" ", 1)[-1] for phrase in phrases.to_pylist()], pa.binary())
                grown = pc.binary_join_element_wise(phrases.take(pa.array(pairs // len(phrases))),
                                                    last_words.take(pa.array(pairs % len(phrases))), b" ")
                yield block_rows(lang.as_py(), block.as_py(), grown, longer)

    # Sorted, since longer phrases are numbered by this order and a relation that is computed again must number them alike.
    kept = frequent.groupBy("block").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("number", "phrase"))).alias("kept"))
    blocks = relation.where("occurrences is not null").select("block", "occurrences")
    return blocks.join(kept, "block").mapInArrow(join, RELATION)


def part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score phrases of two words or more, given lang, phrase and n of all frequent ones, single words included.

    A phrase is cut in two where its score, 1,000,000 n * n / (l * r), is lowest; l and r count its parts.  Phrases inside a
    longer one that occurs at least half as often are left out.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.col("words"), 1, F.col("k")).alias("left"),
                       part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(1000000BD * a * a) div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr(f"""flatten(transform(sequence(2, size - 1), length ->
        transform(sequence(1, size - length + 1), start -> array_join(slice(words, start, length), ' '))))""")
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return (scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language, ranked; those of one language are first thinned out in many groups."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = scored.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def mine_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP,
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language that occur ``least`` times or more."""
    def stage(rows: DataFrame, label: str) -> DataFrame:
        return stage_table(rows, new_run_dir(documents.sparkSession, label))

    relation = stage(word_relation(documents, block_size), "occurrences")
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")
    frequent = [stage(frequent_phrases(relation, least), "frequent-phrases")]
    for _ in range(1, longest):
        # Not stored: joining again takes less disk than the many phrases that occur once.
        relation = extend(relation, frequent[-1])
        frequent.append(stage(frequent_phrases(relation, least), "frequent-phrases"))
    counts = reduce(DataFrame.union, frequent).where("first").select("lang", F.col("phrase").cast("string"), F.col("total").alias("n"))
    best = top_phrases(score_phrases(stage(counts, "phrase-counts")), top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
