"""Removal of benchmark passages from training text.

The normalised words of the benchmark items build one generalised suffix automaton.  Words of documents are fed to it,
and the length of the longest match that ends at each word is tracked: ten or more words mark a passage that some item
holds too (an item of fewer words must match whole).  Documents that are mostly benchmark text are dropped by
``remove_contamination``; from others only the marked words are cut.

Most text is far from any benchmark.  A table of bits, one pair for the hash of every window of the benchmark, shows which
stretches of a document can match; only those are shuffled to the automata.

An automaton holds about ``MAX_WORDS`` benchmark words.  A larger benchmark is dealt into blocks of items, and every
stretch is read by the automaton of each block, one block at a time in a task.

Null and empty texts have no words, and an empty benchmark marks nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm.words import hash_ngrams, hash_words, release_memory
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

WINDOW = 10
MAX_WORDS = 200_000  # about 100 MB of automaton
TASK_WORDS = 4_000_000  # words of documents that one automaton reads in a task
PLACE_BITS = 27  # the table of bits has 16 MB; in a fuller one more stretches pass, but none is lost
BUCKET_BITS = 8 * 4096  # in one row of Spark's bitmaps
LETTERS = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = re.compile(WORD_PATTERN.encode())


def normal_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters and digits, with A-Z in lower case and everything beyond ASCII kept."""
    return hash_words(text.encode("utf-8", "replace").translate(LETTERS).split() if text else [])


class Passages:
    """A generalised suffix automaton of benchmark items over numbered words."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        hashed = [(item, normal_words(text)) for item, text in items]
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in hashed)]))
        texts = [(item, self._numbers(words)) for item, words in hashed if len(words)]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._add(last, word)
        by_length = np.argsort(self.length, kind="stable").tolist()[1:]
        window_of = [0] * len(self.length)  # the state of the last ``window`` words
        for state in by_length:
            shorter = self.link[state]
            window_of[state] = state if self.length[shorter] < window <= self.length[state] else window_of[shorter]
        self.items: dict[int, set[int]] = defaultdict(set)  # by state of a window: the items that hold it
        self.whole: dict[int, dict[int, set[int]]] = defaultdict(dict)  # by state and length: items that short
        for item, words in texts:
            state = 0
            for count, word in enumerate(words, 1):
                state = self.next[state][word]
                if count >= window:
                    self.items[window_of[state]].add(item)
            if len(words) < window:
                self.whole[state].setdefault(len(words), set()).add(item)
        self.telling = [0] * len(self.length)  # the longest suffix that is a window or a whole item
        for state in by_length:
            self.telling[state] = state if state in self.items or state in self.whole else self.telling[self.link[state]]

    def _numbers(self, words: np.ndarray) -> list[int]:
        """The number of each word from 1, and 0 for words that no item has."""
        places = np.searchsorted(self.words, words)
        known = np.append(self.words, np.uint64(0))[places] == words
        return np.where(known & (places < len(self.words)), places + 1, 0).tolist()

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.length) - 1

    def _add(self, last: int, word: int) -> int:
        """Extend the strings that end in ``last``; return the state of the longer ones."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new = len(self.length) - 1
        state = last
        while known is None and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.next[state][word]
        if self.length[target] != self.length[state] + 1:
            split = self._copy(target, self.length[state] + 1)
            self.link[target] = split
            while state >= 0 and self.next[state].get(word) == target:
                self.next[state][word] = split
                state = self.link[state]
            target = split
        if known is not None:
            return target
        self.link[new] = target
        return new

    def match(self, words: np.ndarray) -> tuple[list[int], set[int]]:
        """The marked spans of hashed words as start, end, start, end..., and the items they come from."""
        spans: list[int] = []
        windows: set[int] = set()
        found: set[int] = set()
        state = matched = 0
        for i, word in enumerate(self._numbers(words), 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            marked = 0
            suffix = self.telling[state]
            while suffix > 0:
                if matched >= self.window and suffix in self.items:
                    marked = self.window
                    windows.add(suffix)
                for length, items in self.whole[suffix].items() if suffix in self.whole else ():
                    if length <= matched:
                        marked = max(marked, length)
                        found |= items
                suffix = self.telling[self.link[suffix]]
            if marked:
                first = i - marked
                while spans and spans[-1] >= first:
                    first = min(first, spans[-2])
                    del spans[-2:]
                spans += [first, i]
        return spans, found.union(*(self.items[window] for window in windows))

    def find(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """The number of words of a text, its marked spans and the items they come from."""
        words = normal_words(text)
        spans, found = self.match(words)
        return len(words), spans, sorted(found)


def window_places(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of every window of ``length`` words."""
    hashes = hash_ngrams(words, length)
    return (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64), (hashes & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


@dataclass
class WindowTable:
    """Bits of all windows of the benchmark, and the lengths that windows have."""

    bits: np.ndarray
    lengths: list[int]

    def stretches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Where windows that may be the benchmark's cover the words, as start and end."""
        change = np.zeros(len(words) + 2, dtype=np.int32)
        for length in self.lengths:
            one, other = window_places(words, length)
            starts = np.flatnonzero((self.bits[one >> 3] >> (one & 7) & 1) & (self.bits[other >> 3] >> (other & 7) & 1))
            change[starts + 1] += 1
            change[starts + length + 1] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0)).tolist()
        return list(zip(edges[::2], edges[1::2]))


def window_table(benchmark: DataFrame) -> WindowTable:
    """Collect the bits of all windows; their size does not grow with the benchmark."""
    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                words = normal_words(text.as_py())
                if len(words):
                    length = min(len(words), WINDOW)
                    places = np.concatenate(window_places(words, length)) + 1
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), length, np.int32)), pa.array(places)], ["length", "place"])

    bits = np.zeros(1 << PLACE_BITS - 3, dtype=np.uint8)
    lengths: set[int] = set()
    places = benchmark.select("text").mapInArrow(list_places, "length int, place long")
    for row in places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"), F.collect_set("length").alias("lengths")).collect():
        bits[(row["bucket"] - 1) * BUCKET_BITS // 8:][:BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
        lengths.update(row["lengths"])
    return WindowTable(bits, sorted(lengths))


def text_key() -> Column:
    """The same for equal texts only."""
    return F.md5("text").alias("text_key")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the stretches of every block, which follow its items, with the automaton of those items."""
    own, items, passages = None, [], None
    for batch in batches:
        rows = []
        for block, part, item, text, key, start, words in zip(*(column.to_pylist() for column in batch.columns)):
            if (block, part) != own:
                own, items, passages = (block, part), [], None
            if key is None:
                items.append((item, text))
                continue
            if passages is None:
                passages = Passages(items)
            spans, found = passages.match(np.frombuffer(words, np.uint64))
            if spans:
                rows.append((key, [start + offset for offset in spans], list(found)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in rows], pa.string()), pa.array([row[1] for row in rows], pa.list_(pa.int32())),
             pa.array([row[2] for row in rows], pa.list_(pa.int64()))], ["text_key", "spans", "items"])


def join_spans(blocks: pa.Array) -> pa.Array:
    """Merge the spans that several blocks mark in the same text."""
    merged = []
    for spans in blocks.to_pylist():
        pairs = sorted(pair for own in spans for pair in zip(own[::2], own[1::2]))
        flat: list[int] = []
        for start, end in pairs:
            if flat and flat[-1] >= start:
                flat[-1] = max(flat[-1], end)
            else:
                flat += [start, end]
        merged.append(flat)
    return pa.array(merged, pa.list_(pa.int32()))


def find_passages(documents: DataFrame, benchmark: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """For every distinct text with benchmark passages: text_key, spans (pairs of word offsets) and items (their ids)."""
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(window_table(benchmark))

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = normal_words(text.as_py())
                rows += [(key, start, words[start:end].tobytes()) for start, end in table.value.stretches(words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in rows], pa.string()), pa.array([row[1] for row in rows], pa.int32()),
                 pa.array([row[2] for row in rows], pa.binary())], ["text_key", "start", "words"])
            release_memory()

    stretches = documents.select(text_key(), "text").mapInArrow(list_stretches, "text_key string, start int, words binary")
    stretches = stage_table(stretches.dropDuplicates(["text_key", "start"]), new_run_dir(spark, "benchmark-stretches"))
    blocks = ceil((benchmark.agg(F.sum(word_count())).first()[0] or 0) / max_words) or 1
    parts = ceil((stretches.agg(F.sum(F.octet_length("words"))).first()[0] or 0) / 8 / TASK_WORDS) or 1

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct().select(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "item_id", "text",
        *(F.lit(None).cast(kind).alias(name) for name, kind in stretches.dtypes))
    read = stretches.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("text_key", "start"), F.lit(parts)).cast("int").alias("part"),
        F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("string").alias("text"), *stretches.columns)
    found = items.union(read).repartition(blocks * parts, "block", "part").sortWithinPartitions(
        "block", "part", F.col("text_key").isNotNull()).mapInArrow(match_blocks, "text_key string, spans array<int>, items array<bigint>")
    found = found.groupBy("text_key").agg(F.collect_list("spans").alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return stage_table(found.withColumn("spans", F.arrow_udf(join_spans, "array<int>")("spans")), new_run_dir(spark, "benchmark-passages"))


def hit_words(spans: Column) -> Column:
    """How many words the spans cover."""
    sign = lambda offset, i: F.when(i % 2 == 0, -offset).otherwise(offset)
    return F.aggregate(F.transform(spans, sign), F.lit(0).cast("long"), lambda total, offset: total + offset)


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words of their spans and what stands between those words."""
    kept = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        if own:
            data = text.encode("utf-8", "replace")
            places = [match.span() for match in WORD.finditer(data)]
            pieces, position = [], 0
            for start, end in zip(own[::2], own[1::2]):
                pieces.append(data[position:places[start][0]])
                position = places[end - 1][1]
            text = b"".join([*pieces, data[position:]]).decode()
        kept.append(text)
    return pa.array(kept, pa.string())


def remove_contamination(documents: DataFrame, benchmark: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages from texts; drop documents with more than ``max_share`` of their words in passages."""
    rows = documents.select(F.struct("*").alias("row"), "text", text_key())
    found = rows.join(find_passages(documents, benchmark), "text_key", "left")
    found = found.where(F.col("spans").isNull() | (hit_words(F.col("spans")) <= max_share * word_count()))
    text = F.when(F.col("spans").isNotNull(), F.arrow_udf(cut_words, "string")("text", "spans")).otherwise(F.col("text"))
    return found.withColumn("clean_text", text).select(
        *(F.col("clean_text").alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those in benchmark passages, and a digest of the items these come from."""
    documents = read_table(spark, folder, "documents")
    found = find_passages(documents, read_table(spark, folder, "benchmark"))
    n_hit = F.coalesce(hit_words(F.col("spans")), F.lit(0).cast("long"))
    items = F.coalesce(F.array_sort(F.col("items").cast("array<string>")), F.array().cast("array<string>"))
    return documents.select("doc_id", word_count().alias("n_words"), text_key()).join(found, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
