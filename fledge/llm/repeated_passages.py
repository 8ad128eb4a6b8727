"""Removal of passages that occur more than once in a corpus, found with suffix arrays.

A passage is repeated when ``LENGTH`` bytes of it also start anywhere else, in the same text or another one.  A sorted
array of all suffixes of a large corpus is out of reach, so only suffixes that start at anchors are sorted: in every
window of ``LENGTH`` bytes, the ``CORE`` bytes with the smallest hash.  Equal windows have equal anchors, so none is
missed, and the suffixes of one anchor string can be sorted apart from all others.

Anchors whose whole surroundings (all windows they stand for) occur twice are settled by counting alone.  For the rest,
each task sorts the suffixes of its anchor strings and scans the array of common prefixes with a stack, which visits the
tree of common-prefix intervals from the leaves up.  Each interval keeps its occurrences in the order of what stands to
their left.  Where two neighbours of that order differ to the left, the interval's string is a maximal repeat, and both
occurrences learn how far they agree in either direction.

An anchor string with more than ``MAX_GROUP`` different surroundings is cut in two: each half stands for half of the
windows and is grouped by a longer string, again and again until the groups are small or a window stands for itself.

Null and empty texts, and texts shorter than ``LENGTH`` bytes, lose nothing.  Rows with equal texts get equal results.
"""

from __future__ import annotations

import functools
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fledge.llm.repeated_words import find_repeated_words, joined
from fledge.llm.words import mix, release_memory
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

LENGTH = 400
CORE = 100
MAX_GROUP = 20_000
CHUNK = 1 << 20
FACTOR = 0x9E3779B97F4A7C15


def powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor squared... modulo 2 to the 64th."""
    values = np.full(count, factor & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class Anchors:
    """Finds the anchors of texts."""

    def __init__(self, length: int = LENGTH, core: int = CORE):
        self.length, self.core = length, core
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.up = powers(FACTOR, CHUNK + length)
        self.down = powers(pow(FACTOR, -1, 1 << 64), CHUNK + length)

    def find(self, data: bytes) -> np.ndarray:
        """Start of the core with the smallest hash (the first, if several) of every window of ``length`` bytes."""
        if len(data) < self.length:
            return np.zeros(0, dtype=np.int64)
        found = [start + self._find(np.frombuffer(data, np.uint8, min(CHUNK + self.length - 1, len(data) - start), start))
                 for start in range(0, len(data) - self.length + 1, CHUNK)]
        return np.unique(np.concatenate(found))

    def _find(self, data: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[data] * self.up[:len(data)], dtype=np.uint64)])
        count = len(data) - self.core + 1
        low = np.uint64((1 << 21) - 1)
        ranked = mix((sums[self.core:] - sums[:-self.core]) * self.down[:count]) & ~low | np.arange(count, dtype=np.uint64)
        width = self.length - self.core + 1
        blocks = np.concatenate([ranked, np.full(-count % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
        until = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        smallest = np.minimum(since[:count - width + 1], until[width - 1:count])
        return np.unique(smallest & low).astype(np.int64)


def surroundings(data: bytes, start: int) -> tuple[bytes, bytes]:
    """What the windows of an anchor can reach before and from its start."""
    return data[max(0, start - LENGTH + CORE):start], data[start:start + LENGTH]


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From text_key and text: text_key, start, core and around (hashes of the anchor string and its surroundings)."""
    anchors = Anchors()
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode("utf-8", "replace")
            starts = anchors.find(data)
            cores, around = [], []
            for start in starts.tolist():
                before, after = surroundings(data, start)
                cores.append(xxh3_64_intdigest(after[:CORE]))
                around.append(xxh3_64_intdigest(before + after, len(before)))
            rows.append((np.full(len(starts), key, np.int64), starts, np.minimum(starts, LENGTH - CORE), np.minimum(len(data) - starts, LENGTH),
                         np.array(cores, np.uint64).view(np.int64), np.array(around, np.uint64).view(np.int64)))
        yield joined(rows, {"text_key": np.int64, "start": np.int32, "n_before": np.int32, "n_after": np.int32, "core": np.int64, "around": np.int64})
        del rows
        release_memory()


def common_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading values the rows of two matrices share."""
    differ = left != right
    first = differ.argmax(axis=1)
    return np.where(differ.any(axis=1), first, left.shape[1])


def padded(strings: list[bytes], width: int) -> np.ndarray:
    """Strings as rows of a matrix; the filling differs from every byte and, between neighbours, from itself."""
    matrix = np.full((len(strings), width + 1), 256, dtype=np.int16)
    for i, string in enumerate(strings):
        matrix[i, :len(string)] = np.frombuffer(string, np.uint8)
        matrix[i, len(string):] = -1 - i % 32_000
    return matrix


def interval_neighbours(prefix: list[int], places: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Pairs of suffixes to compare: neighbours by ``places`` within an interval of common prefixes.

    ``prefix[i]`` is the length that sorted suffixes i - 1 and i share, and ``places[i]`` the rank of what stands to the
    left of suffix i.  Intervals shorter than ``least`` are left out.
    """
    owner = {place: i for i, place in enumerate(places)}
    stack: list[tuple[int, list[int]]] = []

    def join(one: list[int], other: list[int]) -> Iterator[tuple[int, int]]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for place in small:
            at = bisect_left(large, place)
            for neighbour in large[max(0, at - 1):at + 1]:
                yield owner[place], owner[neighbour]
            large.insert(at, place)
        if large is not other:
            other[:] = large

    for i in range(1, len(places) + 1):
        length = prefix[i] if i < len(places) else 0
        node = [places[i - 1]]
        while stack and stack[-1][0] > length:
            parent = stack.pop()[1]
            yield from join(node, parent)
            node = parent
        if length >= least:
            if stack and stack[-1][0] == length:
                yield from join(node, stack[-1][1])
            else:
                stack.append((length, node))


def match_contexts(rows: list[tuple[int, int, int, bytes, bytes]], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """From core, text_key, start, before and after: the text_key, start and end of everything that is repeated."""
    rows = sorted({row[:3]: row for row in rows}.values(), key=lambda row: (row[0], row[4]))
    if not rows:
        return []
    cores = np.array([row[0] for row in rows])
    after = padded([row[4] for row in rows], length)
    before = padded([row[3][::-1] for row in rows], length)
    prefix = np.zeros(len(rows), dtype=np.int64)
    for i in range(1, len(rows), 4096):
        part = slice(i, min(i + 4096, len(rows)))
        shared = common_lengths(after[part], after[i - 1:part.stop - 1])
        prefix[part] = np.where(cores[part] == cores[i - 1:part.stop - 1], shared, 0)
    places = np.empty(len(rows), dtype=np.int64)
    places[sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][3][::-1]))] = np.arange(len(rows))
    starts = np.array([row[2] for row in rows])
    first, last = starts.copy(), starts.copy()
    pairs = np.array(list(interval_neighbours(prefix.tolist(), places.tolist(), 1)), dtype=np.int64).reshape(-1, 2)
    for i in range(0, len(pairs), 4096):
        one, other = pairs[i:i + 4096].T
        left, right = common_lengths(before[one], before[other]), common_lengths(after[one], after[other])
        long = left + right >= length
        for own in (one[long], other[long]):
            np.minimum.at(first, own, starts[own] - left[long])
            np.maximum.at(last, own, starts[own] + right[long])
    return [(rows[i][1], int(first[i]), int(last[i])) for i in np.flatnonzero(last > first)]


def halve(core: int, key: int, start: int, before: bytes, after: bytes, reach: int, length: int = LENGTH) -> Iterator[tuple]:
    """Share the windows of an anchor, which start up to ``reach`` bytes before it, between two longer strings."""
    near = reach // 2
    for shift, own in ((0, near), (near + 1, reach - near - 1)):
        if own < 0 or shift > len(before):
            continue
        text = before[len(before) - shift:] + after
        string = text[:length - own]
        if len(string) == length - own:
            head = before[:len(before) - shift]
            yield signed(xxh3_64_intdigest(string, own)), key, start - shift, head[len(head) - min(own, len(head)):], text[:length], own


def split_large_groups(contexts: DataFrame, max_group: int) -> tuple[DataFrame, list[DataFrame]]:
    """Contexts in groups of at most ``max_group``, and the spans that were settled on the way."""
    spark = contexts.sparkSession
    contexts = contexts.withColumn("reach", F.lit(LENGTH - CORE))
    small, settled = [], []
    schema = "core long, text_key long, start int, before binary, after binary, reach int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [half for row in zip(*(column.to_pylist() for column in batch.columns)) for half in halve(*row)]
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                             ["core", "text_key", "start", "before", "after", "reach"])

    while True:
        large = contexts.groupBy("core").count().where(F.col("count") > max_group).select("core")
        large = stage_table(large, new_run_dir(spark, "large-groups"))
        if large.isEmpty():
            return _union([*small, contexts]), settled
        small.append(contexts.join(large, "core", "left_anti"))
        halves = contexts.join(large, "core").select("core", "text_key", "start", "before", "after", "reach").mapInArrow(cut, schema)
        halves = stage_table(halves.withColumn("around", F.xxhash64("before", "after")).dropDuplicates(["core", "text_key", "start"]),
                             new_run_dir(spark, "halved-contexts"))
        equal = stage_table(halves.groupBy("core", "around").agg(
            F.count("*").alias("copies"), F.min(F.struct("text_key", "start")).alias("chosen")), new_run_dir(spark, "equal-contexts"))
        marked = halves.join(equal, ["core", "around"])
        settled.append(marked.where("copies > 1").select(
            "text_key", (F.col("start") - F.length("before")).alias("first"), (F.col("start") + F.length("after")).alias("last")))
        contexts = marked.where(F.struct("text_key", "start") == F.col("chosen")).select(*halves.columns[:6])


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_repeats(documents: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """For every text with repeated passages: text_key and spans, an array of first and last (end) bytes."""
    spark = documents.sparkSession
    texts = documents.select(text_key(F.col("text")).alias("text_key"), "text")
    anchors = stage_table(texts.mapInArrow(
        find_anchors, "text_key long, start int, n_before int, n_after int, core long, around long"), new_run_dir(spark, "anchors"))
    cores = anchors.groupBy("core").agg(F.count("*").alias("copies"), (F.min("around") < F.max("around")).alias("mixed"))
    # Stored first, so that the join does not take over the shuffle by core and a common core can be split.
    cores = stage_table(cores.where("copies > 1").select("core", "mixed"), new_run_dir(spark, "repeated-cores"))
    repeated = stage_table(anchors.join(cores, "core"), new_run_dir(spark, "repeated-anchors"))
    around = repeated.groupBy("core", "around", "mixed").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "start")).alias("chosen"))
    around = stage_table(around, new_run_dir(spark, "surroundings"))
    spans = [repeated.join(around.where("copies > 1").select("core", "around"), ["core", "around"]).select(
        "text_key", (F.col("start") - F.col("n_before")).alias("first"), (F.col("start") + F.col("n_after")).alias("last"))]

    wanted = around.where("mixed").select(F.col("chosen.text_key").alias("text_key"), F.struct("core", "chosen.start").alias("anchor"))
    wanted = wanted.groupBy("text_key").agg(F.collect_list("anchor").alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            rows = []
            for key, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if key != previous:
                    data = text.as_py().encode("utf-8", "replace")
                    rows += [(anchor["core"], key, anchor["start"], *surroundings(data, anchor["start"])) for anchor in anchors.as_py()]
                previous = key
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                             ["core", "text_key", "start", "before", "after"])
            del rows, columns
            release_memory()

    contexts = texts.join(wanted, "text_key").select("text_key", "text", "anchors").mapInArrow(
        cut, "core long, text_key long, start int, before binary, after binary")
    contexts, settled = split_large_groups(stage_table(contexts, new_run_dir(spark, "contexts")), max_group)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:  # sorted by core, so that whole groups are matched a few thousand rows at a time
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(rows) >= 10_000 and row[0] != rows[-1][0]:
                    yield spans_of(rows)
                    rows = []
                rows.append(row)
        yield spans_of(rows)
        del rows
        release_memory()

    def spans_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*match_contexts(rows))) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                          ["text_key", "first", "last"])

    contexts = contexts.select("core", "text_key", "start", "before", "after").repartition("core").sortWithinPartitions("core")
    spans += [*settled, contexts.mapInArrow(match, "text_key long, first int, last int")]
    return _union(spans).groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, and how much was cut."""
    kept, removed, runs = [], [], []
    for text, own in zip(texts, spans.to_pylist()):
        if not own:
            kept.append(None)
            removed.append(0)
            runs.append(0)
            continue
        data, pieces, position, cuts = text.as_py().encode("utf-8", "replace"), [], -1, 0
        for first, last in sorted((span["first"], span["last"]) for span in own):
            if first > position:
                pieces.append(data[max(position, 0):first])
                cuts += 1
            position = max(position, last)
        pieces.append(data[position:])
        kept.append(b"".join(pieces))
        removed.append(len(data) - len(kept[-1]))
        runs.append(cuts)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def find_long_repeats(documents: DataFrame) -> DataFrame:
    """Like ``find_repeats``, with repeated passages of more than 50 words as well, however few bytes they take."""
    words = find_repeated_words(documents.select(text_key(F.col("text")).alias("text_key"), "text"))
    return find_repeats(documents).unionByName(words).groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """For documents with a column text and spans by text_key: ``document``, a struct of its columns, and ``repeats``."""
    spans = stage_table(spans, new_run_dir(documents.sparkSession, "repeated-spans"))
    rows = documents.select(F.struct("*").alias("document"), text_key(F.col("text")).alias("text_key")).join(spans, "text_key", "left")
    text = F.col("document")["text"]
    found = F.arrow_udf(cut_spans, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")(
        F.when(F.col("spans").isNotNull(), text), F.col("spans"))
    rows = rows.select("document", found.alias("found"))
    kept = F.coalesce(F.col("found.kept"), F.coalesce(text, F.lit("")).cast("binary"))
    repeats = F.struct(kept.alias("kept"), F.col("found.n_removed").alias("n_removed"), F.col("found.n_spans").alias("n_spans"))
    return rows.select("document", repeats.alias("repeats"))


def remove_repeats(documents: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """Add ``repeats`` to documents with a column text: kept (the bytes left), n_removed and n_spans.

    Repeated passages of ``LENGTH`` bytes are removed.  A column ``repeats`` that is there already is replaced.
    """
    rows = remove_spans(documents, find_repeats(documents, max_group))
    return rows.select(*(F.col("document")[name].alias(name) for name in documents.columns if name != "repeats"), "repeats")


def whole_characters(kept: pa.Array) -> pa.Array:
    """Bytes as text, without what is left of characters that a cut went through."""
    return pa.array([None if data is None else data.decode("utf-8", "ignore") for data in kept.to_pylist()], pa.string())


def drop_repeats(documents: DataFrame) -> DataFrame:
    """The documents, their texts without repeated passages of ``LENGTH`` bytes or of more than 50 words."""
    rows = remove_spans(documents, find_long_repeats(documents))
    cut = F.col("repeats.n_spans") > 0
    whole = F.arrow_udf(whole_characters, "string")(F.when(cut, F.col("repeats.kept")))
    rows = rows.select("document", F.when(cut, whole).otherwise(F.col("document.text")).alias("text"))
    return rows.select(*("text" if name == "text" else F.col("document")[name].alias(name) for name in documents.columns))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when repeated passages are removed, and a digest of what is left."""
    rows = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col("repeats.n_removed").alias("n_removed"), F.col("repeats.n_spans").alias("n_spans"),
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))
