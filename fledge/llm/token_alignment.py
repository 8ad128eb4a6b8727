"""Alignment of the tokens of two tokenizers, byte by byte.

Both tokenizers spell the same bytes (a space and the text), so the places where a token of each ends together cut a text
into groups.  Most of a text is one-to-one: there the two arrays of token ends agree at a fixed shift between the indexes.
The alignment compares blocks of ends at the current shift, doubling the block while all of it agrees, and so jumps over such
a stretch; at the first difference it steps the array that lags until the ends meet, which closes an irregular group and gives
the next shift.  Texts are laid end to end and cut into many stretches, which advance together in numpy.

Two tokens that end together are linked.  One of them spells the end of the other, so the two vocabularies alone bound the
pairs that can be linked: some 324,000 for vocabularies of 50,000 and 32,000.  Their counts over all texts are therefore small
enough to send to every task, whatever the size of the corpus.

Null and empty texts, and those that a tokenizer does not spell exactly, have no tokens.  Special tokens are plain text.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fledge.llm import merge_rounds
from fledge.llm.words import KnownWords, slices
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

SPACE = "▁"  # stands for a space in pieces
# Pieces hold spaces only at their start, so a word with the spaces before it is encoded apart from the rest.
FIND_WORDS = re.compile(" +[^ ]*").findall
STRETCH = 256
MEMO_SIZE = 40_000_000
SLICE_SIZE = 2_000_000
ALIGNMENT = "struct<n_a: long, n_b: long, n_groups: long, groups: string, links: binary>"


class Pieces:
    """Encodes texts with a piece model, word by word."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                       for i, name in enumerate(names)]
        self.spelled = pa.array(self.tokens, pa.large_binary())
        self.space = self.model.piece_to_id(SPACE)
        self.known = KnownWords(self.encode_words, MEMO_SIZE)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of words that start with a space, which the model adds by itself except to an empty text."""
        ids = [one or [self.space] for one in self.model.encode([word[1:] for word in words], num_threads=1)] if words else []
        packed = np.fromiter(itertools.chain.from_iterable(ids), "<u4").tobytes()
        ends = list(itertools.accumulate((4 * len(one) for one in ids), initial=0))
        return [packed[start:end] for start, end in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of texts that each start with the space that the model would add."""
        cut = [FIND_WORDS(text) for text in texts]
        self.known.learn(set().union(*cut))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays agree: the indexes in ``a`` and in ``b``.  Their last values must be equal."""
    at_a, at_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    # Every stretch starts behind the first shared end from a fixed distance on.
    start = np.arange(STRETCH, len(a), STRETCH)
    apart = np.arange(len(start))
    while len(apart):
        apart = apart[b[np.searchsorted(b, a[start[apart]])] != a[start[apart]]]
        start[apart] += 1
    start = np.unique(start)
    i = np.append(0, start + 1)
    j = np.append(0, np.searchsorted(b, a[start]) + 1)
    stop = np.append(i[1:], len(a))
    i, j, stop = (values[i < stop] for values in (i, j, stop))
    while len(i):
        # Jump over ends that agree at the current shift.
        jumping, width = np.arange(len(i)), 1
        while len(jumping):
            steps = np.arange(width)
            block_a, block_b = i[jumping, None] + steps, j[jumping, None] + steps
            agree = (block_a < stop[jumping, None]) & (a[np.minimum(block_a, len(a) - 1)] == b[np.minimum(block_b, len(b) - 1)])
            agree = np.logical_and.accumulate(agree, axis=1)
            at_a[block_a[agree]] = at_b[block_b[agree]] = True
            length = agree.sum(axis=1)
            i[jumping] += length
            j[jumping] += length
            jumping = jumping[length == width]
            width *= 2
        i, j, stop = (values[i < stop] for values in (i, j, stop))
        # Step whichever lags until the ends meet.
        apart = np.arange(len(i))
        while len(apart):
            end_a, end_b = a[i[apart]], b[j[apart]]
            i[apart] += end_a < end_b
            j[apart] += end_b < end_a
            apart = apart[end_a != end_b]
    return np.flatnonzero(at_a), np.flatnonzero(at_b)


class Aligner:
    """Encodes texts with a byte-level model (a) and a piece model (b) and aligns their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = merge_rounds.Tokenizer(definition, special=False, memo_size=MEMO_SIZE), Pieces(model)
        tokens_a, tokens_b = self.a.tokens.to_pylist(), self.b.tokens
        self.lengths_a, self.lengths_b = (np.array([len(token) for token in tokens]) for tokens in (tokens_a, tokens_b))
        self.pairs = np.array(sorted(linkable(tokens_a, tokens_b)), dtype=np.int64)
        # An id and what follows it: more of the group, the other tokenizer's part or the next group.
        self.written = pa.array([f"{i}{mark}" for mark, tokens in ((",", tokens_a), ("|", tokens_a), (",", tokens_b), (";", tokens_b))
                                 for i in range(len(tokens))], pa.large_string())

    def align(self, texts: list[str]) -> pa.StructArray:
        spaced = [" " + text if text else "" for text in texts]
        packed_a, packed_b = self.a.encode(spaced), self.b.encode(spaced)
        wanted = pa.array([text.encode("utf-8", "replace") for text in spaced], pa.large_binary())
        exact = pc.and_(*(pc.equal(merge_rounds.spell(tokens, packed), wanted)
                          for tokens, packed in ((self.a.tokens, packed_a), (self.b.spelled, packed_b)))).to_pylist()
        packed_a, packed_b = ([ids if same else b"" for ids, same in zip(packed, exact)] for packed in (packed_a, packed_b))
        return self.align_ids(packed_a, packed_b)

    def align_ids(self, packed_a: list[bytes], packed_b: list[bytes]) -> pa.StructArray:
        """Align ids that spell the same bytes in every text."""
        a, b = (np.frombuffer(b"".join(packed), "<u4") for packed in (packed_a, packed_b))
        cut_a, cut_b = (np.cumsum([0] + [len(one) // 4 for one in packed]) for packed in (packed_a, packed_b))
        at_a, at_b = shared_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        links = np.searchsorted(self.pairs, a[at_a].astype(np.int64) * len(self.lengths_b) + b[at_b]).astype("<i4")
        cut = np.searchsorted(at_a, cut_a)
        # Write each group's ids of a, then those of b.
        size_a, size_b = (np.diff(at, prepend=-1) for at in (at_a, at_b))
        ids = np.empty(len(a) + len(b), dtype=np.int64)
        before_a, before_b = np.repeat(at_b + 1 - size_b, size_a), np.repeat(at_a + 1, size_b)
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[at_a] = last_b[at_b] = 1
        ids[np.arange(len(a)) + before_a] = a + last_a * len(self.lengths_a)
        ids[np.arange(len(b)) + before_b] = b + 2 * len(self.lengths_a) + last_b * len(self.lengths_b)
        written = self.written.take(pa.array(ids))
        ends = np.frombuffer(written.buffers()[1], np.int64)[:len(ids) + 1][cut_a + cut_b]
        content = written.buffers()[2].to_pybytes() if len(ids) else b""
        groups = [content[start:max(start, end - 1)].decode() for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]
        packed = links.tobytes()
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(cut_a)), pa.array(np.diff(cut_b)), pa.array(np.diff(cut)), pa.array(groups, pa.string()),
             pa.array([packed[4 * start:4 * end] for start, end in zip(cut[:-1].tolist(), cut[1:].tolist())], pa.binary())],
            ["n_a", "n_b", "n_groups", "groups", "links"])


def linkable(tokens_a: list[bytes], tokens_b: list[bytes]) -> set[int]:
    """All pairs of ids, as ``a * len(tokens_b) + b``, of which one spells the end of the other."""
    found = set()
    for short, long, key in ((tokens_a, tokens_b, lambda one, other: one * len(tokens_b) + other),
                             (tokens_b, tokens_a, lambda one, other: other * len(tokens_b) + one)):
        spelled: dict[bytes, list[int]] = {}
        for i, token in enumerate(short):
            spelled.setdefault(token, []).append(i)
        found.update(key(one, other) for other, token in enumerate(long) for start in range(len(token))
                     for one in spelled.get(token[start:], ()))
    return found


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def read_models(byte_path: str | None = None, piece_path: str | None = None) -> tuple[str, bytes]:
    """Both tokenizer files, by default those of the folder TOKENIZER_DIR."""
    with open(piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return merge_rounds.read_definition(byte_path), file.read()


def align(documents: DataFrame, models: tuple[str, bytes], text: str = "text") -> DataFrame:
    """Align the texts of all documents: ``document``, a struct of the other columns, and ``alignment``.

    ``alignment.groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers in each group.  ``alignment.links`` holds, for
    every group, the number of the pair of tokens that end it, as packed 32-bit integers; see ``Aligner.pairs``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    rows = documents.select(F.struct(*[column for column in documents.columns if column != text]).alias("document"), text)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in batches:
            start = 0
            for run in slices((text.as_py() or "" for text in batch.column(1)), SLICE_SIZE):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(run)), own.align(run)], ["document", "alignment"])
                start += len(run)

    return rows.mapInArrow(align_batches, T.StructType([rows.schema["document"], T.StructField("alignment", T.DataType.fromDDL(ALIGNMENT))]))


def count_links(links: DataFrame) -> DataFrame:
    """How often each pair is linked, from a table of packed ``links``: pair and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(counts[pairs], pa.int64())], ["pair", "n"])

    return links.select("links").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(spark: SparkSession, links: Column, counts: DataFrame, models: tuple[str, bytes]) -> Column:
    """For packed links: how many are the most frequent ones of their token of b, and the sum of their counts."""
    own = aligner(*models)
    count = np.zeros(len(own.pairs), dtype=np.int64)
    for row in counts.collect():  # no more rows than the vocabularies allow pairs
        count[row["pair"]] = row["n"]
    most = np.zeros(len(own.lengths_b), dtype=np.int64)
    of_b = own.pairs % len(own.lengths_b)
    np.maximum.at(most, of_b, count)
    shared = spark.sparkContext.broadcast((count, count == most[of_b]))

    def score(batch: pa.Array) -> pa.Array:
        count, best = shared.value
        rows = [np.frombuffer(one.as_py() or b"", "<i4") for one in batch]
        return pa.StructArray.from_arrays([pa.array([int(best[one].sum()) for one in rows], pa.int64()),
                                           pa.array([int(count[one].sum()) for one in rows], pa.int64())], ["n_best", "count_sum"])

    return F.arrow_udf(score, "struct<n_best: long, count_sum: long>")(links)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align every document; return its counts of tokens, groups and links, how usual its links are, and a digest of the groups."""
    models = read_models()
    aligned = align(read_table(spark, folder, "documents").select("doc_id", "text"), models)
    digest = F.when(F.col("alignment.n_groups") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    columns = ["document.doc_id", *(f"alignment.{name}" for name in ("n_a", "n_b", "n_groups", "links"))]
    documents = stage_table(aligned.select(*columns, digest.alias("groups_sha256")), new_run_dir(spark, "token-links"))
    score = score_links(spark, F.col("links"), count_links(documents), models)
    return documents.withColumn("score", score).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "score.n_best", "score.count_sum", "groups_sha256")
