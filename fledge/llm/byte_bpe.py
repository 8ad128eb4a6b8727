"""Byte-level BPE encoding and decoding with a published rank file.

A text is cut by the vocabulary's split pattern and the bytes of each piece are merged, lowest rank first and leftmost
among equals.  The merge queue has one bucket of linked-list positions for each rank and a two-level bitmap of the
buckets in use, so that find-first-set gives the next rank whatever the length of the piece; a position whose pair has
changed since it was queued is skipped.  Very long pieces (base64, unspaced scripts) therefore cost little more than
linear time.

Null and empty texts give an empty list.  Special tokens are ordinary text.  Code points newer than the tokenizer's
Unicode tables may be split elsewhere.
"""

from __future__ import annotations

import base64
import functools
import os
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm.words import grouped_lists, packed_lists, release_memory, slices
from fledge.sources.tables import read_table

# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STALE = -1
BLOCK_BITS = 8
BLOCK_MASK = 255
SHORT_PIECE = 64
SLICE_SIZE = 16_000_000


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece.

    ``buckets`` holds, for each rank, a heap of the positions where a pair of that rank starts.  Bit b of ``blocks_used``
    says that some rank of block b has a bucket, and ``ranks_used[b]`` says which ones.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    pair_rank = [rank_of(piece[i:i + 2], STALE) for i in range(n - 1)]
    pair_rank.append(STALE)
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    buckets: dict[int, list[int]] = {}
    ranks_used: dict[int, int] = {}
    blocks_used = 0
    changed = [(rank, i) for i, rank in enumerate(pair_rank) if rank != STALE]
    while True:
        for rank, i in changed:
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                block = rank >> BLOCK_BITS
                ranks_used[block] = ranks_used.get(block, 0) | 1 << (rank & BLOCK_MASK)
                blocks_used |= 1 << block
        if not blocks_used:
            break
        block = (blocks_used & -blocks_used).bit_length() - 1
        used = ranks_used[block]
        rank = (block << BLOCK_BITS) + (used & -used).bit_length() - 1
        bucket = buckets[rank]
        left = heappop(bucket)
        if not bucket:
            del buckets[rank]
            ranks_used[block] = used = used & (used - 1)
            if not used:
                blocks_used &= blocks_used - 1
        changed = []
        if pair_rank[left] != rank:
            continue
        right = after[left]
        end = after[left] = after[right]
        pair_rank[right] = pair_rank[left] = STALE
        if end < n:
            before[end] = left
            pair_rank[left] = new = rank_of(piece[left:after[end]], STALE)
            if new != STALE:
                changed.append((new, left))
        if left:
            previous = before[left]
            pair_rank[previous] = new = rank_of(piece[previous:end], STALE)
            if new != STALE:
                changed.append((new, previous))
    ids, position = [], 0
    while position < n:
        end = after[position]
        ids.append(ranks[piece[position:end]])
        position = end
    return ids


class Merges:
    """Finds the rank of adjacent tokens, by the ids of both, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.base = max(ranks.values()) + 1
        pairs = sorted((ranks[token[:i]] * self.base + ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self.ranks = np.array([rank for _, rank in pairs] + [STALE], dtype=np.int32)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        self.byte_pairs = self(self.byte_ids[:, None], self.byte_ids)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self.base + right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.ranks[found], STALE)


def merge_pieces(pieces: list[bytes], merges: Merges) -> pa.ListArray:
    """The token ids of many short pieces, none of them empty.

    In every round each piece merges its lowest-ranked pair, the leftmost among equals; pieces without one are done.
    """
    sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    token = merges.byte_ids[data]
    merged, alive = np.zeros_like(token), np.zeros(len(token), dtype=bool)
    bounds = np.cumsum([0, *sizes])
    place = np.arange(len(token), dtype=np.int32)
    rank = np.append(merges.byte_pairs[data[:-1], data[1:]], np.int32(STALE))[:len(token)]
    rank[bounds[1:] - 1] = STALE
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        # As unsigned numbers, pairs that do not merge come last.
        lowest = np.minimum.reduceat(rank.view(np.uint32).astype(np.uint64) << np.uint64(32) | np.arange(len(rank), dtype=np.uint64), starts)
        merging = lowest >> np.uint64(32) != np.uint64(0xFFFFFFFF)
        stays = np.repeat(merging, sizes)
        done = place[~stays]
        merged[done], alive[done] = token[~stays], True
        left = (lowest[merging] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        token[left] = rank[left]
        stays[left + 1] = False
        left = left - starts[merging]
        token, place, rank, sizes = token[stays], place[stays], rank[stays], sizes[merging] - 1
        ends = np.cumsum(sizes)
        left += ends - sizes
        rank[left] = STALE
        for pair in (left[left + 1 < ends], left[left > ends - sizes] - 1):
            rank[pair] = merges(token[pair], token[pair + 1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(alive)])[bounds], pa.int32()), pa.array(merged[alive], pa.int32()))


class Codec:
    """Encodes texts to packed 32-bit ids and decodes ids to bytes.

    Texts are cut into words at spaces, and only the distinct words of a batch are cut into pieces; of those, only the
    distinct ones are merged.
    """

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.binary())  # the last is that of unknown ids
        self.merges = Merges(self.ranks)
        self.find_pieces = regex.compile(SPLIT_PATTERN).findall

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Ids of each piece."""
        pieces = pieces.dictionary_encode()
        data = pieces.dictionary.cast(pa.binary())
        short = pc.and_(pc.is_null(pc.index_in(data, self.tokens)), pc.less_equal(pc.binary_length(data), SHORT_PIECE))
        merged = merge_pieces(data.filter(short).to_pylist(), self.merges)
        others = pa.array([merge_piece(piece, self.ranks) for piece in data.filter(pc.invert(short)).to_pylist()], pa.list_(pa.int32()))
        short = short.to_numpy(zero_copy_only=False)
        place = np.where(short, np.cumsum(short), len(merged) + np.cumsum(~short)) - 1
        return pa.concat_arrays([merged, others]).take(pa.array(place[pieces.indices.to_numpy()]))

    def encode_spans(self, spans: list[str]) -> pa.ListArray:
        """Ids of texts that each start at the start of a piece."""
        cut = [self.find_pieces(span) for span in spans]
        pieces = pa.array([piece for pieces in cut for piece in pieces], pa.string())
        return grouped_lists(self.encode_pieces(pieces), np.cumsum([0, *map(len, cut)]))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Ids of words that each follow a space and end before one; none may be empty or have white space at either end."""
        pieces = pa.array(self.find_pieces(" ".join(["", *words.to_pylist()])), pa.string())
        starts = np.flatnonzero(pc.starts_with(pieces, " "))  # a single space always starts a piece
        return grouped_lists(self.encode_pieces(pieces), np.append(starts, len(pieces)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        bounds = cut.offsets.to_numpy()
        starts = cut.values.take(pa.array(bounds[:-1]))
        words = cut.values.dictionary_encode()
        # Where spaces meet other white space, where a piece starts depends on what stands around it.
        sure = pc.and_(pc.equal(words.dictionary, pc.utf8_trim_whitespace(words.dictionary)), pc.not_equal(words.dictionary, ""))
        ids = pa.concat_arrays([self.encode_words(words.dictionary.filter(sure)), self.encode_spans(starts.to_pylist())])
        sure = sure.to_numpy(zero_copy_only=False)
        place = np.where(sure, np.cumsum(sure) - 1, -1)[words.indices.to_numpy()]
        place[bounds[:-1]] = np.where(pc.equal(starts, pc.utf8_rtrim_whitespace(starts)), len(ids) - len(texts) + np.arange(len(texts)), -1)
        gaps = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(place < 0)])[bounds]))
        ids = grouped_lists(ids.take(pa.array(np.maximum(place, 0))), bounds)
        encoded = packed_lists(ids)
        for i, own in zip(gaps.tolist(), packed_lists(self.encode_spans([texts[i] for i in gaps]))):
            encoded[i] = own
        return encoded

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        unknown = len(self.tokens) - 1
        flat = pc.fill_null(ids.flatten(), unknown).to_numpy()
        data = self.tokens.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        bounds = np.frombuffer(data.buffers()[1], np.int32)[np.concatenate([[0], ends])]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), data.buffers()[2]])


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_rank_file(path: str | None) -> bytes:
    """The rank file at ``path``, or the 50k byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, rank_path: str | None = None) -> Column:
    """Token ids of a text column as ``array<int>``."""
    rank_file = spark.sparkContext.broadcast(read_rank_file(rank_path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        own = codec(rank_file.value)
        packed = [ids for run in slices((text.as_py() or "" for text in texts), SLICE_SIZE) for ids in own.encode(run)]
        release_memory()
        offsets = np.cumsum([0] + [len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return F.arrow_udf(encode_batch, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, rank_path: str | None = None) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes, unknown ids are skipped."""
    rank_file = spark.sparkContext.broadcast(read_rank_file(rank_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec(rank_file.value).decode(ids)

    return F.arrow_udf(decode_batch, "binary")(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of the ids and the decoded bytes."""
    documents = read_table(spark, folder, "documents").select("doc_id", encode(spark, F.col("text")).alias("ids"))
    documents = documents.select("doc_id", "ids", decode(spark, F.col("ids")).alias("decoded"))
    return documents.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
