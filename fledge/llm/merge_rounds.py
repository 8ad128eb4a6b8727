"""BPE encoding and decoding with a tokenizer file, merging many words at once.

The symbols of many different words lie in one flat array.  In every round each word's lowest-ranked pair of neighbours is
merged wherever it occurs in that word; pairs are looked up by binary search over their sorted keys.  Words are first cut
where no token holds both neighbours, since no merge can cross such a place, so a very long word takes few rounds.

The file is a byte-level BPE model in JSON without normaliser, truncation or padding (those are not applied).  Null and empty
texts have no tokens.  Strings of special tokens inside a text become those tokens, or plain text where ``special`` is false.
Ids are packed as little-endian 32-bit integers, as numpy reads them with ``np.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.llm.words import KnownWords, slices
from fledge.sources.tables import read_table

# The split pattern of byte-level BPE models.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.iinfo(np.int32).max
MEMO_SIZE = 80_000_000
SLICE_SIZE = 4_000_000
ROUND_TRIP = "struct<ids: binary, decoded: string>"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: its own where that is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def spell(tokens: pa.Array, packed: list[bytes]) -> pa.Array:
    """The bytes that each of the packed id lists stands for, given the bytes of all tokens."""
    spelled = tokens.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[np.cumsum([0] + [len(ids) // 4 for ids in packed])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(ends), spelled.buffers()[2]])


class Merger:
    """Merges the bytes of words by the ranked pairs of a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], tokens: list[bytes]):
        self.size = len(tokens)
        made: dict[str, int] = {}
        for rank, (left, right) in enumerate(merges):
            made.setdefault(left + right, rank)
            if max(made.get(left, -1), made.get(right, -1)) > rank:
                raise ValueError(f"the pair {left} {right} is ranked before a part of it")
        keys = np.array([vocabulary[left] * self.size + vocabulary[right] for left, right in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NO_MERGE).astype(np.int32)
        self.merged = np.array([vocabulary[left + right] for left, right in merges], dtype=np.int64)
        self.byte_ids = np.zeros(256, dtype=np.int64)
        self.joined = np.zeros((256, 256), dtype=bool)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
            self.joined[list(token[:-1]), list(token[1:])] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[found] == keys, self.ranks[found], NO_MERGE)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of every word; no word may be empty."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum([0] + [len(word) for word in words])
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[starts] = True
        part = np.cumsum(cut[:-1], dtype=np.int32)
        ids = self.byte_ids[data]
        alive = np.ones(len(data), dtype=bool)
        symbol, place = ids.copy(), np.arange(len(data))
        rank = np.full(len(data), NO_MERGE, dtype=np.int32)
        changed = np.flatnonzero(~cut[1:])
        while len(part):
            joined = self.rank(symbol[changed], symbol[changed + 1])
            rank[changed] = np.where(part[changed] == part[changed + 1], joined, NO_MERGE)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(rank))))
            left = np.flatnonzero((rank == lowest) & (rank != NO_MERGE))
            # Where a pair overlaps itself, as in a run of one letter, every second one counts.
            number = np.arange(len(left))
            run = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) != 1, number, 0))
            left = left[(number - run) % 2 == 0]
            symbol[left] = ids[place[left]] = self.merged[rank[left]]
            alive[place[left + 1]] = False
            kept = lowest != NO_MERGE
            kept[left + 1] = False
            touched = np.zeros(len(rank), dtype=bool)
            touched[left] = touched[np.maximum(left - 1, 0)] = True
            symbol, place, part, rank, touched = (values[kept] for values in (symbol, place, part, rank, touched))
            rank[-1:] = NO_MERGE
            changed = np.flatnonzero(touched[:-1])
        packed = ids[alive].astype("<u4").tobytes()
        ends = 4 * np.append(0, np.cumsum(alive))[starts]
        return [packed[start:end] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


class Tokenizer:
    """Encodes texts to packed ids and decodes them."""

    def __init__(self, definition: str, special: bool, memo_size: int = MEMO_SIZE):
        parsed = json.loads(definition)
        vocabulary, letters = parsed["model"]["vocab"], byte_letters()
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        tokens = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters[letter] for letter in token)
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in parsed["model"]["merges"]]
        self.merge = Merger(vocabulary, merges, tokens)
        for token, i in added.items():
            tokens[i] = token.encode()
        self.tokens = pa.array(tokens, pa.large_binary())
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in added.items()} if special else {}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.find_pieces = regex.compile(SPLIT_PATTERN).findall
        self.known = KnownWords(lambda words: self.merge([word.encode("utf-8", "replace") for word in words]), memo_size)

    def pieces(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return self.find_pieces(text)
        return [piece for part in self.find_special.split(text) for piece in ([part] if part in self.special else self.find_pieces(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [self.pieces(text) for text in texts]
        self.known.learn(set().union(*cut) - self.special.keys())
        self.known.update(self.special)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: list[bytes]) -> pa.Array:
        """The bytes that each text's ids stand for."""
        return spell(self.tokens, packed)


def as_text(spelled: pa.Array) -> pa.Array:
    """Bytes as text; ids cut out of their text may leave half a character, which becomes a replacement character."""
    try:
        return spelled.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([one.as_py().decode("utf-8", "replace") for one in spelled], pa.string())


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str, special: bool = True) -> Tokenizer:
    return Tokenizer(definition, special)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the 50k byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_ids(ids: list[bytes]) -> pa.Array:
    return pa.array(ids, pa.binary())


def encode(spark: SparkSession, text: Column, path: str | None = None, special: bool = True) -> Column:
    """Packed token ids of a text column."""
    definition = spark.sparkContext.broadcast(read_definition(path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        own = tokenizer(definition.value, special)
        return packed_ids([ids for run in slices((text.as_py() or "" for text in texts), SLICE_SIZE) for ids in own.encode(run)])

    return F.arrow_udf(encode_batch, "binary")(text)


def decode(spark: SparkSession, ids: Column, path: str | None = None) -> Column:
    """The text that a column of packed ids stands for, special tokens included; null ids give an empty text."""
    definition = spark.sparkContext.broadcast(read_definition(path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return as_text(tokenizer(definition.value).decode([one.as_py() or b"" for one in ids]))

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Packed ids of a text column and what they decode to, as a struct of ``ids`` and ``decoded``, in one pass."""
    definition = spark.sparkContext.broadcast(read_definition(path))

    def convert(texts: pa.Array) -> pa.Array:
        own = tokenizer(definition.value)
        packed, decoded = [], []
        for run in slices((text.as_py() or "" for text in texts), SLICE_SIZE):
            ids = own.encode(run)
            packed += ids
            decoded.append(as_text(own.decode(ids)))
        return pa.StructArray.from_arrays([packed_ids(packed), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return F.arrow_udf(convert, ROUND_TRIP)(text)


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of the ids and the decoded text."""
    documents = read_table(spark, folder, "documents")
    converted = documents.select("doc_id", encode_and_decode(spark, F.col("text")).alias("tokens"))
    return converted.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                            F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
