"""Token ids in compressed binary files that readers can open in the middle.

A file is a row of independent Zstandard frames, each with a content checksum, followed by two skippable frames: the
documents of the file (keys and lengths), and a seek table in Zstandard's seekable format with the sizes and a checksum
of every frame.  Plain Zstandard tools can read the token ids, 32-bit little-endian, from start to end; ``read_range``
decompresses only the frames that a range of tokens touches.

Each task writes files of its own, named after its partition and attempt.  Only files named in the returned manifest
count, so a task that is repeated or lost leaves no trace in the result.

Null texts count as empty; every document ends with the end id.  Documents with equal or null keys are kept apart.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fledge.llm.words import grouped_lists, packed_lists, slices
from fledge.session import new_run_dir
from fledge.sources.tables import read_table, stage_table

END_ID = 2
FRAME_TOKENS = 1 << 18
FILE_TOKENS = 1 << 27
SLICE_SIZE = 32_000_000
# How the tokenizer cuts words into pieces, and words whose letters it changes in no way but to lower case.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
FIND_PIECES = regex.compile(PIECES + r"|\n").findall
PLAIN_WORD = "^[!-~À-ÿ]+$"
# Magic numbers of Zstandard's skippable frames and seek table.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
MANIFEST = "part int, file_number int, path string, n_tokens long, n_documents long"


class WordEncoder:
    """Encodes words with a tokenizer that drops white space, so that a text's ids are those of its words.

    Words of plain Latin letters, digits and signs are cut into the tokenizer's own pieces first, and each different piece is
    given to the tokenizer's model once.  Others are encoded one by one.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.encode_special_tokens = True
        definition = json.loads(tokenizer)
        self.joins_pieces = bool(definition["model"].get("end_of_word_suffix")) and json.dumps(PIECES) in json.dumps(definition["pre_tokenizer"])
        if self.joins_pieces:  # the model knows letters beyond ASCII by other signs
            self.signs = {ord(letter): self.encoder.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in map(chr, range(ord("À"), ord("ÿ") + 1))}

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        plain = np.full(len(words), self.joins_pieces)
        if self.joins_pieces:
            plain &= pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        others = words.filter(pa.array(~plain)).to_pylist()
        ids = [self.encode_plain(words.filter(pa.array(plain)).to_pylist())]
        for start in range(0, len(others), 10_000):
            encoded = self.encoder.encode_batch_fast(others[start:start + 10_000], add_special_tokens=False)
            ids.append(pa.array([one.ids for one in encoded], pa.list_(pa.uint32())))
        return pa.concat_arrays(ids).take(pa.array(np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1))

    def encode_plain(self, words: list[str]) -> pa.ListArray:
        """The ids of plain words; a line end stands after each while they are cut."""
        pieces = pa.array(FIND_PIECES("\n".join([*words, ""]).lower()), pa.string())
        bounds = np.concatenate([[0], np.flatnonzero(pc.equal(pieces, "\n")) + 1])
        pieces = pieces.dictionary_encode()
        tokens = self.encoder.model.tokenize
        ids, ends = array("I"), [0]
        for piece in "\0".join(pieces.dictionary.to_pylist()).translate(self.signs).split("\0"):
            if piece != "\n":
                ids.extend([token.id for token in tokens(piece)])
            ends.append(len(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends[:len(pieces.dictionary) + 1], pa.int32()), pa.array(ids, pa.uint32()))
        return grouped_lists(lists.take(pieces.indices), bounds)


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def encode_texts(tokenizer: str, texts: Iterable[str]) -> Iterator[bytes]:
    """Packed ids of every text, the end id last.  Each different word of a slice is encoded once."""
    end = struct.pack("<I", END_ID)
    for run in slices(texts, SLICE_SIZE):
        cut = pc.ascii_split_whitespace(pa.array(run, pa.string()))
        words = cut.values.dictionary_encode()
        ids = word_encoder(tokenizer)(words.dictionary).take(words.indices)
        yield from (own + end for own in packed_lists(grouped_lists(ids, cut.offsets.to_numpy())))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class TokenFile:
    """Writes one file, frame by frame."""

    def __init__(self, path: str):
        system, name = file_system(path)
        self.path, self.out = path, system.open_output_stream(name, compression=None)
        self.compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = self.n_tokens = 0
        self.documents: list[tuple[int | None, int]] = []

    def add(self, key: int | None, ids: bytes) -> None:
        self.documents.append((key, len(ids) // 4))
        self.n_tokens += len(ids) // 4
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= 4 * FRAME_TOKENS:
            self.flush()

    def flush(self) -> None:
        content = b"".join(self.waiting)
        for start in range(0, len(content), 4 * FRAME_TOKENS):
            part = content[start:start + 4 * FRAME_TOKENS]
            frame = self.compress(part)
            self.out.write(frame)
            self.frames.append((len(frame), len(part), xxh64_intdigest(part) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = pa.table({"key": pa.array([key for key, _ in self.documents], pa.int64()),
                          "n_tokens": pa.array([length for _, length in self.documents], pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        content = self.compress(sink.getvalue().to_pybytes())
        self.out.write(struct.pack("<II", SKIPPABLE, len(content)) + content)
        self.frames.append((len(content) + 8, 0, xxh64_intdigest(content) & 0xFFFFFFFF))
        entries = np.array(self.frames, dtype=SEEK_ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.frames), 1 << 7, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()


class TokenReader:
    """Reads documents or ranges of tokens from one file."""

    def __init__(self, path: str):
        system, name = file_system(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {path}")
        length = frames * SEEK_ENTRY.itemsize
        self.frames = np.frombuffer(self.file.read_at(length, size - 9 - length), dtype=SEEK_ENTRY)
        self.places = np.concatenate([[0], np.cumsum(self.frames["compressed"], dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(self.frames["content"] // 4, dtype=np.int64)])

    def frame(self, number: int) -> bytes:
        data = self.file.read_at(int(self.frames["compressed"][number]), int(self.places[number]))
        skippable = self.frames["content"][number] == 0
        content = data[8:] if skippable else zstandard.ZstdDecompressor().decompress(data)
        if xxh64_intdigest(content) & 0xFFFFFFFF != self.frames["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return zstandard.ZstdDecompressor().decompress(content) if skippable else content

    def documents(self) -> list[tuple[int | None, int]]:
        """Key and number of tokens of every document, in order."""
        table = pa.ipc.open_stream(self.frame(len(self.frames) - 1)).read_all()
        return list(zip(table["key"].to_pylist(), table["n_tokens"].to_pylist()))

    def read_range(self, start: int, length: int) -> bytes:
        """The packed ids of ``length`` tokens from ``start``."""
        if not length:
            return b""
        first = int(np.searchsorted(self.starts, start, side="right")) - 1
        last = int(np.searchsorted(self.starts, start + length, side="left"))
        content = b"".join(self.frame(number) for number in range(first, last))
        offset = 4 * (start - int(self.starts[first]))
        return content[offset:offset + 4 * length]

    def read_all(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, start and packed ids of every document, holding only the frames that one document needs."""
        number, content, start = 0, b"", 0
        for key, length in self.documents():
            parts, missing = [], 4 * length
            while missing > len(content):
                parts.append(content)
                missing -= len(content)
                content = self.frame(number)
                number += 1
            yield key, start, b"".join([*parts, content[:missing]])
            content = content[missing:]
            start += length


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents in ascending key order; return one row for each file, with the tokens before it."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    system, name = file_system(folder)
    system.create_dir(name, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        closed: list[TokenFile] = []
        file = None
        for batch in batches:
            texts = (one.as_py() or "" for one in batch.column(1))
            for one, ids in zip(batch.column(0).to_pylist(), encode_texts(shared.value, texts)):
                if file is None:
                    name = f"part-{task.partitionId():06d}-{len(closed):04d}-{task.taskAttemptId()}.tokens.zst"
                    file = TokenFile(os.path.join(folder, name))
                file.add(one, ids)
                if file.n_tokens >= FILE_TOKENS:
                    file.close()
                    closed.append(file)
                    file = None
        if file is not None:
            file.close()
            closed.append(file)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([task.partitionId()] * len(closed), pa.int32()), "file_number": pa.array(range(len(closed)), pa.int32()),
            "path": pa.array([file.path for file in closed], pa.string()), "n_tokens": pa.array([file.n_tokens for file in closed], pa.int64()),
            "n_documents": pa.array([len(file.documents) for file in closed], pa.int64())})

    ordered = documents.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    manifest = stage_table(ordered.mapInArrow(write, MANIFEST), os.path.join(folder, "manifest"))
    # One row for each file, not for each document.
    before = Window.orderBy("part", "file_number").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (tokens of all documents before it) and its packed ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, size = [], 0
                for key, start, ids in TokenReader(path).read_all():
                    rows.append((key, first + start, ids))
                    size += len(ids)
                    if size >= 4 * FRAME_TOKENS:
                        yield packed(rows)
                        rows, size = [], 0
                yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.binary())], ["doc_id", "start", "ids"])

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and report start, length and checksum as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    manifest = write_token_files(read_table(spark, folder, "documents"), new_run_dir(spark, "token-files"), tokenizer)
    documents = read_token_files(manifest)
    return documents.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
