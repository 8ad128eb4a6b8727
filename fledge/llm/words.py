"""Words and their hashes, as the text operators of this package share them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest


ENTRY_SIZE = 60  # bytes of a dictionary for each entry, besides key and value


class KnownWords(dict):
    """A memo from words to what ``encode`` makes of them, many words at a time, of about ``limit`` bytes."""

    def __init__(self, encode: Callable[[list], Iterable], limit: int):
        super().__init__()
        self.encode, self.limit, self.size = encode, limit, 0

    def learn(self, words: set) -> None:
        """Make sure that all of ``words`` are known; a full memo first forgets all others, most of which occur once."""
        if self.size > self.limit:
            kept = {word: self[word] for word in words if word in self}
            self.clear()
            self.size = 0
            self.add(kept)
        missing = [word for word in words if word not in self]
        self.add(dict(zip(missing, self.encode(missing))))

    def add(self, known: dict) -> None:
        self.update(known)
        self.size += sum(map(getsizeof, known)) + sum(map(getsizeof, known.values())) + ENTRY_SIZE * len(known)


def slices(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """Cut a batch into runs of texts of about ``size`` characters; a longer text is a run of its own."""
    run, length = [], 0
    for text in texts:
        run.append(text)
        length += len(text)
        if length >= size:
            yield run
            run, length = [], 0
    if run:
        yield run


def grouped_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Join neighbouring lists to one for each pair of adjacent ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[bounds], pa.int32()), lists.values)


def packed_lists(lists: pa.ListArray) -> list[bytes]:
    """The values of each list as bytes."""
    values, bounds = lists.values.to_numpy(), lists.offsets.tolist()
    return [values[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark's Python workers outlive their tasks, and the allocators keep what a large batch took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; null has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), dtype="<u8")


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly, keeping different values different."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash per run of ``n`` consecutive word hashes, in text order."""
    if len(hashes) < n:
        return hashes[:0]
    length = len(hashes) - n + 1
    total = hashes[:length] + np.uint64(n)
    for i in range(1, n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:length + i]
    return mix(total)
