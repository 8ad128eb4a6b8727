"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product of its letters' vectors, each rotated by
its place; a text is the sum of its trigrams, and a language is the sum of its labelled texts.  A text gets the language
whose profile has the greatest cosine with it, after the mean of all profiles is taken off.

Texts that are null or hold no letter are ``und`` with score 0.  With no labelled text at all, every text is ``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fledge.sources.tables import read_table

DIMENSIONS = 1_024
SYMBOLS = 40  # 0: no letter, 1 to 26: a to z, the rest: all other letters, by code point
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of every code point; upper and lower case share one."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@functools.lru_cache(maxsize=1)
def trigram_vectors() -> np.ndarray:
    """One vector for every trigram of symbols."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, DIMENSIONS)


def trigrams(text: str | None) -> np.ndarray:
    """The number of every trigram of a text that holds a letter; runs of other characters count as one."""
    if not text:
        return np.zeros(0, dtype=np.int32)
    symbols = symbol_table()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])].astype(np.int32)
    if not symbols.any():
        return symbols[:0]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def bundle(numbers: np.ndarray) -> np.ndarray:
    """The sum of the vectors of a text's trigrams."""
    present, counts = np.unique(numbers, return_counts=True)
    return counts.astype(np.float32) @ trigram_vectors()[present].astype(np.float32)


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """A unit profile for every language of the labelled texts."""
    def sum_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for one, own in zip(batch.column(0), batch.column(1).to_pylist()):
                total = counts.setdefault(own, np.zeros(SYMBOLS ** 3))
                numbers, found = np.unique(trigrams(one.as_py()), return_counts=True)
                total[numbers] += found
        for own, total in counts.items():
            present = np.flatnonzero(total)
            vector = sum((total[part] @ trigram_vectors()[part] for part in np.array_split(present, 1 + len(present) // 4096)),
                         np.zeros(DIMENSIONS))
            yield pa.RecordBatch.from_pydict({"lang": [own] * DIMENSIONS, "place": range(DIMENSIONS), "value": vector},
                                             schema=pa.schema([("lang", pa.string()), ("place", pa.int32()), ("value", pa.float64())]))

    rows = labelled.where(F.col(language).isNotNull()).select(F.col(text), F.col(language).cast("string"))
    sums = rows.mapInArrow(sum_texts, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():  # DIMENSIONS rows for each language
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    units = {own: vector / (np.linalg.norm(vector) or 1) for own, vector in sorted(profiles.items())}
    return units


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The language of a text and the cosine with its profile, as a struct of ``lang`` and ``score`` (0 to 1)."""
    names = [*profiles, UNKNOWN]
    matrix = np.array(list(profiles.values())).reshape(-1, DIMENSIONS)
    common = matrix.mean(axis=0) if len(matrix) > 1 else np.zeros(DIMENSIONS)
    distinct = matrix - common
    distinct /= np.maximum(np.linalg.norm(distinct, axis=1, keepdims=True), 1e-12)

    def identify_batch(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for text in texts:
            numbers = trigrams(text.as_py())
            if not len(numbers) or not len(matrix):
                best.append(UNKNOWN)
                scores.append(0.0)
                continue
            vector = bundle(numbers).astype(np.float64)
            vector /= np.linalg.norm(vector) or 1
            choice = int(np.argmax(distinct @ (vector - common)))
            best.append(names[choice])
            scores.append(float(np.clip(matrix[choice] @ vector, 0, 1)))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(identify_batch, "struct<lang: string, score: double>")(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of two thirds of the labelled documents."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    profiles = learn_profiles(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
