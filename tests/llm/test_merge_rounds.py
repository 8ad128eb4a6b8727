"""Encoding in merge rounds against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fledge.llm import merge_rounds

LETTERS = ["a", "a", "b", "'s", " ", " ", "\n", "\t", "the", "Xq", "é", "漢", "😀", "1", "<|endoftext|>", "\0", "▁"]


def odd_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 70))) for _ in range(800)]
    return [*texts, "a" * 5000, " " * 300, "tion" * 2000, "".join(rng.choice("ABCDxyz019+/") for _ in range(20_000)), "", texts[5]]


def test_ids_and_texts_equal_the_library():
    definition = merge_rounds.read_definition()
    for special in (True, False):
        library = Tokenizer.from_str(definition)
        library.encode_special_tokens = not special
        own = merge_rounds.Tokenizer(definition, special)
        texts = odd_texts()
        want = [encoding.ids for encoding in library.encode_batch(texts, add_special_tokens=False)]
        packed = own.encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == want
        assert merge_rounds.as_text(own.decode(packed)).to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_half_characters_decode_as_in_the_library():
    definition = merge_rounds.read_definition()
    library, own = Tokenizer.from_str(definition), merge_rounds.Tokenizer(definition, True)
    ids = library.encode("漢字", add_special_tokens=False).ids
    cut = [ids[:n] for n in range(len(ids) + 1)]
    decoded = merge_rounds.as_text(own.decode([np.array(one, "<u4").tobytes() for one in cut])).to_pylist()
    assert decoded == [library.decode(one) for one in cut]


def test_round_trips_of_odd_rows(spark, tmp_path):
    rows = [(1, "two  words", "x"), (1, "two  words", None), (None, "no id", "x"), (2, None, "x"), (3, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    result = merge_rounds.round_trips(spark, str(tmp_path)).collect()
    library = Tokenizer.from_str(merge_rounds.read_definition())
    want = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, result), key=str) == sorted(want, key=str)
    ids = documents.withColumn("ids", merge_rounds.encode(spark, F.col("text")))
    assert [text or "" for text, _ in ids.select("text", "ids").collect()] == \
        [row[0] for row in ids.select(merge_rounds.decode(spark, F.col("ids"))).collect()]
    documents.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert merge_rounds.round_trips(spark, str(tmp_path / "none")).count() == 0
