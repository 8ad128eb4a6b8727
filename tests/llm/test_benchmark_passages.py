"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re
import time

import pytest

from fledge.llm import decontaminate


def plain_search(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[int]]:
    """Number of words, of words inside a window of some item, and the items with such windows."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    words, hit, found = split(text), set(), set()
    for item, own in items:
        own = split(own)
        length = min(len(own), 10)
        windows = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("max_words", [10, 60, 100_000])
def test_passages_equal_a_plain_search_however_the_benchmark_is_divided(spark, max_words):
    rng = random.Random(4)

    def some(n: int) -> str:
        return "".join(rng.choice(["a", "B", "ça", "7"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, some(rng.choice([4, 9, 10, 11, 25]))) for i in range(20)] + [(30, None), (31, ""), (32, "!"), (3, "other text")]
    items.append(items[2])
    texts = [None, "", "...", "a " * 50, *(some(rng.randrange(60)) for _ in range(30)), items[4][1], "x".join([items[5][1]] * 2)]
    texts += texts[5:9]
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = decontaminate.find_passages(documents, spark.createDataFrame(items, "item_id long, text string"), max_words)
    rows = documents.select("doc_id", decontaminate.word_count().alias("n"), decontaminate.text_key()).join(found, "text_key", "left").collect()
    got = {row["doc_id"]: (row["n"], sum(row["spans"][1::2]) - sum(row["spans"][::2]) if row["spans"] else 0, sorted(row["items"] or []))
           for row in rows}
    assert got == {i: plain_search(text, items) for i, text in enumerate(texts)}


def test_no_benchmark_marks_nothing(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(documents, empty).count() == 0
    assert decontaminate.remove_contamination(documents, empty).collect() == documents.collect()


def test_repeated_words_take_linear_time():
    passages = decontaminate.Passages([(1, "na " * 20_000)])
    began = time.process_time()
    assert passages.find("na " * 20_000) == (20_000, [0, 20_000], [1])
    assert time.process_time() - began < 2
