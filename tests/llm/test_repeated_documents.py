"""The report on repeated passages against a plain search, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from fledge.llm import repeated_passages


def plain_runs(covered):
    return sum(now and not before for before, now in zip([False, *covered], covered))


def test_report_equals_plain_search(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijké") for _ in range(rng.randint(3, 8))) for _ in range(2000)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long, short = make(90), " ".join(rng.choice(["ab", "cd", "xyz", "q", "uv"]) for _ in range(56))
    texts = [make(200) + " " + long + " " + make(30), long + "\n" + make(60), f"{make(5)} {short} {make(9)} {long} {long}", f"{short} {make(80)}",
             make(300), "a" * 900, None, "", make(40)]
    texts.append(texts[4])
    spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, repeats string").write.parquet(
        str(tmp_path / "documents.parquet"))
    size, want = repeated_passages.LENGTH, {}
    data = [(text or "").encode() for text in texts]
    places: dict[bytes, int] = {}
    for one in data:
        for i in range(len(one) - size + 1):
            places[one[i:i + size]] = places.get(one[i:i + size], 0) + 1
    for i, one in enumerate(data):
        covered = [False] * len(one)
        for start in range(len(one) - size + 1):
            if places[one[start:start + size]] > 1:
                covered[start:start + size] = [True] * size
        kept = bytes(byte for byte, gone in zip(one, covered) if not gone)
        want[i] = (len(one), sum(covered), plain_runs(covered), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.deduplicated_documents(spark, str(tmp_path)).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in got} == want and len(got) == len(texts)
    assert want[0][1] > 0


def test_a_column_named_repeats_is_kept(spark):
    text = " ".join(f"word{i}" for i in range(100))
    documents = spark.createDataFrame([(1, text, "x"), (2, f"{text} more", "y"), (3, "short", None)], "doc_id long, text string, repeats string")
    kept = repeated_passages.drop_repeats(documents)
    assert sorted(map(tuple, kept.collect())) == [(1, "", "x"), (2, " more", "y"), (3, "short", None)]


def test_listing_anchors_takes_little_memory():
    rng = np.random.default_rng(5)
    texts = [rng.integers(97, 123, 20_000, dtype=np.uint8).tobytes().decode() for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"text_key": pa.array(range(len(texts))), "text": pa.array(texts)})
    tracemalloc.start()
    try:
        found = next(repeated_passages.find_anchors(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    tables = 16 * (repeated_passages.CHUNK + repeated_passages.LENGTH)
    assert found.num_rows > 40_000 and peak - tables < 250 * found.num_rows
