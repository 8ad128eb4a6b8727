"""Every text operator against a plain version, on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import uuid
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fledge.llm import (balanced_shards, byte_bpe, components, decontaminate, embedding_groups, language_id,
                        quality, repeated_passages, shingle_join, token_files)
from fledge.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, size int, row string, spans string"


def make_texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 160))) for _ in range(40)]
    base = " ".join(rng.choice(words) for _ in range(120))
    near = [base.replace(word, word + "x", 1) for word in base.split()[::9]]
    passage = " ".join(rng.choice(words) for _ in range(90))
    shared = [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(5)]
    return [*texts, *near, *shared, base, base, None, "", " ", "Éa  b\n c", "a" * 3000, passage]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", 1, "r", "s") for i, text in enumerate(make_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "one more text", None, None, None, None)], SCHEMA).repartition(3)


def roots(n, pairs):
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        parent[find(a)] = find(b)
    return [find(i) for i in range(n)]


def test_bpe_equals_tiktoken_and_round_trips(spark, documents):
    codec = byte_bpe.Codec(byte_bpe.read_rank_file(None))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    encoded = documents.select("text", byte_bpe.encode(spark, F.col("text")).alias("ids"))
    for text, ids, decoded in encoded.withColumn("decoded", byte_bpe.decode(spark, F.col("ids"))).collect():
        assert ids == known.encode_ordinary(text or "") and decoded == (text or "").encode()
    rng = random.Random(1)
    odd = ["".join(rng.choice(" \n\tab's1.é漢") for _ in range(rng.randint(0, 90))) for _ in range(500)]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in codec.encode(odd)] == [known.encode_ordinary(text) for text in odd]


def test_bpe_decodes_null_and_unknown_ids(spark):
    rows = spark.createDataFrame([(0, [72, None, 9_999_999, 72]), (1, None), (2, []), (3, [72])], "k int, ids array<int>").coalesce(1)
    decoded = {row["k"]: bytes(row["text"]) for row in rows.select("k", byte_bpe.decode(spark, F.col("ids")).alias("text")).collect()}
    assert decoded[3] and decoded == {0: 2 * decoded[3], 1: b"", 2: b"", 3: decoded[3]}


def test_token_files_round_trip(spark, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = os.path.join(shared_dir(spark), f"token-files-{uuid.uuid4().hex[:8]}")
    manifest = token_files.write_token_files(documents, folder, tokenizer)
    rows = token_files.read_token_files(manifest).orderBy("start").collect()
    want = list(token_files.encode_texts(tokenizer, [row["text"] or "" for row in documents.collect()]))
    assert sorted(bytes(row["ids"]) for row in rows) == sorted(want)
    keys = [row["doc_id"] for row in rows if row["doc_id"] is not None]
    assert keys == sorted(keys) and [row["start"] for row in rows] == np.cumsum([0] + [len(row["ids"]) // 4 for row in rows])[:-1].tolist()
    first = manifest.first()
    reader = token_files.TokenReader(first["path"])
    assert reader.read_range(3, 5) == reader.read_range(0, first["n_tokens"])[12:32]


def test_shards_hold_equal_texts_and_gapless_slots(documents):
    rows = balanced_shards.shard_by_bytes(documents, 4).join(documents.select("doc_id", "text").distinct(), "doc_id").collect()
    shards = {}
    for row in rows:
        shards.setdefault(row["text"] or "", set()).add(row["shard"])
    assert all(len(own) == 1 for own in shards.values()) and {row["shard"] for row in rows} <= set(range(4))
    slots = balanced_shards.shard_by_bytes(documents, 4).groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    assert all(own == list(range(len(own))) for _, own in slots)
    assert balanced_shards.minimax_ends([4, 1, 1, 4, 2], 3) == [2, 4, 5]


def test_shingle_groups_equal_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = (row["text"] or "").lower().split() if row["text"] != "Éa  b\n c" else ["Éa", "b", "c"]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = roots(len(sets), [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b)])
    smallest = {own: min((row["doc_id"] for row, other in zip(rows, root) if other == own and row["doc_id"] is not None), default=None) for own in root}
    want = Counter((row["doc_id"], len(own), smallest[one]) for row, own, one in zip(rows, sets, root))
    assert Counter(shingle_join.near_duplicates(documents).select("doc_id", "n_shingles", "component_id").collect()) == want
    kept = shingle_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(root))


@pytest.mark.parametrize("max_group", [20_000, 2])
def test_repeats_equal_every_window(documents, max_group):
    length = repeated_passages.LENGTH
    texts = [(row["text"] or "").encode() for row in documents.select("text").collect()]
    windows = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    want = Counter()
    for text in texts:
        hit = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                hit[i:i + length] = True
        want[bytes(np.frombuffer(text, np.uint8)[~hit])] += 1
    got = repeated_passages.remove_repeats(documents, max_group).select("repeats.kept").collect()
    assert Counter(bytes(row["kept"]) for row in got) == want


def test_short_words_repeated_more_than_50_times_are_cut(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]
    same, short, long = words(51), words(50), words(70)
    texts = [[*words(60), *same, *words(9)], [*same, *words(30)], [*words(20), *short, *words(20)], [*words(5), *short, *words(40)],
             [*words(3), *long, *words(7), *long], [*words(4), *long[10:65]], words(200), words(51), [], same[:50]]
    rows = [(i, "\n ".join(text) if i == 0 else " ".join(text)) for i, text in enumerate(texts)]
    assert max(len(" ".join(passage)) for passage in (same, long)) < repeated_passages.LENGTH
    windows = Counter(tuple(text[i:i + 51]) for text in texts for i in range(len(text) - 50))
    got = {row["doc_id"]: row["text"].split() for row in repeated_passages.drop_repeats(
        spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")).where("text is not null").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        cut = {j + k for j in range(len(text) - 50) if windows[tuple(text[j:j + 51])] > 1 for k in range(51)}
        assert got[i] == [word for j, word in enumerate(text) if j not in cut]
        assert bool(cut) == (i in (0, 1, 4, 5))


def test_passages_equal_plain_search():
    rng = random.Random(2)
    for _ in range(300):
        text = lambda most: " ".join(rng.choice("abc") for _ in range(rng.randint(0, most)))
        items, document, window = [(i, text(9)) for i in range(4)] + [(9, None)], text(30), rng.randint(1, 4)
        words, hit, found = document.split(), set(), set()
        for item, own in items:
            own = (own or "").split()
            size = min(window, len(own))
            held = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in held:
                    hit |= set(range(i, i + size))
                    found.add(item)
        count, spans, got = decontaminate.Passages(items, window).find(document)
        assert (count, got) == (len(words), sorted(found))
        assert {i for start, end in zip(spans[::2], spans[1::2]) for i in range(start, end)} == hit


def test_contamination_is_cut_or_dropped(spark, documents):
    item = " ".join(f"item{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    rows = [(1, f"{'clean words '*20}{item.upper()} and more", *[None] * 4), (2, item, *[None] * 4), (3, None, *[None] * 4)]
    kept = decontaminate.remove_contamination(spark.createDataFrame(rows, SCHEMA), benchmark)
    assert kept.columns == documents.columns
    assert {row["doc_id"]: row["text"] for row in kept.collect()} == {1: f"{'clean words '*20} and more", 3: None}


def test_embedding_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    vectors = [*base, *(base[:20] + rng.normal(size=(20, 8)) * 0.3), base[0], base[0]]
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]
    rows += [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None, 1.0])]
    units = embedding_groups.unit_rows([row[1] for row in rows[:-4]])
    close = units @ units.T >= 0.9
    root = roots(len(units), np.argwhere(close).tolist())
    want = [(i, int(close[i].sum()) - 1, root.index(root[i])) for i in range(len(units))] + [(i, 0, i) for i in range(100, 104)]
    got = embedding_groups.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, got.select("vec_id", "n_links", "component_id").collect())) == want


def test_embeddings_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i // 3 % 2), 0.0]) for i in range(6)] + [(10, [1.0, 0.0]), (11, [1.0, 0.1]), (12, [1.0, 0.0]), (13, [0.0, 1.0])]
    got = embedding_groups.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    want = [(i, 2, i // 3 * 3) for i in range(6)] + [(10, 2, 10), (11, 2, 10), (12, 2, 10), (13, 0, 13)]
    assert sorted(map(tuple, got.select("vec_id", "n_links", "component_id").collect())) == want


def test_languages_and_quality_are_learnt(spark):
    rng = random.Random(6)
    rows = []
    for i in range(200):
        letters = "aeiourst" if i % 2 else "bcdgklmz"
        text = " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
        rows.append((i, text if i % 5 else text.replace(" ", " %% "), "one" if i % 2 else "two"))
    texts = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(texts.where("doc_id < 100"))
    found = texts.select("doc_id", "lang", language_id.identify(F.col("text"), profiles).alias("found")).where("doc_id >= 100").collect()
    assert all(row["found"]["lang"] == (row["lang"] or "und") and 0 <= row["found"]["score"] <= 1 for row in found)
    labels = texts.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    model = quality.learn_quality(texts, labels)
    scores = {row[0]: row[1] for row in texts.select("doc_id", quality.score_quality(spark, F.col("text"), model)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 != 0) for i in range(100, 200)) and 0 <= scores[900] <= 1


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 50)] + [(60, 60)]
    got = {row["node"]: row["component"] for row in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert len({got[i] for i in range(21)}) == 1 and len({got[i] for i in range(30, 50)}) == 1 and len(set(got.values())) == 2 and 60 not in got
