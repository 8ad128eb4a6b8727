"""Token alignment against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fledge.llm import token_alignment

LETTERS = ["a", "b", " ", " ", "\n", "\t", "the", "ing", "é", "漢", "😀", "1", "<s>", "<|endoftext|>", "<0x41>", "\0", "tion"]


def make_texts():
    rng = random.Random(8)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [*texts, texts[0], None, "", " ", "x ", "a▁b", "tion " * 400, "a" * 3000]


def plain_alignments(texts):
    """One row for each text, in the order and form of the query, by walking over the ends of the libraries' tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [second.id_to_piece(i) for i in b]
        spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, spelled)]
        if text and b"".join(spelled) != (" " + text).encode():
            a, b, spelled = [], [], []
        ends_b = np.cumsum([len(piece) for piece in spelled]).tolist()
        ends_a = np.cumsum([len(first.id_to_token(i)) for i in a]).tolist()  # one letter for each byte
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, n = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[k - 1], b[n - 1]))
            i, j = k, n
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


def test_query_equals_plain_version(spark, tmp_path):
    texts = make_texts()
    rows = [(i if i % 50 else None, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
    want = [(key, *row) for (key, _, _), row in zip(rows, plain_alignments(texts))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(row["n_groups"] > 0 for row in got) > 150


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.aligned_documents(spark, str(tmp_path)).count() == 0


def test_shared_ends_equal_a_set_intersection():
    rng = random.Random(5)
    for size in [*range(1, 60), *range(500, 5000, 450)]:
        for share in (0.2, 0.5, 0.97):
            a, b = (np.array([*sorted(x for x in range(1, size) if rng.random() < share), size]) for _ in "ab")
            at_a, at_b = token_alignment.shared_ends(a, b)
            assert a[at_a].tolist() == b[at_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})
