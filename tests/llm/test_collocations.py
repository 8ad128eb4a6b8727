"""Phrase mining against a plain version that counts in memory, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fledge.llm import collocations


def make_rows():
    rng = random.Random(2)
    words = ["The", "the", "of", "new", "york", "city", "é", "ab\0", "漢", "x-y", "a\xa0b"]
    rows = []
    for i in range(300):
        picked = [rng.choice([*words, "new york city", "of the", "rare%d" % rng.randint(0, 500)]) for _ in range(rng.randint(0, 60))]
        text = "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?"]) for word in picked)
        rows.append((i, text, rng.choice(["en", "en", "en", "fr", None, "und"]), 1))
    return [*rows, rows[3], (None, None, "en", 1), (5, "", None, 1), (7, "of the " * 3000, "fr", 1), (8, "solo " * 9, "de", 1)]


def plain_phrases(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= least}
        inside = Counter()
        for phrase, n in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i:i + size]] = max(inside[phrase[i:i + size]], n)
        scored = []
        for phrase, a in candidates.items():
            if phrase in inside and 100 * inside[phrase] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 15)])
def test_phrases_equal_plain_version(spark, longest, least, top):
    rows = make_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, block int").repartition(4)
    got = collocations.mine_phrases(documents, longest, least, top, block_size=1500).collect()
    want = plain_phrases(rows, longest, least, top)
    assert len(want) > 20 and sorted(map(tuple, got)) == sorted(want)


def test_longer_phrases_are_numbered_alike_in_any_order_of_rows(spark):
    documents = spark.createDataFrame([("a b c d a c b d a b " * 5, "en")], "text string, lang string")
    relation = collocations.word_relation(documents, 1000).cache()
    frequent = collocations.frequent_phrases(relation, 2)
    numbered = [[tuple(row) for row in collocations.extend(relation, frequent.coalesce(1).sortWithinPartitions(order)).collect()]
                for order in ("number", F.desc("number"))]
    assert len(numbered[0]) > 5 and numbered[0] == numbered[1]


def test_large_counts_are_exact(spark):
    n = 3_000_000_000_001  # n * n passes 64 bits
    counts = spark.createDataFrame([("en", "a", n), ("en", "b", n + 1), ("en", "a b", n - 1)], "lang string, phrase string, n long")
    assert collocations.score_phrases(counts).first()["score"] == 10**6 * (n - 1) ** 2 // (n * (n + 1))


def test_no_documents(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
