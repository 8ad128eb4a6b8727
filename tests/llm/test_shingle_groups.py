"""Which texts are left out of the search between groups of near-duplicates, on texts made up for the test."""

from __future__ import annotations

import random

from fledge.llm import shingle_join


def test_texts_that_only_resemble_a_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    rng = random.Random(3)
    texts = []
    for copy in range(40):  # the first half differs in one word each, the others in too many to be linked with any text
        words = [f"word{i}" for i in range(300)]
        for place in rng.sample(range(5, 295, 5), 1 if copy < 20 else 14):
            words[place] = f"copy{copy}at{place}"
        texts.append(" ".join(words))
    searched, pairs_across = [], shingle_join.pairs_across
    monkeypatch.setattr(shingle_join, "pairs_across", lambda mixed: searched.append(mixed) or pairs_across(mixed))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {row["doc_id"]: row["component_id"] for row in shingle_join.near_duplicates(documents).collect()}
    assert groups == {i: 0 if i < 20 else i for i in range(40)}
    assert searched[0].select("component").distinct().count() <= 1
