"""Containment search against brute force over invented texts."""

from __future__ import annotations

import random

import moodscope.llm.contamination as contamination
from plain_similarity import shingle_set
from moodscope.llm.contamination import contaminated_documents


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 4000)  # several blocks
    rng = random.Random(5)
    items = [words(rng, rng.choice([1, 3, 5, 6, 17, 40, 90, 300])) for _ in range(60)]
    docs = []
    for i in range(150):
        text = words(rng, rng.choice([0, 4, 50, 400, 6000]))
        for item in rng.sample(items, 2):
            part = [w if rng.random() > 0.04 else "changed" for w in item]
            text[len(text) // 2 : len(text) // 2] = part[: rng.choice([len(part), len(part) * 4 // 5])]
        docs.append((i, " ".join(text), i))
    docs += [(900, None, 0), (901, "", 0), (3, docs[3][1], 3), (902, " ".join(items[0]).upper(), 1)]
    tests = [(i, " \n".join(t), 0.5) for i, t in enumerate(items)] + [(77, None, 0.5), (78, " ", 0.5)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    queries = spark.createDataFrame(tests, "item_id long, text string, doc_id double")
    got = sorted(tuple(r) for r in contaminated_documents(table, queries).collect())
    sets = [(i, shingle_set(t)) for i, t, _ in docs]
    want = []
    for item, text, _ in tests:
        own = shingle_set(text)
        want += [
            (i, item, len(own & s), len(own)) for i, s in sets if own and 100 * len(own & s) >= 75 * len(own)
        ]
    assert len(want) > 60
    assert got == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0
