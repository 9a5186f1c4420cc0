"""Near-duplicate groups against brute force, and the sketch and components on their own."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import moodscope.llm.minhash as minhash
import moodscope.llm.parts as parts
from plain_similarity import components, shingle_set, similar_pairs
from moodscope.llm.components import connected_components
from moodscope.llm.minhash import BINS, near_duplicates, sketch, without_near_duplicates
from moodscope.llm.shingles import shingle_sets
from moodscope.llm.staging import Staging


def words(rng, n):
    return [f"W{rng.randrange(4000)}" for _ in range(n)]


def corpus():
    """Invented texts: chains of ever more changed copies, a large group of near copies, exact copies, odd rows."""
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.choice([1, 4, 5, 30, 200]))) for _ in range(60)]
    for base in range(0, 60, 6):
        text = texts[base].split()
        for _ in range(6):
            text[rng.randrange(len(text))] = "new"
            texts.append("\t".join(text).lower())
    group = words(rng, 120)
    for _ in range(80):
        copy = list(group)
        for _ in range(rng.choice([1, 2, 3, 4, 6])):
            copy[rng.randrange(120)] = f"x{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [texts[5]] * 40 + ["", " \n", None, None, "one", "ONE", "long " * 30000, "é ß  é"]
    rng.shuffle(texts)
    return [(i * 2 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small, limit", [(20, 1500), (2, 25)])
def test_against_brute_force(spark, monkeypatch, small, limit):
    monkeypatch.setattr(minhash, "SMALL_BUCKET", small)
    monkeypatch.setattr(minhash, "PART_LIMIT", limit)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows] + [(None, rows[0][1], 5), (*rows[1], 5)], "doc_id long, text string, component_id int")
    sets = {i: shingle_set(t) for i, t in rows}
    root = components(sets, similar_pairs(sets))
    want = [(i, len(sets[i]), root[i], root[i] == i) for i, _ in rows]
    want += [want[1], (None, want[0][1], None, True)]
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([None, *(i for i in sets if root[i] == i)], key=str)
    assert near_duplicates(docs.limit(0)).count() == without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_are_one_document(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (4, c)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_sketches_estimate_similarity():
    rng = random.Random(1)
    texts = []
    for n in (1, 2, 7, 60, 900):
        texts += [" ".join(words(rng, n + 4))] * 2
    long = words(rng, 2000)
    texts += [" ".join(long), " ".join(long[:1500])]
    rows = sketch(*shingle_sets(pa.array(texts)))
    assert rows.shape[1] == BINS and (rows < np.iinfo(np.uint64).max).all()
    equal = (rows[::2] == rows[1::2]).mean(axis=1)
    assert (equal[:-1] == 1).all() and abs(equal[-1] - 0.75) < 0.15


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    links += [(500, 900 + i) for i in range(50)] + [(7, 7), (None, 3), (1, 0)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test")).collect()
    pairs = [(a, b) for a, b in links if a is not None]
    root = components({n for p in pairs for n in p}, pairs)
    assert {r.node: r.component for r in found} == {n: r for n, r in root.items() if n != r}


@pytest.mark.parametrize("large_groups", [1, 3, 10_000])
def test_rows_join_their_group_whatever_its_size(spark, monkeypatch, large_groups):
    monkeypatch.setattr(parts, "LARGE_GROUPS", large_groups)
    keys = [1] * 40 + [2] * 15 + [3] * 2 + [4]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    groups = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("key <> 4")
    got = parts.join_groups(rows, groups, ["key"], "n").select("id", "first").collect()
    assert sorted(map(tuple, got)) == [(i, keys.index(k)) for i, k in enumerate(keys) if k != 4]
    assert parts.join_groups(rows, groups.limit(0), ["key"], "n").isEmpty()
