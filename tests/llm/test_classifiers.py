"""Toxicity and quality on small invented corpora with known labels."""

from __future__ import annotations

import random
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa

from moodscope.llm.quality import quality_scores, statistics
from moodscope.llm.toxicity import Chain, toxicity_scores

CALM = [f"{a}{b}" for a in ("bar", "lom", "tir", "sen", "vul") for b in ("a", "en", "ist", "op", "ula")]
RUDE = ["grunk", "blarg", "snerd"]  # made-up insults


def corpus(seed=1, n=600):
    """Documents, half of the labelled ones rude; some shout or repeat themselves, which is poor quality."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(CALM, k=rng.randint(8, 150))
        rude, poor = rng.random() < 0.4, rng.random() < 0.3
        if rude:
            for _ in range(1 + len(words) // 20):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        if poor:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(not poor), int(rude)))
    return docs, labels


def tables(spark, docs, labels):
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_held_out_accuracy(spark):
    docs, labels = corpus()
    odd = [(9001, None, "x"), (9002, "", "x"), (9003, "é" * 50000 + " snerd", "x"), (5, docs[5][1], "x"), (None, "tira", "x")]
    table, known = tables(spark, docs + odd, [*labels, (9001, None, None), (7777, 1, 1)])
    for score, folds, held, truth in ((toxicity_scores, 3, 1, 2), (quality_scores, 5, 0, 1)):
        rows = score(table, known).collect()
        assert len(rows) == len(docs) + len(odd)
        assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
        assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
        right = [r.predicted == labels[r.doc_id][truth] for r in rows if r.held_out and r.doc_id < 9000]
        assert len(right) > 80 and np.mean(right) > 0.95


def test_toxic_spans(spark):
    docs, labels = corpus()
    table, known = tables(spark, [*docs, (9000, "bara, é tira grunk Blarg! senen", "x")], labels)
    found = toxicity_scores(table, known).where("doc_id = 9000").first()
    assert [tuple(s) for s in found.toxic_spans] == [(13, 24)]


def test_without_labels_or_rows(spark):
    docs, labels = corpus(n=20)
    table, known = tables(spark, docs, labels)
    assert {r.predicted for r in toxicity_scores(table, known.limit(0)).collect()} == {0}
    assert {r.predicted for r in quality_scores(table, known.limit(0)).collect()} == {1}
    assert toxicity_scores(table.limit(0), known).count() == quality_scores(table.limit(0), known).count() == 0


def test_marginals_equal_enumeration():
    chain = Chain(-1.0, 0.8, -0.7, 0.3, 0.9)
    evidence, n = np.array([0.0, 2.0, 0.5, 1.0]), 4
    total, toxic = 0.0, np.zeros(n)
    for path in product((0, 1), repeat=n):
        steps = {(0, 0): 0.0, (0, 1): chain.enter, (1, 0): chain.leave, (1, 1): chain.stay}
        closed = (0, *path, 0)
        weight = np.exp(sum(steps[s] for s in zip(closed, closed[1:])) + np.dot(path, chain.bias + chain.evidence * evidence))
        total, toxic = total + weight, toxic + weight * np.array(path)
    found = chain.marginals(evidence[:, None], np.ones((n, 1)))[:, 0]
    assert np.allclose(found, toxic / total)


def test_statistics_are_finite():
    rows = statistics(pa.array([None, "", " ", "A", "1!\n" * 1000]))
    assert rows.shape[0] == 5 and np.isfinite(rows).all()
