"""Near-duplicate vectors against brute force over random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

import moodscope.llm.embeddings as embeddings
from plain_similarity import components
from moodscope.llm.embeddings import near_duplicate_vectors, tables_for


def brute(vectors):
    good = {
        k: np.array(v, float) for k, v in vectors
        if k is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
    }
    ids = list(good)
    units = np.stack([v / np.linalg.norm(v) for v in good.values()])
    a, b = np.nonzero(np.triu(units @ units.T >= 0.9, 1))
    links = [(ids[i], ids[j]) for i, j in zip(a, b, strict=True)]
    count = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    root = components([k for k, _ in vectors if k is not None], links)
    n = dict(zip(ids, count.tolist(), strict=True))
    return {(k, n.get(k, 0), root.get(k), k is None or root[k] == k) for k, _ in vectors}


@pytest.mark.parametrize("cell_rows, limit", [(800, 3000), (60, 50)])
def test_against_brute_force(spark, monkeypatch, cell_rows, limit):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embeddings, "CELL_LIMIT", limit)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((250, 32))
    near = centres[rng.integers(0, 40, 350)] + rng.standard_normal((350, 32)) * 0.25
    rows = np.concatenate([centres, near, near[:30], np.repeat(near[:1], 120, axis=0), near[:5] * 2]).astype(np.float32)
    vectors = [(i * 3, r.tolist()) for i, r in enumerate(rows)]
    vectors += [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [None, *[1.0] * 31]), (5004, [math.nan] * 32), (5005, [math.inf] * 32), (None, rows[0].tolist())]
    table = spark.createDataFrame([(k, v, 1) for k, v in vectors], "vec_id long, embedding array<float>, n_links int")
    got = {tuple(r) for r in near_duplicate_vectors(table).collect()}
    assert len(got - brute(vectors)) <= 3  # pairs are found with a recall of 0.999
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-1.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in near_duplicate_vectors(table).collect()) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]


def test_cells_keep_their_size():
    tables, signs = zip(*(tables_for(n) for n in (0, 100, 10**5, 10**9)), strict=True)
    assert signs == (0, 0, 7, 20) and tables[:2] == (1, 1) and tables[2] < tables[3] < 200
