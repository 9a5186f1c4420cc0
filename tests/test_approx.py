"""Approximate reports against exact values computed by brute force."""

from __future__ import annotations

import math

import pytest

from compare import data_dir
from moodscope.plans import archive, scoring
from moodscope.plans.archive import batch_located_posts
from moodscope.functions.geo import REGIONS
from moodscope.operators.geofence import in_region


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def test_distinct_users_within_error(spark, tables_dir):
    got = {r.region: r.users for r in archive.approx_distinct_users_per_region(spark, tables_dir).collect()}
    located = batch_located_posts(spark, tables_dir)
    assert set(got) == set(REGIONS)
    for name in REGIONS:
        exact = in_region(located, name).where("user_id IS NOT NULL").select("user_id").distinct().count()
        tolerance = 5 if exact < 100 else 0.05 * exact
        assert abs(got[name] - exact) <= tolerance, (name, got[name], exact)


def test_quantiles_within_rank_error(spark, tables_dir):
    values = sorted(r.sentiment_value for r in scoring.english_sentiment(spark, tables_dir).collect())
    n = len(values)
    for r in scoring.approx_sentiment_quantiles(spark, tables_dir).collect():
        rank = sum(1 for v in values if v <= r.value)
        smaller = sum(1 for v in values if v < r.value)
        lo, hi = (r.q - 0.01) * n, (r.q + 0.01) * n + 1
        assert r.value in values
        assert smaller + 1 <= hi and rank >= lo, (r.q, r.value)


def test_heavy_hitters(spark, tables_dir):
    exact = {r.word: r.occurrences for r in archive.english_token_counts(spark, tables_dir).collect()}
    total = sum(exact.values())
    got = {r.word: r.occurrences for r in archive.approx_top_words(spark, tables_dir).collect()}
    for w, c in exact.items():
        if c >= 0.005 * total:
            assert w in got
        if c < 0.004 * total:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * total


def test_sample_is_seeded_and_within_bounds(spark, tables_dir):
    values = [r.sentiment_value for r in scoring.english_sentiment(spark, tables_dir).collect()]
    n = len(values)
    m = sum(values) / n
    s = math.sqrt(sum((v - m) ** 2 for v in values) / n)
    a = scoring.sample_posts_sentiment(spark, tables_dir, fraction=0.1, seed=7).first()
    b = scoring.sample_posts_sentiment(spark, tables_dir, fraction=0.1, seed=7).first()
    assert a == b
    assert abs(a.sampled - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n)
    assert abs(a.mean_sentiment - m) <= 4 * s / math.sqrt(a.sampled)


def test_preview_rows_are_distinct_result_rows(spark, tables_dir):
    full = {tuple(r) for r in scoring.english_sentiment(spark, tables_dir).collect()}
    rows = [tuple(r) for r in scoring.preview_sentiment(spark, tables_dir).collect()]
    assert len(rows) == min(20, len(full)) and len(set(rows)) == len(rows) and set(rows) <= full
