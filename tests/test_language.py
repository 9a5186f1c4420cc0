"""Estimates of whether a post is English, against the language that the feed gave."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import plain_rules as rules
from compare import data_dir
from moodscope.operators.language import is_english, with_english
from moodscope.plans import archive


def english(lang):
    return None if lang is None or lang == "und" else (code := lang.strip(" ").lower()) == "en" or code.startswith("en-")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_held_out_posts(spark, name):
    got = archive.recover_unlabelled_posts(spark, data_dir(name)).collect()
    rows = [r for r in rules.table(data_dir(name), "posts") if r["id"] is not None and r["text"] is not None]
    expected = [(r["id"], r["lang"], r["text"]) for r in rows if english(r["lang"]) is None or r["id"] % 5 == 0]
    assert collections.Counter(tuple(r)[:3] for r in got) == collections.Counter(expected)
    estimates = collections.defaultdict(set)
    for r in got:
        estimates[r.text].add(r.english)
    assert all(len(e) == 1 and 0 <= min(e) <= 1 for e in estimates.values())
    held_out = [r for r in got if english(r.lang) is not None]
    right = sum((r.english >= 0.5) == english(r.lang) for r in held_out)
    assert right >= 0.95 * len(held_out) > 0


def test_language_codes(spark):
    codes = ["en", " EN ", "en-GB", "eng", "und", "", "es", None]
    rows = spark.createDataFrame([(c,) for c in codes], "lang string").select(is_english(F.col("lang"))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, None, False, False, None]


@pytest.mark.parametrize("labels, estimate", [([], 0.5), ([True], 1.0), ([False, False], 0.0)])
def test_too_little_to_learn_from(spark, labels, estimate):
    # Made-up texts for the test.
    labelled = spark.createDataFrame([("some words", label) for label in labels], "text string, is_english boolean")
    posts = spark.createDataFrame([("",), ("other words",)], "text string")
    assert [r.english for r in with_english(posts, labelled).collect()] == [estimate] * 2
