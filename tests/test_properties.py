"""Property checks of tokenizing and scoring on random texts and lexicons."""

from __future__ import annotations

import collections

import hypothesis.strategies as st
import pytest
from hypothesis import HealthCheck, given, settings

import plain_rules as brute
from moodscope.functions.text import tokens
from moodscope.operators.sentiment import lexicon_scores, sentiment

WORDS = ["happy", "Sad", "the", "don't", "don’t", "#love", "café", "x_1", "", "İx", "a'b'c", "'q", "?!"]
SEPARATORS = [" ", "  ", "\t", "\n", ",", "\r"]

texts = st.lists(st.sampled_from(WORDS + SEPARATORS), max_size=12).map("".join)
posts = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), texts)), min_size=1, max_size=30)
lexicons = st.dictionaries(
    st.sampled_from(["happy", "sad", "the", "don't", "don", "love", "caf", "x_1", "", "i", "a'b", "q"]),
    st.sampled_from([1.0, 2.5, 4.75, 6.25, 8.5, 9.0]),
    min_size=1,
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=posts)
def test_tokens_match_plain_python(spark, rows):
    df = spark.createDataFrame([(t,) for _, t in rows], "text string")
    got = [r.t for r in df.select(tokens("text").alias("t")).collect()]
    assert got == [None if t is None else brute.tokens(t) for _, t in rows]


@SETTINGS
@given(rows=posts, lex=lexicons, parts=st.integers(1, 5))
def test_scores_match_brute_force_and_ignore_partitioning(spark, rows, lex, parts):
    df = spark.createDataFrame(rows, "tweet_id bigint, text string").repartition(parts)
    lexicon = spark.createDataFrame(list(lex.items()), "dictionary string, sentiment_value float")
    got = {r.tweet_id: r for r in sentiment(df, lexicon_scores(lexicon)).collect()}

    by_id = collections.defaultdict(list)
    for i, t in rows:
        by_id[i].extend(brute.tokens(t))
    expect = brute.score(by_id, {k: [v] for k, v in lex.items()})
    assert set(got) == set(expect)
    for i, (mean, matched, words, ratio) in expect.items():
        r = got[i]
        assert (r.matched_words, r.tweet_words) == (matched, words)
        assert r.sentiment_value == pytest.approx(mean)
        assert 0 < r.confidency_value <= 1
        assert min(lex.values()) <= r.sentiment_value <= max(lex.values())


coord = st.one_of(st.none(), st.sampled_from([0.0, -0.5, 51.5, -180.0, 90.0, 12.25]))
points = st.one_of(st.none(), st.lists(coord, max_size=3))
rings = st.one_of(st.none(), st.lists(st.lists(st.lists(coord, max_size=3), max_size=2), max_size=2))


def _corner(r):
    if not r or not r[0] or not r[0][0]:
        return None
    return r[0][0]


@SETTINGS
@given(rows=st.lists(st.tuples(points, rings), min_size=1, max_size=20))
def test_location_matches_plain_python(spark, rows):
    from moodscope.operators.posts import located_posts
    from moodscope.schemas import POSTS_ARCHIVE

    data = [
        (i, None, "en", "t", None, None if p is None else (p,), None if r is None else ((r,),), None)
        for i, (p, r) in enumerate(rows)
    ]
    got = {r.tweet_id: (r.latitude, r.longitude) for r in located_posts(spark.createDataFrame(data, POSTS_ARCHIVE)).collect()}
    for i, (p, r) in enumerate(rows):
        c = _corner(r)
        lat = (p[-1] if p else None) if (p and p[-1] is not None) else (c[-1] if c else None)
        lon = (p[0] if p else None) if (p and p[0] is not None) else (c[0] if c else None)
        assert got[i] == (lat, lon), (p, r)


fields = st.sampled_from(["w", "", " x ", "1", "-2", "+3", "1.5", " 2.25 ", "1e1", "NaN", "Infinity", "6,75", "three", "--", ".5", "5.", "x\r"])


@SETTINGS
@given(lines=st.lists(st.lists(fields, min_size=1, max_size=9).map("\t".join), min_size=1, max_size=20))
def test_lexicon_validation_matches_plain_python(spark, lines):
    import re

    from moodscope.sources.lexicon import validate_lexicon_lines

    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no int, line string")
    got = {r.line_no: r.reason for r in validate_lexicon_lines(df).collect()}
    number = re.compile(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")
    for i, line in enumerate(lines):
        f = line.split("\t")
        while len(f) > 1 and f[-1] == "":
            f.pop()
        if f == [""] and line != "":
            f = []
        if len(f) < 7:
            want = "too_few_fields"
        elif not re.fullmatch(r"[+-]?[0-9]+", f[1]) or not all(number.fullmatch(x.strip(" \t\r\n\x00")) for x in f[2:4]):
            want = "bad_number"
        else:
            want = None
        assert got.get(i) == want, line
