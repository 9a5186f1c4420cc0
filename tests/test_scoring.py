"""Scoring rules on hand-made posts: splitting, cleaning, pooling, duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodscope.functions.text import clean_token, split_words
from moodscope.operators.sentiment import lexicon_scores, sentiment, word_totals

LEXICON = [
    ("happy", 8.25),
    ("love", 8.5),
    ("sad", 2.5),
    ("the", 5.0),
    ("don't", 3.75),
    ("well-being", 7.0),
    ("Upper", 9.0),
]


def lex(spark, rows=LEXICON):
    return spark.createDataFrame(rows, "dictionary string, sentiment_value float")


def score(spark, posts, rows=LEXICON):
    df = spark.createDataFrame(posts, "tweet_id bigint, text string")
    return {r.tweet_id: r for r in sentiment(df, lexicon_scores(lex(spark, rows))).collect()}


def test_split_words(spark):
    cases = ["", "   ", " a  b  ", "a\tb\nc", None, "x ", "a b a"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.p for r in df.select(split_words("t").alias("p")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["a\tb\nc"], None, ["x"], ["a", "b", "a"]]


def test_clean_token(spark):
    cases = {"#Love": "love", "happy,sad": "happy", "don't": "don't", "don’t": "don", "café": "caf", "😀": "", "": ""}
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    got = {r.w: r.t for r in df.select("w", clean_token("w").alias("t")).collect()}
    assert got == cases


def test_hand_made_posts(spark):
    posts = [
        (1, "Happy happy sad!"),
        (2, "#love the rain"),
        (3, "xyzzy plugh"),
        (4, " happy  sad  "),
        (5, ""),
        (6, "   "),
        (7, "happy\nsad"),
        (8, "Don't don’t"),
        (9, "well-being Upper love"),
        (10, "happy,sad :-)"),
        (11, None),
    ]
    got = score(spark, posts)
    assert set(got) == {1, 2, 4, 7, 8, 9, 10}
    expect = {
        1: (19 / 3, 3, 3, 1.0),
        2: (6.75, 2, 3, 2 / 3),
        4: (5.375, 2, 4, 0.5),
        7: (8.25, 1, 1, 1.0),
        8: (3.75, 1, 2, 0.5),
        9: (8.5, 1, 3, 1 / 3),
        10: (8.25, 1, 2, 0.5),
    }
    for k, (mean, matched, words, ratio) in expect.items():
        r = got[k]
        assert r.sentiment_value == pytest.approx(mean)
        assert (r.matched_words, r.tweet_words) == (matched, words)
        assert r.confidency_value == pytest.approx(ratio)


def test_rows_sharing_an_id_pool(spark):
    got = score(spark, [(20, "happy"), (20, "sad rain")])
    r = got[20]
    assert (r.sentiment_value, r.matched_words, r.tweet_words) == (5.375, 2, 3)
    assert r.confidency_value == pytest.approx(2 / 3)


def test_duplicate_key_matches_twice(spark):
    got = score(spark, [(1, "happy")], LEXICON + [("happy", 6.25)])
    r = got[1]
    assert (r.sentiment_value, r.matched_words, r.tweet_words, r.confidency_value) == (7.25, 2, 1, 2.0)


def test_empty_key_matches_empty_tokens(spark):
    got = score(spark, [(1, "!!! rain")], LEXICON + [("", 1.0)])
    r = got[1]
    assert (r.sentiment_value, r.matched_words, r.tweet_words, r.confidency_value) == (1.0, 1, 2, 0.5)


def test_null_id_is_not_scored(spark):
    assert score(spark, [(None, "happy")]) == {}


def test_float_widening(spark):
    got = score(spark, [(1, "a b")], [("a", 8.3), ("b", 8.42)])
    assert got[1].sentiment_value == pytest.approx(8.360000133514404, abs=1e-15)


def test_word_totals(spark):
    df = spark.createDataFrame([(1, ""), (2, "   "), (3, None), (4, "a  b"), (4, "c")], "tweet_id bigint, text string")
    got = {r.tweet_id: r.tweet_words for r in word_totals(df).collect()}
    assert got == {1: 1, 4: 4}


def test_plan_has_one_broadcast_join_and_no_python(spark):
    df = spark.createDataFrame([(1, "happy")], "tweet_id bigint, text string")
    plan = sentiment(df, lexicon_scores(lex(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(1, None)], "tweet_id bigint, text string")
    assert df.select(F.explode(split_words("text"))).count() == 0


def test_reachable_keys(spark):
    from moodscope.functions.text import is_reachable_key

    cases = {"happy": True, "don't": True, "": True, "x_1": True, "Happy": False, "well-being": False,
             "a'": False, "café": False, "abc\r": False, "abc ": False, " a": False}
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    got = {r.k: r.ok for r in df.select("k", is_reachable_key("k").alias("ok")).collect()}
    assert got == cases


def test_coverage_without_tokens_is_null(spark, tmp_path):
    from moodscope.plans.scoring import lexicon_coverage
    from moodscope.schemas import LEXICON_LINE, POSTS_ARCHIVE

    # Made-up tables: English posts whose texts have no words at all.
    spark.createDataFrame([(1, None, "en", "   ", None, None, None, None)], POSTS_ARCHIVE).write.parquet(
        str(tmp_path / "posts.parquet")
    )
    spark.createDataFrame([("happiness_words.tsv", 1, "happy\t1\t8.25\t0.5\t--\t--\t--")], LEXICON_LINE).write.parquet(
        str(tmp_path / "lexicon_lines.parquet")
    )
    row = lexicon_coverage(spark, str(tmp_path)).first()
    assert (row.english_rows, row.posts_with_tokens, row.tokens, row.coverage) == (1, 0, 0, None)


def test_hashtags(spark):
    from moodscope.functions.text import hashtags

    cases = {
        "#Love it": ["love"],
        "#😀 #ok!": ["ok"],
        "a#b #": [],
        "##x #Y_z #don't": ["x", "y_z", "don't"],
        "": [],
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = [r.h for r in df.select(hashtags("t").alias("h")).collect()]
    assert got == list(cases.values())
