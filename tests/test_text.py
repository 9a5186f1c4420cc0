"""Word counts and substring line counts."""

from __future__ import annotations

from moodscope.operators.counts import count_lines_containing, lines_containing, word_counts

LINES = ["a b a", "A  b, ", "", "   ", "cab"]


def df(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_word_counts(spark):
    got = {r.word: r["count"] for r in word_counts(df(spark)).collect()}
    assert got == {"a": 2, "": 2, "A": 1, "b": 1, "b,": 1, "cab": 1}


def test_lines_containing(spark):
    got = {r.needle: r.lines for r in count_lines_containing(df(spark), ["a", "b", "", " ", "é"]).collect()}
    assert got == {"a": 2, "b": 3, "": 5, " ": 3, "é": 0}
    assert lines_containing(df(spark), "a").count() == 2


def test_needles_are_literal(spark):
    d = spark.createDataFrame([("a.b",), ("axb",), ("[x]",)], "value string")
    got = {r.needle: r.lines for r in count_lines_containing(d, [".", "[x]"]).collect()}
    assert got == {".": 1, "[x]": 1}


def test_repeated_needles_are_counted_once_each(spark):
    got = [(r.needle, r.lines) for r in count_lines_containing(df(spark), ["b", "a", "b"]).collect()]
    assert got == [("b", 3), ("a", 2)]
