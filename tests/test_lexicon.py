"""Lexicon loading and validation."""

from __future__ import annotations

import pytest

from moodscope.sources.lexicon import LexiconError, load_lexicon, validate_lexicon_lines


def lines(spark, rows, file="happiness_words.tsv"):
    return spark.createDataFrame([(file, i + 1, r) for i, r in enumerate(rows)], "file string, line_no int, line string")


GOOD = [
    "happy\t1\t8.25\t0.5\t10\t--\t--",
    "love\t2\t8.5\t0.5\t10\t--\t--\textra",
    "null\t3\t5.0\t0.5\t--\t--\t--",
    '"q\t4\t5.0\t0.5\t--\t--\t--',
    " spaced \t5\t 1e1 \tNaN\t--\t--\t--\r",
]


def test_loads_good_lines(spark):
    rows = load_lexicon(lines(spark, GOOD)).collect()
    assert [r.dictionary for r in rows] == ["happy", "love", "null", '"q', " spaced "]
    assert rows[1].other4 == "--"
    assert rows[4].sentiment_value == 10.0 and rows[4].other4 == "--\r"


@pytest.mark.parametrize(
    "bad, reason",
    [
        ("sad\t5\t2.5", "too_few_fields"),
        ("sad\tfive\t2.5\t0.5\t--\t--\t--", "bad_number"),
        ("sad\t5\t6,75\t0.5\t--\t--\t--", "bad_number"),
        ("sad\t5\t\t0.5\t--\t--\t--", "bad_number"),
        ("sad\t1e1\t2.5\t0.5\t--\t--\t--", "bad_number"),
        ("sad\t5\t2.5\t0.5\t--\t--\t", "too_few_fields"),
        ("", "too_few_fields"),
    ],
)
def test_bad_line_fails_the_load(spark, bad, reason):
    df = lines(spark, GOOD + [bad])
    with pytest.raises(LexiconError, match=f"happiness_words.tsv:{len(GOOD) + 1}: {reason}"):
        load_lexicon(df)
    got = [(r.line_no, r.reason) for r in validate_lexicon_lines(df).collect()]
    assert got == [(len(GOOD) + 1, reason)]


def test_other_files_do_not_affect_the_main_load(spark):
    df = lines(spark, GOOD).unionByName(lines(spark, ["word\tthree\t1\t1"], file="happiness_patch.tsv"))
    assert load_lexicon(df).count() == len(GOOD)


def test_empty_lexicon_fails(spark):
    with pytest.raises(LexiconError, match="no lines"):
        load_lexicon(lines(spark, GOOD, file="other.tsv"))


def test_null_line_has_too_few_fields(spark):
    df = spark.createDataFrame([("f", 1, None)], "file string, line_no int, line string")
    assert [(r.line_no, r.reason) for r in validate_lexicon_lines(df).collect()] == [(1, "too_few_fields")]
