"""Word and line counts over text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions.text import split_words, tokens


def word_counts(lines: DataFrame, value: str = "value", keys: Sequence[str] = ()) -> DataFrame:
    """Frequency of raw space-separated words, no case folding or cleaning.

    Hot words are combined map-side before the shuffle, so a word that makes
    up a large share of the text costs one row per partition.
    """
    words = lines.select(*keys, F.explode(split_words(value)).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def token_counts(posts: DataFrame, keys: Sequence[str] = (), text: str = "text", drop_empty: bool = True) -> DataFrame:
    """Occurrences of cleaned tokens per ``keys``; the empty token left out by default."""
    words = posts.select(*keys, F.explode(tokens(text)).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != F.lit(""))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def lines_containing(lines: DataFrame, needle: str, value: str = "value") -> DataFrame:
    """Lines whose text contains ``needle`` as a literal, case-sensitive substring."""
    return lines.where(F.col(value).contains(F.lit(needle)))


def count_lines_containing(lines: DataFrame, needles: Sequence[str], value: str = "value") -> DataFrame:
    """For each needle, the number of lines containing it, in one pass.

    One aggregate with a conditional count per needle, then unpivoted to one
    row per needle.
    """
    needles = list(dict.fromkeys(needles))
    if not needles:
        return lines.sparkSession.createDataFrame([], "needle string, lines bigint")
    counts = lines.agg(
        *[F.count_if(F.col(value).contains(F.lit(n))).alias(f"c{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("needle"), F.col(f"c{i}").alias("lines")) for i, n in enumerate(needles)]
    )
    return counts.select(F.inline(pairs))


def top_n(counts: DataFrame, n: int, order: Sequence, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``counts`` in ``order``, with a 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of n rows per partition, so no full sort happens.
    """
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), "*")
