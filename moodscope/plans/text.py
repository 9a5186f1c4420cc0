"""Counting jobs over text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodscope.operators.counts import count_lines_containing, lines_containing, word_counts
from moodscope.plans import table_path
from moodscope.sources.text_lines import read_text_lines

DEFAULT_NEEDLES = ("a", "b", "the", "The", "é", " ", "")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line: (path, line_no, value), unchanged."""
    return read_text_lines(spark, table_path(tables_dir, "text_lines")).select("path", "line_no", "value")


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every raw space-separated word over all lines."""
    return word_counts(text_lines(spark, tables_dir))


def needle_line_counts(
    spark: SparkSession, tables_dir: str, needles: Sequence[str] = DEFAULT_NEEDLES
) -> DataFrame:
    """For each needle, the number of lines containing it, in one pass."""
    return count_lines_containing(text_lines(spark, tables_dir), needles)


def lines_with(spark: SparkSession, tables_dir: str, needle: str = "the") -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring."""
    return lines_containing(text_lines(spark, tables_dir), needle)
