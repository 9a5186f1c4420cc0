"""Lexicon loading and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.text import is_reachable_key
from moodscope.plans import table_path
from moodscope.sources.lexicon import (
    MAIN_LEXICON_FILE,
    load_lexicon,
    read_lexicon_lines,
    validate_lexicon_lines,
)


def lexicon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lexicon lines table of ``tables_dir``, all files."""
    return read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))


def load_main_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the main lexicon file; fails on any bad line."""
    return load_lexicon(lexicon_lines(spark, tables_dir))


def invalid_lexicon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every lexicon file that cannot be loaded, with the reason."""
    return validate_lexicon_lines(lexicon_lines(spark, tables_dir))


def lexicon_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words on two or more lines of the main lexicon, with their value range."""
    return (
        load_main_lexicon(spark, tables_dir)
        .groupBy("dictionary")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("sentiment_value").alias("min_value"),
            F.max("sentiment_value").alias("max_value"),
        )
        .where(F.col("entries") >= 2)
    )


def unreachable_lexicon_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon words that no cleaned token can equal, with their number of lines."""
    return (
        load_main_lexicon(spark, tables_dir)
        .where(~is_reachable_key("dictionary"))
        .groupBy("dictionary")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def lexicon_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the main lexicon file containing ``a`` and containing ``b``, in one pass."""
    lines = lexicon_lines(spark, tables_dir).where(F.col("file") == F.lit(MAIN_LEXICON_FILE))
    return lines.agg(
        F.count_if(F.col("line").contains("a")).alias("lines_with_a"),
        F.count_if(F.col("line").contains("b")).alias("lines_with_b"),
    )
