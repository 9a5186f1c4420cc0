"""Word-happiness lexicon: headerless tab-separated lines.

Fields of a line: word, rank, average happiness, its standard deviation and
three other ranks.  The line is split on tabs with trailing empty fields
dropped; fields after the seventh are ignored and quotes are ordinary
characters.  Every line is validated before the lexicon is used: a short line
or a bad number fails the whole load with an error naming file and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.schemas import LEXICON_LINE

MAIN_LEXICON_FILE = "happiness_words.tsv"
PATCH_LEXICON_FILE = "happiness_patch.tsv"

_INT_PATTERN = r"^[+-]?[0-9]+\z"
_FLOAT_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Characters up to U+0020 around a number are ignored, as Java's trim does.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


class LexiconError(ValueError):
    """A lexicon line cannot be loaded."""


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lexicon lines stored as a table of (file, line_no, line)."""
    return spark.read.schema(LEXICON_LINE).parquet(path)


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Lexicon lines from tab-separated text files, numbered from 1 per file.

    A lexicon file is a bounded dimension (about ten thousand lines), so each
    file is read whole to number its lines.
    """
    files = spark.read.text(path, wholetext=True)
    # The name comes as in a URL, where only a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return files.select(
        name.alias("file"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("pos", "line"),
    ).select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _int_field(field: Column) -> Column:
    return F.when(field.rlike(_INT_PATTERN), field.try_cast("int"))


def _float_field(field: Column) -> Column:
    trimmed = F.regexp_replace(field, _EDGE_BLANKS, "")
    return F.when(trimmed.rlike(_FLOAT_PATTERN), trimmed.try_cast("float"))


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of every line plus ``reason``: null when the line loads,
    else ``too_few_fields`` or ``bad_number``."""
    fields = F.split(F.regexp_replace("line", r"\t+\z", ""), "\t", -1)
    parsed = lines.select("file", "line_no", fields.alias("_f")).select(
        "file",
        "line_no",
        F.get("_f", 0).alias("dictionary"),
        _int_field(F.get("_f", 1)).alias("rank"),
        _float_field(F.get("_f", 2)).alias("sentiment_value"),
        _float_field(F.get("_f", 3)).alias("other1"),
        F.get("_f", 4).alias("other2"),
        F.get("_f", 5).alias("other3"),
        F.get("_f", 6).alias("other4"),
        F.coalesce(F.size("_f"), F.lit(0)).alias("_n"),
    )
    reason = (
        F.when(F.col("_n") < 7, F.lit("too_few_fields"))
        .when(
            F.col("rank").isNull() | F.col("sentiment_value").isNull() | F.col("other1").isNull(),
            F.lit("bad_number"),
        )
    )
    return parsed.withColumn("reason", reason).drop("_n")


def validate_lexicon_lines(lines: DataFrame) -> DataFrame:
    """One row per line that cannot be loaded: (file, line_no, reason)."""
    return parse_lexicon_lines(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "reason")


def check_lexicon(lines: DataFrame, file: str = MAIN_LEXICON_FILE) -> tuple[DataFrame, int]:
    """Validate every line of ``file`` in one pass; return the typed rows and
    their number.

    Raises :class:`LexiconError` naming the first bad line, or when the file
    has no lines at all.  Only one row of
    counts reaches the driver; the line count also bounds the number of
    distinct keys, which callers use to decide on broadcasting.
    """
    own = lines.where(F.col("file") == F.lit(file))
    parsed = parse_lexicon_lines(own)
    first_bad = F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "file", "reason")))
    stats = parsed.agg(F.count(F.lit(1)).alias("n"), first_bad.alias("bad")).first()
    if stats.bad is not None:
        raise LexiconError(f"{stats.bad.file}:{stats.bad.line_no}: {stats.bad.reason}")
    if stats.n == 0:
        raise LexiconError(f"{file}: no lines")
    typed = parsed.select("dictionary", "rank", "sentiment_value", "other1", "other2", "other3", "other4")
    return typed, int(stats.n)


def merge_patches(lexicon: DataFrame, patch_lines: DataFrame) -> DataFrame:
    """The typed ``lexicon`` with the entries of every word in ``patch_lines`` replaced by those of the patches.

    Patch lines that cannot be loaded are skipped.  Words are compared exactly;
    a word on several patch lines keeps all of them.
    """
    patch = parse_lexicon_lines(patch_lines).where(F.col("reason").isNull()).select(*lexicon.columns)
    return lexicon.join(patch.select("dictionary"), "dictionary", "left_anti").select(*lexicon.columns).unionAll(patch)


def load_lexicon(lines: DataFrame, file: str = MAIN_LEXICON_FILE) -> DataFrame:
    """Typed lexicon rows of ``file``, after validating every line of it."""
    return check_lexicon(lines, file)[0]
