"""Lexicon sentiment scoring.

A post's score is the mean lexicon value over every token occurrence that
matches a lexicon key; ``tweet_words`` counts all its tokens, matched or not,
and ``confidency_value`` is the share of matches, which exceeds 1 when a key
occurs on several lexicon lines (each copy matches).  Rows sharing an id pool
their tokens; a null id is never scored, and a post with no match has no row.

Plan: the lexicon is reduced to one row per key (sum of its values and number
of entries), broadcast behind a size check, and left-joined to the exploded
tokens inside the scan stage.  One ``groupBy`` over the post key then yields
words, matches and the score sum, with partial aggregation before the shuffle,
so each post crosses the network as one pre-aggregated row.  Per-post
attributes that other reports need (authors, post time) are computed in the
same aggregation instead of by a second join on the post id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions.text import clean_token, split_words
from moodscope.operators.joins import broadcast_if_small
from moodscope.schemas import SENTIMENT_OUTPUT_COLUMNS


def reduce_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per lexicon key: ``dictionary``, ``score_sum`` (values widened to
    double) and ``entries`` (number of lines holding the key)."""
    return lexicon.groupBy("dictionary").agg(
        F.sum(F.col("sentiment_value").cast("double")).alias("score_sum"),
        F.count(F.lit(1)).alias("entries"),
    )


def lexicon_scores(lexicon: DataFrame, lines: int | None = None) -> DataFrame:
    """The reduced lexicon, hinted for broadcast when its size allows.

    ``lines``, the number of lexicon lines when already known, bounds the
    number of keys; otherwise the keys are counted.
    """
    return broadcast_if_small(reduce_lexicon(lexicon), known_rows=lines)


def explode_tokens(
    posts: DataFrame, keys: Sequence[str] = ("tweet_id",), carry: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """One row per token occurrence: ``keys``, ``carry`` columns, ``word`` and
    ``tagged`` (the raw word starts with ``#``).

    A row without tokens still yields one row with a null ``word``, so that
    row-level attributes in ``carry`` take part in later aggregates.  Words are
    cleaned after the explode, which keeps both in generated code.
    """
    pieces = posts.select(*keys, *carry, F.explode_outer(split_words(text)).alias("piece"))
    return pieces.select(*keys, *carry, clean_token("piece").alias("word"), F.startswith("piece", F.lit("#")).alias("tagged"))


def match_tokens(token_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Token rows left-joined to the reduced lexicon (:func:`lexicon_scores`);
    unmatched rows keep null scores."""
    return token_rows.join(scores, token_rows["word"] == scores["dictionary"], "left").drop("dictionary")


def post_stats(
    posts: DataFrame,
    scores: DataFrame,
    keys: Sequence[str] = (),
    carry: Mapping[str, Column] | None = None,
    carry_columns: Sequence[str] = (),
) -> DataFrame:
    """Per ``keys`` + non-null ``tweet_id``: ``tweet_words``, ``matched_words``
    and ``score_sum``, for every id with at least one row.

    ``carry`` maps output names to aggregate expressions over the post rows
    (for example the set of authors or the earliest post time); the columns
    they read are listed in ``carry_columns``.
    """
    group = [*keys, "tweet_id"]
    rows = explode_tokens(posts.where(F.col("tweet_id").isNotNull()), group, carry_columns)
    return token_stats(rows, scores, group, carry)


def token_stats(
    token_rows: DataFrame, scores: DataFrame, group: Sequence[str], carry: Mapping[str, Column] | None = None
) -> DataFrame:
    """Per ``group``: ``tweet_words``, ``matched_words``, ``score_sum`` and the ``carry`` aggregates of token rows."""
    return match_tokens(token_rows, scores).groupBy(*group).agg(
        F.count("word").alias("tweet_words"),
        F.sum(F.coalesce("entries", F.lit(0))).cast("long").alias("matched_words"),
        F.sum("score_sum").alias("score_sum"),
        *[expr.alias(name) for name, expr in (carry or {}).items()],
    )


def pooled_by_id(stats: DataFrame) -> DataFrame:
    """:func:`post_stats` rows of several keys per tweet id, each with the totals of the whole id."""
    whole_id = Window.partitionBy("tweet_id")
    totals = {name: F.sum(name).over(whole_id) for name in ("tweet_words", "matched_words", "score_sum")}
    return stats.withColumns(totals)


def finish_scores(stats: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Sentiment rows from :func:`post_stats`: only ids with at least one match."""
    return with_ratios(stats.where(F.col("matched_words") > 0), keys, carry)


def with_ratios(stats: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """The sentiment columns of :func:`post_stats` rows; null ratios where nothing is counted."""
    return stats.select(
        *keys,
        "tweet_id",
        F.try_divide("score_sum", "matched_words").alias("sentiment_value"),
        "matched_words",
        "tweet_words",
        F.try_divide("matched_words", "tweet_words").alias("confidency_value"),
        *carry,
    )


def score_posts(
    posts: DataFrame,
    scores: DataFrame,
    keys: Sequence[str] = (),
    carry: Mapping[str, Column] | None = None,
    carry_columns: Sequence[str] = (),
) -> DataFrame:
    """Sentiment rows of flat posts (``tweet_id``, ``text``), per ``keys`` + tweet id.

    ``scores`` is the output of :func:`lexicon_scores`.  ``keys`` are extra
    grouping columns (a micro-batch, a region, a map cell) that come first;
    ``carry`` adds per-post aggregates, over the ``carry_columns`` of the post
    rows, after the five sentiment columns.
    """
    carry = dict(carry or {})
    stats = post_stats(posts, scores, keys, carry, carry_columns)
    return finish_scores(stats, keys, list(carry))


def sentiment(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """The sentiment output: one row per scored tweet id, the five output columns."""
    return score_posts(posts, scores).select(*SENTIMENT_OUTPUT_COLUMNS)


def word_totals(posts: DataFrame) -> DataFrame:
    """Number of tokens per non-null tweet id, pooled over rows sharing it.

    Counted from array sizes, so no row per token is built.
    """
    return (
        posts.where(F.col("tweet_id").isNotNull())
        .select("tweet_id", F.size(split_words("text")).alias("n"))
        .where(F.col("n") > 0)
        .groupBy("tweet_id")
        .agg(F.sum("n").cast("long").alias("tweet_words"))
    )
