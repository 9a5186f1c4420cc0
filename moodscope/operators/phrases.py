"""Posts that mention phrases of a long track list.

Every run of up to ``MOST_TOKENS`` tokens of a post is looked up in the list by one
join, so the cost of a post depends on its length and not on the number of phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.text import tokens
from moodscope.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

MOST_TOKENS = 4


def spoken_tokens(text: str) -> Column:
    """The cleaned tokens of a text, without the empty ones."""
    return F.filter(tokens(text), lambda t: t != "")


def track_list(lines: DataFrame, text: str = "value", most: int = MOST_TOKENS) -> DataFrame:
    """The distinct phrases (``phrase``) of lines with one to ``most`` tokens, joined by single spaces."""
    # Longer lines can't be left out by their length: a word may hold no token.
    words = lines.select(F.explode(F.array(spoken_tokens(text))).alias("words"))
    return words.where(F.size("words").between(1, most)).select(F.array_join("words", " ").alias("phrase")).distinct()


def token_runs(posts: DataFrame, keep: str, text: str = "text", most: int = MOST_TOKENS) -> DataFrame:
    """Per row of ``posts``, its distinct runs of up to ``most`` tokens (``phrase``), each with the column ``keep``."""
    # The tokens come out of a one-element generator, so that they are made once per post and not once per run.
    words = posts.select(keep, F.explode(F.array(spoken_tokens(text))).alias("words"))

    def runs(size: int) -> Column:
        # Of the last words, only as many as there are: a shorter run is looked up as what it is.
        return F.transform("words", lambda _, i: F.array_join(F.slice("words", i + 1, F.lit(size)), " "))

    every_run = F.array_distinct(F.concat(*[runs(size) for size in range(1, most + 1)]))
    return words.select(keep, F.explode(every_run).alias("phrase"))


def mentions(
    posts: DataFrame, phrases: DataFrame, text: str = "text", most: int = MOST_TOKENS, known_rows: int | None = None
) -> DataFrame:
    """The distinct (tweet_id, phrase) pairs of posts whose own tokens hold the phrase, side by side and in order.

    ``known_rows`` is the number of phrases when already known; otherwise they are counted.
    """
    said = token_runs(posts, "tweet_id", text, most)
    return said.join(broadcast_if_small(phrases, MAX_BROADCAST_ROWS, known_rows), "phrase", "left_semi").select("tweet_id", "phrase").distinct()


def mention_totals(posts: DataFrame, phrases: DataFrame, values: DataFrame, text: str = "text", most: int = MOST_TOKENS) -> DataFrame:
    """Per phrase that posts mention: how many ids do (``posts``), how many of these have a value (``valued``), and its mean (``mean``).

    ``values`` has one row (tweet_id, value) per id at most; null ids are left out.  An id with a single
    row can't mention a phrase twice, so its mentions are summed up where they are found.  Only ids
    with several rows have their pairs of id and phrase compared across the cluster.
    """
    rows = posts.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = rows.join(values.select("tweet_id", "value"), "tweet_id", "left")
    said = token_runs(posts.join(ids.where("rows = 1"), "tweet_id"), "value", text, most)
    # A list too long to be sent to every machine is compared with the sums instead of every run.
    listed = phrases.count()
    short = listed <= MAX_BROADCAST_ROWS
    if short:
        said = said.join(F.broadcast(phrases), "phrase", "left_semi")
    several = ids.where("rows > 1").select("tweet_id", "value")
    pairs = mentions(posts.join(several, "tweet_id", "left_semi"), phrases, text, most, listed).join(several, "tweet_id")
    totals = said.select("phrase", "value").unionByName(pairs.select("phrase", "value")).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("posts"), F.count("value").alias("valued"), F.avg("value").alias("mean")
    )
    return totals if short else totals.join(phrases, "phrase", "left_semi")
