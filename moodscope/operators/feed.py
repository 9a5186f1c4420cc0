"""Turning log messages into posts, and setting aside those that cannot be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.operators.posts import flat_post_columns
from moodscope.sources.feed import parse_posts


def parsed_posts(messages: DataFrame, *keep: str) -> DataFrame:
    """One flat post row per message (all post fields null when unparseable),
    with the message columns named in ``keep`` first."""
    return parse_posts(messages).select(*keep, *flat_post_columns(F.col("post")))


def quarantine_reason(post: Column) -> Column:
    """Why a parsed message cannot become a post, or null when it can."""
    return (
        F.when(post.isNull(), F.lit("unparseable"))
        .when(post.getField("is_notice"), F.lit("delete"))
        .when(post.getField("id").isNull() | post.getField("lang").isNull(), F.lit("incomplete"))
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot become posts: all message columns plus ``reason``."""
    reasons = parse_posts(messages).select(*messages.columns, quarantine_reason(F.col("post")).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())
