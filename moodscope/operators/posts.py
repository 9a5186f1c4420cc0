"""Language filter, flattening of nested posts and location resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.geo import place_corner, point_latitude, point_longitude
from moodscope.functions.text import tokens
from moodscope.schemas import POSTS_OUTPUT_COLUMNS

ENGLISH = "en"


def filter_language(posts: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Rows whose ``lang`` equals ``lang`` exactly: case and spaces count."""
    return posts.where(F.col("lang") == F.lit(lang))


def flat_post_columns(post: Column | None = None) -> list[Column]:
    """The nine flat post columns from a nested post (top level when ``post`` is None)."""

    def field(name: str) -> Column:
        return F.col(name) if post is None else post.getField(name)

    point = field("coordinates").getField("coordinates")
    corner = place_corner(field("place").getField("bounding_box").getField("coordinates"))
    return [
        field("id").alias("tweet_id"),
        field("lang").alias("lang"),
        field("user").getField("id").alias("user_id"),
        field("user").getField("name").alias("user_name"),
        point_latitude(corner).alias("bb_latitude"),
        point_latitude(point).alias("gl_latitude"),
        point_longitude(corner).alias("bb_longitude"),
        point_longitude(point).alias("gl_longitude"),
        field("text").alias("text"),
    ]


def flatten_posts(posts: DataFrame, *keep: str) -> DataFrame:
    """Nested posts as the nine flat columns, plus the columns named in ``keep``."""
    return posts.select(*keep, *flat_post_columns())


def locate(flat: DataFrame, *keep: str) -> DataFrame:
    """Posts output: the exact point, falling back to the place corner per axis."""
    return flat.select(
        *keep,
        "tweet_id",
        "lang",
        "user_id",
        "user_name",
        F.coalesce("gl_latitude", "bb_latitude").alias("latitude"),
        F.coalesce("gl_longitude", "bb_longitude").alias("longitude"),
        "text",
    )


def located_posts(posts: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Posts of one language with one resolved location each (the posts output)."""
    return locate(flatten_posts(filter_language(posts, lang))).select(*POSTS_OUTPUT_COLUMNS)


def filter_keywords(posts_df: DataFrame, keywords: Sequence[str], text: str = "text") -> DataFrame:
    """Rows of ``posts_df`` whose own text has a token equal to a keyword.

    Keywords are compared as given, so upper-case keywords never match.
    """
    keywords = list(keywords)
    if not keywords:
        return posts_df
    wanted = F.array(*[F.lit(k) for k in keywords])
    return posts_df.where(F.exists(tokens(text), lambda t: F.array_contains(wanted, t)))
