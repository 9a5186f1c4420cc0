"""A text archive of the post topic: one JSON object per line, by day.

Messages that hold no JSON object are kept apart in the same write, as base64
of their raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.post_json import with_post
from moodscope.functions.text import decode_utf8
from moodscope.functions.time import utc_date
from moodscope.operators.posts import flat_post_columns


def write_archive(messages: DataFrame, folder: str) -> None:
    """File log messages under ``folder``; copies equal in key, value and timestamp are filed once.

    Posts and notices go to ``kind=object``, the rest to ``kind=unparseable``.
    A line break can only stand between the members of an object, so there it
    becomes a space.
    """
    sent = messages.select("key", "value", "timestamp").distinct()
    whole = F.col("post").isNotNull()
    lines = with_post(sent, decode_utf8("value")).select(
        F.when(whole, F.regexp_replace(decode_utf8("value"), r"[\r\n]", " ")).otherwise(F.base64("value")).alias("value"),
        F.when(whole, "object").otherwise("unparseable").alias("kind"),
        utc_date(F.col("timestamp")).alias("day"),
    )
    lines.write.partitionBy("kind", "day").option("lineSep", "\n").text(folder)


def archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The archived objects as lines of JSON: (day, value)."""
    stored = spark.read.schema("value string, kind string, day date").option("lineSep", "\n").text(folder)
    return stored.where(F.col("kind") == "object").select("day", "value")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived objects: their day, the id they ask to delete, and the flat post columns."""
    post = F.col("post")
    parsed = with_post(archived_lines(spark, folder), F.col("value"))
    return parsed.select("day", post["delete"]["status"]["id"].alias("deleted_id"), *flat_post_columns(post))
