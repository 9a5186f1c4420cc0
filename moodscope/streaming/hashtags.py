"""Trending hashtags of a post feed in sliding windows.

Each micro-batch stores which post used which hashtag in which hour.  Windows
are put together when the result is read, so a post counts in every window that
holds its message time, however late it arrives, and a resent post counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.functions.text import hashtags
from moodscope.operators.posts import filter_language
from moodscope.streaming.batches import read_run_files, replace_batch_files, run_id_for, with_trigger
from moodscope.streaming.sentiment import timed_flat_posts

HOUR_MICROS = 3_600_000_000


def start_hashtag_uses(
    messages: DataFrame, output: str, checkpoint: str, topic: str = "tweets", available_now: bool = False
) -> tuple[StreamingQuery, str]:
    """Store the hashtags of English posts by hour under ``output``; returns the query and its run id."""
    posts = filter_language(timed_flat_posts(messages, topic)).where(F.col("tweet_id").isNotNull())
    uses = posts.select(
        F.floor(F.unix_micros("timestamp") / HOUR_MICROS).alias("hour"), "tweet_id", F.explode(hashtags("text")).alias("hashtag")
    )
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_batch_files(batch.distinct(), output, run_id, batch_id)

    writer = uses.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, 60, available_now).start(), run_id


def read_trending(spark: SparkSession, output: str, run_id: str, n: int = 10, hours: int = 24) -> DataFrame:
    """The ``n`` hashtags that most posts used in each window of ``hours`` hours, one window per hour.

    The windows that hold a use start in its hour or the ``hours`` - 1 before; of
    these, each use of a post counts only in those that hold no earlier use of it.
    Uses with the same span of windows are counted before the span is expanded.
    """
    uses = read_run_files(spark, output, run_id, "hour long, tweet_id long, hashtag string")
    same_post = Window.partitionBy("hashtag", "tweet_id").orderBy("hour")
    first = F.greatest(F.col("hour") - (hours - 1), F.lag("hour").over(same_post) + 1)
    spans = uses.select("hour", "tweet_id", "hashtag").distinct().select("hashtag", first.alias("first"), "hour")
    counted = spans.groupBy("hashtag", "first", "hour").agg(F.count(F.lit(1)).alias("posts"))
    windows = counted.select("hashtag", "posts", F.explode(F.sequence("first", "hour")).alias("start"))
    totals = windows.groupBy("start", "hashtag").agg(F.sum("posts").alias("posts"))
    order = Window.partitionBy("start").orderBy(F.col("posts").desc(), "hashtag")
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(F.timestamp_micros(F.col("start") * HOUR_MICROS).alias("window_start"), "rank", "hashtag", "posts")
