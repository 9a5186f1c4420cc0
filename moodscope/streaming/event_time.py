"""Sentiment by event-time windows of post time, with a watermark.

Unlike the per-micro-batch jobs, this one keeps state: token scores are
summed per one-minute window of the post's own time.  A late post still
updates its window while the window is within the watermark delay of the
newest post time seen; once the watermark passes the window end the window
is final and later posts for it are dropped.  Every micro-batch stores the
windows it changed, and the latest row of a window is its result, so the newest
windows can be read before they are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.operators.posts import ENGLISH, filter_language
from moodscope.operators.sentiment import explode_tokens, match_tokens
from moodscope.sources.feed import only_topic, parse_posts
from moodscope.streaming.batches import read_run_files, replace_batch_files, run_id_for, with_trigger


def post_times(messages: DataFrame, topic: str = "tweets") -> DataFrame:
    """English posts of the stream with ``post_time`` from the post's epoch milliseconds."""
    parsed = parse_posts(only_topic(messages, topic))
    flat = parsed.select(
        F.timestamp_millis(F.col("post").getField("timestamp_ms").try_cast("long")).alias("post_time"),
        F.col("post").getField("id").alias("tweet_id"),
        F.col("post").getField("lang").alias("lang"),
        F.col("post").getField("text").alias("text"),
    )
    return filter_language(flat, ENGLISH).where(F.col("post_time").isNotNull() & F.col("tweet_id").isNotNull())


def windowed_sentiment(posts: DataFrame, scores: DataFrame, window: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Per event-time window: posts, token occurrences, matches and mean matched score."""
    words = explode_tokens(posts.withWatermark("post_time", delay), ["post_time", "tweet_id"])
    matched = match_tokens(words, scores)
    agg = matched.groupBy(F.window("post_time", window).alias("w")).agg(
        F.count("word").alias("tokens"),
        F.sum(F.coalesce("entries", F.lit(0))).cast("long").alias("matches"),
        F.sum("score_sum").alias("score_sum"),
        F.approx_count_distinct("tweet_id").alias("posts"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
        "tokens",
        "matches",
        F.try_divide("score_sum", "matches").alias("mean_sentiment"),
    )


def start_event_time_sentiment(
    messages: DataFrame,
    scores: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "1 minute",
    delay: str = "10 minutes",
    available_now: bool = False,
) -> tuple[StreamingQuery, str]:
    """Store the windows that each micro-batch changed under ``output``; returns the query and its run id."""
    run_id = run_id_for(checkpoint)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        replace_batch_files(changed, output, run_id, batch_id)

    out = windowed_sentiment(post_times(messages), scores, window, delay)
    writer = out.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, 60, available_now).start(), run_id


WINDOW_COLUMNS = {
    "window_end": "timestamp",
    "posts": "long",
    "tokens": "long",
    "matches": "long",
    "mean_sentiment": "double",
}


def read_windows(spark: SparkSession, output: str, run_id: str) -> DataFrame:
    """The latest row of every window of one run."""
    columns = ", ".join(f"{name} {kind}" for name, kind in {"window_start": "timestamp", **WINDOW_COLUMNS}.items())
    stored = read_run_files(spark, output, run_id, columns)
    latest = stored.groupBy("window_start").agg(F.max_by(F.struct(*WINDOW_COLUMNS), "batch_id").alias("latest"))
    return latest.select("window_start", "latest.*")

