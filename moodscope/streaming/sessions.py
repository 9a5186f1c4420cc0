"""Sentiment by sessions of activity per author.

A session holds an author's posts by message time, each at most half an hour
after the one before.  A late post joins by its own time and may turn two sessions
into one, at any time, so no session is ever final and no watermark applies.
Each micro-batch therefore stores one narrow row per message, its score included, and
sessions are put together when they are read.  Resent messages are recognised by a
128-bit fingerprint, however far apart they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.functions.time import tumbling_start
from moodscope.operators.feed import parsed_posts
from moodscope.operators.posts import filter_language
from moodscope.operators.sentiment import post_stats
from moodscope.sources.feed import only_topic
from moodscope.streaming.batches import read_run_files, replace_batch_files, run_id_for, with_trigger

MESSAGE = ["sent_a", "sent_b"]
STORED = "sent_a long, sent_b long, user_id long, timestamp timestamp, matched_words long, score_sum double"
GAP_SECONDS = 1800


def score_messages(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per distinct message, with its author, time, matches and sum of matched scores."""
    once = posts.dropDuplicates(MESSAGE)
    stats = post_stats(once, scores, keys=[*MESSAGE, "user_id", "timestamp"])
    return stats.select(*MESSAGE, "user_id", "timestamp", "matched_words", "score_sum")


def start_author_posts(
    messages: DataFrame, scores: DataFrame, output: str, checkpoint: str, topic: str = "tweets", available_now: bool = False
) -> tuple[StreamingQuery, str]:
    """Store the scored English posts of known authors under ``output``; returns the query and its run id.

    ``scores`` is the lexicon from :func:`~moodscope.operators.sentiment.lexicon_scores`.
    """
    # The hash skips nulls, so a null key is told apart from an empty one by its own flag.
    sent = [F.xxhash64(F.lit(n), F.col("key").isNull(), "key", "value", "timestamp").alias(c) for n, c in enumerate(MESSAGE)]
    fingerprinted = only_topic(messages, topic).select("*", *sent)
    flat = filter_language(parsed_posts(fingerprinted, *MESSAGE, "timestamp"))
    known = flat.where(F.col("tweet_id").isNotNull() & F.col("user_id").isNotNull())
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_batch_files(score_messages(batch, scores), output, run_id, batch_id)

    columns = [*MESSAGE, "timestamp", "tweet_id", "user_id", "text"]
    writer = known.select(*columns).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, 60, available_now).start(), run_id


def sessions(scored: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of the stored messages, one row per author and session.

    Messages in one fixed slot of ``gap_seconds`` are always in the same session.  They are
    summed per slot first, so even a very active author has few rows to put in order.
    """
    once = scored.groupBy(*MESSAGE).agg(*[F.first(c).alias(c) for c in ("user_id", "timestamp", "matched_words", "score_sum")])
    slots = once.groupBy("user_id", tumbling_start(F.col("timestamp"), gap_seconds).alias("slot")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("matched_words").alias("matched_words"),
        F.sum("score_sum").alias("score_sum"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("posts").alias("posts"),
        F.sum("matched_words").alias("matched_words"),
        F.try_divide(F.sum("score_sum"), F.sum("matched_words")).alias("sentiment_value"),
    ).drop("session")


def read_sessions(spark: SparkSession, output: str, run_id: str) -> DataFrame:
    """The sessions of one run as they stand now."""
    return sessions(read_run_files(spark, output, run_id, STORED))
