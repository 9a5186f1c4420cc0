"""Streaming sentiment: the batch scoring applied to each micro-batch of a post feed.

Posts arrive as messages of a log topic, or as nested post files landing in
a folder.  The stream keeps English posts whose
resolved location lies in a preset region (and, optionally, that mention a
tracked keyword), assigns each post to the fixed-length batch of its message
time (post time for post files), and in every micro-batch appends the located posts and then
the sentiment rows of that batch.  Each batch is scored on its own: an id
resent within a batch pools its tokens, an id in two batches gives two rows.
With ``resend_seconds`` set, a message that the feed delivers again within that
time counts once, in whichever micro-batch it comes back.

The lexicon is validated, reduced and cached once for the life of the stream
and joined by broadcast in every micro-batch.  The posts are counted while they
are written, and scored as they are stored, so each message is parsed once and
nothing is cached.  Empty micro-batches write
nothing.  Writes replace the batch's own partitions, so a batch
replayed after a failure (even one that stopped between the two writes)
leaves exactly one copy of its rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.functions.geo import region as preset_region
from moodscope.functions.time import tumbling_start
from moodscope.operators.feed import parsed_posts
from moodscope.operators.geofence import in_box, tag_regions
from moodscope.operators.joins import broadcast_if_small
from moodscope.operators.posts import ENGLISH, filter_keywords, filter_language, flatten_posts, locate
from moodscope.operators.sentiment import finish_scores, post_stats, reduce_lexicon, with_ratios
from moodscope.sinks.compaction import merged_through
from moodscope.sinks.tables import (
    ResultTables,
    create_result_tables,
    read_batch,
    read_run,
    replace_batch_posts,
    replace_batch_sentiment,
)
from moodscope.sources.feed import only_topic
from moodscope.sources.lexicon import MAIN_LEXICON_FILE, check_lexicon
from moodscope.streaming.batches import replace_batch_files, run_id_for, with_trigger

log = logging.getLogger(__name__)


@dataclass
class SentimentStream:
    """Settings of a streaming sentiment job."""

    region: str = "UK"
    batch_seconds: int = 25
    topic: str = "tweets"
    keywords: Sequence[str] = field(default_factory=tuple)
    lang: str = ENGLISH
    lexicon_file: str = MAIN_LEXICON_FILE
    # Seconds from one micro-batch to the next; as long as a batch if None.
    every_seconds: int | None = None
    # Seconds for which a post is remembered, so that it isn't scored again when it is resent; all count if None.
    resend_seconds: int | None = None


def timed_flat_posts(stream: DataFrame, topic: str) -> DataFrame:
    """Flat posts with the ``timestamp`` that places them in a batch.

    ``stream`` is either log records (the post JSON in ``value``, message time
    in ``timestamp``) or nested posts such as JSON post files, whose post time
    ``created_at`` is used.
    """
    if "value" in stream.columns:
        return parsed_posts(only_topic(stream, topic), "timestamp")
    return flatten_posts(stream, "created_at").withColumnRenamed("created_at", "timestamp")


def kept_posts(messages: DataFrame, settings: SentimentStream) -> DataFrame:
    """Located posts of the stream that pass the language, region and keyword
    filters, with ``batch_start``, the start of their message-time batch."""
    box = preset_region(settings.region)
    flat = timed_flat_posts(messages, settings.topic)
    located = locate(filter_language(flat, settings.lang), "timestamp")
    kept = in_box(located, box)
    if settings.keywords:
        kept = filter_keywords(kept, settings.keywords)
    return kept.select(
        tumbling_start(F.col("timestamp"), settings.batch_seconds).alias("batch_start"),
        "tweet_id",
        "lang",
        "user_id",
        "user_name",
        "latitude",
        "longitude",
        "text",
    )


def without_resends(posts: DataFrame, seconds: int) -> DataFrame:
    """Posts of a stream that didn't already arrive within the last ``seconds``, equal in every column.

    An id that comes back with other text, author or batch is a post of its own.
    What counts is the time of arrival: a resent message carries its old message
    time, and by that clock late posts would be dropped.  Spark keeps the time of
    each micro-batch in the checkpoint, so a batch replayed after a failure
    decides as it did at first.  The state holds an id and a fingerprint for every
    kept post of that time, spread over the tasks by both.
    """
    marked = posts.withColumn("mark", F.xxhash64(*posts.columns)).withColumn("arrived", F.current_timestamp())
    first = marked.withWatermark("arrived", f"{int(seconds)} seconds").dropDuplicatesWithinWatermark(["tweet_id", "mark"])
    return first.select(*posts.columns)


def start_region_batch_counts(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    batch_seconds: int = 25,
    topic: str = "tweets",
    available_now: bool = False,
) -> tuple[StreamingQuery, str]:
    """Kept English posts per batch and preset region, all regions in one stream.

    Each micro-batch tags every located post with the regions containing it
    and counts per (batch_start, region); the counts land under ``output``
    partitioned by run and micro-batch, replaced on replay.
    """
    flat = timed_flat_posts(messages, topic)
    located = locate(filter_language(flat), "timestamp").select(
        tumbling_start(F.col("timestamp"), batch_seconds).alias("batch_start"), "latitude", "longitude"
    )
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = tag_regions(batch).groupBy("batch_start", "region").agg(F.count(F.lit(1)).alias("posts"))
        replace_batch_files(counts, output, run_id, batch_id)

    writer = located.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, batch_seconds, available_now).start(), run_id


def score_batch(batch: DataFrame, scores: DataFrame) -> DataFrame:
    """What one micro-batch adds to the sentiment of each (batch_start, tweet_id).

    Posts without a match are kept with no sentiment value: their words count
    if another micro-batch holds more of the same window and id.
    """
    stats = post_stats(batch.select("batch_start", "tweet_id", "text"), scores, keys=["batch_start"])
    return with_ratios(stats, ["batch_start"])


def read_sentiment(spark: SparkSession, tables: ResultTables, run_id: str) -> DataFrame:
    """Sentiment rows of one run, one per (batch_start, tweet_id), however its micro-batches cut the windows."""
    parts = read_run(spark, tables.sentiment, run_id)
    score = F.sum(F.col("sentiment_value") * F.col("matched_words"))
    merged = parts.groupBy("batch_start", "tweet_id").agg(
        score.alias("score_sum"), F.sum("matched_words").alias("matched_words"), F.sum("tweet_words").alias("tweet_words")
    )
    return finish_scores(merged, ["batch_start"])


def start_sentiment_stream(
    spark: SparkSession,
    messages: DataFrame,
    lexicon_lines: DataFrame,
    checkpoint: str,
    tables: ResultTables | None = None,
    settings: SentimentStream | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    before: Callable[[str, int], None] | None = None,
) -> tuple[StreamingQuery, str]:
    """Start the job on the streaming frame ``messages``; returns the query and its run id.

    ``messages`` holds log records or nested posts (see :func:`timed_flat_posts`).

    The region is checked and the lexicon validated before the stream starts,
    so a bad region or lexicon line fails at once.

    ``before`` is called in every micro-batch with the next step (``posts``,
    ``sentiment`` or, with both written, ``end``) and the batch's number; an error
    that it raises stops the stream there.
    """
    settings = settings or SentimentStream()
    tables = tables or ResultTables("streaming")
    preset_region(settings.region)
    lexicon, lines = check_lexicon(lexicon_lines, settings.lexicon_file)
    scores = broadcast_if_small(reduce_lexicon(lexicon), known_rows=lines)
    create_result_tables(spark, tables)
    run_id = run_id_for(checkpoint)

    # A replay of a batch whose rows have been merged since has nothing to add.
    merged = merged_through(spark, tables.posts, run_id)
    reached = before or (lambda *_: None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= merged:
            return
        reached("posts", batch_id)
        kept = replace_batch_posts(tables, batch, run_id, batch_id)
        log.info("run %s batch %d: %d posts kept", run_id, batch_id, kept)
        if kept:
            reached("sentiment", batch_id)
            stored = read_batch(batch.sparkSession, tables.posts, run_id, batch_id)
            replace_batch_sentiment(tables, score_batch(stored, scores), run_id, batch_id)
        reached("end", batch_id)

    posts = kept_posts(messages, settings)
    if settings.resend_seconds:
        posts = without_resends(posts, settings.resend_seconds)
    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = with_trigger(writer, settings.every_seconds or settings.batch_seconds, available_now)
    return writer.start(), run_id
