"""Streaming jobs replayed over archived inputs.

Each job reads a table of ``tables_dir`` as a file stream (the archived log
or the landed text lines), runs the streaming job to completion with an
available-now trigger and a fresh checkpoint under the session's checkpoint
folder, and returns what the job stored for that run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.geo import region as preset_region
from moodscope.operators.sentiment import lexicon_scores
from moodscope.plans import table_path
from moodscope.schemas import POSTS_OUTPUT_COLUMNS, SENTIMENT_OUTPUT_COLUMNS
from moodscope.session import fresh_folder, is_folder, warehouse_root
from moodscope.sinks.preview import preview_per_group
from moodscope.sinks.tables import ResultTables, read_run
from moodscope.sources.feed import stream_log_files
from moodscope.sources.lexicon import check_lexicon, read_lexicon_lines
from moodscope.sources.text_lines import stream_text_line_files
from moodscope.streaming.batches import read_run_files, run_until_done
from moodscope.streaming.counts import (
    log_lines,
    read_file_sink,
    start_line_copy,
    start_line_echo,
    start_lines_containing,
    start_word_count,
)
from moodscope.streaming.event_time import read_windows, start_event_time_sentiment
from moodscope.streaming.hashtags import read_trending, start_hashtag_uses
from moodscope.streaming.sentiment import SentimentStream, read_sentiment, start_region_batch_counts, start_sentiment_stream
from moodscope.streaming.sessions import read_sessions, start_author_posts

DEFAULT_KEYWORDS = ("the", "happy", "mood")
# Files that a replay reads in one micro-batch, which bounds what it holds at once.
FILES_PER_BATCH = 1000


def _replay_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file filter that stream the table ``name``: its own folder
    of part files, or the single file of that name in ``tables_dir``."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return path, "*.parquet"
    return tables_dir.rstrip("/"), f"{name}.parquet"


def log_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """The archived log table replayed as a file stream, so many files per micro-batch, or all in one."""
    folder, glob = _replay_source(spark, tables_dir, "feed_messages")
    return stream_log_files(spark, folder, file_glob=glob, max_files_per_trigger=files_per_batch)


def line_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landed text-line table replayed as a file stream, so many files per micro-batch."""
    folder, glob = _replay_source(spark, tables_dir, "text_lines")
    return stream_text_line_files(spark, folder, file_glob=glob, max_files_per_trigger=files_per_batch)


def streaming_tables(spark: SparkSession) -> ResultTables:
    """The streaming result tables, stored in the session's warehouse folder."""
    return ResultTables("streaming", root=warehouse_root(spark))


def run_sentiment_stream(
    spark: SparkSession,
    tables_dir: str,
    settings: SentimentStream,
    tables: ResultTables | None = None,
    checkpoint: str | None = None,
) -> tuple[ResultTables, str]:
    """Replay the post topic through the streaming sentiment job; returns the tables and run id.

    The stream gets a new checkpoint unless one is given.
    """
    preset_region(settings.region)
    tables = tables or streaming_tables(spark)
    lines = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))
    query, run_id = start_sentiment_stream(
        spark,
        log_stream(spark, tables_dir),
        lines,
        checkpoint or fresh_folder(spark, "streams"),
        tables,
        settings,
        available_now=True,
    )
    run_until_done(query)
    return tables, run_id


def stream_sentiment_job(spark: SparkSession, tables_dir: str, region: str = "UK") -> DataFrame:
    """Per 25-second batch, sentiment of English posts in ``region``, as stored by the stream."""
    tables, run_id = run_sentiment_stream(spark, tables_dir, SentimentStream(region=region))
    return read_sentiment(spark, tables, run_id).select("batch_start", *SENTIMENT_OUTPUT_COLUMNS)


def stream_sentiment_once(spark: SparkSession, tables_dir: str, region: str = "world", resend_seconds: int = 3600) -> DataFrame:
    """The streaming sentiment job with messages that the feed delivers again within an hour scored once."""
    settings = SentimentStream(region=region, resend_seconds=resend_seconds)
    tables, run_id = run_sentiment_stream(spark, tables_dir, settings)
    return read_sentiment(spark, tables, run_id).select("batch_start", *SENTIMENT_OUTPUT_COLUMNS)


def stream_located_posts(spark: SparkSession, tables_dir: str, region: str = "UK") -> DataFrame:
    """Per 25-second batch, the located posts the stream kept, as stored."""
    tables, run_id = run_sentiment_stream(spark, tables_dir, SentimentStream(region=region))
    return read_run(spark, tables.posts, run_id).select("batch_start", *POSTS_OUTPUT_COLUMNS)


def stream_keyword_sentiment(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS, region: str = "world"
) -> DataFrame:
    """Streaming sentiment of posts mentioning a tracked keyword."""
    settings = SentimentStream(region=region, keywords=tuple(keywords))
    tables, run_id = run_sentiment_stream(spark, tables_dir, settings)
    return read_sentiment(spark, tables, run_id).select("batch_start", *SENTIMENT_OUTPUT_COLUMNS)


def batch_post_counts(spark: SparkSession, tables: ResultTables, run_id: str) -> DataFrame:
    """Kept posts per batch of one stream run."""
    return read_run(spark, tables.posts, run_id).groupBy("batch_start").agg(F.count(F.lit(1)).alias("posts"))


def stream_batch_post_counts(spark: SparkSession, tables_dir: str, region: str = "UK") -> DataFrame:
    """Posts passing the stream's language and region filters, per batch."""
    tables, run_id = run_sentiment_stream(spark, tables_dir, SentimentStream(region=region))
    return batch_post_counts(spark, tables, run_id)


def stream_batch_summary(spark: SparkSession, tables_dir: str, region: str = "UK") -> DataFrame:
    """Per batch: posts kept, posts scored, their mean sentiment and matches."""
    tables, run_id = run_sentiment_stream(spark, tables_dir, SentimentStream(region=region))
    kept = batch_post_counts(spark, tables, run_id)
    scored = (
        read_sentiment(spark, tables, run_id)
        .groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("scored_posts"),
            F.avg("sentiment_value").alias("mean_sentiment"),
            F.sum("matched_words").alias("matches"),
        )
    )
    return kept.join(scored, "batch_start", "left").select(
        "batch_start",
        "posts",
        F.coalesce("scored_posts", F.lit(0)).cast("long").alias("scored_posts"),
        "mean_sentiment",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
    )


def stream_region_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept English posts per 25-second batch in each preset region, from one stream."""
    output = fresh_folder(spark, "outputs")
    query, run_id = start_region_batch_counts(
        log_stream(spark, tables_dir), output, fresh_folder(spark, "streams"), available_now=True
    )
    run_until_done(query)
    parts = read_run_files(spark, output, run_id, "batch_start timestamp, region string, posts long")
    return parts.groupBy("batch_start", "region").agg(F.sum("posts").alias("posts"))


def stream_event_time_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute windows of post time over the whole archive.

    A live stream leaves out posts that arrive over ten minutes late.  The archive's files are in no order of
    time, so it is read in one micro-batch, in which no post is late.
    """
    lines = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))
    scores = lexicon_scores(*check_lexicon(lines))
    output = fresh_folder(spark, "outputs")
    query, run_id = start_event_time_sentiment(
        log_stream(spark, tables_dir, files_per_batch=None), scores, output, fresh_folder(spark, "streams"), available_now=True
    )
    run_until_done(query)
    return read_windows(spark, output, run_id)


def stream_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags that most English posts used in each 24-hour window, one window per hour."""
    output = fresh_folder(spark, "outputs")
    query, run_id = start_hashtag_uses(log_stream(spark, tables_dir), output, fresh_folder(spark, "streams"), available_now=True)
    run_until_done(query)
    return read_trending(spark, output, run_id)


def stream_author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of activity per author, with posts at most 30 minutes apart, and the sentiment of each."""
    scores = lexicon_scores(*check_lexicon(read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))))
    output = fresh_folder(spark, "outputs")
    query, run_id = start_author_posts(
        log_stream(spark, tables_dir), scores, output, fresh_folder(spark, "streams"), available_now=True
    )
    run_until_done(query)
    return read_sessions(spark, output, run_id)


def _word_count_run(spark: SparkSession, lines: DataFrame, time_col: str) -> DataFrame:
    output = fresh_folder(spark, "outputs")
    query, run_id = start_word_count(lines, time_col, output, fresh_folder(spark, "streams"), available_now=True)
    run_until_done(query)
    parts = read_run_files(spark, output, run_id, "batch_start timestamp, word string, count long")
    return parts.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def stream_kafka_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of the line topic, counted afresh per one-second batch."""
    return _word_count_run(spark, log_lines(log_stream(spark, tables_dir)), "timestamp")


def stream_file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of landing text lines, counted afresh per one-second batch."""
    return _word_count_run(spark, line_stream(spark, tables_dir), "modified_at")


def stream_batch_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """At most ``rows`` word counts of every batch of the line-topic word count."""
    return preview_per_group(stream_kafka_word_count(spark, tables_dir), ["batch_start"], rows)


def stream_line_echo(spark: SparkSession, tables_dir: str, rows: int = 10, seconds: int = 8) -> DataFrame:
    """At most ``rows`` landing lines of every ``seconds``-long batch."""
    output = fresh_folder(spark, "outputs")
    query, run_id = start_line_echo(
        line_stream(spark, tables_dir), "modified_at", output, fresh_folder(spark, "streams"),
        seconds=seconds, rows=rows, available_now=True,
    )
    run_until_done(query)
    shown = read_run_files(spark, output, run_id, "batch_start timestamp, value string").select("batch_start", "value")
    return preview_per_group(shown, ["batch_start"], rows)


def stream_lines_containing(spark: SparkSession, tables_dir: str, needle: str = "the") -> DataFrame:
    """Landing lines containing ``needle``, as appended by the file sink."""
    output = fresh_folder(spark, "outputs")
    query = start_lines_containing(
        line_stream(spark, tables_dir), needle, "modified_at", output, fresh_folder(spark, "streams"),
        available_now=True,
    )
    run_until_done(query)
    return read_file_sink(spark, output).select("batch_start", "path", "line_no", "value")


def stream_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line exactly once, as landed by the file sink."""
    output = fresh_folder(spark, "outputs")
    query = start_line_copy(
        line_stream(spark, tables_dir).select("path", "line_no", "value"),
        output,
        fresh_folder(spark, "streams"),
        available_now=True,
    )
    run_until_done(query)
    return read_file_sink(spark, output).select("path", "line_no", "value")
