"""Running the streaming jobs over weeks: restarts, merged files, corrected periods.

The first three jobs are drills as well as tools.  They stop a job at its worst
moments on purpose, take it up again on its checkpoint and return what is
stored in the end, which must be what one uninterrupted run stores.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.functions.time import utc
from moodscope.operators.sentiment import lexicon_scores
from moodscope.plans import table_path
from moodscope.plans.feed import POSTS_TOPIC, log
from moodscope.plans.scoring import merged_lexicon, own_tables
from moodscope.plans.streams import run_sentiment_stream, streaming_tables
from moodscope.schemas import SENTIMENT_OUTPUT_COLUMNS
from moodscope.session import file_sizes, fresh_folder
from moodscope.sinks.compaction import TARGET_BYTES, committed_batch, compact_run, correct_period
from moodscope.sinks.tables import ResultTables
from moodscope.sources import spread
from moodscope.sources.feed import between, missing_offsets, only_topic, stream_log_files
from moodscope.sources.lexicon import read_lexicon_lines
from moodscope.sources.text_lines import stream_text_line_files
from moodscope.streaming.batches import PlannedStop, run_until_done, run_until_stopped, stop_before
from moodscope.streaming.counts import read_file_sink, start_line_copy
from moodscope.streaming.sentiment import SentimentStream, kept_posts, read_sentiment, score_batch, start_sentiment_stream

BATCHES = 6
PERIOD = (dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 8))


def in_batches(spark: SparkSession, tables_dir: str, name: str, batches: int = BATCHES) -> tuple[str, int]:
    """A folder with the table's files, and how many of them make one of about ``batches`` micro-batches.

    A table of fewer files is dealt into as many first.
    """
    folder = table_path(tables_dir, name)
    files = len(file_sizes(spark, folder))
    if files < batches:
        dealt = fresh_folder(spark, "staged")
        spread(spark.read.parquet(folder), batches).write.parquet(dealt)
        folder, files = dealt, len(file_sizes(spark, dealt))
    return folder, math.ceil(files / batches)


def stream_sentiment_restart(
    spark: SparkSession, tables_dir: str, region: str = "UK", step: str = "sentiment", batch: int = 2
) -> DataFrame:
    """Sentiment rows of a stream that stopped before ``step`` of its micro-batch ``batch`` and was started again.

    Before the step ``sentiment``, the posts of the batch are stored and their scores are not.
    """
    folder, files = in_batches(spark, tables_dir, "feed_messages")
    checkpoint, tables = fresh_folder(spark, "streams"), streaming_tables(spark)
    lines = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))

    def start(before=None) -> tuple[StreamingQuery, str]:
        messages = stream_log_files(spark, folder, file_glob="*.parquet", max_files_per_trigger=files)
        settings = SentimentStream(region=region)
        return start_sentiment_stream(spark, messages, lines, checkpoint, tables, settings, available_now=True, before=before)

    run_until_stopped(start(stop_before(step, batch))[0])
    query, run_id = start()
    run_until_done(query)
    return read_sentiment(spark, tables, run_id).select("batch_start", *SENTIMENT_OUTPUT_COLUMNS)


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop a stream once it has run so many micro-batches, wherever the next one stands."""
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < batches):
        time.sleep(0.05)
    query.stop()


def stream_text_lines_restart(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Lines copied by a stream that was stopped after some micro-batches and started again."""
    folder, files = in_batches(spark, tables_dir, "text_lines")
    output, checkpoint = fresh_folder(spark, "outputs"), fresh_folder(spark, "streams")

    def start() -> StreamingQuery:
        lines = stream_text_line_files(spark, folder, file_glob="*.parquet", max_files_per_trigger=files)
        return start_line_copy(lines.select("path", "line_no", "value"), output, checkpoint, available_now=True)

    stop_after(start(), batches)
    run_until_done(start())
    return read_file_sink(spark, output).select("path", "line_no", "value")


class CompactedRun(NamedTuple):
    """A finished stream whose tables were merged on the way."""

    tables: ResultTables
    run_id: str
    checkpoint: str


def run_compacted_stream(
    spark: SparkSession, tables_dir: str, region: str = "world", target_bytes: int = TARGET_BYTES, tables: ResultTables | None = None
) -> CompactedRun:
    """Run the sentiment stream with its tables merged once on the way and once at the end.

    The first part of the stream ends with a micro-batch that is stored in full but not noted in the checkpoint,
    so that the resumed stream replays a batch whose rows are merged by then.  The first
    merge is stopped with both its old and new files in the posts table, and taken up by another.
    """
    folder, files = in_batches(spark, tables_dir, "feed_messages")
    checkpoint, tables = fresh_folder(spark, "streams"), tables or own_tables(spark, "streaming")
    lines = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))
    half = BATCHES // 2

    def start(before=None) -> tuple[StreamingQuery, str]:
        messages = stream_log_files(spark, folder, file_glob="*.parquet", max_files_per_trigger=files)
        settings = SentimentStream(region=region)
        return start_sentiment_stream(spark, messages, lines, checkpoint, tables, settings, available_now=True, before=before)

    query, run_id = start(stop_before("end", half))
    stopped = run_until_stopped(query)
    through = half if stopped else committed_batch(spark, checkpoint)

    def interrupt(table: str, step: str) -> None:
        if step == "retire":
            raise PlannedStop(f"stopped before {step!r} of {table}")

    try:
        compact_run(spark, tables, run_id, through, target_bytes, before=interrupt)
    except PlannedStop:
        compact_run(spark, tables, run_id, through, target_bytes)
    run_until_done(start()[0])
    compact_run(spark, tables, run_id, committed_batch(spark, checkpoint), target_bytes)
    return CompactedRun(tables, run_id, checkpoint)


def compact_stream_tables(spark: SparkSession, tables_dir: str, region: str = "world", target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The stored sentiment of a stream whose small files were merged while it went on."""
    run = run_compacted_stream(spark, tables_dir, region, target_bytes)
    return read_sentiment(spark, run.tables, run.run_id).select("batch_start", *SENTIMENT_OUTPUT_COLUMNS)


class Rescored(NamedTuple):
    """The corrected sentiment table, and the ranges of offsets that the replayed stretch of the topic lacks."""

    sentiment: DataFrame
    missing: DataFrame


def rescore_period(
    spark: SparkSession, tables_dir: str, tables: ResultTables, run_id: str, through: int, period: tuple[dt.datetime, dt.datetime]
) -> Rescored:
    """Score the posts of a period again, by the patched lexicon, and put the rows in the place of the stored ones.

    The period is two times in UTC on batch boundaries, the second exclusive.  ``through`` is
    the last finished micro-batch of the run.  The posts table stays as it is.
    """
    topic = only_topic(log(spark, tables_dir), POSTS_TOPIC)
    replayed = between(topic, *period)
    posts = kept_posts(replayed, SentimentStream(region="world"))
    rows = score_batch(posts, lexicon_scores(merged_lexicon(spark, tables_dir)))
    correct_period(spark, tables.sentiment, run_id, rows, *period, through=through)
    return Rescored(read_sentiment(spark, tables, run_id), missing_offsets(topic, replayed))


def stream_period_rescore(spark: SparkSession, tables_dir: str, period: tuple[dt.datetime, dt.datetime] = PERIOD) -> DataFrame:
    """The streaming sentiment table after a lexicon correction was applied to one period of it.

    The gaps in the replayed offsets, whose messages lost their scores, are stored in the table
    ``ademo_missing_offsets``.
    """
    checkpoint, tables = fresh_folder(spark, "streams"), own_tables(spark, "streaming")
    _, run_id = run_sentiment_stream(spark, tables_dir, SentimentStream(region="world"), tables, checkpoint)
    done = rescore_period(spark, tables_dir, tables, run_id, committed_batch(spark, checkpoint), period)
    done.missing.write.mode("append").format("orc").saveAsTable(f"{tables.database}.ademo_missing_offsets")
    start, end = map(utc, period)
    rescored = (F.col("batch_start") >= start) & (F.col("batch_start") < end)
    return done.sentiment.select("batch_start", *SENTIMENT_OUTPUT_COLUMNS, rescored.alias("rescored"))
