"""Streaming word counts, line echo and line filters.

Each micro-batch is cut into fixed-length buckets of a time column (message
time for a log topic, file modification time for landing files), which makes
replays repeatable: every line belongs to the bucket of its own timestamp.
Counts are computed inside each micro-batch and never carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscope.functions.time import tumbling_start
from moodscope.operators.counts import lines_containing, word_counts
from moodscope.sinks.preview import preview_per_group
from moodscope.sources.feed import decode_lines, only_topic
from moodscope.streaming.batches import replace_batch_files, run_id_for, with_trigger


def bucketed(lines: DataFrame, time_col: str, seconds: int, value: str = "value") -> DataFrame:
    """Lines with ``batch_start``, the start of their ``seconds``-long bucket."""
    return lines.select(tumbling_start(F.col(time_col), seconds).alias("batch_start"), F.col(value).alias("value"))


def log_lines(messages: DataFrame, topic: str = "lines") -> DataFrame:
    """Decoded text lines of one log topic, with their message time."""
    return decode_lines(only_topic(messages, topic)).select("timestamp", F.col("line").alias("value"))


def _start_batch_job(
    source: DataFrame,
    per_batch,
    output: str,
    checkpoint: str,
    processing_seconds: int | None,
    available_now: bool,
    print_rows: int | None = None,
) -> tuple[StreamingQuery, str]:
    run_id = run_id_for(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        replace_batch_files(per_batch(batch), output, run_id, batch_id)
        if print_rows:
            print(f"-- batch {batch_id}")
            per_batch(batch).show(print_rows, truncate=False)

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_seconds, available_now).start(), run_id


def start_word_count(
    lines: DataFrame,
    time_col: str,
    output: str,
    checkpoint: str,
    seconds: int = 1,
    available_now: bool = False,
    print_rows: int | None = None,
) -> tuple[StreamingQuery, str]:
    """Word frequencies per ``seconds``-long bucket, counted afresh in every batch.

    Results land under ``output`` as (batch_start, word, count) partitioned by
    run and micro-batch; ``print_rows`` also prints that many of each batch's
    counts, unordered.
    """
    source = bucketed(lines, time_col, seconds)
    return _start_batch_job(
        source,
        lambda b: word_counts(b, keys=["batch_start"]),
        output,
        checkpoint,
        seconds,
        available_now,
        print_rows,
    )


def start_line_echo(
    lines: DataFrame,
    time_col: str,
    output: str,
    checkpoint: str,
    seconds: int = 8,
    rows: int = 10,
    available_now: bool = False,
    print_rows: int | None = None,
) -> tuple[StreamingQuery, str]:
    """At most ``rows`` lines of every ``seconds``-long bucket, which ones open;
    ``print_rows`` also prints them as each batch completes."""
    source = bucketed(lines, time_col, seconds)
    return _start_batch_job(
        source,
        lambda b: preview_per_group(b, ["batch_start"], rows),
        output,
        checkpoint,
        seconds,
        available_now,
        print_rows,
    )


def start_lines_containing(
    lines: DataFrame,
    needle: str,
    time_col: str,
    output: str,
    checkpoint: str,
    seconds: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Lines containing ``needle``, appended to a Parquet file sink as they arrive.

    The file sink's commit log makes the output exactly-once across restarts.
    """
    matched = lines_containing(lines, needle).select(
        tumbling_start(F.col(time_col), seconds).alias("batch_start"), "path", "line_no", "value"
    )
    writer = matched.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return with_trigger(writer, seconds, available_now).start()


def start_line_copy(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land every streamed line, unchanged, in a Parquet file sink (exactly once)."""
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return with_trigger(writer, None, available_now).start()


def read_file_sink(spark: SparkSession, output: str) -> DataFrame:
    """Committed rows of a file sink (files of failed batches are ignored)."""
    return spark.read.parquet(output)
