"""Message-log sources: a log topic consumed live, or its archived records.

Both give rows of ``(key, value, topic, partition, offset, timestamp,
timestampType)``.  Values are bytes; lines are decoded as UTF-8 with invalid
bytes replaced, and posts are parsed as JSON with an explicit schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions.post_json import with_post
from moodscope.functions.text import decode_utf8
from moodscope.functions.time import utc
from moodscope.schemas import LOG_MESSAGE
from moodscope.sources import spread


def read_log(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Archived log records stored as a columnar table."""
    return spread(spark.read.schema(LOG_MESSAGE).parquet(path), min_partitions)


def stream_log_files(
    spark: SparkSession,
    directory: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Log records landing as Parquet files in ``directory``, as a replayable stream."""
    reader = spark.readStream.schema(LOG_MESSAGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """One Kafka topic as a stream of log records (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def between(messages: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Messages sent from ``start`` until before ``end`` (naive UTC times).

    The bounds reach the reader of a columnar log, which skips row groups of other times.
    """
    return messages.where((F.col("timestamp") >= utc(start)) & (F.col("timestamp") < utc(end)))


def read_kafka_between(
    spark: SparkSession, bootstrap_servers: str, topic: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """The same stretch of a live Kafka topic, read once (needs the Kafka connector).

    The broker finds the first offset of either time in each partition, so nothing else is read.
    Messages that arrived late stand further on; the end is therefore only a bound on the message time.
    """
    millis = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingTimestamp", millis)
        .option("startingOffsetsByTimestampStrategy", "latest")
    )
    return between(reader.load(), start, end)


def missing_offsets(topic_messages: DataFrame, replayed: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Ranges of offsets that a topic lacks between the first and last replayed message of each partition.

    One row per gap: (partition, first_offset, last_offset).  Offsets are compared within blocks of ``block``
    offsets, and then the ends of neighbouring blocks, so that no task handles a whole partition.
    """
    ends = replayed.groupBy("partition").agg(F.min("offset").alias("lowest"), F.max("offset").alias("highest"))
    spanned = topic_messages.join(F.broadcast(ends), "partition").where(F.col("offset").between(F.col("lowest"), F.col("highest")))
    offsets = spanned.select("partition", F.floor(F.col("offset") / block).alias("block"), "offset")
    order = Window.partitionBy("partition", "block").orderBy("offset")
    steps = offsets.select("partition", F.lag("offset").over(order).alias("before"), F.col("offset").alias("after"))
    blocks = offsets.groupBy("partition", "block").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    order = Window.partitionBy("partition").orderBy("block")
    joints = blocks.select("partition", F.lag("high").over(order).alias("before"), F.col("low").alias("after"))
    gaps = steps.unionAll(joints).where(F.col("after") > F.col("before") + 1)
    return gaps.select("partition", (F.col("before") + 1).alias("first_offset"), (F.col("after") - 1).alias("last_offset"))


def only_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic; a no-op on a source already subscribed to it."""
    return messages.where(F.col("topic") == F.lit(topic))


def decode_lines(messages: DataFrame) -> DataFrame:
    """Text lines of the messages, key dropped: (partition, offset, timestamp, line)."""
    return messages.select("partition", "offset", "timestamp", decode_utf8("value").alias("line"))


def parse_posts(messages: DataFrame) -> DataFrame:
    """Messages with the post in their JSON value as the struct column ``post``.

    ``post`` is null for a null value or one that is not a JSON object (invalid,
    truncated, an array, ``null``, a leading byte-order mark).
    """
    return with_post(messages, decode_utf8("value"))
