"""Post readers.

Posts are read with an explicit nested schema, never inferred.  The archive is
a columnar table (Parquet or ORC) so that the language filter and column
selection reach the scan; line-delimited JSON as the feed delivers it is read
with the same field layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.post_json import with_post
from moodscope.schemas import POSTS_ARCHIVE
from moodscope.sources import spread


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet", min_partitions: int | None = None) -> DataFrame:
    """The post archive at ``path`` (a Parquet or ORC table of nested posts)."""
    return spread(spark.read.schema(POSTS_ARCHIVE).format(fmt).load(path), min_partitions)


def posts_of_lines(lines: DataFrame) -> DataFrame:
    """Posts of JSON lines (column ``value``), laid out as the archive; blank lines are left out."""
    parsed = with_post(lines.where(F.trim("value") != ""), F.col("value")).select("post.*")
    created_at = F.timestamp_millis(F.col("timestamp_ms").try_cast("long"))
    return parsed.withColumn("created_at", created_at).select(*POSTS_ARCHIVE.names)


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited JSON posts; lines that are not posts get null fields."""
    return posts_of_lines(spark.read.text(path))


def stream_posts_json(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON post files landing in ``directory``, as a replayable stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return posts_of_lines(reader.text(directory))


def stream_daily_posts(spark: SparkSession, directory: str) -> DataFrame:
    """JSON post files landing in the day folders (``day=2026-03-01``) of ``directory``, as a stream.

    ``created_at`` is the start of the folder's day in UTC, whatever the posts say.
    """
    lines = spark.readStream.schema("value string, day date").option("lineSep", "\n").text(directory)
    start = F.timestamp_micros(F.unix_date("day").cast("long") * 86_400_000_000)
    posts = with_post(lines.where(F.trim("value") != ""), F.col("value"))
    return posts.select(start.alias("created_at"), "post.*").select(*POSTS_ARCHIVE.names)
