"""Jobs over the archived message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.time import tumbling_start
from moodscope.operators.feed import parsed_posts, quarantine
from moodscope.plans import table_path
from moodscope.session import fresh_folder, warehouse_root
from moodscope.sinks.post_archive import read_archive, write_archive
from moodscope.sinks.tables import append_run, create_quarantine_table, new_run_id
from moodscope.sources.feed import decode_lines, only_topic, read_log

POSTS_TOPIC = "tweets"
LINES_TOPIC = "lines"


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived message log table of ``tables_dir``."""
    return read_log(spark, table_path(tables_dir, "feed_messages"))


def decode_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the line topic as text lines, key dropped."""
    return decode_lines(only_topic(log(spark, tables_dir), LINES_TOPIC))


def parse_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the post topic as flat typed posts, keyed by (partition, offset)."""
    return parsed_posts(only_topic(log(spark, tables_dir), POSTS_TOPIC), "partition", "offset")


QUARANTINE_TABLE = "ademo_post_quarantine"


def quarantine_post_messages(spark: SparkSession, tables_dir: str, table: str = QUARANTINE_TABLE) -> DataFrame:
    """Set aside post messages that cannot become posts.

    The messages, raw key and value included, are appended with their reason
    to ``table`` (Snappy ORC in the session's warehouse folder, created if
    absent) for inspection; returns (partition, offset, reason) of the
    messages this run set aside.
    """
    create_quarantine_table(spark, table, warehouse_root(spark))
    held = quarantine(only_topic(log(spark, tables_dir), POSTS_TOPIC))
    columns = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]
    return append_run(table, held.select(*columns), new_run_id()).select("partition", "offset", "reason")


def archive_post_topic(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """File the post topic as lines of JSON by day, in a new folder unless one is given; returns the archive as read back."""
    folder = folder or fresh_folder(spark, "archive")
    write_archive(only_topic(log(spark, tables_dir), POSTS_TOPIC), folder)
    return read_archive(spark, folder)


def tumbling_batch_assignment(spark: SparkSession, tables_dir: str, seconds: int = 25) -> DataFrame:
    """Every message with the start of its ``seconds``-long time bucket."""
    return log(spark, tables_dir).select(
        "topic", "partition", "offset", tumbling_start(F.col("timestamp"), seconds).alias("batch_start")
    )
