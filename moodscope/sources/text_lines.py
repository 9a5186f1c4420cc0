"""Text-line sources: files of lines, as a table, as text files, or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.schemas import TEXT_LINE
from moodscope.sources import spread


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Lines stored as a table of (path, line_no, value, modified_at)."""
    return spread(spark.read.schema(TEXT_LINE).parquet(path), min_partitions)


def read_text_files(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Plain text files as lines: (path, value), in at least ``min_partitions`` partitions."""
    lines = spark.read.text(path).select(F.input_file_name().alias("path"), "value")
    return spread(lines, min_partitions)


def stream_text_line_files(
    spark: SparkSession,
    directory: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Line records landing as Parquet files in ``directory``, as a replayable stream,
    oldest files first."""
    reader = spark.readStream.schema(TEXT_LINE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def stream_text_files(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain text files landing in ``directory``, as a stream of (path, value)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(directory).select(F.input_file_name().alias("path"), "value")
