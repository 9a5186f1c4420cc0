"""Stream results don't depend on how micro-batches cut the windows."""

from __future__ import annotations

import os

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from moodscope.plans import streams

JOBS = [
    streams.stream_sentiment_job, streams.stream_keyword_sentiment, streams.stream_batch_summary, streams.stream_region_batch_counts,
    streams.stream_kafka_word_count, streams.stream_file_word_count,
]


@pytest.fixture(scope="module")
def dealt(spark, odd, tmp_path_factory):
    """The tables with their rows mixed over four files each."""
    folder = tmp_path_factory.mktemp("dealt")
    for name in ("feed_messages", "text_lines"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        table.repartition(4, F.rand(3)).write.parquet(f"{folder}/{name}.parquet")
    os.symlink(f"{odd}/lexicon_lines.parquet", folder / "lexicon_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_one_file_per_micro_batch(spark, odd, dealt, monkeypatch, job):
    whole = job(spark, odd).collect()
    monkeypatch.setattr(streams.log_stream, "__defaults__", (1,))
    monkeypatch.setattr(streams.line_stream, "__defaults__", (1,))
    ok, message = same_rows(job(spark, dealt).collect(), whole)
    assert ok, message


def test_echo_keeps_its_limit(spark, odd, dealt, monkeypatch):
    whole = streams.stream_line_echo(spark, odd).groupBy("batch_start").count().collect()
    monkeypatch.setattr(streams.line_stream, "__defaults__", (1,))
    parts = streams.stream_line_echo(spark, dealt).groupBy("batch_start").count().collect()
    assert sorted(parts) == sorted(whole)


def test_no_messages(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/feed_messages.parquet").limit(0).write.parquet(str(tmp_path / "feed_messages.parquet"))
    assert streams.stream_kafka_word_count(spark, str(tmp_path)).count() == 0
    assert streams.stream_region_batch_counts(spark, str(tmp_path)).count() == 0
