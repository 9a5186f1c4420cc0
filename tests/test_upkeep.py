"""Streams that are stopped, merged and corrected store what one uninterrupted run stores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain_rules as rules
from compare import same_rows
from moodscope.plans import streams, upkeep
from moodscope.schemas import POSTS_OUTPUT_COLUMNS
from moodscope.session import file_sizes
from moodscope.sinks.compaction import committed_batch, compact_run, table_folder
from moodscope.sinks.tables import Part, read_run, replaced_parts, run_parts
from moodscope.sources.feed import missing_offsets
from moodscope.streaming.sentiment import read_sentiment


@pytest.fixture(scope="module")
def once(spark, odd):
    return "world", streams.stream_sentiment_job(spark, odd, region="world").collect()


@pytest.mark.parametrize("step, batch", [("posts", 0), ("sentiment", 2), ("end", 1)])
def test_restart_equals_one_run(spark, odd, once, step, batch):
    region, rows = once
    ok, msg = same_rows(upkeep.stream_sentiment_restart(spark, odd, region, step, batch).collect(), rows)
    assert ok, msg


def test_line_copy_loses_and_doubles_nothing(spark, odd):
    rows = streams.stream_text_lines(spark, odd).collect()
    for batches in (0, 3):
        ok, msg = same_rows(upkeep.stream_text_lines_restart(spark, odd, batches).collect(), rows)
        assert ok, msg


@pytest.mark.parametrize("target_bytes", [128 << 20, 3000])
def test_merged_tables_hold_the_same_rows(spark, odd, target_bytes):
    run = upkeep.run_compacted_stream(spark, odd, target_bytes=target_bytes)
    stored = read_sentiment(spark, run.tables, run.run_id).drop("run_id").collect()
    ok, msg = same_rows(stored, streams.stream_sentiment_job(spark, odd, region="world").collect())
    assert ok, msg
    posts = read_run(spark, run.tables.posts, run.run_id).select("batch_start", *POSTS_OUTPUT_COLUMNS)
    ok, msg = same_rows(posts.collect(), streams.stream_located_posts(spark, odd, region="world").collect())
    assert ok, msg
    for table in (run.tables.posts, run.tables.sentiment):
        files = file_sizes(spark, table_folder(spark, table))
        small = [path.rsplit("day=", 1)[1][:10] for path, size in files.items() if size < target_bytes / 2]
        assert len(small) == len(set(small))
        assert all(part.is_merged for part in run_parts(spark, table, run.run_id))
        # Nothing is left to do, so nothing changes.
        compact_run(spark, run.tables, run.run_id, committed_batch(spark, run.checkpoint), target_bytes)
        assert file_sizes(spark, table_folder(spark, table)) == files


def test_numbers_of_merged_partitions():
    day = "2026-03-01"
    part = Part.merged(3, 17, day, revision=2)
    assert (part.first, part.last, part.revision) == (3, 17, 2)
    parts = [Part(2, day), Part(4, day), Part(4, "2026-03-02"), Part(18, day), Part.merged(3, 17, day), part]
    assert replaced_parts(parts) == [Part(4, day), Part.merged(3, 17, day)]


def test_missing_offsets(spark):
    def offsets(pairs):
        return spark.createDataFrame(pairs, "partition int, offset long")

    topic = offsets([(0, o) for o in (1, 2, 5, 6, 7, 12, 30)] + [(1, 4), (1, 5)])
    replayed = offsets([(0, 2), (0, 12), (1, 4)])
    got = {tuple(r) for r in missing_offsets(topic, replayed, block=5).collect()}
    assert got == {(0, 3, 4), (0, 8, 11)}


def test_corrected_period(spark, odd):
    start, end = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 8)
    before = {(r.batch_start, r.tweet_id): tuple(r) for r in streams.stream_sentiment_job(spark, odd, region="world").collect()}
    lex = {r.dictionary: [] for r in upkeep.merged_lexicon(spark, odd).collect()}
    for r in upkeep.merged_lexicon(spark, odd).collect():
        lex[r.dictionary].append(r.sentiment_value)
    words: dict[tuple, list[str]] = {}
    for m in rules.table(odd, "feed_messages"):
        post = rules.parse_post(m["value"])[1] if m["topic"] == "tweets" else None
        if post and post["lang"] == "en" and post["tweet_id"] is not None and rules.inside(*rules.located(post), "world"):
            when = rules.window(m["timestamp"], 25)
            if start <= when < end:
                words.setdefault((when, post["tweet_id"]), []).extend(rules.tokens(post["text"]))
    expected = [(*row, False) for row in before.values() if not start <= row[0] < end]
    expected += [(*key, *values, True) for key, values in rules.score(words, lex).items()]
    got = upkeep.stream_period_rescore(spark, odd)
    assert 0 < got.where(F.col("rescored")).count() < len(expected)
    ok, msg = same_rows(got.collect(), expected)
    assert ok, msg
