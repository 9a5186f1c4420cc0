"""Streaming jobs on small staged files, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from moodscope.plans import streams
from moodscope.schemas import LOG_MESSAGE, TEXT_LINE
from moodscope.sinks.tables import ResultTables, read_run
from moodscope.sources.feed import stream_log_files
from moodscope.sources.text_lines import stream_text_line_files
from moodscope.streaming.batches import read_run_files, run_until_done
from moodscope.streaming.counts import start_word_count
from moodscope.streaming.sentiment import SentimentStream, read_sentiment, start_sentiment_stream

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
LEXICON = ["happy\t1\t8.25\t0.5\t--\t--\t--", "sad\t2\t2.5\t0.5\t--\t--\t--"]


def stage(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    part = [f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, name, part), os.path.join(folder, f"{name}.parquet"))


def post(i, text, lang="en", lon=-0.125, lat=51.5):
    # A made-up post message for the test.
    return json.dumps(
        {"id": i, "lang": lang, "text": text, "user": {"id": 1, "name": "u"}, "coordinates": {"coordinates": [lon, lat]}}
    ).encode()


def message(offset, value, seconds):
    return (None, value, "tweets", 0, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_word_counts_restart_every_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    stage(spark, [("f1", 1, "a a", T0)], TEXT_LINE, src, "b1")
    stage(spark, [("f2", 1, "a b", T0 + dt.timedelta(seconds=5))], TEXT_LINE, src, "b2")
    lines = stream_text_line_files(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
    q, run = start_word_count(lines, "modified_at", str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True)
    run_until_done(q)
    got = {(r.batch_start.second, r.word): r["count"] for r in read_run_files(spark, str(tmp_path / "out"), run, "batch_start timestamp, word string, count long").collect()}
    assert got == {(0, "a"): 2, (5, "a"): 1, (5, "b"): 1}


@pytest.fixture()
def lexicon_lines(spark):
    return spark.createDataFrame(
        [("happiness_words.tsv", i + 1, line) for i, line in enumerate(LEXICON)], "file string, line_no int, line string"
    )


def run_stream(spark, src, checkpoint, tables, lexicon_lines, region="London", **settings):
    messages = stream_log_files(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
    q, run = start_sentiment_stream(
        spark, messages, lexicon_lines, checkpoint, tables, SentimentStream(region=region, **settings), available_now=True
    )
    run_until_done(q)
    return run


def test_sentiment_stream_batches_replay_and_new_runs(spark, tmp_path, lexicon_lines):
    src = str(tmp_path / "src")
    os.makedirs(src)
    tables = ResultTables("streaming", root=str(tmp_path / "tables"), database="streamtest")
    stage(spark, [message(0, post(1, "happy happy"), 1), message(1, post(1, "sad"), 2)], LOG_MESSAGE, src, "b1")
    stage(spark, [message(2, post(2, "ciao", lang="it"), 30)], LOG_MESSAGE, src, "b2")
    stage(spark, [message(3, post(1, "sad"), 60), message(4, post(3, "happy", lon=10.0), 61)], LOG_MESSAGE, src, "b3")
    checkpoint = str(tmp_path / "ck")
    run = run_stream(spark, src, checkpoint, tables, lexicon_lines)

    rows = sorted(
        (r.batch_start.second, r.tweet_id, r.matched_words, r.tweet_words)
        for r in read_sentiment(spark, tables, run).collect()
    )
    assert rows == [(0, 1, 3, 3), (50, 1, 1, 1)]
    posts = read_run(spark, tables.posts, run)
    assert posts.count() == 3
    assert {r.batch_id for r in posts.select("batch_id").distinct().collect()} == {0, 2}

    # Lose the record of the last batch, as after a failure between its two writes.
    for name in ("2", ".2.crc"):
        if os.path.exists(os.path.join(checkpoint, "commits", name)):
            os.remove(os.path.join(checkpoint, "commits", name))
    assert run_stream(spark, src, checkpoint, tables, lexicon_lines) == run
    assert read_sentiment(spark, tables, run).count() == 2
    assert read_run(spark, tables.posts, run).count() == 3

    other = run_stream(spark, src, str(tmp_path / "ck2"), tables, lexicon_lines)
    assert other != run
    assert read_sentiment(spark, tables, run).count() == 2
    spark.catalog.refreshTable(tables.sentiment)
    assert spark.table(tables.sentiment).count() == 4


def test_resent_messages_are_scored_once(spark, tmp_path, lexicon_lines):
    src, checkpoint = str(tmp_path / "src"), str(tmp_path / "ck")
    os.makedirs(src)
    tables = ResultTables("streaming", root=str(tmp_path / "tables"), database="resendtest")

    def words():
        run = run_stream(spark, src, checkpoint, tables, lexicon_lines, resend_seconds=3600)
        return sorted((r.batch_start.minute, r.tweet_id, r.tweet_words) for r in read_sentiment(spark, tables, run).collect())

    first = message(0, post(1, "happy"), 600)
    stage(spark, [first, message(1, post(1, "happy"), 600)], LOG_MESSAGE, src, "b1")
    # Resent in a later micro-batch, beside other text under the same id and a post much older than all before it.
    again = [message(2, post(1, "happy"), 600), message(3, post(1, "sad happy"), 600), message(4, post(2, "sad"), 0)]
    stage(spark, again, LOG_MESSAGE, src, "b2")
    assert words() == [(0, 2, 1), (10, 1, 3)]
    # And once more after a restart.
    stage(spark, [message(5, post(1, "happy"), 600), message(6, post(3, "sad"), 600)], LOG_MESSAGE, src, "b3")
    assert words() == [(0, 2, 1), (10, 1, 3), (10, 3, 1)]


def test_resent_messages_are_forgotten_in_time(spark, tmp_path, lexicon_lines):
    src, checkpoint = str(tmp_path / "src"), str(tmp_path / "ck")
    os.makedirs(src)
    tables = ResultTables("streaming", root=str(tmp_path / "tables"), database="forgettest")
    for name, i in (("b1", 1), ("b2", 2), ("b3", 1)):
        stage(spark, [message(i, post(i, "happy"), 1)], LOG_MESSAGE, src, name)
        run = run_stream(spark, src, checkpoint, tables, lexicon_lines, resend_seconds=1)
        time.sleep(2.5)
    assert {r.tweet_id: r.tweet_words for r in read_sentiment(spark, tables, run).collect()} == {1: 2, 2: 1}


def test_unknown_region_fails_at_start(spark, tmp_path, lexicon_lines):
    messages = stream_log_files(spark, str(tmp_path), file_glob="*.parquet")
    with pytest.raises(ValueError):
        start_sentiment_stream(spark, messages, lexicon_lines, str(tmp_path / "ck"), settings=SentimentStream(region="Atlantis"))


def test_sentiment_stream_from_json_post_files(spark, tmp_path, lexicon_lines):
    from moodscope.sources.posts import stream_posts_json

    src = tmp_path / "posts"
    os.makedirs(src)
    # Made-up posts for the test; post time in epoch milliseconds.
    (src / "a.json").write_text(
        '{"id":1,"lang":"en","text":"happy sad","timestamp_ms":"1772323201000","coordinates":{"coordinates":[-0.125,51.5]}}\n'
        '{"id":2,"lang":"en","text":"happy","timestamp_ms":"1772323201000","coordinates":{"coordinates":[10.0,51.5]}}\n',
        encoding="utf-8",
    )
    tables = ResultTables("streaming", root=str(tmp_path / "tables"), database="jsonstream")
    q, run = start_sentiment_stream(
        spark, stream_posts_json(spark, str(src)), lexicon_lines, str(tmp_path / "ck"), tables,
        SentimentStream(region="London"), available_now=True,
    )
    run_until_done(q)
    rows = read_sentiment(spark, tables, run).collect()
    assert [(r.tweet_id, r.matched_words, r.sentiment_value) for r in rows] == [(1, 2, 5.375)]
    assert rows[0].batch_start == dt.datetime(2026, 3, 1, 0, 0, 0)


def test_line_copy_restart_has_no_loss_or_repeats(spark, tmp_path):
    from moodscope.streaming.counts import read_file_sink, start_line_copy

    src = str(tmp_path / "src")
    os.makedirs(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [(f"f{i}", n, f"line {i}.{n}", T0 + dt.timedelta(seconds=i)) for i in range(4) for n in (1, 2)]

    def run():
        lines = stream_text_line_files(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
        run_until_done(start_line_copy(lines.select("path", "line_no", "value"), out, ck, available_now=True))

    stage(spark, rows[:4], TEXT_LINE, src, "b1")
    run()
    stage(spark, rows[4:], TEXT_LINE, src, "b2")
    run()
    run()
    got = sorted((r.path, r.line_no, r.value) for r in read_file_sink(spark, out).collect())
    assert got == sorted((p, n, v) for p, n, v, _ in rows)


def test_word_count_prints_each_batch(spark, tmp_path, capsys):
    src = str(tmp_path / "src")
    os.makedirs(src)
    stage(spark, [("f1", 1, "a a b", T0)], TEXT_LINE, src, "b1")
    lines = stream_text_line_files(spark, src, file_glob="*.parquet")
    q, _ = start_word_count(
        lines, "modified_at", str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True, print_rows=10
    )
    run_until_done(q)
    out = capsys.readouterr().out
    assert "-- batch 0" in out and "|a   |2    |" in out


def test_lines_containing_restart_writes_no_line_twice(spark, tmp_path):
    from moodscope.streaming.counts import read_file_sink, start_lines_containing

    src = str(tmp_path / "src")
    os.makedirs(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [(f"f{i}", n, v, T0 + dt.timedelta(seconds=i)) for i in range(3) for n, v in ((1, "the cat"), (2, "The dog"))]

    def run():
        lines = stream_text_line_files(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
        run_until_done(start_lines_containing(lines, "the", "modified_at", out, ck, available_now=True))

    stage(spark, rows[:2], TEXT_LINE, src, "b1")
    run()
    stage(spark, rows[2:], TEXT_LINE, src, "b2")
    run()
    run()
    got = sorted((r.path, r.line_no, r.batch_start.second) for r in read_file_sink(spark, out).collect())
    assert got == [("f0", 1, 0), ("f1", 1, 1), ("f2", 1, 2)]


def test_stream_tables_adopt_earlier_runs(spark, tmp_path, lexicon_lines):
    from moodscope.sinks.tables import create_result_tables

    src = str(tmp_path / "src")
    os.makedirs(src)
    tables = ResultTables("streaming", root=str(tmp_path / "tables"), database="adopt")
    stage(spark, [message(0, post(1, "happy"), 1)], LOG_MESSAGE, src, "b1")
    run_stream(spark, src, str(tmp_path / "ck"), tables, lexicon_lines)
    # Forget the tables, as a new session would; their files stay.
    spark.sql(f"DROP TABLE {tables.sentiment}")
    spark.sql(f"DROP TABLE {tables.posts}")
    create_result_tables(spark, tables)
    assert spark.table(tables.sentiment).count() == 1
    assert spark.table(tables.posts).count() == 1


def test_event_time_windows_do_not_depend_on_the_number_of_files(spark, sf001, tmp_path):
    """The last of 1001 files holds the oldest post."""
    shutil.copy(os.path.join(sf001, "lexicon_lines.parquet"), tmp_path)
    folder = tmp_path / "feed_messages.parquet"
    folder.mkdir()
    for i in range(1001):
        # Made-up posts for the test.
        value = {"id": i, "lang": "en", "text": "happy", "timestamp_ms": str(1_600_000_000_000 - 3_600_000 * (i == 1000))}
        row = {
            "key": None, "value": json.dumps(value).encode(), "topic": "tweets", "partition": 0, "offset": i,
            "timestamp": dt.datetime(2020, 9, 13), "timestampType": 0,
        }
        path = folder / f"part-{i:04}.parquet"
        pq.write_table(pa.Table.from_pylist([row], schema=to_arrow_schema(LOG_MESSAGE)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    windows = streams.stream_event_time_sentiment(spark, str(tmp_path)).orderBy("window_start").collect()
    assert [r.tokens for r in windows] == [1, 1000]
