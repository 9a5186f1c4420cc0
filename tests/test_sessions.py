"""Sessions of activity per author against a plain pass through each author's messages."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import plain_rules as rules
from compare import data_dir, same_rows
from moodscope.operators.sentiment import lexicon_scores
from moodscope.plans import streams
from moodscope.session import fresh_folder
from moodscope.sources.feed import stream_log_files
from moodscope.sources.lexicon import check_lexicon, read_lexicon_lines
from moodscope.streaming.batches import run_until_done
from moodscope.streaming.sessions import read_sessions, sessions, start_author_posts

GAP = dt.timedelta(minutes=30)


def plain_sessions(folder):
    lex = rules.lexicon(folder)
    sent = {(m["key"], m["value"], m["timestamp"]) for m in rules.table(folder, "feed_messages") if m["topic"] == "tweets"}
    authors = collections.defaultdict(list)
    for _, value, when in sent:
        post = rules.parse_post(value)[1]
        if post and post["lang"] == "en" and post["tweet_id"] is not None and post["user_id"] is not None:
            matched = [v for t in rules.tokens(post["text"]) for v in lex.get(t, [])]
            authors[post["user_id"]].append((when.replace(tzinfo=None), matched))
    rows = []
    for author, messages in authors.items():
        messages.sort(key=lambda m: m[0])
        found = []
        for when, matched in messages:
            if not found or when - found[-1][1] > GAP:
                found.append([when, when, 0, []])
            found[-1][1] = when
            found[-1][2] += 1
            found[-1][3] += matched
        rows += [(author, a, b, n, len(m), math.fsum(m) / len(m) if m else None) for a, b, n, m in found]
    return rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_author_sessions(spark, name):
    expected = plain_sessions(data_dir(name))
    assert any(row[3] > 2 for row in expected)
    ok, msg = same_rows(streams.stream_author_sessions(spark, data_dir(name)).collect(), expected)
    assert ok, msg


def test_any_order_and_restarts(spark, odd, tmp_path):
    """One mixed file per micro-batch, and a new start after each few of them."""
    source, output, checkpoint = str(tmp_path / "log"), str(tmp_path / "out"), fresh_folder(spark, "streams")
    log = spark.read.parquet(f"{odd}/feed_messages.parquet").repartition(4, F.rand(5))
    scores = lexicon_scores(*check_lexicon(read_lexicon_lines(spark, f"{odd}/lexicon_lines.parquet")))
    for half in (0, 1):
        log.where(F.pmod("offset", F.lit(2)) == half).write.mode("append").parquet(source)
        messages = stream_log_files(spark, source, file_glob="*.parquet", max_files_per_trigger=2)
        query, run_id = start_author_posts(messages, scores, output, checkpoint, available_now=True)
        run_until_done(query)
    ok, msg = same_rows(read_sessions(spark, output, run_id).collect(), plain_sessions(odd))
    assert ok, msg


def test_a_late_message_joins_two_sessions(spark):
    def row(number, minute):
        return (number, 0, 7, dt.datetime(2026, 3, 1, 12) + dt.timedelta(minutes=minute), 1, 5.0)

    def spans(rows):
        stored = spark.createDataFrame(rows, "sent_a long, sent_b long, user_id long, timestamp timestamp, matched_words long, score_sum double")
        return sorted((r.session_start.minute, r.session_end.minute, r.posts) for r in sessions(stored).collect())

    early = [row(1, 0), row(2, 10), row(3, 45), row(3, 45)]
    assert spans(early) == [(0, 10, 2), (45, 45, 1)]
    assert spans([*early, row(4, 40)]) == [(0, 45, 4)]
