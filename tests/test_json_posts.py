"""Batch and stream over JSON post files give the scores of a plain search through the message log."""

from __future__ import annotations

import collections

import pytest

import plain_rules as rules
from compare import same_rows
from moodscope.plans import json_posts
from moodscope.plans.scoring import own_tables
from moodscope.schemas import SENTIMENT_OUTPUT_COLUMNS
from moodscope.session import file_sizes, fresh_folder
from moodscope.sources.lexicon import read_lexicon_lines
from moodscope.streaming.batches import stop_before
from moodscope.streaming.sentiment import read_sentiment


@pytest.fixture(scope="module")
def sent(odd):
    """The distinct English posts of the log with the day they were sent."""
    once = {(m["key"], m["value"], m["timestamp"]) for m in rules.table(odd, "feed_messages") if m["topic"] == "tweets"}
    posts = [(when.date(), rules.parse_post(value)[1]) for _, value, when in once]
    return [(day, post) for day, post in posts if post and post["lang"] == "en"]


def scores(posts, lex):
    words = collections.defaultdict(list)
    for key, post in posts:
        if post["tweet_id"] is not None:
            words[(*key, post["tweet_id"])].extend(rules.tokens(post["text"]))
    return [(*key, *values) for key, values in rules.score(words, lex).items()]


def test_batch_job_on_json_files(spark, odd, sent):
    expected = scores((((), post) for _, post in sent), rules.lexicon(odd))
    ok, msg = same_rows(json_posts.archive_sentiment_job(spark, odd).collect(), expected)
    assert ok and expected, msg


@pytest.fixture(scope="module")
def by_day(odd, sent):
    kept = (((day,), post) for day, post in sent if rules.inside(*rules.located(post), "world"))
    return scores(kept, rules.lexicon(odd))


def test_stream_follows_landing_files(spark, odd, by_day):
    ok, msg = same_rows(json_posts.stream_archive_sentiment(spark, odd).collect(), by_day)
    assert ok and by_day, msg


def test_stopped_between_writes_and_started_again(spark, odd, by_day):
    """The day's files stay until its rows are stored, and then move unchanged."""
    archive, tables = json_posts.new_archive(spark, odd), own_tables(spark, "streaming")
    lexicon = read_lexicon_lines(spark, f"{odd}/lexicon_lines.parquet")
    landing, consumed, checkpoint = (fresh_folder(spark, kind) for kind in ("landing", "consumed", "streams"))
    days = json_posts.archived_days(spark, archive)[:4]
    sizes = sorted(size for _, folder in days for size in file_sizes(spark, folder).values())

    def follow(before=None):
        return json_posts.LandingFolder(spark, landing, consumed, checkpoint, lexicon, tables, before=before)

    folder = follow(stop_before("sentiment", 2))
    for day, files in days[:2]:
        folder.land(files, day)
        folder.catch_up()
    folder.land(days[2][1], days[2][0])
    with pytest.raises(Exception, match="PlannedStop"):
        folder.catch_up()
    assert {path.rsplit("/", 2)[1] for path in file_sizes(spark, landing)} == {f"day={days[2][0]}"}
    folder = follow()
    folder.catch_up()
    folder.land(days[3][1], days[3][0])
    folder.catch_up()
    folder.close()
    assert not file_sizes(spark, landing)
    assert sorted(file_sizes(spark, consumed).values()) == sizes
    got = [(r.batch_start.date(), *(r[c] for c in SENTIMENT_OUTPUT_COLUMNS)) for r in read_sentiment(spark, tables, folder.run_id).collect()]
    names = {day for day, _ in days}
    ok, msg = same_rows(got, [row for row in by_day if row[0].isoformat() in names])
    assert ok, msg
