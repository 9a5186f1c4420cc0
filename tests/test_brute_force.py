"""Jobs without expected-result SQL, checked against plain-Python brute force at sf0.01."""

from __future__ import annotations

import collections

import pytest

import plain_rules as brute
from compare import data_dir, same_rows
from moodscope.plans import feed, streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def messages(tables_dir):
    return brute.table(tables_dir, "feed_messages")


@pytest.fixture(scope="module")
def lex(tables_dir):
    return brute.lexicon(tables_dir)


def stream_posts(messages, region, keywords=()):
    """Kept (batch_start, post) pairs of the post topic, as the stream keeps them."""
    kept = []
    for m in messages:
        if m["topic"] != "tweets":
            continue
        ok, p = brute.parse_post(m["value"])
        if not ok or p["lang"] != "en":
            continue
        lat, lon = brute.located(p)
        if not brute.inside(lat, lon, region):
            continue
        if keywords and not set(brute.tokens(p["text"])) & set(keywords):
            continue
        kept.append((brute.window(m["timestamp"], 25), p, lat, lon))
    return kept


def stream_scores(kept, lex):
    by_key = collections.defaultdict(list)
    for start, p, _, _ in kept:
        if p["tweet_id"] is not None:
            by_key[(start, p["tweet_id"])].extend(brute.tokens(p["text"]))
    return [(k[0], k[1], *v) for k, v in brute.score(by_key, lex).items()]


def test_parse_post_messages(spark, tables_dir, messages):
    expect = []
    for m in messages:
        if m["topic"] != "tweets":
            continue
        ok, p = brute.parse_post(m["value"])
        cols = ["tweet_id", "lang", "user_id", "user_name", "bb_latitude", "gl_latitude", "bb_longitude", "gl_longitude", "text"]
        expect.append((m["partition"], m["offset"], *[(p or {}).get(c) for c in cols]))
    ok, msg = same_rows(feed.parse_post_messages(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_quarantine_post_messages(spark, tables_dir, messages):
    expect = []
    for m in messages:
        if m["topic"] != "tweets":
            continue
        ok, p = brute.parse_post(m["value"])
        if not ok:
            expect.append((m["partition"], m["offset"], "unparseable"))
        elif "delete" in p["keys"]:
            expect.append((m["partition"], m["offset"], "delete"))
        elif p["tweet_id"] is None or p["lang"] is None:
            expect.append((m["partition"], m["offset"], "incomplete"))
    ok, msg = same_rows(feed.quarantine_post_messages(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_decode_kafka_lines(spark, tables_dir, messages):
    expect = [
        (m["partition"], m["offset"], m["timestamp"], brute.decode(m["value"])) for m in messages if m["topic"] == "lines"
    ]
    ok, msg = same_rows(feed.decode_log_lines(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_sentiment_job(spark, tables_dir, messages, lex):
    expect = stream_scores(stream_posts(messages, "UK"), lex)
    assert expect
    ok, msg = same_rows(streams.stream_sentiment_job(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_sentiment_once(spark, tables_dir, messages, lex):
    posts = stream_posts(messages, "world")
    columns = ("tweet_id", "user_id", "user_name", "text")
    once = {(s, lat, lon, *(p[c] for c in columns)): (s, p, lat, lon) for s, p, lat, lon in posts}
    assert len(once) < len(posts)
    ok, msg = same_rows(streams.stream_sentiment_once(spark, tables_dir).collect(), stream_scores(list(once.values()), lex))
    assert ok, msg


def test_stream_located_posts(spark, tables_dir, messages):
    expect = [
        (s, p["tweet_id"], p["lang"], p["user_id"], p["user_name"], lat, lon, p["text"])
        for s, p, lat, lon in stream_posts(messages, "UK")
    ]
    ok, msg = same_rows(streams.stream_located_posts(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_keyword_sentiment(spark, tables_dir, messages, lex):
    expect = stream_scores(stream_posts(messages, "world", ("the", "happy", "mood")), lex)
    ok, msg = same_rows(streams.stream_keyword_sentiment(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_batch_summary(spark, tables_dir, messages, lex):
    kept = stream_posts(messages, "UK")
    scored = stream_scores(kept, lex)
    posts = collections.Counter(s for s, *_ in kept)
    expect = []
    for start, n in posts.items():
        rows = [r for r in scored if r[0] == start]
        mean = sum(r[2] for r in rows) / len(rows) if rows else None
        expect.append((start, n, len(rows), mean, sum(r[3] for r in rows)))
    ok, msg = same_rows(streams.stream_batch_summary(spark, tables_dir).collect(), expect)
    assert ok, msg
    ok, msg = same_rows(streams.stream_batch_post_counts(spark, tables_dir).collect(), list(posts.items()))
    assert ok, msg


def kafka_word_counts(messages):
    counts = collections.Counter()
    for m in messages:
        if m["topic"] != "lines" or m["value"] is None:
            continue
        start = brute.window(m["timestamp"], 1)
        for w in brute.pieces(brute.decode(m["value"])):
            counts[(start, w)] += 1
    return counts


def test_stream_kafka_word_count(spark, tables_dir, messages):
    expect = [(s, w, c) for (s, w), c in kafka_word_counts(messages).items()]
    ok, msg = same_rows(streams.stream_kafka_word_count(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_batch_preview(spark, tables_dir, messages):
    full = kafka_word_counts(messages)
    per_batch = collections.Counter(s for s, _ in full)
    got = streams.stream_batch_preview(spark, tables_dir).collect()
    shown = collections.Counter(r.batch_start for r in got)
    assert shown == {s: min(n, 10) for s, n in per_batch.items()}
    assert all(full[(r.batch_start, r.word)] == r["count"] for r in got)
    assert len({(r.batch_start, r.word) for r in got}) == len(got)


def test_stream_line_echo(spark, tables_dir):
    lines = brute.table(tables_dir, "text_lines")
    per_window = collections.defaultdict(collections.Counter)
    for r in lines:
        per_window[brute.window(r["modified_at"], 8)][r["value"]] += 1
    got = collections.defaultdict(collections.Counter)
    for r in streams.stream_line_echo(spark, tables_dir).collect():
        got[r.batch_start][r.value] += 1
    assert set(got) == set(per_window)
    for start, values in per_window.items():
        assert sum(got[start].values()) == min(10, sum(values.values()))
        assert not (got[start] - values)


def test_stream_text_lines(spark, tables_dir):
    expect = [(r["path"], r["line_no"], r["value"]) for r in brute.table(tables_dir, "text_lines")]
    ok, msg = same_rows(streams.stream_text_lines(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_event_time_sentiment(spark, tables_dir, messages, lex):
    import datetime as dt

    posts = []
    for m in messages:
        if m["topic"] != "tweets":
            continue
        ok, p = brute.parse_post(m["value"])
        if not ok or p["lang"] != "en" or p["tweet_id"] is None:
            continue
        try:
            ms = int(p["timestamp_ms"])
        except (TypeError, ValueError):
            continue
        posts.append((dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms), p))
    if not posts:
        pytest.skip("no timed posts")
    windows = collections.defaultdict(lambda: [0, 0, 0.0, set()])
    for t, p in posts:
        w = windows[t.replace(second=0, microsecond=0)]
        w[3].add(p["tweet_id"])
        for tok in brute.tokens(p["text"]):
            w[0] += 1
            w[1] += len(lex.get(tok, []))
            w[2] += sum(lex.get(tok, []))
    expect = windows
    got = {r.window_start: r for r in streams.stream_event_time_sentiment(spark, tables_dir).collect()}
    assert set(got) == set(expect)
    for s, (toks, matches, total, ids) in expect.items():
        r = got[s]
        assert (r.tokens, r.matches) == (toks, matches)
        assert r.mean_sentiment == pytest.approx(total / matches if matches else None)
        assert abs(r.posts - len(ids)) <= max(2, 0.05 * len(ids))


def test_stream_region_batch_counts(spark, tables_dir, messages):
    counts = collections.Counter()
    for m in messages:
        if m["topic"] != "tweets":
            continue
        ok, p = brute.parse_post(m["value"])
        if not ok or p["lang"] != "en":
            continue
        lat, lon = brute.located(p)
        for region in brute.REGIONS:
            if brute.inside(lat, lon, region):
                counts[(brute.window(m["timestamp"], 25), region)] += 1
    expect = [(s, r, n) for (s, r), n in counts.items()]
    ok, msg = same_rows(streams.stream_region_batch_counts(spark, tables_dir).collect(), expect)
    assert ok, msg
    uk = [(s, n) for (s, r), n in counts.items() if r == "UK"]
    ok, msg = same_rows(streams.stream_batch_post_counts(spark, tables_dir).collect(), uk)
    assert ok, msg


def test_stream_keyword_sentiment_without_keywords_keeps_all(spark, tables_dir, messages, lex):
    expect = stream_scores(stream_posts(messages, "world"), lex)
    ok, msg = same_rows(streams.stream_keyword_sentiment(spark, tables_dir, keywords=[]).collect(), expect)
    assert ok, msg


def test_archive_post_topic(spark, tables_dir, messages):
    columns = ["tweet_id", "lang", "user_id", "user_name", "bb_latitude", "gl_latitude", "bb_longitude", "gl_longitude", "text"]
    expect = []
    for value, timestamp in {(m["key"], m["value"], m["timestamp"]): (m["value"], m["timestamp"]) for m in messages if m["topic"] == "tweets"}.values():
        ok, p = brute.parse_post(value)
        if ok:
            expect.append((brute.window(timestamp, 86400).date(), p["deleted_id"], *[p[c] for c in columns]))
    assert expect
    ok, msg = same_rows(feed.archive_post_topic(spark, tables_dir).collect(), expect)
    assert ok, msg


def test_stream_trending_hashtags(spark, tables_dir, messages):
    import datetime as dt

    users = collections.defaultdict(set)
    for m in messages:
        ok, p = brute.parse_post(m["value"]) if m["topic"] == "tweets" else (False, None)
        if not ok or p["lang"] != "en" or p["tweet_id"] is None:
            continue
        tags = {brute.token(w) for w in brute.pieces(p["text"]) if w.startswith("#")} - {""}
        for tag in tags:
            for back in range(24):
                users[(brute.window(m["timestamp"], 3600) - dt.timedelta(hours=back), tag)].add(p["tweet_id"])
    windows = collections.defaultdict(list)
    for (start, tag), ids in users.items():
        windows[start].append((-len(ids), tag))
    expect = [(start, i + 1, tag, -n) for start, tags in windows.items() for i, (n, tag) in enumerate(sorted(tags)[:10])]
    assert expect
    ok, msg = same_rows(streams.stream_trending_hashtags(spark, tables_dir).collect(), expect)
    assert ok, msg
