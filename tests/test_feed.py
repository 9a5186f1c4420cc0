"""Parsing post messages, quarantine reasons and line decoding."""

from __future__ import annotations

import datetime as dt

import plain_rules as brute
from moodscope.operators.feed import parsed_posts, quarantine
from moodscope.schemas import LOG_MESSAGE
from moodscope.sources.feed import decode_lines

T0 = dt.datetime(2026, 3, 1)

# Made-up message payloads for the test, including deliberately broken JSON.
VALUES = [
    b'{"id":1,"lang":"en","text":"ok","user":{"id":5,"name":"n"},"coordinates":{"coordinates":[1.5,2.5]}}',
    b'{"id":"2","lang":"en","text":"id as string"}',
    b'{"id":3,"lang":"en","coordinates":"51.5,-0.1","text":"coords as text"}',
    "﻿".encode() + b'{"id":4,"lang":"en"}',
    b'[{"id":5,"lang":"en"}]',
    b"null",
    b"{}",
    b'{"id":6,"lang":"en"',
    None,
    b'{"delete":{"status":{"id":1,"user_id":2}},"timestamp_ms":"1"}',
    b'{"id":7,"text":"no lang"}',
    b'{"id":8,"lang":"en"} trailing',
    b'{"id":8,"lang":"en"}{"id":9,"lang":"en"}',
    b'{"id":8,"lang":"en"},{"id":9,"lang":"en"}',
    b'{"id":8,"lang":"en"}]',
    b"{'id':8,'lang':'en'}",
    b'{"id":8,"lang":5,"text":["x"],"user":{"id":1,"name":7}}',
    b'{"id":9,"lang":"en","coordinates":{"coordinates":["NaN",1.5]}}',
    b'{"id":10,"lang":"en","delete":null}',
    b' {"id":11,"lang":"en"} \n',
]


def messages(spark):
    rows = [(None, v, "tweets", 0, i, T0, 0) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, LOG_MESSAGE)


def test_parse(spark):
    got = {r.offset: r for r in parsed_posts(messages(spark), "offset").collect()}
    assert (got[0].tweet_id, got[0].gl_longitude, got[0].gl_latitude, got[0].user_id) == (1, 1.5, 2.5, 5)
    assert (got[1].tweet_id, got[1].text) == (None, "id as string")
    assert (got[2].tweet_id, got[2].gl_latitude, got[2].text) == (3, None, "coords as text")
    assert (got[16].tweet_id, got[16].lang, got[16].text, got[16].user_id, got[16].user_name) == (8, None, None, 1, None)
    assert (got[17].tweet_id, got[17].gl_longitude, got[17].gl_latitude) == (9, None, None)
    assert got[19].tweet_id == 11
    for off in (3, 4, 5, 7, 8, 11, 12, 13, 14, 15):
        assert got[off].tweet_id is None and got[off].lang is None and got[off].text is None


def test_quarantine(spark):
    got = {r.offset: r.reason for r in quarantine(messages(spark)).collect()}
    assert got == {
        1: "incomplete",
        3: "unparseable",
        4: "unparseable",
        5: "unparseable",
        6: "incomplete",
        7: "unparseable",
        8: "unparseable",
        9: "delete",
        10: "incomplete",
        **dict.fromkeys(range(11, 16), "unparseable"),
        16: "incomplete",
        18: "delete",
    }


def test_decode_lines(spark):
    rows = [(None, v, "lines", 0, i, T0, 0) for i, v in enumerate([b"a\xff\xfeb", b"", None, b"caf\xc3\xa9\r"])]
    got = [r.line for r in decode_lines(spark.createDataFrame(rows, LOG_MESSAGE)).orderBy("offset").collect()]
    assert got == ["a��b", "", None, "café\r"]


def test_each_invalid_byte_is_replaced(spark):
    values = [b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xc3", b"\xed\xa0\x80", b"$1\\\xff", "é€😀".encode() + b"\xe2\x82"]
    values.append("é€ a".encode() * 100_000 + b"\xe2")
    rows = [(None, v, "lines", 0, i, T0, 0) for i, v in enumerate(values)]
    got = [r.line for r in decode_lines(spark.createDataFrame(rows, LOG_MESSAGE)).orderBy("offset").collect()]
    assert got[:2] == ["a\ufffd\ufffdb", "\ufffd\ufffd\ufffd"]
    assert got[:-1] == [brute.decode(v) for v in values[:-1]]
    assert got[-1] == "é€ a" * 100_000 + "\ufffd"


def test_quarantined_messages_are_stored_with_raw_value(spark, sf001):
    from moodscope.plans.feed import QUARANTINE_TABLE, quarantine_post_messages

    returned = quarantine_post_messages(spark, sf001).collect()
    assert returned
    stored = spark.table(QUARANTINE_TABLE)
    keys = {(r.partition, r.offset) for r in returned}
    mine = [r for r in stored.collect() if (r.partition, r.offset) in keys]
    assert len(mine) >= len(returned)
    assert all(r.topic == "tweets" and r.reason in ("unparseable", "delete", "incomplete") for r in mine)
    assert any(r.value is not None for r in mine)
