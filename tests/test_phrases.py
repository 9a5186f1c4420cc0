"""Phrases of a track list against a plain search through every post."""

from __future__ import annotations

import collections

import pytest

import plain_rules as rules
from compare import data_dir, same_rows
from moodscope.operators import phrases as phrases_module
from moodscope.operators.phrases import mention_totals, mentions, track_list
from moodscope.plans import scoring


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrase_mood(spark, name):
    folder = data_dir(name)
    lines = ([t for t in rules.tokens(r["value"]) if t] for r in rules.table(folder, "text_lines"))
    phrases = {tuple(words) for words in lines if 1 <= len(words) <= 4}
    pooled, users = collections.defaultdict(list), collections.defaultdict(set)
    for post in rules.table(folder, "posts"):
        if post["lang"] != "en" or post["id"] is None:
            continue
        tokens = rules.tokens(post["text"])
        pooled[post["id"]].extend(tokens)
        words = [t for t in tokens if t]
        for size in range(1, 5):
            for at in range(len(words) - size + 1):
                if (run := tuple(words[at : at + size])) in phrases:
                    users[run].add(post["id"])
    scores = rules.score(pooled, rules.lexicon(folder))
    expected = []
    for phrase, ids in users.items():
        values = [scores[i][0] for i in ids if i in scores]
        expected.append((" ".join(phrase), len(ids), len(values), sum(values) / len(values) if values else None))
    ok, msg = same_rows(scoring.phrase_mood(spark, folder).collect(), expected)
    assert ok and expected, msg


def test_mentions(spark):
    # Made-up lines and posts for the test.
    phrases = track_list(spark.createDataFrame([("New  York!",), ("art",), ("...",), (None,), ("a b c d e",), ("new york",)], "value string"))
    assert {r.phrase for r in phrases.collect()} == {"new york", "art"}
    rows = [(1, "in NEW -- york, new york"), (2, "york new party"), (3, None), (4, ""), (5, "art")]
    posts = spark.createDataFrame(rows, "tweet_id long, text string")
    assert {tuple(r) for r in mentions(posts, phrases).collect()} == {(1, "new york"), (5, "art")}


def test_ten_thousand_phrases(spark):
    phrases = spark.range(10_000).selectExpr("concat('w', id, ' w', id + 1) phrase")
    posts = spark.range(2000).selectExpr("id tweet_id", "concat('w', id * 7, ' w', id * 7 + 1, ' w', id) text")
    expected = {(i, f"w{i * 7} w{i * 7 + 1}") for i in range(2000) if i * 7 < 10_000}
    expected |= {(i, f"w{i * 7 + 1} w{i}") for i in range(2000) if i == i * 7 + 2}
    assert {tuple(r) for r in mentions(posts, phrases).collect()} == expected


@pytest.mark.parametrize("most_broadcast", [2_000_000, 1])
def test_mention_totals(spark, monkeypatch, most_broadcast):
    # Made-up posts for the test; ids 1 and 2 have several rows.
    monkeypatch.setattr(phrases_module, "MAX_BROADCAST_ROWS", most_broadcast)
    rows = [(1, "good day"), (1, "good day"), (2, "a good day"), (2, "day"), (3, "good good"), (4, "day"), (5, "x"), (None, "day")]
    posts = spark.createDataFrame(rows, "tweet_id long, text string")
    values = spark.createDataFrame([(1, 1.0), (2, 4.0), (3, 6.0)], "tweet_id long, value double")
    phrases = spark.createDataFrame([("good day",), ("good",), ("day",), ("unsaid",)], "phrase string")
    got = {tuple(r) for r in mention_totals(posts, phrases, values).collect()}
    assert got == {("good day", 2, 2, 2.5), ("good", 3, 3, 11 / 3), ("day", 3, 2, 2.5)}


def shuffled_rows(df):
    """Rows that the exchanges of a query write."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return total


def test_mentions_are_summed_up_before_they_are_shuffled(spark, tmp_path):
    words = " ".join(f"w{i}" for i in range(40))
    spark.range(2000).selectExpr(
        "id", "'en' lang", f"'{words}' text", "timestamp '2026-03-01' created_at"
    ).coalesce(2).write.parquet(f"{tmp_path}/posts.parquet")
    spark.range(40).selectExpr("'f' path", "id line_no", "concat('w', id) value", "timestamp '2026-03-01' modified_at").write.parquet(
        f"{tmp_path}/text_lines.parquet"
    )
    spark.read.parquet(f"{data_dir('sf0.01')}/lexicon_lines.parquet").write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    mood = scoring.phrase_mood(spark, str(tmp_path))
    assert shuffled_rows(mood) < 40 * 2000 / 2
    assert {(r.phrase, r.posts) for r in mood.collect()} == {(f"w{i}", 2000) for i in range(40)}
