"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from moodscope.plans import archive, feed, scoring
from moodscope.sources.feed import read_log
from moodscope.streaming.sentiment import SentimentStream, kept_posts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_scoring_prunes_pushes_and_broadcasts(spark, sf001):
    df = scoring.english_sentiment(spark, sf001)
    text = formatted(df)
    assert "ReadSchema: struct<id:bigint,lang:string,text:string>" in text
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(lang,en\)", text)
    p = plan(df)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "PythonEval" not in p and "PythonUDF" not in p


def test_duplicates_use_hash_aggregation_only(spark, sf001):
    p = plan(archive.duplicate_post_ids(spark, sf001))
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_post_json_is_parsed_once(spark, sf001):
    kept = kept_posts(read_log(spark, f"{sf001}/feed_messages.parquet"), SentimentStream())
    assert plan(kept).count("from_json") == 1
    assert plan(feed.parse_post_messages(spark, sf001)).count("from_json") == 1


def test_top_and_bottom_share_one_scoring_pass(spark, sf001):
    p = plan(scoring.top_sentiment_posts(spark, sf001))
    assert "WindowGroupLimit" in p
    assert p.count("BroadcastHashJoin") == 1


def test_author_report_needs_no_join_on_post_id(spark, sf001):
    p = plan(scoring.user_sentiment_summary(spark, sf001))
    assert p.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in p


def test_lexicon_over_the_limit_is_joined_without_broadcast(spark):
    from pyspark.sql import functions as F

    from moodscope.operators.joins import broadcast_if_small
    from moodscope.operators.sentiment import match_tokens, reduce_lexicon

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tokens = spark.createDataFrame([(1, "happy"), (1, "x")], "tweet_id long, word string")
        lexicon = spark.createDataFrame([("happy", 8.0)], "dictionary string, sentiment_value float")
        hinted = match_tokens(tokens, broadcast_if_small(reduce_lexicon(lexicon), max_rows=10))
        unhinted = match_tokens(tokens, broadcast_if_small(reduce_lexicon(lexicon), max_rows=0))
        assert "BroadcastHashJoin" in plan(hinted)
        assert "BroadcastHashJoin" not in plan(unhinted)
        key = [F.col("word")]
        assert hinted.orderBy(*key).collect() == unhinted.orderBy(*key).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_author_and_hashtag_reports_sum_tokens_in_plain_hash_aggregates(spark, sf001):
    for report in (scoring.user_sentiment_summary, scoring.hashtag_sentiment):
        p = plan(report(spark, sf001))
        assert "ObjectHashAggregate" not in p and "SortAggregate" not in p
