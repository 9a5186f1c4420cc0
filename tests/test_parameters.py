"""Jobs with parameters, checked for other values than their defaults."""

from __future__ import annotations

import pytest

from compare import compare
from moodscope.functions.geo import REGIONS
from moodscope.plans import archive, scoring
from moodscope.plans.expected_sql import (
    BATCH_REGION_SENTIMENT_SQL,
    BOX_POSTS_SQL,
    KEYWORD_POSTS_SQL,
    LOCATED_POSTS_SQL,
    LONDON_POSTS_SQL,
)


@pytest.mark.parametrize("region", sorted(REGIONS))
def test_posts_in_each_region(spark, sf001, region):
    sql = LONDON_POSTS_SQL.replace("region = 'London'", f"region = '{region}'")
    ok, msg = compare(archive.posts_in_region(spark, sf001, region=region), sql, sf001)
    assert ok, msg


def test_region_sentiment_world(spark, sf001):
    sql = BATCH_REGION_SENTIMENT_SQL.replace("region = 'London'", "region = 'world'")
    ok, msg = compare(scoring.batch_region_sentiment(spark, sf001, region="world"), sql, sf001)
    assert ok, msg


def test_degenerate_box(spark, sf001):
    sql = BOX_POSTS_SQL.replace("BETWEEN 35.0 AND 60.0", "BETWEEN 0 AND 0").replace(
        "BETWEEN -10.0 AND 30.0", "BETWEEN 0 AND 0"
    )
    ok, msg = compare(archive.posts_in_box(spark, sf001, 0.0, 0.0, 0.0, 0.0), sql, sf001)
    assert ok, msg


def test_point_at_origin_is_in_degenerate_box(spark):
    from moodscope.operators.geofence import in_box
    from moodscope.functions.geo import Box

    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1e-9), (3, None, 0.0)], "tweet_id long, latitude double, longitude double")
    assert [r.tweet_id for r in in_box(df, Box("origin", 0.0, 0.0, 0.0, 0.0)).collect()] == [1]


def test_empty_keyword_list_keeps_every_post(spark, sf001):
    ok, msg = compare(archive.keyword_posts(spark, sf001, keywords=[]), LOCATED_POSTS_SQL, sf001)
    assert ok, msg


def test_upper_case_keywords_never_match(spark, sf001):
    assert archive.keyword_posts(spark, sf001, keywords=["The", "HAPPY"]).count() == 0
    sql = KEYWORD_POSTS_SQL.replace("('the', 'happy', 'mood')", "('mood')")
    ok, msg = compare(archive.keyword_posts(spark, sf001, keywords=["mood"]), sql, sf001)
    assert ok, msg


def test_unknown_region_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        archive.posts_in_region(spark, sf001, region="Narnia")
    with pytest.raises(ValueError):
        scoring.batch_region_sentiment(spark, sf001, region="uk")


@pytest.mark.parametrize("seconds", [1, 8])
def test_tumbling_buckets_of_other_lengths(spark, sf001, seconds):
    from moodscope.plans import feed
    from moodscope.plans.expected_sql import TUMBLING_BATCHES_SQL

    sql = TUMBLING_BATCHES_SQL.replace("25000000", str(seconds * 1_000_000))
    ok, msg = compare(feed.tumbling_batch_assignment(spark, sf001, seconds=seconds), sql, sf001)
    assert ok, msg
