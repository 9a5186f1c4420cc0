"""The batch sentiment job: Snappy ORC tables, create-if-absent, plain appends."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from moodscope.plans import scoring
from moodscope.plans.archive import batch_located_posts
from moodscope.plans.expected_sql import (
    ENGLISH_SENTIMENT_SQL,
    LOCATED_POSTS_SQL,
    UNDELETED_POSTS_SQL,
    UNDELETED_SENTIMENT_SQL,
)
from moodscope.sinks.tables import ResultTables, create_result_tables, remove_posts


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return ResultTables("batch", root=str(tmp_path_factory.mktemp("tables")), database="jobtest")


def test_job_writes_snappy_orc_and_returns_its_rows(spark, sf001, tables):
    rows = scoring.batch_sentiment_job(spark, sf001, tables)
    ok, msg = compare(rows, ENGLISH_SENTIMENT_SQL, sf001)
    assert ok, msg
    ok, msg = compare(spark.table(tables.posts).drop("run_id"), LOCATED_POSTS_SQL, sf001)
    assert ok, msg
    files = glob.glob(os.path.join(tables.root, "jobtest", "*", "*", "*.orc"))
    assert files and all(".snappy." in f for f in files)


def test_rerun_appends_and_create_is_idempotent(spark, sf001, tables):
    before = spark.table(tables.sentiment).count()
    create_result_tables(spark, tables)
    assert spark.table(tables.sentiment).count() == before
    scoring.batch_sentiment_job(spark, sf001, tables)
    assert spark.table(tables.sentiment).count() == 2 * before
    posts = spark.table(tables.posts)
    assert posts.count() == 2 * batch_located_posts(spark, sf001).count()


def test_rerun_job_stores_every_row_twice(spark, sf001):
    out = scoring.batch_sentiment_rerun(spark, sf001)
    assert out.where(F.col("copies") != 2).count() == 0
    ok, msg = compare(out.drop("copies"), ENGLISH_SENTIMENT_SQL, sf001)
    assert ok, msg


def test_job_returns_every_row_when_it_writes_many_files(spark, sf001, tmp_path):
    tables = ResultTables("batch", root=str(tmp_path), database="manyfiles")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = scoring.batch_sentiment_job(spark, sf001, tables)
        files = glob.glob(os.path.join(str(tmp_path), "manyfiles", "ademo_sentiment_batch", "*", "*.orc"))
        assert len(files) > 1
        ok, msg = compare(rows, ENGLISH_SENTIMENT_SQL, sf001)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert ok, msg


def test_posts_output_is_what_the_job_appended(spark, sf001, tmp_path):
    tables = ResultTables("batch", root=str(tmp_path), database="postsout")
    rows = scoring.batch_posts_output(spark, sf001, tables)
    ok, msg = compare(rows, LOCATED_POSTS_SQL, sf001)
    assert ok, msg
    assert spark.table(tables.sentiment).count() > 0


def test_runs_into_the_same_tables_return_their_own_rows(spark, sf001, tmp_path):
    tables = ResultTables("batch", root=str(tmp_path), database="tworuns")
    first = scoring.batch_sentiment_job(spark, sf001, tables)
    n = first.count()
    second = scoring.batch_sentiment_job(spark, sf001, tables)
    assert n == first.count() == second.count() and n > 0
    assert spark.table(tables.sentiment).count() == 2 * n


def test_deleted_posts_leave_both_tables(spark, sf001, tmp_path):
    tables = ResultTables("batch", root=str(tmp_path), database="purged")
    rows = scoring.purge_deleted_posts(spark, sf001, tables)
    for found, sql in ((rows, UNDELETED_SENTIMENT_SQL), (spark.table(tables.posts).drop("run_id"), UNDELETED_POSTS_SQL)):
        ok, msg = compare(found, sql, sf001)
        assert ok, msg
    left = rows.count()
    remove_posts(spark, tables.sentiment, scoring.deleted_ids(scoring.posts(spark, sf001)))
    assert spark.table(tables.sentiment).count() == left
