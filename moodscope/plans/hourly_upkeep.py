"""Hourly mood kept up to date while the archive grows day by day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.time import utc_date
from moodscope.operators.posts import filter_language, flatten_posts
from moodscope.operators.sentiment import post_stats
from moodscope.plans.archive import posts
from moodscope.plans.scoring import deleted_ids, scores
from moodscope.session import fresh_folder
from moodscope.sinks.hourly import HourlyMood


def add_run(mood: HourlyMood, arrived: DataFrame, lexicon: DataFrame, run: int) -> None:
    """Bring the hourly report up to date with newly archived rows, deletion notices among them."""
    flat = flatten_posts(filter_language(arrived), "created_at").select("tweet_id", "text", "created_at")
    stats = post_stats(flat, lexicon, carry={"posted": F.min("created_at")}, carry_columns=["created_at"])
    mood.update(stats, deleted_ids(arrived), run)


def days_of_archive(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The archive's rows by UTC day of ``created_at``, oldest day first, rows without a time last.

    The archive is written out by day once, so that each run reads only its own rows.
    """
    folder = fresh_folder(spark, "arrivals")
    rows = posts(spark, tables_dir).select("id", "created_at", "lang", "text", "user", "coordinates", "place", "delete")
    rows.withColumn("day", utc_date(F.col("created_at"))).write.partitionBy("day").parquet(folder)
    schema = rows.withColumn("day", utc_date(F.col("created_at"))).schema
    arrived = spark.read.schema(schema).parquet(folder)
    days = sorted(r.day for r in arrived.where(F.col("day").isNotNull()).select("day").distinct().collect())
    return [arrived.where(F.col("day") == day) for day in days] + [arrived.where(F.col("day").isNull())]


def new_report(spark: SparkSession) -> HourlyMood:
    """An empty hourly report in a new database of its own."""
    mood = HourlyMood(f"hourly_{uuid.uuid4().hex[:12]}", fresh_folder(spark, "tables"))
    mood.create(spark)
    return mood


def hourly_sentiment_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report after the whole archive has arrived, one day a run.

    It equals the hourly report computed afresh without the posts that a deletion notice names.
    """
    mood, lexicon = new_report(spark), scores(spark, tables_dir)
    for run, arrived in enumerate(days_of_archive(spark, tables_dir), start=1):
        add_run(mood, arrived, lexicon, run)
    return mood.read(spark)
