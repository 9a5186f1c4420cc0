"""A stored table of hourly mood that is brought up to date run by run.

Two tables, to which every run adds partitions of its own:

* ``posts`` holds what the run's rows add to each post id: tokens, matches,
  score sum, earliest post time, and whether a deletion notice names the id.
  These parts add up, so an id whose rows come in several runs is pooled by a
  plain aggregation, in whatever order the runs arrive.
* ``hours`` holds the new totals of the hours that the run changed.  An hour's
  latest row counts.

A run compares the ids it brings with what was stored for them before, and adds
the difference to the hours concerned.  Other hours are neither read as posts nor
written.  Post ids grow with time, so ``posts`` is also partitioned by ranges of
ids, and a run reads only the ranges that it has ids in.

A run that failed is repeated under its number: it replaces its own partitions
and reads only those of earlier runs, so nothing counts twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.time import utc_hour
from moodscope.session import checkpoint_root, file_system
from moodscope.sinks.tables import overwrite_partition

# About three days of ids that hold a millisecond time above 22 lower bits.
IDS_PER_RANGE = 1 << 50

_POSTS_DDL = "tweet_id BIGINT, tweet_words BIGINT, matched_words BIGINT, score_sum DOUBLE, posted TIMESTAMP, deleted BOOLEAN"
_HOURS_DDL = "hour_start TIMESTAMP, scored_posts BIGINT, sentiment_sum DOUBLE, score_sum DOUBLE, matched_words BIGINT"
_TOTALS = ("scored_posts", "sentiment_sum", "score_sum", "matched_words")


@dataclass(frozen=True)
class HourlyMood:
    """The tables of one hourly report, in a database and folder of their own."""

    database: str
    root: str

    @property
    def posts(self) -> str:
        return f"{self.database}.mood_posts"

    @property
    def hours(self) -> str:
        return f"{self.database}.mood_hours"

    def create(self, spark: SparkSession) -> None:
        """Create both tables if absent; rows that the folder already holds are adopted."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        for table, ddl, parts in (
            (self.posts, f"{_POSTS_DDL}, run INT, id_range BIGINT", "run, id_range"),
            (self.hours, f"{_HOURS_DDL}, run INT", "run"),
        ):
            known = spark.catalog.tableExists(table)
            folder = f"{self.root}/{table.split('.')[1]}"
            files, path = file_system(spark, folder)
            files.mkdirs(path)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING ORC PARTITIONED BY ({parts}) LOCATION '{folder}'")
            if not known:
                spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def update(self, stats: DataFrame, deleted: DataFrame, run: int) -> None:
        """Bring the report up to date with run number ``run``.

        ``stats`` has the ``tweet_words``, ``matched_words``, ``score_sum`` and ``posted``
        of every post id in the run's rows, scored or not; ``deleted`` has the ``tweet_id``
        of every deletion notice among them.  Numbers must grow from run to run.
        """
        spark = stats.sparkSession
        notices = deleted.select("tweet_id", F.lit(True).alias("deleted"))
        parts = stats.withColumn("deleted", F.lit(False)).unionByName(notices, allowMissingColumns=True)
        id_range = F.floor(F.col("tweet_id") / F.lit(IDS_PER_RANGE)).alias("id_range")
        columns = [c.split()[0] for c in _POSTS_DDL.split(", ")]
        overwrite_partition(self.posts, parts.select(*columns, id_range), run=run, id_range=None)
        # A table can't be read while it is replaced; these are a few rows per changed hour.
        checkpoint_root(spark)
        overwrite_partition(self.hours, self._new_totals(spark, run).checkpoint(), run=run)

    def touched_ranges(self, spark: SparkSession, run: int) -> list[int]:
        """The ranges of ids that the run has rows in."""
        names = spark.sql(f"SHOW PARTITIONS {self.posts} PARTITION (run = {run})").collect()
        return [int(r[0].rsplit("=", 1)[1]) for r in names if not r[0].endswith("__HIVE_DEFAULT_PARTITION__")]

    def _new_totals(self, spark: SparkSession, run: int) -> DataFrame:
        """The totals, after the run, of the hours that it changes."""
        spark.catalog.refreshTable(self.posts)
        known = spark.table(self.posts).where((F.col("run") <= run) & F.col("id_range").isin(self.touched_ranges(spark, run)))
        earlier = F.col("run") < run
        per_id = known.groupBy("tweet_id").agg(
            F.max(F.col("run")).alias("last_run"), _pooled(earlier).alias("before"), _pooled(F.lit(True)).alias("after")
        )
        changed = per_id.where(F.col("last_run") == run)
        both = F.array(_share("before", -1), _share("after", 1))
        changes = changed.select(F.inline(F.filter(both, lambda s: s["hour_start"].isNotNull())))
        stored = self._latest(spark, run - 1).withColumn("changed", F.lit(False))
        rows = changes.withColumn("changed", F.lit(True)).unionByName(stored)
        sums = rows.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in _TOTALS], F.bool_or("changed").alias("changed"))
        return sums.where("changed").select("hour_start", *_TOTALS)

    def _latest(self, spark: SparkSession, run: int) -> DataFrame:
        """Every hour's totals after the given run."""
        spark.catalog.refreshTable(self.hours)
        rows = spark.table(self.hours).where(F.col("run") <= run)
        latest = rows.groupBy("hour_start").agg(F.max_by(F.struct(*_TOTALS), "run").alias("totals"))
        return latest.select("hour_start", "totals.*")

    def read(self, spark: SparkSession, run: int = 2**31 - 1) -> DataFrame:
        """The report after the given run, by default the last one: hours without a scored post have no row."""
        return self._latest(spark, run).where(F.col("scored_posts") > 0).select(
            "hour_start",
            "scored_posts",
            (F.col("sentiment_sum") / F.col("scored_posts")).alias("mean_sentiment"),
            (F.col("score_sum") / F.col("matched_words")).alias("weighted_sentiment"),
        )


def _pooled(rows: Column) -> Column:
    """One id's totals over the given rows."""

    def of(name: str) -> Column:
        return F.when(rows, F.col(name))

    return F.struct(
        F.sum(of("matched_words")).alias("matched_words"),
        F.sum(of("score_sum")).alias("score_sum"),
        F.min(of("posted")).alias("posted"),
        F.coalesce(F.bool_or(of("deleted")), F.lit(False)).alias("deleted"),
    )


def _share(state: str, sign: int) -> Column:
    """What an id in the given state adds to its hour, or takes from it; no hour if it isn't scored."""
    at = F.col(state)
    counts = (at["matched_words"] > 0) & ~at["deleted"]
    return F.struct(
        F.when(counts, utc_hour(at["posted"])).alias("hour_start"),
        F.lit(sign).cast("long").alias("scored_posts"),
        (F.try_divide(at["score_sum"], at["matched_words"]) * sign).alias("sentiment_sum"),
        (at["score_sum"] * sign).alias("score_sum"),
        (at["matched_words"] * sign).alias("matched_words"),
    )
