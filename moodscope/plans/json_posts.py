"""Jobs over files with one JSON post per line, as the archive of the post topic holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.time import utc_date
from moodscope.plans import table_path
from moodscope.plans.feed import POSTS_TOPIC, log
from moodscope.plans.scoring import own_tables, run_batch_sentiment
from moodscope.schemas import SENTIMENT_OUTPUT_COLUMNS
from moodscope.session import file_sizes, file_system, fresh_folder, move
from moodscope.sinks.post_archive import archived_lines, write_archive
from moodscope.sinks.tables import ResultTables
from moodscope.sources.feed import only_topic
from moodscope.sources.lexicon import read_lexicon_lines
from moodscope.sources.posts import posts_of_lines, stream_daily_posts
from moodscope.streaming.sentiment import SentimentStream, read_sentiment, start_sentiment_stream

DAY_SECONDS = 86_400


def new_archive(spark: SparkSession, tables_dir: str) -> str:
    """File the post topic as lines of JSON by day; returns the folder."""
    folder = fresh_folder(spark, "archive")
    write_archive(only_topic(log(spark, tables_dir), POSTS_TOPIC), folder)
    return folder


def archive_sentiment_job(spark: SparkSession, tables_dir: str, tables: ResultTables | None = None) -> DataFrame:
    """Run the batch job on the JSON archive of the post topic; returns the sentiment rows it appended.

    The job fills new tables unless some are given.
    """
    archive = posts_of_lines(archived_lines(spark, new_archive(spark, tables_dir)))
    lexicon = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))
    return run_batch_sentiment(spark, archive, lexicon, tables or own_tables(spark)).sentiment


class LandingFolder:
    """A folder whose JSON post files are scored day by day as they land, and then put aside.

    Files of one day land together, by one rename of their folder, and make one micro-batch.
    They are moved to ``consumed`` after the stream has noted the batch as done, so
    a stream that stops before finds them again.  A new instance on the same checkpoint goes on where the last one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        consumed: str,
        checkpoint: str,
        lexicon_lines: DataFrame,
        tables: ResultTables,
        region: str = "world",
        before=None,
    ) -> None:
        self.spark, self.landing, self.consumed = spark, landing.rstrip("/"), consumed.rstrip("/")
        files, folder = file_system(spark, self.landing)
        files.mkdirs(folder)
        settings = SentimentStream(region=region, batch_seconds=DAY_SECONDS, every_seconds=1)
        posts = stream_daily_posts(spark, self.landing)
        self.query, self.run_id = start_sentiment_stream(
            spark, posts, lexicon_lines, checkpoint, tables, settings, before=before
        )

    def land(self, folder: str, day: str) -> None:
        """Hand over the files of one day."""
        move(self.spark, folder, f"{self.landing}/day={day}")

    def catch_up(self) -> None:
        """Wait until all files that have landed are scored, and put them aside."""
        landed = list(file_sizes(self.spark, self.landing))
        self.query.processAllAvailable()
        for path in landed:
            day, name = path.rsplit("/", 2)[-2:]
            move(self.spark, path, f"{self.consumed}/{day}/{name}")

    def close(self) -> None:
        """Stop following the folder; call it after :meth:`catch_up`, when no batch is running."""
        self.query.stop()


def archived_days(spark: SparkSession, archive: str) -> list[tuple[str, str]]:
    """The days of an archive in order, each with the folder of its posts."""
    folders = {path.rsplit("/", 1)[0] for path in file_sizes(spark, f"{archive}/kind=object")}
    return sorted((folder.rsplit("day=", 1)[1], folder) for folder in folders)


def stream_archive_sentiment(spark: SparkSession, tables_dir: str, region: str = "world") -> DataFrame:
    """Per day and post id, the sentiment of the English posts in ``region``, scored as each day's JSON files land."""
    archive, tables = new_archive(spark, tables_dir), own_tables(spark, "streaming")
    lexicon = read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines"))
    landing, consumed, checkpoint = (fresh_folder(spark, kind) for kind in ("landing", "consumed", "streams"))
    folder = LandingFolder(spark, landing, consumed, checkpoint, lexicon, tables, region)
    for day, files in archived_days(spark, archive):
        folder.land(files, day)
        folder.catch_up()
    folder.close()
    stored = read_sentiment(spark, tables, folder.run_id)
    return stored.select(utc_date(F.col("batch_start")).alias("day"), *SENTIMENT_OUTPUT_COLUMNS)
