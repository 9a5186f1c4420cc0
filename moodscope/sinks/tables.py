"""The two result tables of each processing mode, stored as Snappy ORC.

All tables are partitioned by ``run_id``.  Batch runs append plainly, each under
a new id: a rerun stores every row again.  A stream keeps one id per checkpoint
and has two more partition columns: ``batch_id`` (the micro-batch) and ``day``
(the UTC day of ``batch_start``).  Every micro-batch replaces exactly its own
partitions, so a batch replayed after a failure overwrites instead of
duplicating, while a stream started on a new checkpoint never touches the
rows of earlier runs.

Many micro-batches of a day can be merged into one partition
(:mod:`moodscope.sinks.compaction`), whose negative ``batch_id`` names the
batches that it holds.  Should a merge stop half way, the partitions that it
replaced may still be there; :func:`read_run` leaves their rows out.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.time import utc_date
from moodscope.schemas import (
    POSTS_OUTPUT_COLUMNS,
    POSTS_OUTPUT_DDL,
    SENTIMENT_OUTPUT_COLUMNS,
    SENTIMENT_OUTPUT_DDL,
)
from moodscope.session import file_system, fresh_folder

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# More micro-batches than one run can have; merged partitions are numbered in these steps.
MOST_BATCHES = 1 << 26


@dataclass(frozen=True)
class ResultTables:
    """Names and storage root of a posts table and a sentiment table.

    ``mode`` is ``batch`` or ``streaming``; the default names end with it.
    ``root`` is the folder holding one sub-folder per table; when None the
    tables are managed by the session catalog's warehouse.
    """

    mode: str = "batch"
    root: str | None = None
    prefix: str = "ademo"
    database: str | None = None

    def _name(self, kind: str) -> str:
        name = f"{self.prefix}_{kind}_{self.mode}"
        return f"{self.database}.{name}" if self.database else name

    @property
    def posts(self) -> str:
        return self._name("tweets")

    @property
    def sentiment(self) -> str:
        return self._name("sentiment")

    @property
    def streaming(self) -> bool:
        return self.mode == "streaming"


def _folder(tables: ResultTables, name: str) -> str | None:
    if tables.root is None:
        return None
    return f"{tables.root.rstrip('/')}/{name.replace('.', '/')}"


def _location(spark: SparkSession, tables: ResultTables, name: str) -> str:
    """LOCATION clause for an external table, making its folder if needed.

    The folder is made through the Hadoop file system of the path, so this
    works the same on local disks, HDFS and object stores.
    """
    folder = _folder(tables, name)
    if folder is None:
        return ""
    files, path = file_system(spark, folder)
    files.mkdirs(path)
    return f" LOCATION '{folder}'"


def create_result_tables(spark: SparkSession, tables: ResultTables) -> None:
    """Create both tables if absent, as ORC with Snappy; idempotent.

    With a storage root the tables are external: creating them over folders
    that already hold rows adopts those rows instead of failing, including
    the partitions of earlier runs.
    """
    if tables.database:
        where = f" LOCATION '{tables.root.rstrip('/')}/{tables.database}.db'" if tables.root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {tables.database}{where}")
    extra, parts = "run_id STRING", "run_id"
    if tables.streaming:
        extra, parts = "run_id STRING, batch_id BIGINT, day DATE", "run_id, batch_id, day"
    for name, ddl in ((tables.posts, POSTS_OUTPUT_DDL), (tables.sentiment, SENTIMENT_OUTPUT_DDL)):
        if tables.streaming:
            ddl = "batch_start TIMESTAMP, " + ddl
        known = spark.catalog.tableExists(name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, {extra}) USING ORC"
            f" OPTIONS (compression 'snappy') PARTITIONED BY ({parts}){_location(spark, tables, name)}"
        )
        if tables.root is not None and not known:
            # Adopt the partitions that earlier runs left in the folder.
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _write_partition(verb: str, table: str, rows: DataFrame, **partition: str | int | None) -> None:
    """Run ``verb`` (INSERT INTO or INSERT OVERWRITE) on the given partition of ``table``.

    The columns given as None are last in ``rows`` and take their values from there.
    """
    spark, view = rows.sparkSession, f"_rows_{uuid.uuid4().hex}"
    spec = ", ".join(name if value is None else f"{name} = {value!r}" for name, value in partition.items())
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"{verb} {table} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_partition(table: str, rows: DataFrame, **partition: str | int | None) -> None:
    """Replace the given partition of ``table``, and all below it, by ``rows``.

    The columns given as None are last in ``rows`` and take their values from there.
    """
    spark = rows.sparkSession
    # Not the dynamic mode, which would keep what a replay no longer writes.
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "static")
    try:
        _write_partition("INSERT OVERWRITE", table, rows, **partition)
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)


def append_run(table: str, rows: DataFrame, run_id: str) -> DataFrame:
    """Append ``rows`` to ``table`` as the run ``run_id``; returns that run's stored rows.

    Reading them back touches no other run's partition, so jobs that append at
    the same time each get their own rows.
    """
    _write_partition("INSERT INTO", table, rows, run_id=run_id)
    return read_run(rows.sparkSession, table, run_id).select(*rows.columns)


def remove_posts(spark: SparkSession, table: str, ids: DataFrame) -> None:
    """Remove the rows of the batch table ``table`` whose ``tweet_id`` is in ``ids``.

    Only the runs that hold such a row are rewritten.  Their other rows are
    first written to the shared work folder, because a partition can't be read
    while it is replaced.
    """
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    touched = [r.run_id for r in stored.join(ids, "tweet_id", "left_semi").select("run_id").distinct().collect()]
    for run_id in touched:
        folder = fresh_folder(spark, "kept")
        stored.where(F.col("run_id") == run_id).drop("run_id").join(ids, "tweet_id", "left_anti").write.parquet(folder)
        kept = spark.read.schema(stored.drop("run_id").schema).parquet(folder).select(*stored.drop("run_id").columns)
        _write_partition("INSERT OVERWRITE", table, kept, run_id=run_id)
    spark.catalog.refreshTable(table)


def _replace_batch(table: str, rows: DataFrame, columns: list[str], run_id: str, batch_id: int) -> int:
    """Overwrite the partitions of one micro-batch with ``rows``; returns their number.

    The rows are counted while they are written.  A batch without rows leaves no partition.
    """
    written = Observation()
    counted = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    by_day = counted.select("batch_start", *columns, utc_date(F.col("batch_start")).alias("day"))
    overwrite_partition(table, by_day, run_id=run_id, batch_id=int(batch_id), day=None)
    return written.get["rows"]


def replace_batch_posts(tables: ResultTables, posts: DataFrame, run_id: str, batch_id: int) -> int:
    """Write one micro-batch of located posts, replacing that batch's rows; returns their number."""
    return _replace_batch(tables.posts, posts, POSTS_OUTPUT_COLUMNS, run_id, batch_id)


def replace_batch_sentiment(tables: ResultTables, rows: DataFrame, run_id: str, batch_id: int) -> int:
    """Write one micro-batch of sentiment rows, replacing that batch's rows; returns their number."""
    return _replace_batch(tables.sentiment, rows, SENTIMENT_OUTPUT_COLUMNS, run_id, batch_id)


class Part(NamedTuple):
    """A partition of a stream table within its run: the micro-batches ``first`` to ``last`` of one day."""

    batch_id: int
    day: str

    @classmethod
    def merged(cls, first: int, last: int, day: str, revision: int = 0) -> Part:
        """The partition for the merged rows of the batches ``first`` to ``last``; a later revision has corrected rows."""
        return cls(-((revision * MOST_BATCHES + first) * MOST_BATCHES + last) - 1, day)

    @property
    def is_merged(self) -> bool:
        return self.batch_id < 0

    @property
    def first(self) -> int:
        return (-self.batch_id - 1) // MOST_BATCHES % MOST_BATCHES if self.is_merged else self.batch_id

    @property
    def last(self) -> int:
        return (-self.batch_id - 1) % MOST_BATCHES if self.is_merged else self.batch_id

    @property
    def revision(self) -> int:
        return (-self.batch_id - 1) // MOST_BATCHES**2 if self.is_merged else 0

    def replaced_by(self, other: Part) -> bool:
        """True when ``other`` is a merged partition that holds these batches too, at least as corrected."""
        holds = other.first <= self.first and self.last <= other.last and self.revision <= other.revision
        return other.is_merged and other != self and other.day == self.day and holds


def run_parts(spark: SparkSession, table: str, run_id: str) -> list[Part]:
    """The partitions of one run in a stream table."""
    names = spark.sql(f"SHOW PARTITIONS {table} PARTITION (run_id = '{run_id}')").collect()
    fields = [dict(f.split("=", 1) for f in row[0].split("/")) for row in names]
    return [Part(int(f["batch_id"]), f["day"]) for f in fields]


def replaced_parts(parts: Iterable[Part]) -> list[Part]:
    """Partitions whose rows a merged one holds as well, left behind by a merge that stopped."""
    merged: dict[str, list[Part]] = {}
    for part in parts:
        if part.is_merged:
            merged.setdefault(part.day, []).append(part)
    return [part for part in parts if any(part.replaced_by(other) for other in merged.get(part.day, ()))]


QUARANTINE_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "key BINARY, value BINARY, reason STRING"
)


def create_quarantine_table(spark: SparkSession, name: str, root: str | None = None) -> None:
    """Create the table of set-aside messages (raw key and value kept) if absent."""
    location = ""
    if root is not None:
        location = _location(spark, ResultTables(root=root), name)
    known = spark.catalog.tableExists(name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({QUARANTINE_DDL}, run_id STRING) USING ORC"
        f" OPTIONS (compression 'snappy') PARTITIONED BY (run_id){location}"
    )
    if root is not None and not known:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def new_run_id() -> str:
    """The id of a new batch run."""
    return uuid.uuid4().hex[:16]


def in_parts(parts: Iterable[Part]) -> Column:
    """True for the rows of the given partitions of a run."""
    days: dict[str, list[int]] = {}
    for part in parts:
        days.setdefault(part.day, []).append(part.batch_id)
    tests = [(F.col("day") == dt.date.fromisoformat(day)) & F.col("batch_id").isin(ids) for day, ids in days.items()]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def read_run(spark: SparkSession, table: str, run_id: str) -> DataFrame:
    """Rows one run stored in a result table (partition-pruned), each once.

    The table is refreshed first: micro-batches write from the stream's own
    session, so this session's cached file listing may be stale.
    """
    spark.catalog.refreshTable(table)
    rows = spark.table(table).where(f"run_id = '{run_id}'")
    if "batch_id" not in rows.columns:
        return rows
    replaced = replaced_parts(run_parts(spark, table, run_id))
    return rows.where(~in_parts(replaced)) if replaced else rows


def read_batch(spark: SparkSession, table: str, run_id: str, batch_id: int) -> DataFrame:
    """Rows that one micro-batch has just stored in a stream table."""
    spark.catalog.refreshTable(table)
    return spark.table(table).where((F.col("run_id") == run_id) & (F.col("batch_id") == int(batch_id)))
