"""Merging the small files that a stream leaves in its result tables.

A micro-batch adds a few small files to both tables.  Merging takes all rows
that a run stored for a day and writes them as files of a set size.  Files that
are large enough stay as they are, so late rows don't cause a whole day to be
written again.

Merged rows become visible by one rename of a complete folder, which takes a file
system with atomic renames.  The partition's number tells which batches it
holds, so readers know which others it replaces, and a stream that replays one
of these batches adds nothing.  A merge that stopped is finished by the next.
Corrected rows of a period take the place of the old ones in the same way.
The replaced folders are moved out of the table into ``_replaced`` next to it,
not deleted: clear that folder when no query reads the old files any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.time import utc, utc_date
from moodscope.session import delete_own, file_sizes, file_system, is_folder, move
from moodscope.sinks.tables import Part, ResultTables, in_parts, replaced_parts, run_parts

TARGET_BYTES = 128 << 20


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that the stream on ``checkpoint`` has finished, or -1."""
    numbers = (path.rsplit("/", 1)[-1] for path in file_sizes(spark, f"{checkpoint.rstrip('/')}/commits"))
    return max((int(n) for n in numbers if n.isdigit()), default=-1)


def merged_through(spark: SparkSession, table: str, run_id: str) -> int:
    """The last micro-batch of the run whose rows have been merged, or -1."""
    return max((part.last for part in run_parts(spark, table, run_id) if part.is_merged), default=-1)


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the files of ``table`` are."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first().data_type.rstrip("/")


def compact_run(
    spark: SparkSession,
    tables: ResultTables,
    run_id: str,
    through: int,
    target_bytes: int = TARGET_BYTES,
    before: Callable[[str, str], None] | None = None,
) -> None:
    """Merge what the run stored up to micro-batch ``through`` in both tables.

    All these batches must be finished (:func:`committed_batch`); the stream may
    go on meanwhile.  Afterwards the batches make at most one file per table and
    day that is smaller than half of ``target_bytes``.  ``before`` is called with a table
    and the next step (``write``, ``publish`` or ``retire``); an error that it raises stops the merge there.
    """
    for table in (tables.posts, tables.sentiment):
        _compact_table(spark, table, run_id, through, target_bytes, before or (lambda *_: None))


def _compact_table(
    spark: SparkSession, table: str, run_id: str, through: int, target_bytes: int, before: Callable[[str, str], None]
) -> None:
    parts = _live_parts(spark, table, run_id)
    folder = f"{table_folder(spark, table)}/run_id={run_id}"
    plan: dict[str, tuple[Part, list[Part]]] = {}
    for day, own in _by_day(parts).items():
        merged = sorted((p for p in own if p.is_merged), key=lambda p: p.last)
        new = [p for p in own if not p.is_merged and p.last <= through]
        if new:
            # Only the newest merged partition can be small; a large one stays as it is.
            small = [p for p in merged[-1:] if _size(spark, folder, p) < target_bytes]
            first = small[0].first if small else merged[-1].last + 1 if merged else 0
            revision = max((p.revision for p in small), default=0)
            plan[day] = Part.merged(first, through, day, revision), [*small, *new]
    if plan:
        sources = [part for _, old in plan.values() for part in old]
        _replace(spark, table, run_id, _stored(spark, table, run_id, sources), plan, target_bytes, before)


def correct_period(
    spark: SparkSession,
    table: str,
    run_id: str,
    rows: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    through: int,
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Put ``rows`` in the place of all that the run stored for windows from ``start`` until before ``end``, in UTC.

    ``through`` is the last finished micro-batch; later ones may add rows to the period.  Only the days
    of the period are written again.
    """
    days = {(start + dt.timedelta(days=n)).date().isoformat() for n in range((end.date() - start.date()).days + 1)}
    by_day = _by_day(p for p in _live_parts(spark, table, run_id) if p.last <= through)
    old = {day: by_day.get(day, []) for day in days}
    plan = {
        day: (Part.merged(0, through, day, 1 + max((p.revision for p in parts), default=0)), parts) for day, parts in old.items()
    }
    stored = _stored(spark, table, run_id, [part for parts in old.values() for part in parts])
    outside = (F.col("batch_start") < utc(start)) | (F.col("batch_start") >= utc(end))
    corrected = rows.withColumn("day", utc_date(F.col("batch_start"))).select(*stored.columns)
    _replace(spark, table, run_id, stored.where(outside).unionAll(corrected), plan, target_bytes, lambda *_: None)


def _live_parts(spark: SparkSession, table: str, run_id: str) -> list[Part]:
    """The run's partitions, once a merge that stopped half way is finished."""
    _adopt_merged(spark, table, run_id)
    parts = run_parts(spark, table, run_id)
    replaced = replaced_parts(parts)
    _retire(spark, table, run_id, replaced)
    return [p for p in parts if p not in set(replaced)]


def _stored(spark: SparkSession, table: str, run_id: str, parts: list[Part]) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).where((F.col("run_id") == run_id) & in_parts(parts)).drop("run_id", "batch_id")


def _replace(
    spark: SparkSession,
    table: str,
    run_id: str,
    rows: DataFrame,
    plan: dict[str, tuple[Part, list[Part]]],
    target_bytes: int,
    before: Callable[[str, str], None],
) -> None:
    """Write ``rows`` as the new partition of each planned day, and retire the day's old ones."""
    home = table_folder(spark, table)
    folder = f"{home}/run_id={run_id}"
    before(table, "write")
    sizes = {day: sum(_size(spark, folder, part) for part in old) for day, (_, old) in plan.items()}
    staged = _write_days(spark, rows, f"{home}/_merging", sizes, target_bytes)

    before(table, "publish")
    for day, (target, _) in plan.items():
        if is_folder(spark, f"{staged}/day={day}"):
            move(spark, f"{staged}/day={day}", _folder(folder, target))
    _adopt_merged(spark, table, run_id)
    delete_own(spark, staged)

    before(table, "retire")
    _retire(spark, table, run_id, [part for _, old in plan.values() for part in old])


def _by_day(parts: Iterable[Part]) -> dict[str, list[Part]]:
    days: dict[str, list[Part]] = {}
    for part in parts:
        days.setdefault(part.day, []).append(part)
    return days


def _folder(run_folder: str, part: Part) -> str:
    return f"{run_folder}/batch_id={part.batch_id}/day={part.day}"


def _size(spark: SparkSession, run_folder: str, part: Part) -> int:
    return sum(file_sizes(spark, _folder(run_folder, part)).values())


def _write_days(spark: SparkSession, rows: DataFrame, work: str, sizes: dict[str, int], target_bytes: int) -> str:
    """Write ``rows`` by day, each day in files of one to two times ``target_bytes``; returns the folder.

    Many small files take more room than their rows do in a large one.  If the files come out too small
    for that reason, they are written again from their true size.
    """
    earlier: list[str] = []
    while True:
        files = {day: max(1, size // target_bytes) for day, size in sizes.items()}
        firsts, total = {}, 0
        for day, count in files.items():
            firsts[day], total = total, total + count
        of_day = F.col("day").cast("string")

        def lookup(values: dict[str, int]) -> Column:
            return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[of_day]

        slot = lookup(firsts) + F.pmod(F.xxhash64("batch_start", "tweet_id"), lookup(files))
        staged = f"{work}/{uuid.uuid4().hex}"
        dealt = rows.repartitionById(total, slot.cast("int")).sortWithinPartitions("day", "batch_start")
        dealt.write.partitionBy("day").option("compression", "snappy").orc(staged)
        written = {day: sum(file_sizes(spark, f"{staged}/day={day}").values()) for day in sizes}
        if all(files[day] == 1 or written[day] >= files[day] * target_bytes * 0.75 for day in sizes):
            for folder in earlier:
                delete_own(spark, folder)
            return staged
        sizes, rows = written, spark.read.schema(rows.schema).orc(staged)
        earlier.append(staged)


def _adopt_merged(spark: SparkSession, table: str, run_id: str) -> None:
    """Make the merged folders of a run partitions of the table, also those of a merge that stopped before this."""
    run_folder = f"{table_folder(spark, table)}/run_id={run_id}"
    if not is_folder(spark, run_folder):
        return
    files, root = file_system(spark, run_folder)
    known = set(run_parts(spark, table, run_id))
    for batch in files.listStatus(root):
        name = batch.getPath().getName()
        if not name.startswith("batch_id=-"):
            continue
        for day in files.listStatus(batch.getPath()):
            part = Part(int(name.removeprefix("batch_id=")), day.getPath().getName().removeprefix("day="))
            if part not in known:
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({_spec(run_id, part)})")


def _spec(run_id: str, part: Part) -> str:
    return f"run_id = '{run_id}', batch_id = {part.batch_id}, day = DATE '{part.day}'"


def _retire(spark: SparkSession, table: str, run_id: str, parts: list[Part]) -> None:
    """Take replaced partitions out of the table and move their folders next to it."""
    home = table_folder(spark, table)
    aside = f"{home.rsplit('/', 1)[0]}/_replaced/{table}/{uuid.uuid4().hex}"
    if parts:
        specs = ", ".join(f"PARTITION ({_spec(run_id, part)})" for part in parts)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    for part in parts:
        folder = _folder(f"{home}/run_id={run_id}", part)
        if is_folder(spark, folder):
            move(spark, folder, _folder(aside, part))
    spark.catalog.refreshTable(table)
