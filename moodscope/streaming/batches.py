"""Helpers shared by the streaming jobs: run identity, replay-safe writes, triggers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodscope.session import is_folder


def run_id_for(checkpoint: str) -> str:
    """A stable id for the stream run owning ``checkpoint``.

    Restarts on the same checkpoint get the same id, so their replayed batches
    overwrite; a new checkpoint gets a new id, so earlier rows are kept.
    """
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def tag_batch(df: DataFrame, run_id: str, batch_id: int) -> DataFrame:
    """Add the ``run_id`` and ``batch_id`` partition columns."""
    return df.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))


def replace_batch_files(df: DataFrame, path: str, run_id: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path``, replacing that batch's partition."""
    (
        tag_batch(df, run_id, batch_id)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "batch_id")
        .parquet(path)
    )


def read_run_files(spark, path: str, run_id: str, columns: str) -> DataFrame:
    """Rows with the given columns (DDL) written by one run under ``path``; none if it wrote nothing."""
    schema = f"{columns}, run_id string, batch_id long"
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("run_id") == F.lit(run_id))


def with_trigger(
    writer: DataStreamWriter, processing_seconds: int | None, available_now: bool
) -> DataStreamWriter:
    """Process what is available and stop, or fire every ``processing_seconds``."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_seconds:
        return writer.trigger(processingTime=f"{int(processing_seconds)} seconds")
    return writer


class PlannedStop(Exception):
    """Raised on purpose in a step of a micro-batch, to stop a stream there."""


def stop_before(step: str, batch_id: int) -> Callable[[str, int], None]:
    """A callback that stops a stream before ``step`` of its micro-batch ``batch_id``."""

    def reached(next_step: str, number: int) -> None:
        if (next_step, number) == (step, batch_id):
            raise PlannedStop(f"stopped before {step!r} of batch {number}")

    return reached


def failure(error: StreamingQueryException) -> str:
    """What made a stream fail: its first message and the innermost cause.

    Suppressed exceptions, which only repeat where the error came from, are left out.
    """
    lines = str(error).splitlines()
    causes = [line.strip() for line in lines if re.match(r"Caused by: ", line)]
    python = [line.strip() for line in lines if re.match(r"\s*[\w.]+(Error|Exception|Stop): ", line)]
    return " | ".join(dict.fromkeys(part[:500] for part in [*lines[:1], *python[-1:], *causes[-1:]]))


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise RuntimeError(f"stream {query.name or query.id} failed: {failure(error)}") from error
    return query


def run_until_stopped(query: StreamingQuery) -> bool:
    """Wait for a query with a planned stop; True if it stopped there, False if it finished before.

    Nothing of the stream runs on after this.
    """
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        return True
    return False
