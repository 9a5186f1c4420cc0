"""Inspection previews: a few rows of a result, in no particular order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS = 20


def preview_rows(df: DataFrame, rows: int = DEFAULT_ROWS) -> DataFrame:
    """At most ``rows`` rows of ``df``; which ones is open.

    Spark stops reading once enough rows are found.
    """
    return df.limit(rows)


def preview_per_group(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """At most ``rows`` rows per group of ``keys``; which ones is open.

    Ranks within each group with a window that Spark cuts short after
    ``rows`` rows per group (a group limit), so a large group is never
    collected whole.
    """
    w = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= rows).drop("_n")
