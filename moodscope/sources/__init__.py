"""Readers for posts, lexicon lines, message logs and text lines, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal the rows evenly over ``min_partitions`` partitions if the caller asks for more than there are."""
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df
