"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.staging import Staging


def _hook(neighbours: DataFrame) -> DataFrame:
    """Add to every (u, v) row ``low``, the smallest of u and all its neighbours v."""
    low = neighbours.groupBy("u").agg(F.min("v").alias("low"))
    return neighbours.join(low, "u").withColumn("low", F.least("u", "low"))


def _larger(links: DataFrame) -> DataFrame:
    """Move every node's larger neighbours to its smallest one."""
    both = links.union(links.select("v", "u"))
    return _hook(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _smaller(links: DataFrame) -> DataFrame:
    """Move every node and its smaller neighbours to the smallest one."""
    hooked = _hook(links)
    moved = F.explode(F.array("u", "v")).alias("u")
    return hooked.select(moved, F.col("low").alias("v")).where("u > v").distinct()


def _settled(links: DataFrame) -> bool:
    """True when every larger node has one link, to a node that is nowhere the larger one."""
    ends = links.select("u", "v").union(links.select("v", "v"))
    return ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < high").isEmpty()


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of its component.

    ``component`` is the smallest node reachable.  Links to null and to a node
    itself are ignored.  Each pass keeps one row per link at most, combines
    minima before the shuffle, and writes its result to the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    table = staging.keep(links)
    while not _settled(table):
        before, table = table, staging.keep(_smaller(_larger(table)))
        staging.drop(before)
    return table.select(F.col("u").alias("node"), F.col("v").alias("component"))
