"""Geofencing of located posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.functions.geo import REGIONS, Box, region


def in_box(located: DataFrame, box: Box) -> DataFrame:
    """Located posts inside ``box`` (edges inclusive, both coordinates non-null)."""
    return located.where(box.contains(F.col("latitude"), F.col("longitude")))


def in_region(located: DataFrame, name: str) -> DataFrame:
    """Located posts inside the preset region ``name``; unknown names raise."""
    return in_box(located, region(name))


def tag_regions(located: DataFrame, boxes: dict[str, Box] | None = None) -> DataFrame:
    """One row per (row, region it lies in), with the region name in ``region``.

    Built as an array of matching names exploded in the same stage, so every
    region is tested in one pass over the rows with no join.
    """
    boxes = boxes or REGIONS
    lat, lon = F.col("latitude"), F.col("longitude")
    names = F.filter(
        F.array(*[F.when(b.contains(lat, lon), F.lit(n)) for n, b in boxes.items()]),
        lambda x: x.isNotNull(),
    )
    return located.select("*", F.explode(names).alias("region"))


def region_names(spark, boxes: dict[str, Box] | None = None) -> DataFrame:
    """The preset region names as a one-column frame, to report empty regions."""
    return spark.createDataFrame([(n,) for n in (boxes or REGIONS)], "region string")
