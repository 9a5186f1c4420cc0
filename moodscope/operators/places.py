"""The smallest known box around a point, by an index of grid cells.

Boxes are sorted into shapes: height and width, each up to the next power of two.  Every shape has
a grid with cells of that height and width, so a box lies in four cells at most, and boxes and points
are joined by equality instead of being tested one by one.

Where many boxes overlap, most of a cell's boxes are far from the smallest.  So each point first gets
a bound: the least area of a box that fills a whole small square around it, of which one number
per square is kept.  Then it is tested only against boxes of shapes that can be that small.
The more boxes there are, the lower the bounds, so a point meets about as many boxes as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX = ["south", "west", "north", "east"]
# Cells are 2**n degrees high and 2**m wide; sides that are longer than 2**COARSEST have one row or column for all.
FINEST, COARSEST = -10, 9
WHOLE = COARSEST + 1


def place_box(rings: Column) -> Column:
    """The box around the vertices of a polygon's first ring, as a struct, or null if it has none with two finite numbers."""

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))

    longitude = lambda v: F.get(v, F.lit(0))
    latitude = lambda v: F.get(v, F.size(v) - 1)
    known = F.filter(F.get(rings, F.lit(0)), lambda v: finite(longitude(v)) & finite(latitude(v)))
    latitudes, longitudes = F.transform(known, latitude), F.transform(known, longitude)
    box = F.struct(
        F.array_min(latitudes).alias("south"),
        F.array_min(longitudes).alias("west"),
        F.array_max(latitudes).alias("north"),
        F.array_max(longitudes).alias("east"),
    )
    return F.when(F.size(known) > 0, box)


def _power(side: Column) -> Column:
    """The power of two that a side goes up to."""
    return F.greatest(F.lit(FINEST), F.least(F.lit(WHOLE), F.ceil(F.log2(F.greatest(side, F.lit(2.0**FINEST)))))).cast("int")


def _cell(value: Column, power: Column) -> Column:
    return F.when(power == WHOLE, F.lit(0).cast("long")).otherwise(F.floor(value / F.pow(F.lit(2.0), power)))


def _touched(boxes: DataFrame) -> DataFrame:
    """Each box with the cells of its shape's grid that it touches."""
    span = lambda low, high, power: F.explode(F.sequence(_cell(F.col(low), F.col(power)), _cell(F.col(high), F.col(power))))
    return boxes.withColumn("row", span("south", "north", "tall")).withColumn("column", span("west", "east", "wide"))


def _filled(boxes: DataFrame) -> DataFrame:
    """The least area (``bound``) of the boxes that fill a square, a quarter to half as wide as their shorter side.

    A long box is filed in its first few squares each way only: a bound needn't be the best one.
    """
    size = F.pow(F.lit(2.0), F.col("power") - 2)

    def with_filled(rows: DataFrame, name: str, low: str, high: str) -> DataFrame:
        first, end = F.ceil(F.col(low) / size), F.floor(F.least(F.col(high), F.col(low) + 5 * size) / size)
        # Where no square is filled, the sequence runs down to the end, which the condition leaves out.
        return rows.withColumn("end", end).withColumn(name, F.explode(F.sequence(first, end))).where(F.col(name) < F.col("end"))

    rows = boxes.withColumn("power", F.least("tall", "wide")).where(F.col("power") < WHOLE)
    squares = with_filled(with_filled(rows, "row", "south", "north"), "column", "west", "east")
    return squares.groupBy("power", "row", "column").agg(F.min("area").alias("bound"))


def near_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """The distinct points (latitude, longitude), each with the boxes around it (``area`` and sides) that may be the smallest."""
    tall, wide = F.col("north") - F.col("south"), F.col("east") - F.col("west")
    known = boxes.select(*BOX).distinct().withColumns({"area": tall * wide, "tall": _power(tall), "wide": _power(wide)})
    once = points.select("latitude", "longitude").where("latitude IS NOT NULL AND longitude IS NOT NULL").distinct()

    def looked(rows: DataFrame, tall: Column, wide: Column) -> DataFrame:
        return rows.withColumn("row", _cell(F.col("latitude"), tall)).withColumn("column", _cell(F.col("longitude"), wide))

    squares = once.withColumn("power", F.explode(F.sequence(F.lit(FINEST), F.lit(COARSEST))))
    filled = looked(squares, F.col("power") - 2, F.col("power") - 2).join(_filled(known), ["power", "row", "column"])
    bounds = filled.groupBy("latitude", "longitude").agg(F.min("bound").alias("bound"))
    bounded = once.join(bounds, ["latitude", "longitude"], "left")
    small_enough = lambda area: F.col("bound").isNull() | (F.col(area) <= F.col("bound"))
    # A few hundred shapes at most, however many boxes there are.
    shapes = F.broadcast(known.groupBy("tall", "wide").agg(F.min("area").alias("least")))
    shaped = looked(bounded.join(shapes, small_enough("least")), F.col("tall"), F.col("wide"))
    inside = F.col("latitude").between(F.col("south"), F.col("north")) & F.col("longitude").between(F.col("west"), F.col("east"))
    held = shaped.join(_touched(known), ["tall", "wide", "row", "column"]).where(inside & small_enough("area"))
    return held.select("latitude", "longitude", "area", *BOX)


def smallest_places(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``points`` (latitude, longitude and any other columns) with the smallest of ``boxes`` around each, edges inclusive.

    The columns ``south``, ``west``, ``north`` and ``east`` are null where no box holds the point.  Of
    boxes of equal area, the one that is less in this order of columns is taken.  Every row stays.
    """
    best = near_boxes(points, boxes).groupBy("latitude", "longitude").agg(F.min(F.struct("area", *BOX)).alias("place"))
    joined = points.join(best, ["latitude", "longitude"], "left")
    return joined.select(*points.columns, *[F.col("place")[side].alias(side) for side in BOX])
