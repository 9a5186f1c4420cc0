"""Point and place extraction, location resolution and box tests.

Coordinates arrive as ``[longitude, latitude]``.  A point gives its first
element as longitude and its last as latitude; a place gives the first vertex
of the first ring of its bounding-box polygon (a corner, not the centre).
Missing or empty arrays give null instead of failing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """An axis-aligned latitude/longitude box with inclusive edges.

    Boxes never cross the antimeridian.
    """

    name: str
    south: float
    west: float
    north: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """True when both coordinates are non-null and inside the box."""
        return (
            latitude.isNotNull()
            & longitude.isNotNull()
            & latitude.between(F.lit(self.south), F.lit(self.north))
            & longitude.between(F.lit(self.west), F.lit(self.east))
        )


# Preset regions as (south, west, north, east) in degrees.
REGIONS: dict[str, Box] = {
    b.name: b
    for b in (
        Box("Australia", -42.565406, 112.894454, -12.141625, 155.521404),
        Box("London", 51.248325, -0.637189, 51.734844, 0.311755),
        Box("USA", 23.357475, -126.549851, 49.178176, -66.960012),
        Box("Lombardia", 44.973063, 8.488667, 46.5868, 10.75668),
        Box("UK", 49.788002, -7.739949, 60.999482, 1.488566),
        Box("world", -90.0, -180.0, 90.0, 180.0),
    )
}


def region(name: str) -> Box:
    """The preset region called ``name`` (case-sensitive); raises on others."""
    try:
        return REGIONS[name]
    except KeyError:
        raise ValueError(f"unknown region {name!r}; expected one of {sorted(REGIONS)}") from None


def point_longitude(point: Column) -> Column:
    """First element of a ``[lon, lat(, ...)]`` array; null when absent."""
    return F.get(point, 0)


def point_latitude(point: Column) -> Column:
    """Last element of a ``[lon, lat(, ...)]`` array; null when absent."""
    return F.get(point, F.size(point) - 1)


def place_corner(rings: Column) -> Column:
    """First vertex of the first ring of a polygon; null when any level is missing."""
    return F.get(F.get(rings, 0), 0)
