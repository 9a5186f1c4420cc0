"""The smallest place around a point, against a test of every box."""

from __future__ import annotations

import math
import random

import pytest

import plain_rules as rules
from compare import data_dir, same_rows
from moodscope.operators.places import near_boxes, smallest_places
from moodscope.plans import archive


def smallest(lat, lon, boxes):
    held = [((n - s) * (e - w), s, w, n, e) for s, w, n, e in boxes if s <= lat <= n and w <= lon <= e]
    return min(held)[1:] if held else (None,) * 4


def plain_box(post):
    rings = ((post["place"] or {}).get("bounding_box") or {}).get("coordinates") or [None]
    known = [(v[-1], v[0]) for v in rings[0] or [] if v and all(x is not None and math.isfinite(x) for x in (v[0], v[-1]))]
    if not known:
        return None
    lats, lons = zip(*known, strict=True)
    return min(lats), min(lons), max(lats), max(lons)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_posts_with_a_bare_point(spark, name):
    posts = rules.table(data_dir(name), "posts")
    boxes = {box for post in posts if (box := plain_box(post))}
    expected = []
    for post in posts:
        point = (post["coordinates"] or {}).get("coordinates") or []
        if post["lang"] == "en" and plain_box(post) is None and point and point[0] is not None and point[-1] is not None:
            expected.append((post["id"], point[-1], point[0], *smallest(point[-1], point[0], boxes)))
    assert any(row[3] is not None for row in expected)
    ok, msg = same_rows(archive.reverse_geocode_posts(spark, data_dir(name)).collect(), expected)
    assert ok, msg


def test_a_hundred_thousand_boxes(spark):
    rng = random.Random(4)
    boxes = []
    for _ in range(100_000):
        south, west, size = rng.uniform(-90, 90), rng.uniform(-180, 180), 2 ** rng.uniform(-14, 3)
        boxes.append((south, west, south + size * rng.random(), west + size * rng.random()))
    boxes += [(-90.0, -1000.0, 90.0, 1000.0), (10.0, 10.0, 10.0, 10.0), (10.0, 10.0, 10.0, 11.0)]
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)] + [(60, 10.0, 10.0), (61, None, 1.0), (62, 91.0, 0.0)]
    table = spark.createDataFrame(points, "id long, latitude double, longitude double")
    known = spark.createDataFrame(boxes, "south double, west double, north double, east double")
    got = {r.id: tuple(r)[3:] for r in smallest_places(table, known).collect()}
    assert got == {i: smallest(a, b, boxes) if a is not None else (None,) * 4 for i, a, b in points}


def test_points_meet_few_of_many_overlapping_boxes(spark):
    rng = random.Random(5)
    boxes = []
    for _ in range(16_000):
        south, west = rng.uniform(0, 3), rng.uniform(0, 3)
        boxes.append((south, west, south + rng.uniform(0, 1.2), west + rng.uniform(0, 1.6)))
    points = [(rng.uniform(1, 3), rng.uniform(1, 3)) for _ in range(50)]
    table = spark.createDataFrame(points, "latitude double, longitude double")
    around = sum(s <= lat <= n and w <= lon <= e for lat, lon in points for s, w, n, e in boxes)
    known = spark.createDataFrame(boxes, "south double, west double, north double, east double")
    assert near_boxes(table, known).count() < around / 20
    assert {tuple(r) for r in smallest_places(table, known).collect()} == {(*p, *smallest(*p, boxes)) for p in points}
