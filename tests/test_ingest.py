"""Reading nested JSON posts, flattening and locating them, and geofencing."""

from __future__ import annotations

import os

import pytest

from moodscope.functions.geo import REGIONS
from moodscope.operators.geofence import in_region, tag_regions
from moodscope.operators.posts import located_posts
from moodscope.sources.posts import read_posts_json

# Made-up posts for the test.
POSTS = r"""{"id":101,"lang":"en","text":"point only","user":{"id":1,"name":"u1"},"coordinates":{"coordinates":[-0.125,51.5]}}
{"id":102,"lang":"en","text":"place only","user":{"id":2,"name":"u2"},"place":{"bounding_box":{"coordinates":[[[9.25,45.5],[9.25,49.5],[13.25,49.5],[13.25,45.5]]]}}}
{"id":103,"lang":"en","text":"point beats place","user":{"id":3,"name":"u3"},"coordinates":{"coordinates":[-74.0,40.75]},"place":{"bounding_box":{"coordinates":[[[-0.125,51.5]]]}}}
{"id":104,"lang":"en","text":"nowhere","user":{"id":4,"name":"u4"},"coordinates":null,"place":null}
{"id":105,"lang":"en","text":"on the corner","user":{"id":5,"name":"u5"},"coordinates":{"coordinates":[-0.637189,51.248325]}}
{"id":106,"lang":"en","text":"just outside","user":{"id":6,"name":"u6"},"coordinates":{"coordinates":[-0.637189,51.248324]}}
{"id":107,"lang":"en","text":"empty arrays, no user","coordinates":{"coordinates":[]},"place":{"bounding_box":{"coordinates":[[]]}}}
{"id":108,"lang":"en","text":"southern","user":{"id":8,"name":"u8"},"coordinates":{"coordinates":[151.25,-33.875]}}
{"id":109,"lang":"EN","text":"wrong case"}
{"id":110,"lang":"it","text":"other language"}
{"delete":{"status":{"id":111}}}
{broken
"""

EXPECTED = {
    101: (51.5, -0.125, {"London", "UK", "world"}),
    102: (45.5, 9.25, {"Lombardia", "world"}),
    103: (40.75, -74.0, {"USA", "world"}),
    104: (None, None, set()),
    105: (51.248325, -0.637189, {"London", "UK", "world"}),
    106: (51.248324, -0.637189, {"UK", "world"}),
    107: (None, None, set()),
    108: (-33.875, 151.25, {"Australia", "world"}),
}


@pytest.fixture(scope="module")
def located(spark, tmp_path_factory):
    path = os.path.join(tmp_path_factory.mktemp("posts"), "posts.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(POSTS)
    return located_posts(read_posts_json(spark, path))


def test_location(located):
    got = {r.tweet_id: (r.latitude, r.longitude) for r in located.collect()}
    assert got == {k: v[:2] for k, v in EXPECTED.items()}


def test_regions(located):
    for name in REGIONS:
        got = {r.tweet_id for r in in_region(located, name).collect()}
        assert got == {k for k, v in EXPECTED.items() if name in v[2]}, name


def test_tag_regions_matches_in_region(located):
    tags = {}
    for r in tag_regions(located).collect():
        tags.setdefault(r.tweet_id, set()).add(r.region)
    assert tags == {k: v[2] for k, v in EXPECTED.items() if v[2]}


def test_unknown_region_raises(located):
    with pytest.raises(ValueError):
        in_region(located, "Mars")
    with pytest.raises(ValueError):
        in_region(located, "london")
