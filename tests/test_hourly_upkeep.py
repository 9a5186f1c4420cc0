"""The stored hourly report equals a fresh computation after every run, and only changed hours are written."""

from __future__ import annotations

import datetime as dt

from compare import same_rows
from moodscope.plans.hourly_upkeep import add_run, new_report

SCHEMA = """id long, created_at timestamp, lang string, text string, user struct<id: long, name: string>,
coordinates struct<coordinates: array<double>>, place struct<bounding_box: struct<coordinates: array<array<array<double>>>>>,
delete struct<status: struct<id: long, user_id: long>>"""
VALUES = {"good": 8.0, "bad": 2.0, "fair": 5.5}


def post(tweet_id, hour, text, lang="en"):
    at = dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour) if hour is not None else None
    return (tweet_id, at, lang, text, None, None, None, None)


def notice(tweet_id):
    return (None, None, None, None, None, None, None, ((tweet_id, None),))


# Made-up posts for the test: ids that come again with other times and texts, a notice before
# its post, a repeated one, one for no post, null ids and times, and a run that changes nothing.
FAR = 1 << 55
RUNS = [
    [post(1, 5, "good day"), post(2, 5, "bad"), post(3, 6, "so so"), post(4, 7, "fair"), notice(6)],
    [post(1, 3, "fair bad"), post(5, 6, "good good"), post(6, 6, "good"), post(FAR, 9, "bad")],
    [post(3, None, "good"), post(7, None, "good"), post(None, 5, "good"), post(8, 5, "good", "EN"), notice(99)],
    [notice(4), notice(4), notice(FAR), post(7, 9, "...")],
    [],
]


def fresh(rows):
    """The report over all given rows, computed plainly."""
    gone = {r[7][0][0] for r in rows if r[7]}
    ids: dict[int, tuple[list, list]] = {}
    for tweet_id, at, lang, text, *_ in rows:
        if tweet_id is not None and lang == "en" and tweet_id not in gone:
            values, times = ids.setdefault(tweet_id, ([], []))
            values += [VALUES[w] for w in text.split() if w in VALUES]
            times += [at] if at else []
    hours: dict[dt.datetime, list] = {}
    for values, times in ids.values():
        if values and times:
            hours.setdefault(min(times), []).append(values)
    return [
        (hour, len(posts), sum(sum(v) / len(v) for v in posts) / len(posts), sum(map(sum, posts)) / sum(map(len, posts)))
        for hour, posts in hours.items()
    ]


def check(spark, runs):
    lexicon = spark.createDataFrame([(w, v, 1) for w, v in VALUES.items()], "dictionary string, score_sum double, entries long")
    mood, arrived = new_report(spark), []
    for run, rows in enumerate(runs, start=1):
        arrived += rows
        # The first attempt of the second run is taken to have failed after its writes.
        for _ in range(2 if run == 2 else 1):
            add_run(mood, spark.createDataFrame(rows, SCHEMA), lexicon, run)
        ok, msg = same_rows(mood.read(spark).collect(), fresh(arrived))
        assert ok, (run, msg)
    return mood


def test_every_run_equals_a_fresh_report(spark):
    mood = check(spark, RUNS)
    written = {(r.run, r.hour_start.hour) for r in spark.table(mood.hours).collect()}
    assert written == {(1, 5), (1, 7), (2, 3), (2, 5), (2, 6), (2, 9), (3, 6), (4, 7), (4, 9)}
    # The far id lies in a range of its own, which the third run has nothing in.
    assert len(mood.touched_ranges(spark, 2)) == 2 and len(mood.touched_ranges(spark, 3)) == 1


def test_order_of_runs_makes_no_difference(spark):
    check(spark, RUNS[::-1])
