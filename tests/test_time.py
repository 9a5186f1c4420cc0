"""Time buckets are aligned to the epoch and independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moodscope.functions.time import tumbling_start, utc_date, utc_hour


def test_buckets_ignore_the_session_time_zone(spark):
    micros = [0, 24_999_999, 25_000_000, -1, 1_772_323_047_393_000]
    df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("ts"))
    cols = [
        F.unix_micros(tumbling_start(F.col("ts"), 25)).alias("w"),
        F.unix_micros(utc_hour(F.col("ts"))).alias("h"),
        utc_date(F.col("ts")).alias("d"),
    ]
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append([tuple(r) for r in df.select(*cols).collect()])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    w = [r[0] for r in results[0]]
    assert w == [0, 0, 25_000_000, -25_000_000, 1_772_323_025_000_000]
    assert results[0][3][2] == dt.date(1969, 12, 31)
    assert results[0][4][1] == 1_772_323_047_393_000 - 1_772_323_047_393_000 % 3_600_000_000
