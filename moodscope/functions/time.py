"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed ``seconds``-long bucket holding ``ts``.

    Buckets are aligned to 1970-01-01 00:00:00 UTC, so every timestamp
    belongs to the bucket of its own value, late rows included.
    """
    width = int(seconds) * _MICROS
    if width <= 0:
        raise ValueError("bucket length must be positive")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the hour, UTC."""
    return tumbling_start(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    day = 86_400 * _MICROS
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / F.lit(day)).cast("int"))


def utc(moment: dt.datetime) -> Column:
    """A naive UTC time as a timestamp, whatever the session's time zone."""
    return F.lit(f"{moment.isoformat(sep=' ')}Z").cast("timestamp")
