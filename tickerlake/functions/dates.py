"""Date helpers.  Bar dates are ISO ``yyyy-MM-dd`` text throughout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 7  # the market's local time is UTC+7


def previous_month(as_of: str) -> str:
    """``yyyy-MM`` of the calendar month before the day ``as_of``."""
    day = dt.date.fromisoformat(as_of[:10])
    first = day.replace(day=1)
    last_of_previous = first - dt.timedelta(days=1)
    return last_of_previous.strftime("%Y-%m")


def local_stamp(instant: Column) -> Column:
    """An instant shifted to local market time as ``yyyy-MM-dd HH:mm:ss`` text.

    The shift is done on the UTC wall-clock value so the result does not
    depend on the session time zone.
    """
    shifted = instant + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")
    utc_wall = F.to_utc_timestamp(shifted, F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss")


def literal_local_stamp(as_of: str) -> str:
    """``as_of`` (UTC, ``yyyy-MM-dd[ HH:mm:ss]``) plus the local offset, as text."""
    text = as_of if len(as_of) > 10 else as_of + " 00:00:00"
    moment = dt.datetime.fromisoformat(text) + dt.timedelta(hours=LOCAL_OFFSET_HOURS)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def ntz(text: Column) -> Column:
    """Text read as a timestamp without time zone; unreadable text gives null."""
    return text.try_cast("timestamp_ntz")
