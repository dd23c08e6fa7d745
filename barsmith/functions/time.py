"""Time bucketing and calendar columns.

Timestamps are ``timestamp_ntz`` wall-clock values; the session time zone is
UTC, so calendar functions see the stored wall-clock fields unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_MINUTES = 15
MINUTES_PER_DAY = 1440


def interval(minutes: int) -> str:
    return f"{int(minutes)} minutes"


def bar_start(ts: Column | str, minutes: int = BAR_MINUTES) -> Column:
    """Epoch-aligned bucket start: closed on the left, labelled by its start."""
    return F.window(ts, interval(minutes)).start


def slice_start(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned sub-bar slice start (used to spread one busy bar over many tasks)."""
    return F.window(ts, f"{int(seconds)} seconds").start


def session_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp (no trading calendar)."""
    return F.to_date(ts)


def time_of_day(ts: Column | str) -> Column:
    """Minutes from midnight to the timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(ts) * 60 + F.minute(ts)).cast("bigint")


def day_of_week(ts: Column | str) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return (F.weekday(ts) + 1).cast("bigint")


def periods_for(minutes: float, bar_minutes: float = BAR_MINUTES) -> int:
    """Number of bars spanning ``minutes`` of history.

    ``per_hour = max(1, round(60 / bar_minutes))`` (round half to even), then
    ``max(1, ceil(minutes / 60 * per_hour))``. Four for an hour of 15-minute bars.
    """
    per_hour = max(1, round(60 / bar_minutes))
    return max(1, math.ceil(minutes / 60 * per_hour))
