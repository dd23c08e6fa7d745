"""Technical indicators over dense bars.

Every function takes a dense bar DataFrame (keys ``exchange, timestamp`` plus
the columns it names) and returns Column expressions or a DataFrame; frames
count bars, which equals elapsed time only because the bars are dense.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from barsmith.functions.time import day_of_week, session_day, time_of_day
from barsmith.operators.bars import KEYS, series_window


def trailing(rows: int, include_current: bool = True) -> Window:
    """The last ``rows`` bars of the series, ending at this bar or the one before."""
    if include_current:
        return series_window().rowsBetween(-(rows - 1), Window.currentRow)
    return series_window().rowsBetween(-rows, -1)


def vwap(notional: str = "trade_notional", volume: str = "volume") -> Column:
    """Notional over volume, null when the volume is 0."""
    return F.try_divide(F.col(notional), F.when(F.col(volume) != 0, F.col(volume)))


def log_return() -> Column:
    """ln(close / previous bar's close); null on the first bar or with a null close."""
    prev = F.lag("close_price").over(series_window())
    return F.log(F.try_divide(F.col("close_price"), prev))


def true_range() -> Column:
    """Largest of high - low and the gaps from the previous close; high - low without one."""
    prev = F.lag("close_price").over(series_window())
    hl = F.col("high_price") - F.col("low_price")
    return F.when(
        prev.isNull(), hl
    ).otherwise(F.greatest(hl, F.abs(F.col("high_price") - prev), F.abs(F.col("low_price") - prev)))


def session_flags(
    opening: tuple[int, int] = (0, 60), midday: tuple[int, int] = (720, 780), closing: tuple[int, int] = (1380, 1440)
) -> list[Column]:
    """Half-open minute-of-day ranges as flags, plus the cyclic time-of-day encoding."""
    t = time_of_day("timestamp")
    angle = 2 * math.pi * t / 1440.0

    def within(lo_hi: tuple[int, int]) -> Column:
        return (t >= lo_hi[0]) & (t < lo_hi[1])

    return [
        within(opening).alias("is_opening"),
        within(midday).alias("is_midday"),
        within(closing).alias("is_closing"),
        F.sin(angle).alias("tod_sin"),
        F.cos(angle).alias("tod_cos"),
    ]


def calendar_flags() -> list[Column]:
    dow = day_of_week("timestamp")
    return [
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
        (session_day("timestamp") == F.last_day("timestamp")).alias("is_month_end"),
    ]


def day_range_so_far() -> Column:
    """Highest high minus lowest low over the calendar day up to and including this bar."""
    w = Window.partitionBy(*KEYS, session_day("timestamp")).orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.max("high_price").over(w) - F.min("low_price").over(w)
