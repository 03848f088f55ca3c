"""Time arithmetic on wall-clock (zone-less) timestamps.

All times are local standard time of the airport they belong to and are held
as ``timestamp_ntz`` so no session time zone or daylight saving rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero, like SQL ``div``."""
    return (_col(c) / F.lit(divisor)).try_cast("int")


def hhmm_timestamp(date_col: Column | str, hhmm: Column | str) -> Column:
    """A date at an ``HHmm`` integer time (905 is 09:05); null when the hour
    exceeds 23 or the minute 59 (2400, 975 and 60 give null)."""
    d = _col(date_col)
    t = _col(hhmm)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), int_div(t, 100), t % 100, F.lit(0)
    )


def yyyymmdd_hour_timestamp(yyyymmdd: Column | str, hour: Column | str) -> Column:
    """A ``yyyyMMdd`` integer date at a whole hour; null when invalid."""
    d = _col(yyyymmdd)
    return F.try_make_timestamp_ntz(
        int_div(d, 10000), int_div(d, 100) % 100, d % 100, _col(hour), F.lit(0), F.lit(0)
    )


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    """Timestamp plus a whole number of seconds; null stays null."""
    return F.timestamp_add("SECOND", seconds, _col(ts))


def add_hours(ts: Column | str, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def floor_hour(ts: Column | str) -> Column:
    """Wall-clock timestamp truncated to its hour, staying ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp, so the hour is rebuilt instead."""
    t = _col(ts)
    return F.try_make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def week_of_month_day(ts: Column | str) -> Column:
    """Day within the week of the month: (day of month - 1) mod 7 + 1.

    The 1st, 7th, 8th, 9th and 31st give 1, 7, 1, 2, 3; it is not the weekday."""
    return ((F.dayofmonth(_col(ts)) - 1) % 7 + 1).cast("int")
