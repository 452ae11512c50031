"""Zone-free time arithmetic on wall-clock (timestamp_ntz) values.

Nothing here depends on the session time zone: values are handled as microseconds
since 1970-01-01 00:00:00 wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def epoch_seconds_floor(c: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down (the timestamp truncated to the second)."""
    us = epoch_micros(c)
    # The difference is an exact multiple of a million, so the division is exact.
    return ((us - F.pmod(us, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("long")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (both truncated to the second).

    00:00:00.9 to 00:00:01.1 gives 1; the reverse gives -1. Null if either is null.
    """
    return (epoch_seconds_floor(end) - epoch_seconds_floor(start)).cast("long")


def date_key(c: str | Column) -> Column:
    """Integer yyyymmdd of a date or timestamp."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week_start(c: str | Column) -> Column:
    """Monday (a date) of the ISO week containing the value."""
    d = F.to_date(_col(c))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(c: str | Column) -> Column:
    """First day (a date) of the month containing the value."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_start(c: str | Column) -> Column:
    """The wall-clock timestamp truncated to the hour, still zone-free."""
    hours = F.timestamp_diff("HOUR", F.expr(_EPOCH), _col(c))
    return F.timestamp_add("HOUR", hours, F.expr(_EPOCH))


def ntz(value: str) -> Column:
    """A wall-clock timestamp literal from ``'yyyy-MM-dd HH:mm:ss[.ffffff]'``."""
    return F.lit(value).cast("timestamp_ntz")
