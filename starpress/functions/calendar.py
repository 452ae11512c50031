"""Calendar generation: an inclusive daily series and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .time import date_key

# The calendar the warehouse covers.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_series(spark: SparkSession, start: dt.date, end: dt.date,
                num_partitions: int | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``date``.

    Generated from ``spark.range`` so it has no recursion limit and splits into
    partitions like any other scan.
    """
    days = (end - start).days + 1
    ids = spark.range(0, max(days, 0), 1, num_partitions)
    return ids.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Date dimension: key yyyymmdd, calendar parts, ISO week and English names.

    ``week`` is the ISO 8601 week number and sits beside the calendar year, so
    2021-01-01 is year 2021, week 53. ``week_name`` is the weekday's full name.
    """
    d = F.col("date")
    return date_series(spark, start, end).select(
        date_key(d).alias("date_id"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("week_name"),
        F.quarter(d).alias("quarter"),
    )


def in_calendar(date_id_col, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """Predicate: an integer date key lies within the calendar."""
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    col = F.col(date_id_col) if isinstance(date_id_col, str) else date_id_col
    return col.between(lo, hi)
