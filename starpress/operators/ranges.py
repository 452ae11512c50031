"""Splitting a table into ranges of a column, so that one key's rows can be ordered by many tasks.

The bounds are values of the table itself, fixed while the plan is built. They only spread the work;
no result depends on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import partition_count

# More ranges than this only make the plan larger.
MOST_RANGES = 512


def range_count(df: DataFrame, wanted: int | None = None) -> int:
    return min(wanted or partition_count(df.sparkSession), MOST_RANGES)


def range_bounds(df: DataFrame, column: Column, ranges: int, row_key: Sequence[str] | None = None) -> list:
    """Up to ``ranges`` - 1 values of the column, picked by their hash: a repeatable sample.

    Where values repeat, ``row_key`` names columns that tell rows apart. Else the repeats of one value
    could take up the whole sample.
    """
    if ranges < 2:
        return []
    chance = F.xxhash64(*row_key) if row_key else F.xxhash64(column)
    picked = (df.select(column.alias("_bound"), chance.alias("_chance")).where(F.col("_bound").isNotNull())
              .orderBy("_chance", "_bound").limit(ranges - 1))
    return sorted({row["_bound"] for row in picked.collect()})


def range_of(column: Column, bounds: list, first: int = 0) -> Column:
    """``first`` plus the number of sorted bounds up to the value, found by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return (F.when(column < F.lit(bounds[middle]), range_of(column, bounds[:middle], first))
            .otherwise(range_of(column, bounds[middle + 1:], first + middle + 1)))


def with_previous(rows: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str],
                  split_by: Column | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``previous``: ``columns`` of the row before, in the order within the key; null for the first.

    ``order_by`` must be a total order within a key, nulls first. ``split_by`` is a number that grows
    with the first of its columns (default: that column). Rows are split into ranges of it, and each
    range of a key hands its last row to the key's next range. So a key with a third of all rows is
    spread over many tasks. ``rows`` is read three times: store it first if it is dear to compute.
    """
    split_by = F.col(order_by[0]) if split_by is None else split_by
    bounds = range_bounds(rows, split_by, range_count(rows, ranges), [key, *order_by])
    place = F.when(split_by.isNull(), 0).otherwise(range_of(split_by, bounds))
    own = rows.withColumns({"_range": place, "_row": F.struct(*columns), "_own": F.lit(1)})
    lasts = own.groupBy(key, "_range").agg(F.max_by("_row", F.struct(*order_by)).alias("_row"))
    handed = (lasts.select(key, "_range", F.lag("_row").over(Window.partitionBy(key).orderBy("_range")).alias("_row"))
              .where(F.col("_row").isNotNull()).withColumn("_own", F.lit(0)))
    within = Window.partitionBy(key, "_range").orderBy("_own", *order_by)
    return (own.unionByName(handed, allowMissingColumns=True).withColumn("previous", F.lag("_row").over(within))
            .where("_own = 1").drop("_range", "_row", "_own"))


def with_running_total(rows: DataFrame, key: str, order_by: Sequence[str], amount: Column, to: str,
                       split_by: Column | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``to``: the sum of ``amount`` over the key's rows up to this one, in the given order.

    Works like ``with_previous``: each range of a key starts from the sum of the ranges before it.
    """
    split_by = F.col(order_by[0]) if split_by is None else split_by
    bounds = range_bounds(rows, split_by, range_count(rows, ranges), [key, *order_by])
    place = F.when(split_by.isNull(), 0).otherwise(range_of(split_by, bounds))
    own = rows.withColumns({"_range": place, "_amount": amount.cast("long"), "_own": F.lit(1)})
    sums = own.groupBy(key, "_range").agg(F.sum("_amount").alias("_amount"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sums.select(key, "_range", F.sum("_amount").over(before).alias("_amount"))
               .where(F.col("_amount").isNotNull()).withColumn("_own", F.lit(0)))
    within = (Window.partitionBy(key, "_range").orderBy("_own", *order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (own.unionByName(carried, allowMissingColumns=True)
            .withColumn(to, F.coalesce(F.sum("_amount").over(within), F.lit(0)).cast("long"))
            .where("_own = 1").drop("_range", "_amount", "_own"))


def interleaved(columns: Sequence[Column], bounds: Sequence[list]) -> Column:
    """One number that grows with all columns at once: the bits of their range numbers by turns.

    Rows sorted by it are near each other in every column.
    """
    places = [F.when(c.isNull(), 0).otherwise(range_of(c, b)).cast("long") for c, b in zip(columns, bounds)]
    bits = max(len(b) for b in bounds).bit_length()
    taken = [F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(places) + turn)
             for bit in range(bits) for turn, place in enumerate(places)]
    return sum(taken[1:], taken[0]) if taken else F.lit(0).cast("long")
