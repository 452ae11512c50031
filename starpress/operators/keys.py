"""Surrogate keys and unknown members.

``assign_keys`` numbers rows densely (start+1, start+2, ...) in a given order
without funnelling the table through one task: rows fall into ranges of the first
order column, are numbered inside each range, and shifted by the row counts of the
ranges before. The range bounds are values of the table, fixed while the plan is
built, so every reader of the plan sees the same ranges. They only spread the work:
a row's key is its place in the order, whatever the bounds are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranges import range_bounds, range_count, range_of

UNKNOWN_KEY = -1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str | Column],
                start: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Add column ``key`` numbering rows start+1, start+2, ... in ``order_by`` order.

    ``order_by`` must be a total order (unique keys) for the numbering to be
    repeatable. ``start`` may be a literal or a column holding the largest key
    already issued (for incremental loads). The result keeps all input columns.

    ``num_partitions`` (default: the shuffle partition count) is the number of
    key ranges. A lookup table of fixed size can use one range, which needs no
    pass over the table to find range bounds.
    """
    order = _cols(order_by)
    base = (start if isinstance(start, Column) else F.lit(int(start))).cast("long")
    bounds = range_bounds(df, order[0], range_count(df, num_partitions))
    if not bounds:
        return df.withColumn(key, base + F.row_number().over(Window.orderBy(*order)))
    part = F.when(order[0].isNull(), 0).otherwise(range_of(order[0], bounds))  # null sorts first
    ranged = df.withColumn("_key_part", part)
    before = Window.orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.select(part.alias("_key_part")).groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_n"))
               .select("_key_part", F.coalesce(F.sum("_key_n").over(before), F.lit(0)).alias("_key_off")))
    place = F.row_number().over(Window.partitionBy("_key_part").orderBy(*order))
    keyed = ranged.withColumn("_key_pos", place).join(F.broadcast(offsets), "_key_part")  # one row per range
    return (keyed.withColumn(key, base + F.col("_key_off") + F.col("_key_pos"))
            .drop("_key_part", "_key_pos", "_key_off"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest key issued so far, 0 for an empty table (unknown members are negative)."""
    row = df.agg(F.max(key).alias("m")).first()
    return max(int(row["m"] or 0), 0)


def with_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append one fixed row (an unknown member, key -1 by convention) to a dimension.

    ``values`` maps column names to Python literals; missing columns are null.
    Literal values are cast to the dimension's column types.
    """
    spark = dim.sparkSession
    # As text, a time keeps its wall-clock value in every session time zone.
    texts = {name: value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
             for name, value in values.items()}
    cols = [F.lit(texts.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    member = spark.range(1).select(*cols)
    return dim.unionByName(member)
