"""Integrity checks. Each check returns its violations as a DataFrame, so a load
can report them, quarantine the rows, or fail before it writes.

Checks are aggregations (partial, then shuffled per key) or anti-joins; none
collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that are null or occur on more than one row:
    (key_value, occurrences)."""
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    bad = g.filter(any_null | (F.col("occurrences") > 1))
    parts = [F.col(c).cast("string") for c in cols]
    value = parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
    return bad.select(F.when(~any_null, value).alias("key_value"),
                      F.col("occurrences").cast("long")) \
        .groupBy("key_value").agg(F.sum("occurrences").cast("long").alias("occurrences"))


def count_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: (column_name, null_rows), from a single aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")


def check_references(tables: dict[str, DataFrame], references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """(child, column, parent, orphan_rows, orphan_values, null_rows): one row per reference.

    ``references`` lists (child table, child column, parent table, parent column); all keys are whole
    numbers. Every child table is read once: its references become (reference, value) pairs, which are
    counted before they move. Only the distinct pairs are then joined, once, to the keys of all parents,
    so a value that fills a third of a table is one row there.
    """
    def pairs(child: str) -> DataFrame:
        own = [(i, column) for i, (name, column, _, _) in enumerate(references) if name == child]
        values = F.array(*[F.struct(F.lit(i).alias("ref"), F.col(c).cast("long").alias("value")) for i, c in own])
        return (tables[child].select(F.explode(values).alias("pair")).select("pair.*").groupBy("ref", "value")
                .agg(F.count(F.lit(1)).alias("rows")))

    found = reduce(DataFrame.unionByName, [pairs(child) for child in dict.fromkeys(r[0] for r in references)])
    keys = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("value")).distinct()
        .withColumn("present", F.lit(True)) for parent, key in dict.fromkeys(r[2:] for r in references)])
    names = F.array(*[F.struct(F.lit(i).alias("ref"), F.lit(child).alias("child"), F.lit(column).alias("column"),
                               F.lit(parent).alias("parent")) for i, (child, column, parent, _) in enumerate(references)])
    listed = found.sparkSession.range(1).select(F.explode(names).alias("name")).select("name.*")
    parent_of = F.element_at(F.array(*[F.lit(r[2]) for r in references]), F.col("ref") + 1)
    judged = found.withColumn("parent", parent_of).join(keys, ["parent", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("present").isNull()
    counts = judged.groupBy("ref").agg(F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"),
                                       F.count_if(orphan).alias("orphan_values"),
                                       F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"))
    # A reference of an empty table has no pairs, and still its row.
    return listed.join(counts, "ref", "left").select("child", "column", "parent", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("orphan_rows", "orphan_values", "null_rows")])
