"""Joins of facts to dimension slices.

A fact is joined to a dimension slice (only the columns it needs). Spark broadcasts a
slice that is below its size threshold; otherwise the join shuffles both sides and
adaptive execution splits hot keys of the fact side.
Rows whose join key is null can never match, yet a shuffle would send them all to
one task; they get a salt so they spread over many tasks instead. Where one key may hold a large
part of all rows, ``spread`` deals every key's rows out over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt values spreading null-key rows over tasks in a shuffled outer join.
NULL_SALT_BUCKETS = 64


def join_slice(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "inner",
               salt_nulls: bool = True,
               salt_by: Sequence[str] | None = None, spread: int = 1) -> DataFrame:
    """Join a fact to a dimension slice on same-named key columns.

    In a left join, rows with a null key get a salt derived from ``salt_by``
    (default: all fact columns) so a shuffle spreads them over many tasks. The
    salt is a deterministic hash, so retried tasks route rows identically.

    With ``spread`` above 1, the rows of every key are dealt out by ``salt_by`` over so many
    shares, and each share gets its own copy of the slice. The slice should be narrow.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if spread > 1:
        share = F.pmod(F.xxhash64(*(salt_by or fact.columns)), F.lit(spread)).cast("int")
        fact = fact.withColumn("_share", share)
        dim = dim.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        return join_slice(fact, dim, [*keys, "_share"], how, salt_nulls, salt_by).drop("_share")
    if how in ("left", "left_outer", "leftouter") and salt_nulls:
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
        basis = [F.col(c) for c in (salt_by or fact.columns)]
        salt = F.when(any_null, F.pmod(F.xxhash64(*basis), F.lit(NULL_SALT_BUCKETS)) + 1) \
            .otherwise(F.lit(0))
        salted = fact.withColumn("_null_salt", salt.cast("int"))
        dim_salted = dim.withColumn("_null_salt", F.lit(0))
        return salted.join(dim_salted, keys + ["_null_salt"], how).drop("_null_salt")
    return fact.join(dim, keys, how)
