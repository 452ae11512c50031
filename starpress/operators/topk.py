"""Top-k rows per group without sorting a whole group in one task.

A plain window ranks each group inside one task, so a group holding a third of
the rows would be ranked by a single task. Ranking in two phases bounds that:
first within (group, salt) buckets, keeping k rows each, then within the group
over at most ``k * salt_buckets`` survivors. The result equals the one-phase
ranking because every global top-k row is in the top k of its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                    k: int, salt_by: Sequence[str], rank_col: str = "rank",
                    salt_buckets: int = 32) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (a total order).

    ``salt_by`` are columns that spread a group's rows over buckets (a
    deterministic hash, so retries place rows identically).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets))
    salted = df.withColumn("_topk_salt", salt)
    w1 = Window.partitionBy(*group_by, "_topk_salt").orderBy(*order_by)
    local = salted.withColumn("_topk_r", F.row_number().over(w1)).filter(F.col("_topk_r") <= k)
    w2 = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = local.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)
    return ranked.drop("_topk_salt", "_topk_r")
