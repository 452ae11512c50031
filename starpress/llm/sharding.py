"""Contiguous shards of near-equal byte size.

Rows are put in key order over range partitions. Every partition's total is known after
one aggregation, so the bytes before each partition are a prefix sum over one row per
partition; a running sum inside the partition gives each row its global byte position.
Cutting these positions at equal targets makes contiguous, balanced shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored


def assign_shards(rows: DataFrame, order_by: Sequence[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (int, 0 to shards-1) and ``slot`` (long, gapless from 0 per shard).

    ``size`` names a column of bytes per row, null counting as 0. Shards follow the order
    of ``order_by`` (nulls first) and differ from an equal share by less than the largest
    row. A row larger than a whole share makes the shards beside it smaller or empty.
    Columns named ``shard`` or ``slot`` in the input are replaced. Rows equal in
    ``order_by`` may swap slots between runs. An empty table stays empty.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.drop("shard", "slot")
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    # The partition number must stay the same for the totals and the positions, so it is stored.
    ranged = stored(rows.repartitionByRange(parts, *order_by)
                    .withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.sum(weight).alias("_b"), F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_b").over(earlier), F.lit(0)).alias("_bytes_before"),
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
                       F.sum("_b").over(Window.partitionBy()).alias("_total")))
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("_end", F.sum(weight).over(inside))
              .withColumn("_row", F.count(F.lit(1)).over(inside))
              .join(F.broadcast(offsets), "_part"))  # one row per range
    # A row belongs to the shard that holds its middle byte.
    middle = 2 * (F.col("_bytes_before") + F.col("_end")) - weight
    placed = (placed.withColumn("_middle", middle)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  F.col("_middle").cast("double") * shards / F.greatest(2 * F.col("_total"), F.lit(1))))
                  .cast("int"))
              .withColumn("_row", F.col("_rows_before") + F.col("_row")))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .withColumn("slot", (F.col("_row") - F.col("_first")).cast("long"))
            .select(*rows.columns, "shard", "slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that carry ``shard`` and ``slot`` as one folder per shard, sorted by slot."""
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
