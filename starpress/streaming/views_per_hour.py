"""Reads per article and event hour, counted continuously from the read log.

Each micro-batch keeps the reads whose view id no earlier batch counted (only
the months it touches are read), records them, and appends per-(article, hour)
increments. A late read adds to its own event hour. The counts are the sums of
the increments, so they stay exact as late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import hour_start
from ..session import scratch_path
from ..sources.sinks import join_path, read_if_exists
from .common import earlier_batches, read_stream, run_to_end, write_batch


def hourly_increments(reads: DataFrame) -> DataFrame:
    return reads.groupBy("article_id", hour_start("event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_views"),
        F.sum("duration").alias("total_duration"),
        F.count("duration").alias("timed_views"))


def totals(increments: DataFrame) -> DataFrame:
    g = increments.groupBy("article_id", "hour_start").agg(
        F.sum("views").alias("views"), F.sum("anonymous_views").alias("anonymous_views"),
        F.sum("total_duration").alias("total_duration"), F.sum("timed_views").alias("timed"))
    return g.select("article_id", "hour_start", F.col("views").cast("long"),
                    F.col("anonymous_views").cast("long"),
                    F.when(F.col("timed") > 0, F.col("total_duration")).cast("long")
                    .alias("total_duration"))


def streaming_views_per_hour(spark: SparkSession, root: str,
                             state_root: str | None = None) -> DataFrame:
    """Stream the read log and return reads per article and event hour."""
    state_root = state_root or scratch_path(spark, "stream-views-hour")

    def handle(batch: DataFrame, batch_id: int) -> None:
        reads = (batch.dropDuplicates(["view_id"])
                 .select("view_id", "event_ts", "article_id", "user_id", "duration")
                 .withColumn("month_id", (F.year("event_ts") * 100 + F.month("event_ts"))))
        months = reads.select("month_id").distinct()
        prior = earlier_batches(spark, state_root, "seen", batch_id, months)
        if prior is not None:
            reads = reads.join(prior.select("view_id"), "view_id", "left_anti")
        reads = reads.persist()
        write_batch(reads.select("view_id", "month_id"), state_root, "seen", batch_id)
        write_batch(hourly_increments(reads), state_root, "increments", batch_id,
                    partition_by=None)
        reads.unpersist()

    run_to_end(read_stream(spark, root, "view_events"), handle,
               join_path(state_root, "checkpoint"))
    inc = read_if_exists(spark, join_path(state_root, "increments"))
    if inc is None:
        schema = "article_id long, hour_start timestamp_ntz, views long, anonymous_views long, " \
                 "total_duration long"
        return spark.createDataFrame([], schema)
    return totals(inc)
