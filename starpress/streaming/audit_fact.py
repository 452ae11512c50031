"""The workflow fact built continuously from the audit log read as a stream.

Each micro-batch is joined to the static dimensions of the first full load;
log ids already loaded by earlier batches (only the months the batch touches
are read) and repeated copies inside the batch are dropped, so a log id loads
once however often and however late it arrives. Events that cannot load are
written to a rejects table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import facts as FCT
from ..plans.star import Star, stored_dimensions
from ..session import scratch_path
from ..sources import Source
from ..sources.sinks import join_path, read_if_exists
from .common import earlier_batches, read_stream, run_to_end, write_batch

def streaming_audit_fact(spark: SparkSession, root: str,
                         state_root: str | None = None) -> DataFrame:
    """Stream the audit log into the workflow fact and return the fact."""
    state_root = state_root or scratch_path(spark, "stream-audit-fact")
    dims = stored_dimensions(spark, root, state_root)
    src = Source(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = FCT.stage_audit_events(batch, src.articles, src.newsroom_users, dims) \
            .withColumn("month_id", (F.col("date_id") / 100).cast("int"))
        staged = staged.persist()
        rows = staged.filter(F.col("reason").isNull()).select(*FCT.AUDIT_FACT_COLUMNS,
                                                               "month_id")
        months = rows.select("month_id").distinct()
        prior = earlier_batches(spark, state_root, "fact", batch_id, months)
        if prior is not None:
            rows = rows.join(prior.select("log_id"), "log_id", "left_anti")
        write_batch(rows, state_root, "fact", batch_id)
        rejects = staged.filter(F.col("reason").isNotNull()).select(
            "log_id", "event_ts", "user_id", "article_id", "action", "reason")
        write_batch(rejects, state_root, "rejects", batch_id, partition_by=None)
        staged.unpersist()

    run_to_end(read_stream(spark, root, "audit_events"), handle,
               join_path(state_root, "checkpoint"))
    fact = read_if_exists(spark, join_path(state_root, "fact"))
    if fact is None:
        return Star(spark, root).fact_audit_log.limit(0)
    return fact.select(*FCT.AUDIT_FACT_COLUMNS)
