"""Compliance alerts from the audit log read as a stream: every workflow event
whose actor's role clearance is below the article's required level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rtrim_blanks
from ..operators.joins import join_slice
from ..session import scratch_path
from ..sources import Source
from ..sources.sinks import join_path, read_if_exists
from .common import earlier_batches, read_stream, run_to_end, write_batch

ALERT_COLUMNS = ["log_id", "event_ts", "user_id", "article_id", "action", "actor_level",
                 "article_level", "shortfall"]


def alerts_for(events: DataFrame, src: Source) -> DataFrame:
    """Alerts for a set of events: actor in the register with a known role,
    article present, actor level strictly below the article's."""
    actors = join_slice(src.newsroom_users.select("user_id", "role_id"),
                        src.security_roles.select("role_id", F.col("security_level")
                                                  .alias("actor_level")), "role_id")
    arts = src.articles.select("article_id", F.col("security_level").alias("article_level"))
    j = join_slice(events.dropDuplicates(["log_id"]), actors.drop("role_id"), "user_id")
    j = join_slice(j, arts, "article_id")
    return j.filter(F.col("actor_level") < F.col("article_level")).select(
        "log_id", "event_ts", "user_id", "article_id", rtrim_blanks("action").alias("action"),
        "actor_level", "article_level",
        (F.col("article_level") - F.col("actor_level")).cast("int").alias("shortfall"))


def streaming_escalation_alerts(spark: SparkSession, root: str,
                                state_root: str | None = None) -> DataFrame:
    """Stream the audit log, emit each alert once, and return all alerts."""
    state_root = state_root or scratch_path(spark, "stream-alerts")
    src = Source(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.year("event_ts") * 100 + F.month("event_ts")
        alerts = alerts_for(batch, src).withColumn("month_id", month)
        months = alerts.select("month_id").distinct()
        prior = earlier_batches(spark, state_root, "alerts", batch_id, months)
        if prior is not None:
            alerts = alerts.join(prior.select("log_id"), "log_id", "left_anti")
        write_batch(alerts, state_root, "alerts", batch_id)

    run_to_end(read_stream(spark, root, "audit_events"), handle,
               join_path(state_root, "checkpoint"))
    out = read_if_exists(spark, join_path(state_root, "alerts"))
    if out is None:
        return alerts_for(src.audit_events, src).limit(0)
    return out.select(*ALERT_COLUMNS)
