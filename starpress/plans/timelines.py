"""Analyses that follow articles and readers through time: backlog, order of steps, visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import PERMITTED_AFTER, canonical_action, epoch_micros, implied_status
from ..operators.ranges import with_previous, with_running_total
from ..sources import Source
from ..sources.sinks import stored
from .facts import in_calendar_ts

FOREVER = "9999-12-31"
VISIT_GAP_SECONDS = 30 * 60


def status_intervals(audit_events: DataFrame, articles: DataFrame) -> DataFrame:
    """(article_id, day, status, until): the status an article had at the end of ``day`` and kept
    until the day before ``until``, the day of its next event (null: to this day).

    Repeated deliveries don't change an article's last event of a day, so they need no removal.
    """
    steps = audit_events.where(in_calendar_ts()).select(
        "article_id", "log_id", "event_ts", implied_status(canonical_action("action")).alias("status")) \
        .where(F.col("status").isNotNull()).join(articles.select("article_id"), "article_id", "left_semi")
    last = F.max(F.struct("event_ts", "log_id", "status")).alias("last")
    daily = steps.groupBy("article_id", F.to_date("event_ts").alias("day")).agg(last)
    following = Window.partitionBy("article_id").orderBy("day")  # at most one row per calendar day
    return daily.select("article_id", "day", F.col("last.status").alias("status"),
                        F.lead("day").over(following).alias("until"))


def backlog(intervals: DataFrame) -> DataFrame:
    """(day, status, articles, idle_since) from status intervals, for every day from first to last event.

    Each interval adds one on its first day and takes one away after its last, so the number of
    articles is a running sum. The longest idle article is found the same way: among intervals
    of one status, one that starts later only matters from the day when all earlier ones have ended.
    Everything after the first grouping has at most one row per day and status.
    """
    intervals = stored(intervals, "status-intervals")
    moves = F.array(F.struct("day", "status", F.lit(1).alias("n")),
                    F.struct(F.col("until").alias("day"), "status", F.lit(-1).alias("n")))
    changes = (intervals.select(F.explode(moves).alias("move")).select("move.*").where(F.col("day").isNotNull())
               .groupBy("day", "status").agg(F.sum("n").alias("change")))
    earlier = Window.partitionBy("status").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    oldest = (intervals.groupBy("status", F.col("day").alias("start"))
              .agg(F.max(F.coalesce("until", F.lit(FOREVER).cast("date"))).alias("end"))
              .withColumn("covered", F.max("end").over(earlier))
              .where(F.col("covered").isNull() | (F.col("end") > F.col("covered")))
              .select("status", F.greatest("start", "covered").alias("day"), "start"))
    grid = (intervals.groupBy().agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
            .withColumn("status", F.explode(F.array(*[F.lit(s).cast("short") for s in range(5)]))))
    so_far = (Window.partitionBy("status").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (grid.join(changes, ["day", "status"], "left").join(oldest, ["day", "status"], "left")
            .select("day", "status", F.sum("change").over(so_far).alias("articles"),
                    F.last("start", ignorenulls=True).over(so_far).alias("idle_since"))
            .where(F.col("articles") > 0))


def workflow_backlog(spark: SparkSession, root: str) -> DataFrame:
    """How many articles stood at each workflow status at the end of every day, and since when the
    one that waited longest had seen no event."""
    src = Source(spark, root)
    return backlog(status_intervals(src.audit_events, src.articles))


def workflow_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Workflow events that the editorial order doesn't permit after the article's previous one."""
    steps = (Source(spark, root).audit_events
             .select("log_id", "event_ts", "user_id", "article_id", canonical_action("action").alias("action"))
             .where(F.col("action").isNotNull()).distinct())
    steps = with_previous(stored(steps, "workflow-steps"), "article_id", ["event_ts", "log_id"], ["action"],
                          split_by=epoch_micros("event_ts"))
    previous = F.col("previous.action")
    in_order = F.lit(False)
    for action, before in PERMITTED_AFTER.items():
        fits = previous.isNull() if before == (None,) else F.coalesce(previous.isin(*before), F.lit(False))
        in_order = in_order | ((F.col("action") == action) & fits)
    return steps.where(~in_order).select("log_id", "event_ts", "user_id", "article_id", "action",
                                         previous.alias("previous_action"))


def reading_visits(spark: SparkSession, root: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of signed-in readers. A read more than ``gap_seconds`` after the reader's previous one
    starts a new visit; how long the reads lasted doesn't matter."""
    reads = (Source(spark, root).view_events.where(F.col("user_id").isNotNull())
             .select("view_id", "user_id", "event_ts", "article_id", "duration").distinct())
    order, at = ["event_ts", "view_id"], epoch_micros("event_ts")
    reads = with_previous(stored(reads, "signed-in-reads"), "user_id", order, ["event_ts"], split_by=at)
    pause = at - epoch_micros("previous.event_ts")
    starts = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True))
    reads = stored(reads.withColumn("starts", starts).drop("previous"), "reads-with-starts")
    numbered = with_running_total(reads, "user_id", order, F.col("starts").cast("int"), "visit", split_by=at)
    return (numbered.groupBy("user_id", "visit")
            .agg(F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end"),
                 F.count(F.lit(1)).alias("reads"), F.count_distinct("article_id").alias("articles"),
                 F.sum("duration").alias("read_seconds")).drop("visit"))
