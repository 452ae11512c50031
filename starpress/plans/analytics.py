"""Analyses straight from the source logs: labels, notifications, lead times,
workloads, reading compliance, tag and category readership, audience sketches.

Event logs are read as distinct rows by their id (repeated deliveries are
identical copies). Aggregations run per key with map-side partial aggregation;
distinct counts shuffle (key, value) pairs so hot keys spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (canonical_action, implied_status, iso_week_start, month_start,
                         notification_type, seconds_between, status_label, text_key, word_count)
from ..functions.labels import NOTIFICATION_TYPES, REVIEWER_NOTIFIED
from ..operators.dedup import distinct_by_key
from ..operators.joins import join_slice
from ..operators.topk import top_k_per_group
from ..sources import Source
from ..sources.sinks import stored
from .star import Star

# The lead reviewer who receives submission notifications.
LEAD_REVIEWER_ID = 10_000_000_000


def _audit(src: Source) -> DataFrame:
    return distinct_by_key(src.audit_events.select("log_id", "action", "event_ts", "user_id",
                                                   "article_id"), "log_id")


def _views(src: Source) -> DataFrame:
    return distinct_by_key(src.view_events.select("view_id", "event_ts", "article_id", "user_id",
                                                  "duration"), "view_id")


def article_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each article's status decoded to its label, and whether it is published."""
    a = Source(spark, root).articles
    return a.select("article_id", "status", status_label("status").alias("status_label"),
                    F.col("published_at").isNotNull().alias("is_published"))


def article_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate word count of each body: 1 + blanks not at the end."""
    a = Source(spark, root).articles
    return a.select("article_id", word_count("content").alias("word_count"))


def derived_notifications(audit_events: DataFrame, articles: DataFrame,
                          reviewer_id: int = LEAD_REVIEWER_ID) -> DataFrame:
    """Notifications workflow steps should raise: submissions go to the lead
    reviewer, decisions and publication to the article's author."""
    ev = (audit_events.withColumn("canonical", canonical_action("action"))
          .filter(F.col("canonical").isin(list(NOTIFICATION_TYPES))))
    authors = articles.select("article_id", F.col("user_id").alias("author_id"))
    j = join_slice(ev, authors, "article_id", "inner")
    recipient = F.when(F.col("canonical").isin(list(REVIEWER_NOTIFIED)),
                       F.lit(reviewer_id).cast("long")).otherwise(F.col("author_id"))
    return j.select("log_id", notification_type("canonical").alias("type"), "article_id",
                    recipient.alias("user_id"), "event_ts")


def workflow_notifications(spark: SparkSession, root: str,
                           reviewer_id: int = LEAD_REVIEWER_ID) -> DataFrame:
    src = Source(spark, root)
    return derived_notifications(_audit(src), src.articles, reviewer_id)


def notification_reconciliation(spark: SparkSession, root: str,
                                reviewer_id: int = LEAD_REVIEWER_ID) -> DataFrame:
    """(article, type, recipient) combinations whose derived and recorded
    notification counts differ; gap > 0 means notifications are missing."""
    src = Source(spark, root)
    keys = ["article_id", "type", "user_id"]
    expected = (derived_notifications(_audit(src), src.articles, reviewer_id)
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("expected")))
    recorded = src.notifications.groupBy(*keys).agg(F.count(F.lit(1)).alias("recorded"))
    both = expected.join(recorded, keys, "full")
    zero = F.lit(0).cast("long")
    out = both.select(*keys, F.coalesce("expected", zero).alias("expected"),
                      F.coalesce("recorded", zero).alias("recorded"))
    return (out.withColumn("gap", F.col("expected") - F.col("recorded"))
            .filter(F.col("gap") != 0))


def time_to_publish(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from article creation to its first publication event."""
    src = Source(spark, root)
    pubs = (_audit(src).filter(canonical_action("action") == F.lit("Publish"))
            .groupBy("article_id").agg(F.min("event_ts").alias("first_publish_ts"),
                                       F.count(F.lit(1)).alias("publish_events")))
    j = join_slice(pubs, src.articles.select("article_id", "created_at"), "article_id")
    return j.select("article_id", "created_at", "first_publish_ts",
                    seconds_between("created_at", "first_publish_ts").alias("seconds_to_publish"),
                    F.col("publish_events").cast("long"))


def status_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose recorded status differs from the one implied by their
    latest workflow event (greatest time, then greatest log id)."""
    src = Source(spark, root)
    ev = _audit(src).withColumn("canonical", canonical_action("action")) \
        .filter(F.col("canonical").isNotNull())
    last = ev.groupBy("article_id").agg(
        F.max(F.struct("event_ts", "log_id", "canonical")).alias("last"))
    j = join_slice(last, src.articles.select("article_id", "status"), "article_id")
    out = j.select("article_id", "status",
                   implied_status(F.col("last.canonical")).alias("implied_status"),
                   F.col("last.canonical").alias("last_action"))
    return out.filter(F.col("status").isNull() | (F.col("status") != F.col("implied_status")))


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per staff member and ISO week: actions taken, distinct articles handled
    and reviews done."""
    ev = _audit(Source(spark, root))
    g = ev.groupBy("user_id", iso_week_start("event_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("article_id").alias("articles"),
        F.count_if(text_key("action") == F.lit("review")).alias("reviews"))
    return g.select("user_id", "week_start", F.col("actions").cast("long"),
                    F.col("articles").cast("long"), F.col("reviews").cast("long"))


def read_clearance_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per article: reads by signed-in staff whose role clearance is below the
    article's required level."""
    src = Source(spark, root)
    readers = join_slice(src.newsroom_users.select("user_id", "role_id"),
                         src.security_roles.select("role_id", F.col("security_level")
                                                   .alias("reader_level")), "role_id")
    arts = src.articles.select("article_id", F.col("security_level").alias("required_level"))
    views = _views(src).filter(F.col("user_id").isNotNull()).select("view_id", "user_id",
                                                                    "article_id")
    j = join_slice(views, readers.drop("role_id"), "user_id")
    j = join_slice(j, arts, "article_id")
    bad = j.filter(F.col("reader_level") < F.col("required_level"))
    g = bad.groupBy("article_id", "required_level").agg(
                                      F.count(F.lit(1)).alias("violating_reads"),
                                      F.count_distinct("user_id").alias("violating_readers"))
    return g.select("article_id", "required_level", F.col("violating_reads").cast("long"),
                    F.col("violating_readers").cast("long"))


def _reads_per_article(src: Source) -> DataFrame:
    """Distinct reads per article present in articles, aggregated before any
    join so the evergreen article is one row."""
    per = _views(src).groupBy("article_id").agg(F.count(F.lit(1)).alias("views"))
    return join_slice(per, src.articles.select("article_id", "category_id"), "article_id")


def views_by_tag_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Reads per tag through the article-tag bridge; a read counts once per tag
    its article carries."""
    src = Source(spark, root)
    per_article = _reads_per_article(src).drop("category_id")
    tags = src.tags.select("tag_id", F.col("name").alias("tag"))
    bridge = join_slice(src.article_tags.select("article_id", "tag_id").distinct(),
                        tags.select("tag_id"), "tag_id")
    j = join_slice(bridge, per_article, "article_id")
    g = j.groupBy("tag_id").agg(F.sum("views").alias("views"),
                                F.count_distinct("article_id").alias("articles_read"))
    return join_slice(g, tags, "tag_id").select("tag_id", "tag", F.col("views").cast("long"),
                                                F.col("articles_read").cast("long"))


def top_articles_by_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most read articles of each category (ties: smaller article id)."""
    per_article = _reads_per_article(Source(spark, root))
    ranked = top_k_per_group(per_article, ["category_id"],
                             [F.desc("views"), F.asc("article_id")], k, salt_by=["article_id"])
    return ranked.select("category_id", F.col("rank").cast("int"), "article_id",
                         F.col("views").cast("long"))


def daily_readership_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day: reads, anonymous reads, distinct signed-in readers and
    reading time."""
    v = _views(Source(spark, root))
    g = v.groupBy(F.to_date("event_ts").alias("view_date")).agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("user_id").isNull())
        .alias("anonymous_views"), F.count_distinct("user_id").alias("readers"),
        F.sum("duration").alias("total_duration"))
    return g.select("view_date", F.col("views").cast("long"),
                    F.col("anonymous_views").cast("long"), F.col("readers").cast("long"),
                    F.col("total_duration").cast("long"))


def department_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Reads by the reader's department and the article's category."""
    src = Source(spark, root)
    v = _views(src).select("view_id", "article_id", "user_id")
    v = join_slice(v, src.articles.select("article_id", "category_id"), "article_id")
    users = src.newsroom_users.select("user_id", F.col("department_id")
                                      .alias("reader_department_id"))
    v = join_slice(v, users, "user_id", "left", salt_by=["view_id"])
    g = v.groupBy("reader_department_id", "category_id").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("user_id").alias("readers"))
    return g.select("reader_department_id", "category_id", F.col("reads").cast("long"),
                    F.col("readers").cast("long"))


# Sketch size of the distinct-reader estimate: 2^14 buckets, about 0.8% relative
# standard error; small sets are kept as exact coupon lists.
READER_SKETCH_LG_K = 14


# Up to this estimate, readers are counted exactly. The sketch is far more accurate than the
# difference to 100, the number up to which results are promised to be exact.
EXACT_READERS = 120


def approx_unique_readers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct signed-in readers per article and month, from
    mergeable HLL sketches (which can be unioned across months later), plus the
    exact number of distinct reads. Small groups are counted exactly."""
    keys = ["article_id", "month_start"]
    # Repeated deliveries go first, so that one aggregate gives both numbers.
    v = Source(spark, root).view_events.filter(F.col("user_id").isNotNull()) \
        .select("view_id", "article_id", "user_id", month_start("event_ts").alias("month_start")).distinct()
    g = stored(v.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", READER_SKETCH_LG_K)).alias("estimate"),
        F.count(F.lit(1)).alias("reads")), "reader-sketches")
    small = g.where(F.col("estimate") <= EXACT_READERS).select(*keys)
    exact = (v.select(*keys, "user_id").join(small, keys, "left_semi").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("exact")))
    return g.join(exact, keys, "left").select(*keys, F.coalesce("exact", "estimate").cast("long").alias("readers"),
                                              F.col("reads").cast("long"))


def process_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of process time per action
    (rank error at most 1/accuracy of the group size)."""
    star = Star(spark, root)
    f = star.fact_audit_log.filter(F.col("process_time").isNotNull())
    g = f.groupBy("action_sk").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("process_time", [0.5, 0.9, 0.99], accuracy).alias("q"))
    named = join_slice(g, star.dim_action.select("action_sk", "action"), "action_sk")
    return named.select("action", F.col("events").cast("long"),
                        F.col("q")[0].cast("long").alias("p50"),
                        F.col("q")[1].cast("long").alias("p90"),
                        F.col("q")[2].cast("long").alias("p99"))


def heavy_hitter_articles(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Articles attracting at least ``share`` of all distinct reads.

    Reads per article are counted with map-side partial aggregation (one row per
    article and task), so the result is exact; only the total N is brought to the
    driver, as one number, to set the threshold.
    """
    per_article = (Source(spark, root).view_events.select("view_id", "article_id")
                   .groupBy("article_id").agg(F.count_distinct("view_id").alias("views")))
    per_article = stored(per_article, "reads-per-article")
    total = per_article.agg(F.sum("views").alias("n")).first()["n"] or 0
    hitters = per_article.filter(F.col("views") >= F.lit(share * total))
    return hitters.select("article_id", F.col("views").cast("long"),
                          (F.col("views") / F.lit(float(total) if total else None)).alias("share"))


def article_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per published article and department: how many of the staff cleared for the article have read it.

    The cleared staff follow from the number of staff per department and clearance, a table that doesn't
    grow, so no article meets the staff register.
    """
    src = Source(spark, root)
    levels = src.security_roles.select("role_id", "security_level").where(F.col("security_level").between(0, 255))
    staff = (src.newsroom_users.select("user_id", "role_id", "department_id").join(levels, "role_id")
             .join(src.departments.select("department_id"), "department_id", "left_semi"))
    held = staff.groupBy("department_id", "security_level").agg(F.count(F.lit(1)).alias("n"))
    # A department's staff at every level up to 255 that an article can require, and above it.
    levels_below = F.sequence(F.lit(0).cast("short"), "security_level")
    required = held.select("department_id", "n", F.explode(levels_below).alias("required"))
    cleared = required.groupBy("department_id", "required").agg(F.sum("n").alias("cleared_staff"))
    articles = src.articles.where(F.col("published_at").isNotNull()).select("article_id", "security_level")
    reachable = articles.withColumn("required", F.greatest("security_level", F.lit(0).cast("short"))) \
        .where(F.col("security_level").isNotNull()).join(cleared, "required")
    reads = (src.view_events.where(F.col("user_id").isNotNull()).select("article_id", "user_id").distinct()
             .join(staff.select("user_id", "department_id", F.col("security_level").alias("held")), "user_id")
             .join(articles, "article_id").where(F.col("held") >= F.col("security_level"))
             .groupBy("article_id", "department_id").agg(F.count(F.lit(1)).alias("readers")))
    both = reachable.join(reads, ["article_id", "department_id"], "left")
    readers = F.coalesce("readers", F.lit(0)).cast("long")
    return both.select("article_id", "department_id", "cleared_staff", readers.alias("readers"),
                       (readers / F.col("cleared_staff")).alias("reach"))
