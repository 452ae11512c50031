"""Reports over the star: workflow, readership, compliance and content.

Reports aggregate the fact by surrogate keys first (map-side partial
aggregation, one small row per key), then attach dimension names and regroup by
the text comparison rules. Hot keys (the evergreen article, the desk staff, the
anonymous reader) are therefore collapsed before any join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import count_true, ratio, rtrim_blanks, text_key, trunc_div
from ..operators.joins import join_slice
from ..operators.keys import UNKNOWN_KEY
from ..operators.measures import ADDITIVE, FLAG, NON_ADDITIVE, Catalogue, summarize
from ..operators.ranges import with_previous
from ..session import scratch_path
from ..sources.sinks import join_path, stored, write_table
from . import facts as FCT
from .jobs import write_warehouse
from .star import Star


def workflow_report_from(fact: DataFrame, dim_department: DataFrame,
                         dim_action: DataFrame) -> DataFrame:
    """Events, integer-average process time and escalations per department name
    and action. Department names equal up to case and trailing blanks merge."""
    per_key = fact.groupBy("department_sk", "action_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("process_time").alias("pt_sum"),
        F.count("process_time").alias("pt_n"), count_true("is_escalated").alias("esc"))
    named = join_slice(per_key, dim_department.select("department_sk", "department"),
                       "department_sk", "inner")
    named = join_slice(named, dim_action.select("action_sk", "action"), "action_sk", "inner")
    grouped = named.groupBy(text_key("department").alias("department_key"), "action").agg(
        F.min(rtrim_blanks("department")).alias("department"),
        F.sum("n").alias("event_count"), F.sum("pt_sum").alias("pt_sum"),
        F.sum("pt_n").alias("pt_n"), F.sum("esc").alias("escalated_events"))
    return (grouped.select("department", "action", F.col("event_count").cast("long"),
                           trunc_div(F.col("pt_sum"), F.col("pt_n")).alias("avg_process_time_sec"),
                           F.col("escalated_events").cast("long"))
            .orderBy(F.lower("department"), F.lower("action"), "department", "action"))


def workflow_report(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return workflow_report_from(star.fact_audit_log, star.dim_department, star.dim_action)


def readership_report_from(fact: DataFrame, dim_article: DataFrame) -> DataFrame:
    """Total, anonymous and authenticated reads and integer-average reading time
    per article title, most read first. Equal titles (case and trailing blanks
    ignored) merge into one row."""
    per_article = fact.groupBy("article_sk").agg(
        F.count(F.lit(1)).alias("n"), count_true("is_anonymous").alias("anon"),
        F.sum("view_duration").alias("d_sum"), F.count("view_duration").alias("d_n"))
    titled = join_slice(per_article, dim_article.select("article_sk", "title"), "article_sk")
    grouped = titled.groupBy(text_key("title").alias("title_key")).agg(
        F.min(rtrim_blanks("title")).alias("title"), F.sum("n").alias("total_views"),
        F.sum("anon").alias("anonymous_views"), F.sum("d_sum").alias("d_sum"),
        F.sum("d_n").alias("d_n"))
    return (grouped.select(
        "title", F.col("total_views").cast("long"), F.col("anonymous_views").cast("long"),
        (F.col("total_views") - F.col("anonymous_views")).cast("long").alias("authenticated_views"),
        trunc_div(F.col("d_sum"), F.col("d_n")).alias("avg_duration_sec"))
        .orderBy(F.desc("total_views"), "title"))


def readership_report(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return readership_report_from(star.fact_article_view, star.dim_article)


def compliance_report(spark: SparkSession, root: str) -> DataFrame:
    """Workflow events, escalations and escalation rate per staff member and
    department, from the stored escalation flag."""
    star = Star(spark, root)
    per_key = star.fact_audit_log.groupBy("user_sk", "department_sk").agg(
        F.count(F.lit(1)).alias("n"), count_true("is_escalated").alias("esc"))
    j = join_slice(per_key, star.dim_user.select("user_sk", "user_id"), "user_sk")
    j = join_slice(j, star.dim_department.select("department_sk", "department_id"),
                   "department_sk")
    g = j.groupBy("user_id", "department_id").agg(F.sum("n").alias("events"),
                                                  F.sum("esc").alias("escalated_events"))
    return g.select("user_id", "department_id", F.col("events").cast("long"),
                    F.col("escalated_events").cast("long"),
                    ratio(F.col("escalated_events"), F.col("events")).alias("escalation_rate"))


def workflow_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Per action: how long steps wait since the same article's previous
    workflow event (mean and maximum, in seconds)."""
    star = Star(spark, root)
    steps = stored(star.fact_audit_log.filter(F.col("process_time").isNotNull())
                   .select("article_sk", "action_sk", "process_time", "log_id"), "workflow-steps")
    steps = with_previous(steps, "article_sk", ["process_time", "log_id"], ["process_time"])
    waits = steps.withColumn("wait", F.col("process_time") - F.col("previous.process_time")) \
        .filter(F.col("wait").isNotNull())
    per_action = waits.groupBy("action_sk").agg(F.count(F.lit(1)).alias("steps"),
                                               F.avg("wait").alias("avg_wait_sec"),
                                               F.max("wait").alias("max_wait_sec"))
    named = join_slice(per_action, star.dim_action.select("action_sk", "action"), "action_sk")
    return named.select("action", F.col("steps").cast("long"), "avg_wait_sec",
                        F.col("max_wait_sec").cast("long"))


def content_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per article across both facts: reads, reading time, workflow events and
    escalations; counts are 0 where the article is absent from a fact."""
    star = Star(spark, root)
    views = star.fact_article_view.groupBy("article_sk").agg(
        F.count(F.lit(1)).alias("views"), count_true("is_anonymous").alias("anonymous_views"),
        F.sum("view_duration").alias("view_seconds"))
    work = star.fact_audit_log.groupBy("article_sk").agg(
        F.count(F.lit(1)).alias("workflow_events"),
        count_true("is_escalated").alias("escalated_events"))
    both = views.join(work, "article_sk", "full")
    named = join_slice(both, star.dim_article.select("article_sk", "article_id", "title"),
                       "article_sk")
    zero = F.lit(0).cast("long")
    return named.select(
        "article_id", "title", F.coalesce(F.col("views").cast("long"), zero).alias("views"),
        F.coalesce(F.col("anonymous_views").cast("long"), zero).alias("anonymous_views"),
        F.col("view_seconds").cast("long"),
        F.coalesce(F.col("workflow_events").cast("long"), zero).alias("workflow_events"),
        F.coalesce(F.col("escalated_events").cast("long"), zero).alias("escalated_events"))


WORKFLOW_MEASURES = Catalogue(
    {"process_time": ADDITIVE, "is_escalated": FLAG, "article_word_count": NON_ADDITIVE},
    {"dim_date": "date_id", "dim_user": "user_sk", "dim_article": "article_sk", "dim_action": "action_sk",
     "dim_category": "category_sk", "dim_tag": "tag_sk", "dim_department": "department_sk"})


def measure_rollup(spark: SparkSession, root: str,
                   by: Sequence[str] = ("dim_date.year", "dim_date.month", "dim_category.category")) -> DataFrame:
    """Workflow fact by any dimension attributes (calendar month and category unless told otherwise):
    additive measures summed, flags counted, the non-additive word count only maximised."""
    star = Star(spark, root)
    found = summarize(star.fact_audit_log, star.dims, WORKFLOW_MEASURES, by, {
        "total_process_time_sec": ("process_time", "sum"), "escalated_events": ("is_escalated", "count"),
        "escalation_rate": ("is_escalated", "rate"), "max_word_count": ("article_word_count", "greatest")})
    return found.withColumnRenamed("rows", "events")


def between_dates(fact: DataFrame, start_id: int, end_id: int) -> DataFrame:
    """Fact rows whose integer date key lies in [start_id, end_id]."""
    return fact.filter(F.col("date_id").between(start_id, end_id))


def date_range_slice(spark: SparkSession, root: str, start_id: int = 20240601,
                     end_id: int = 20240630) -> DataFrame:
    """Readership fact rows of an inclusive date-key range.

    The range is also applied to the read log's timestamps, so the Parquet scan
    skips row groups outside it; a read's fact row depends only on that read.
    """
    star = Star(spark, root)
    s, e = str(start_id), str(end_id)
    lo = F.lit(f"{s[:4]}-{s[4:6]}-{s[6:]} 00:00:00").cast("timestamp_ntz")
    hi = F.timestamp_add("DAY", F.lit(1), F.lit(f"{e[:4]}-{e[4:6]}-{e[6:]} 00:00:00")
                         .cast("timestamp_ntz"))
    views = star.src.view_events.filter((F.col("event_ts") >= lo) & (F.col("event_ts") < hi))
    fact = FCT.fact_article_view(views, star.src.newsroom_users, star.src.security_roles,
                                 star.dims)
    return between_dates(fact, start_id, end_id)


def views_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Reads per weekday name from the readership fact and the calendar."""
    star = Star(spark, root)
    per_day = star.fact_article_view.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"), count_true("is_anonymous").alias("anon"),
        F.sum("view_duration").alias("d_sum"), F.count("view_duration").alias("d_n"))
    named = join_slice(per_day, star.dim_date.select("date_id", "week_name"), "date_id")
    g = named.groupBy("week_name").agg(F.sum("n").alias("views"),
                                       F.sum("anon").alias("anonymous_views"),
                                       F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n"))
    return g.select("week_name", F.col("views").cast("long"),
                    F.col("anonymous_views").cast("long"),
                    trunc_div(F.col("d_sum"), F.col("d_n")).alias("avg_duration_sec"))


def reader_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reads per reader clearance level (a non-additive attribute used as a key)."""
    f = Star(spark, root).fact_article_view
    g = f.groupBy("security_level").agg(
        F.count(F.lit(1)).alias("reads"), count_true("is_anonymous").alias("anonymous_reads"),
        F.count_distinct(F.when(F.col("user_sk") != UNKNOWN_KEY, F.col("user_sk")))
        .alias("readers"))
    return g.select("security_level", F.col("reads").cast("long"),
                    F.col("anonymous_reads").cast("long"), F.col("readers").cast("long"))


def stored_warehouse_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the warehouse once, then make the workflow and readership reports from the
    stored tables alone. Writes both reports and the row count of every stored table."""
    out = out or scratch_path(spark, "stored-warehouse")
    paths = write_warehouse(Star(spark, root), join_path(out, "warehouse"))
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    write_table(reduce(DataFrame.union, counts), join_path(out, "row_counts"))
    workflow = workflow_report_from(tables["fact_audit_log"], tables["dim_department"], tables["dim_action"])
    readership = readership_report_from(tables["fact_article_view"], tables["dim_article"])
    workflow = spark.read.parquet(write_table(workflow, join_path(out, "workflow_report")))
    readership = spark.read.parquet(write_table(readership, join_path(out, "readership_report")))
    return workflow.select(
        F.lit("workflow").alias("report"), F.col("department").alias("subject"), "action",
        F.col("event_count").alias("events"), F.col("escalated_events").alias("flagged"),
        F.col("avg_process_time_sec").cast("long").alias("avg_sec")).union(readership.select(
            F.lit("readership"), "title", F.lit(None).cast("string"), "total_views", "anonymous_views",
            F.col("avg_duration_sec").cast("long")))
