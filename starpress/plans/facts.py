"""Fact loads: the workflow fact and the readership fact.

Both facts are built the same way: collapse repeated deliveries, drop events
outside the calendar (a filter on the timestamp that reaches the Parquet scan),
then join each event once to per-entity slices of the dimensions. A slice is
computed once per article or user (word count, category and tag keys, clearance,
department key) so the event log never carries article bodies through a shuffle.

Keys the source promises to be filled (event article and actor ids, user
departments, article categories) join without a null salt; the nullable ones
(a read's user, an article's tag) are salted.

Every event is either loaded or reported: ``stage_*`` keeps all events with the
reason they cannot be loaded (null when they can), and the fact and its rejects
are the two halves of that one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (CALENDAR_END, CALENDAR_START, date_key, seconds_between, text_key,
                         word_count)
from ..operators.dedup import distinct_by_key
from ..operators.joins import join_slice
from ..operators.keys import UNKNOWN_KEY
from ..operators.scd import as_of_join

AUDIT_FACT_COLUMNS = ["log_id", "user_sk", "article_sk", "action_sk", "category_sk", "tag_sk",
                      "department_sk", "date_id", "process_time", "is_escalated",
                      "article_word_count"]
AUDIT_REJECT_COLUMNS = ["log_id", "event_ts", "action", "user_id", "article_id", "reason"]
VIEW_REJECT_COLUMNS = ["view_id", "event_ts", "article_id", "user_id", "reason"]
VIEW_FACT_COLUMNS = ["view_id", "user_sk", "article_sk", "department_sk", "date_id",
                     "view_duration", "is_anonymous", "security_level"]

# Over a third of all reads can be anonymous, and a tenth or more can be one reader's or one
# article's. So many tasks share the reads of one key.
READ_SHARES = 16


def in_calendar_ts(col: str = "event_ts"):
    """Timestamp lies on a calendar day (pushed down to the scan as a range)."""
    lo = F.lit(f"{CALENDAR_START.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{CALENDAR_END.year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col(col) >= lo) & (F.col(col) < hi)


# ---------------------------------------------------------------- slices

def article_slice(articles: DataFrame, dim_article: DataFrame, dim_category: DataFrame,
                  dim_tag: DataFrame) -> DataFrame:
    """Per article in the dimension: keys, clearance, creation time and word count."""
    src = articles.select("article_id", "created_at", "category_id", "tag_id",
                          word_count("content").alias("article_word_count"))
    dim = dim_article.select("article_id", "article_sk",
                             F.col("security_level").alias("article_level"))
    cat = dim_category.select("category_id", "category_sk")
    tag = dim_tag.select("tag_id", "tag_sk")
    joined = join_slice(src, dim, "article_id", "inner")
    joined = join_slice(joined, cat, "category_id", "left", salt_nulls=False)
    joined = join_slice(joined, tag, "tag_id", "left", salt_by=["article_id"])
    return joined.drop("category_id", "tag_id")


def user_department_slice(users: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Per staff member: the current department key of their source department."""
    dep = (dim_department.filter(F.col("is_current") & (F.col("department_sk") != UNKNOWN_KEY))
           .select("department_id", "department_sk"))
    return join_slice(users.select("user_id", "department_id"), dep, "department_id", "left",
                      salt_nulls=False) \
        .drop("department_id")


def actor_slice(users: DataFrame, dim_user: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Per staff member: current user key, clearance and department key (nulls
    where the user or department has no current dimension row)."""
    cur = (dim_user.filter(F.col("is_current") & (F.col("user_sk") != UNKNOWN_KEY))
           .select("user_id", "user_sk", F.col("security_level").alias("user_level")))
    deps = user_department_slice(users, dim_department)
    return join_slice(deps, cur, "user_id", "left", salt_nulls=False)


def version_slice(users: DataFrame, versions: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Per staff member and version: user key, clearance, validity and department key. Staff without
    a version have one row, open at both ends, without a user key."""
    held = versions.select("user_id", "user_sk", F.col("security_level").alias("user_level"), "lookup_from", "valid_to")
    return join_slice(user_department_slice(users, dim_department), held, "user_id", "left", salt_nulls=False)


def action_slice(dim_action: DataFrame) -> DataFrame:
    return dim_action.select(text_key("action").alias("action_key"), "action_sk")


# ---------------------------------------------------------------- workflow fact

def stage_audit_events(audit_events: DataFrame, articles: DataFrame, users: DataFrame,
                       dims: dict[str, DataFrame], versions: DataFrame | None = None) -> DataFrame:
    """All distinct workflow events with their fact columns and ``reason``
    (null when the event loads).

    The actor's key and clearance are the current ones, or with ``versions`` (user versions with
    ``lookup_from``) those valid at event time.
    """
    # Repeated deliveries are equal in these columns. Grouping by all of them hashes the texts, where
    # keeping the first text per id would sort them.
    ev = audit_events.select("log_id", "action", "event_ts", "user_id", "article_id").distinct()
    arts = article_slice(articles, dims["dim_article"], dims["dim_category"], dims["dim_tag"])
    if versions is None:
        actors = actor_slice(users, dims["dim_user"], dims["dim_department"])
        acted = join_slice(ev, actors, "user_id", "left", salt_nulls=False)
    else:
        actors = version_slice(users, versions, dims["dim_department"])
        acted = as_of_join(ev, actors, "user_id", "event_ts", "left", salt_by=["log_id"], sample=audit_events)
    staged = (acted.withColumn("action_key", text_key("action"))
              .transform(lambda d: join_slice(d, arts, "article_id", "left", salt_nulls=False))
              .transform(lambda d: join_slice(d, action_slice(dims["dim_action"]),
                                              "action_key", "left", salt_nulls=False)))
    reason = (F.when(~in_calendar_ts(), "date")
              .when(F.col("article_sk").isNull(), "article")
              .when(F.col("user_sk").isNull(), "actor")
              .when(F.col("department_sk").isNull(), "department")
              .when(F.col("action_sk").isNull(), "action"))
    return staged.select(
        "log_id", "user_sk", "article_sk", "action_sk", "category_sk", "tag_sk",
        "department_sk", date_key("event_ts").alias("date_id"),
        seconds_between("created_at", "event_ts").alias("process_time"),
        (F.col("user_level") < F.col("article_level")).alias("is_escalated"),
        "article_word_count", "event_ts", "user_id", "article_id", "action",
        "article_level", "user_level", reason.alias("reason"))


def fact_audit_log(audit_events: DataFrame, articles: DataFrame, users: DataFrame,
                   dims: dict[str, DataFrame]) -> DataFrame:
    """Workflow fact: one row per distinct loadable workflow event."""
    staged = stage_audit_events(audit_events.filter(in_calendar_ts()), articles, users, dims)
    return staged.filter(F.col("reason").isNull()).select(*AUDIT_FACT_COLUMNS)


def fact_audit_log_rejects(audit_events: DataFrame, articles: DataFrame, users: DataFrame,
                           dims: dict[str, DataFrame]) -> DataFrame:
    """Workflow events not loaded, with the first reason that applies."""
    staged = stage_audit_events(audit_events, articles, users, dims)
    return staged.filter(F.col("reason").isNotNull()).select(*AUDIT_REJECT_COLUMNS)


# ---------------------------------------------------------------- readership fact

def reader_slice(users: DataFrame, roles: DataFrame, dim_user: DataFrame,
                 dim_department: DataFrame) -> DataFrame:
    """Per staff member: current user key, source role level (0 when missing or
    outside 0-255) and current department key."""
    r = roles.select("role_id", F.col("security_level").alias("_lvl"))
    base = users.select("user_id", "department_id", "role_id").join(r, "role_id", "left")
    level = F.when(F.col("_lvl").between(0, 255), F.col("_lvl")).otherwise(F.lit(0))
    base = base.select("user_id", "department_id", level.cast("short").alias("reader_level"))
    cur = (dim_user.filter(F.col("is_current") & (F.col("user_sk") != UNKNOWN_KEY))
           .select("user_id", "user_sk"))
    dep = (dim_department.filter(F.col("is_current") & (F.col("department_sk") != UNKNOWN_KEY))
           .select("department_id", "department_sk"))
    out = join_slice(base, cur, "user_id", "left", salt_nulls=False)
    return join_slice(out, dep, "department_id", "left", salt_nulls=False).drop("department_id")


def stage_view_events(view_events: DataFrame, users: DataFrame, roles: DataFrame,
                      dims: dict[str, DataFrame], versions: DataFrame | None = None) -> DataFrame:
    """All distinct reads with their fact columns and ``reason`` (null when the
    read loads). The reader's key and clearance are the current ones, or with
    ``versions`` those valid at the time of the read."""
    ev = distinct_by_key(view_events.select("view_id", "event_ts", "article_id", "user_id",
                                            "duration"), "view_id")
    arts = dims["dim_article"].select("article_id", "article_sk")
    if versions is None:
        readers = reader_slice(users, roles, dims["dim_user"], dims["dim_department"])
        read = join_slice(ev, readers, "user_id", "left", salt_nulls=False, salt_by=["view_id"], spread=READ_SHARES)
    else:
        readers = version_slice(users, versions, dims["dim_department"]).withColumnRenamed("user_level", "reader_level")
        read = as_of_join(ev, readers, "user_id", "event_ts", "left", salt_by=["view_id"], sample=view_events)
    staged = join_slice(read, arts, "article_id", "left", salt_nulls=False, salt_by=["view_id"], spread=READ_SHARES)
    reason = (F.when(~in_calendar_ts(), "date")
              .when(F.col("article_sk").isNull(), "article"))
    anonymous = F.col("user_id").isNull()
    unknown = F.lit(UNKNOWN_KEY).cast("long")
    return staged.select(
        "view_id",
        F.when(anonymous, unknown).otherwise(F.coalesce("user_sk", unknown)).alias("user_sk"),
        "article_sk",
        F.when(anonymous, unknown).otherwise(F.coalesce("department_sk", unknown))
        .alias("department_sk"),
        date_key("event_ts").alias("date_id"),
        F.col("duration").alias("view_duration"),
        anonymous.alias("is_anonymous"),
        F.when(anonymous, F.lit(0)).otherwise(F.coalesce("reader_level", F.lit(0)))
        .cast("short").alias("security_level"),
        "event_ts", "user_id", "article_id", reason.alias("reason"))


def fact_article_view(view_events: DataFrame, users: DataFrame, roles: DataFrame,
                      dims: dict[str, DataFrame]) -> DataFrame:
    """Readership fact: one row per distinct loadable read."""
    staged = stage_view_events(view_events.filter(in_calendar_ts()), users, roles, dims)
    return staged.filter(F.col("reason").isNull()).select(*VIEW_FACT_COLUMNS)


def fact_article_view_rejects(view_events: DataFrame, users: DataFrame, roles: DataFrame,
                              dims: dict[str, DataFrame]) -> DataFrame:
    staged = stage_view_events(view_events, users, roles, dims)
    return staged.filter(F.col("reason").isNotNull()).select(*VIEW_REJECT_COLUMNS)
