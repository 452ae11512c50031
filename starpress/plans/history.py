"""History of the staff register and article edits: type 1, 2 and 0 merges,
point-in-time views, interval checks and the as-of facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exceeds_width, text_key
from ..operators.dedup import distinct_by_key
from ..operators.joins import join_slice
from ..operators.keys import UNKNOWN_KEY
from ..operators.scd import (interval_problems, scd0_merge, scd1_merge, scd2_merge,
                             with_open_start)
from ..session import checkpoint_root
from ..sources import Source
from ..sources.sinks import publish, publish_staged, stored
from . import dimensions as D
from . import facts as FCT
from .star import Star

USER_TRACKED = ("first_name", "last_name", "email", "security_level")
USER_VERSION_COLUMNS = ["user_sk", "user_id", "first_name", "last_name", "email",
                        "security_level", "valid_from", "valid_to", "is_current"]
CHANGE_CREATED_BY = "ETL_Change_Feed"
CHANGE_REASON = "Tracked attribute changed"


# ---------------------------------------------------------------- staff register (type 2)

def stage_user_changes(changes: DataFrame, roles: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Distinct changes with the new role level and ``reason`` (null when the
    change can be applied)."""
    ch = distinct_by_key(changes, "change_id")
    lv = roles.select("role_id", F.col("security_level").alias("_role_level"))
    ch = join_slice(ch, lv, "role_id", "left")
    cur = (dim_user.filter(F.col("is_current") & (F.col("user_sk") != UNKNOWN_KEY))
           .select("user_id", F.col("valid_from").alias("_cur_from")))
    ch = join_slice(ch, cur, "user_id", "left")
    ch = ch.withColumn("security_level", F.col("_role_level").cast("short"))
    # Two changes of one user at one instant that differ in a tracked attribute conflict.
    # Changes that are invalid by themselves don't count.
    per_instant = (ch.filter(F.col("_cur_from").isNotNull() & F.col("_role_level").between(0, 255))
                   .groupBy("user_id", "changed_at")
                   .agg(F.count_distinct(F.struct(*USER_TRACKED)).alias("_variants")))
    ch = ch.join(per_instant, ["user_id", "changed_at"], "left")
    reason = (F.when(F.col("_cur_from").isNull(), "unknown_user")
              .when(F.col("_role_level").isNull(), "unknown_role")
              .when(~F.col("_role_level").between(0, 255), "level")
              .when(F.col("_variants") > 1, "conflict")
              .when(F.col("changed_at") <= F.col("_cur_from"), "too_early"))
    return ch.withColumn("reason", reason).drop("_role_level", "_variants")


def apply_user_changes(dim_user: DataFrame, staged: DataFrame) -> DataFrame:
    """The user dimension (all versions) after the staged changes that can be applied."""
    ok = (staged.filter(F.col("reason").isNull())
          .select("user_id", *USER_TRACKED, "changed_at").distinct())
    return scd2_merge(dim_user, ok, "user_id", "user_sk", USER_TRACKED, "changed_at",
                      extra={"created_by": F.lit(CHANGE_CREATED_BY),
                             "change_reason": F.lit(CHANGE_REASON)})


def merge_user_changes(dim_user: DataFrame, changes: DataFrame, roles: DataFrame) -> DataFrame:
    """The user dimension after applying a change feed (all versions)."""
    return apply_user_changes(dim_user, stage_user_changes(changes, roles, dim_user))


def user_change_list(staged: DataFrame) -> DataFrame:
    """Staged changes that were not applied, with the reason."""
    return staged.filter(F.col("reason").isNotNull()).select("change_id", "user_id", "changed_at", "reason")


def rejected_user_changes(star: Star) -> DataFrame:
    return user_change_list(stage_user_changes(star.src.user_changes, star.src.security_roles, star.dim_user))


def user_change_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staff changes that the versioned user dimension did not take over, with the reason."""
    return publish("user_change_rejects", rejected_user_changes(Star(spark, root)), out=out)


def merged_user_dimension(star: Star) -> DataFrame:
    return merge_user_changes(star.dim_user, star.src.user_changes, star.src.security_roles)


def scd2_user_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """User dimension after the staff change feed: every version, old ones closed.
    Writes the new dimension and the changes it did not apply."""
    star = Star(spark, root)
    staged = stored(stage_user_changes(star.src.user_changes, star.src.security_roles, star.dim_user), "user-changes")
    return publish("scd2_user_merge", apply_user_changes(star.dim_user, staged).select(*USER_VERSION_COLUMNS),
                   user_change_list(staged), out=out)


def user_history_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The versioned user dimension rebuilt from the whole change feed, in a new location.

    The merge orders each user's changes by time, so the result does not depend
    on arrival order or on how the feed was split into batches.
    """
    return publish("user_history_rebuild",
                   merged_user_dimension(Star(spark, root)).select(*USER_VERSION_COLUMNS), out=out)


def user_snapshot_as_of(spark: SparkSession, root: str,
                        at: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """The version of every user valid at instant ``at`` (unknown member included)."""
    versions = merged_user_dimension(Star(spark, root))
    t = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return versions.filter(valid).select("user_id", "user_sk", "first_name", "last_name", "email",
                                         "security_level")


def scd2_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the merged user dimension; a correct merge gives no rows."""
    versions = merged_user_dimension(Star(spark, root))
    return interval_problems(versions, "user_id", "user_sk")


def user_department_history(spark: SparkSession, root: str) -> DataFrame:
    """Department membership intervals per staff member from the register and
    the change feed; intervals follow one another without gaps."""
    src = Source(spark, root)
    users = src.newsroom_users.select("user_id", "department_id")
    ch = distinct_by_key(src.user_changes.select("change_id", "user_id", "department_id",
                                                 "changed_at"), "change_id")
    ch = ch.join(users.select("user_id"), "user_id", "left_semi")
    per_instant = ch.groupBy("user_id", "changed_at").agg(
        F.count_distinct("department_id").alias("_n"), F.min("department_id").alias("department_id"))
    ch = per_instant.filter(F.col("_n") == 1).drop("_n")
    seq = (users.select("user_id", "department_id", F.lit(None).cast("timestamp_ntz").alias("_at"),
                        F.lit(0).alias("_src"))
           .unionByName(ch.select("user_id", "department_id", F.col("changed_at").alias("_at"),
                                  F.lit(1).alias("_src"))))
    w = Window.partitionBy("user_id").orderBy(F.col("_at").asc_nulls_first(), "_src")
    kept = seq.withColumn("_prev", F.lag("department_id").over(w)) \
        .filter((F.col("_src") == 0) | ~F.col("department_id").eqNullSafe(F.col("_prev")))
    kept = kept.withColumn("valid_to", F.lead("_at").over(w))
    return kept.select("user_id", "department_id", F.col("_at").alias("valid_from"), "valid_to")


# ---------------------------------------------------------------- articles (type 1)

def stage_article_updates(updates: DataFrame) -> DataFrame:
    u = distinct_by_key(updates, "update_id")
    reason = (F.when(exceeds_width("title", D.TITLE_WIDTH), "too_long")
              .when(F.col("status").isNull() | ~F.col("status").between(0, 4),
                    "status"))
    return u.withColumn("reason", reason)


def latest_article_values(updates: DataFrame) -> DataFrame:
    """Per article: the latest update's title, status and level (greatest
    updated_at, then update_id), and the latest non-null body."""
    ok = stage_article_updates(updates).filter(F.col("reason").isNull())
    order = ["updated_at", "update_id"]
    g = ok.groupBy("article_id").agg(
        F.max(F.struct(*order, "title", "status", "security_level")).alias("_last"),
        F.max(F.when(F.col("content").isNotNull(), F.struct(*order, "content")))
        .alias("_body"))
    return g.select("article_id", F.col("_last.title").alias("title"),
                    F.col("_last.status").alias("status"),
                    F.col("_last.security_level").alias("security_level"),
                    F.col("_body.content").alias("content"))


def scd1_article_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Article dimension after the edit feed: latest values overwrite, keys kept,
    new articles added. Writes the new dimension and the edits it ignored."""
    star = Star(spark, root)
    latest = latest_article_values(star.src.article_updates)
    merged = scd1_merge(star.dim_article, latest, "article_id", "article_sk",
                        ["title", "content", "status", "security_level"],
                        keep_if_null=["content"])
    return publish("scd1_article_merge",
                   merged.select("article_sk", "article_id", "title", "content", "status", "security_level"),
                   article_update_rejects(star.src.article_updates), out=out)


def article_update_rejects(updates: DataFrame) -> DataFrame:
    """Article edits that the merge ignores, with the reason."""
    staged = stage_article_updates(updates)
    return staged.filter(F.col("reason").isNotNull()).select("update_id", "article_id",
                                                             "updated_at", "reason")


# ---------------------------------------------------------------- actions (type 0)

ACTION_MERGE_CUTOFF = dt.datetime(2025, 1, 1)


def dim_action_merge(spark: SparkSession, root: str, cutoff: dt.datetime = ACTION_MERGE_CUTOFF,
                     out: str | None = None) -> DataFrame:
    """Action dimension built from the log before ``cutoff``, merged with the
    actions first seen from ``cutoff`` on; existing rows never change. Writes the
    dimension and the over-long actions."""
    audit = Source(spark, root).audit_events.select("action", "event_ts")
    t = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    start = D.dim_action(audit.filter(F.col("event_ts") < t))
    batch = D.action_spellings(audit.filter(F.col("event_ts") >= t)) \
        .filter(~exceeds_width("action", D.ACTION_WIDTH))
    incoming = batch.select("action_key", "action",
                            D.action_level("action").alias("security_level"))
    dim = start.withColumn("action_key", text_key("action"))
    merged = scd0_merge(dim, incoming.withColumn("action_sk", F.lit(None).cast("long")),
                        "action_key", "action_sk")
    return publish("dim_action_merge", merged.select("action_sk", "action", "security_level"),
                   D.dim_action_rejects(audit), out=out)


# ---------------------------------------------------------------- as-of facts

def user_versions_for_lookup(star: Star, check: bool = True) -> DataFrame:
    """Merged user versions with an open start for each user's first version.
    With ``check``, refuses to continue when versions overlap (an overlap would
    multiply fact rows)."""
    checkpoint_root(star.spark)
    # Written once to the shared checkpoint folder: checked, then joined.
    versions = merged_user_dimension(star).filter(F.col("user_sk") != UNKNOWN_KEY) \
        .checkpoint(eager=True)
    if check:
        bad = interval_problems(versions, "user_id", "user_sk") \
            .filter(F.col("problem").isin("overlap", "bad_interval", "sk_reused"))
        if bad.limit(1).count() > 0:
            raise ValueError("user versions overlap; refusing an as-of lookup")
    return with_open_start(versions.select("user_id", "user_sk", "security_level",
                                           "valid_from", "valid_to"), "user_id")


def stage_audit_as_of(star: Star) -> DataFrame:
    """All distinct workflow events with the actor's version valid at event time in place of
    the current one, and ``reason`` (null when the event loads)."""
    return FCT.stage_audit_events(star.src.audit_events, star.src.articles, star.src.newsroom_users,
                                  star.dims, user_versions_for_lookup(star))


def fact_audit_log_as_of(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Workflow fact whose actor key and clearance are the version valid at
    event time; other columns as in the workflow fact. Writes the fact by event
    month and the events not loaded."""
    staged = stage_audit_as_of(Star(spark, root))
    return publish_staged("fact_audit_log_as_of", staged, FCT.AUDIT_FACT_COLUMNS, FCT.AUDIT_REJECT_COLUMNS, out=out)


def action_clearance_violations(spark: SparkSession, root: str) -> DataFrame:
    """Workflow actions by staff whose clearance at that time was below the level the
    action itself requires."""
    star = Star(spark, root)
    required = star.dim_action.select("action_sk", F.col("action").alias("_spelling"),
                                      F.col("security_level").alias("required_level"))
    loaded = stage_audit_as_of(star).where("reason is null")
    return (join_slice(loaded, required, "action_sk").where(F.col("user_level") < F.col("required_level"))
            .select("log_id", "event_ts", "user_id", "article_id", F.col("_spelling").alias("action"),
                    F.col("user_level").cast("short").alias("actor_level"), "required_level"))


def fact_article_view_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Readership fact whose reader key and clearance are the version valid at
    read time (-1 and level 0 without one; anonymity as in the fact)."""
    star = Star(spark, root)
    staged = FCT.stage_view_events(star.src.view_events.filter(FCT.in_calendar_ts()), star.src.newsroom_users,
                                   star.src.security_roles, star.dims, user_versions_for_lookup(star))
    return staged.filter(F.col("reason").isNull()).select(*FCT.VIEW_FACT_COLUMNS)
