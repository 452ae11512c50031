"""Dimension loads of the newsroom warehouse.

Each ``dim_*`` function returns the dimension as a DataFrame with its surrogate
key; each ``*_rejects`` function returns the source rows left out, with the
reason. Versioned dimensions (users, departments) carry history columns and an
unknown member with key -1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import canonical_action, action_level, exceeds_width, rtrim_blanks, text_key
from ..operators.keys import UNKNOWN_KEY, assign_keys, with_unknown_member

# Load time stamped on the initial versions of the versioned dimensions.
DEFAULT_LOAD_TS = dt.datetime(2024, 1, 1, 0, 0, 0)
# Start of the unknown members' validity.
UNKNOWN_VALID_FROM = dt.datetime(2000, 1, 1, 0, 0, 0)
INITIAL_CREATED_BY = "ETL_Initial_Load"
INITIAL_REASON = "Initial load"
UNKNOWN_REASON = "Unknown member sentinel"

# Lookup tables (departments, roles, categories, tags) and the action vocabulary
# are fixed-size by the source model; their keys are numbered in one range.
LOOKUP_RANGES = 1

# Widths of the warehouse columns the source text is loaded into.
ACTION_WIDTH = 20
DEPARTMENT_WIDTH = 30
CATEGORY_WIDTH = 30
TAG_WIDTH = 30
TITLE_WIDTH = 255
LEVEL_MIN, LEVEL_MAX = 0, 255
STATUS_MIN, STATUS_MAX = 0, 4


def _ts(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _history(load_ts: dt.datetime, created_by: str = INITIAL_CREATED_BY,
             reason: str = INITIAL_REASON) -> dict:
    return {
        "valid_from": _ts(load_ts),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
        "created_by": F.lit(created_by),
        "change_reason": F.lit(reason),
    }


# ---------------------------------------------------------------- actions

def action_spellings(audit_events: DataFrame) -> DataFrame:
    """Distinct actions: (action_key, action) where action is the canonical
    spelling or the byte-wise smallest observed spelling without trailing blanks."""
    grouped = (audit_events.select("action")
               .groupBy(text_key("action").alias("action_key"))
               .agg(F.min(rtrim_blanks("action")).alias("_seen")))
    return grouped.select("action_key",
                          F.coalesce(canonical_action("_seen"), F.col("_seen")).alias("action"))


def dim_action(audit_events: DataFrame) -> DataFrame:
    """Action dimension: one row per distinct action (case and trailing blanks
    ignored) with the clearance it requires. Over-long actions are left out."""
    actions = action_spellings(audit_events).filter(~exceeds_width("action", ACTION_WIDTH))
    keyed = assign_keys(actions, "action_sk", ["action_key"], num_partitions=LOOKUP_RANGES)
    return keyed.select("action_sk", "action", action_level("action").alias("security_level"))


def dim_action_rejects(audit_events: DataFrame) -> DataFrame:
    """Actions too long for the dimension, with the number of log rows using them."""
    counts = (audit_events.groupBy(text_key("action").alias("action_key"))
              .agg(F.min(rtrim_blanks("action")).alias("action"), F.count(F.lit(1)).alias("rows")))
    return (counts.filter(exceeds_width("action", ACTION_WIDTH))
            .select("action", "rows", F.lit("too_long").alias("reason")))


# ---------------------------------------------------------------- categories and tags

def dim_category(categories: DataFrame) -> DataFrame:
    """Category dimension (overwrite-on-change), fixed clearance 1."""
    fits = categories.filter(~exceeds_width("name", CATEGORY_WIDTH))
    keyed = assign_keys(fits, "category_sk", ["category_id"], num_partitions=LOOKUP_RANGES)
    return keyed.select("category_sk", "category_id", F.col("name").alias("category"),
                        F.lit(1).cast("short").alias("security_level"))


def dim_tag(tags: DataFrame) -> DataFrame:
    """Tag dimension (overwrite-on-change), fixed clearance 1. Tags whose names
    differ only in case or blanks stay separate rows: the key is tag_id."""
    fits = tags.filter(~exceeds_width("name", TAG_WIDTH))
    keyed = assign_keys(fits, "tag_sk", ["tag_id"], num_partitions=LOOKUP_RANGES)
    return keyed.select("tag_sk", "tag_id", F.col("name").alias("tag"),
                        F.lit(1).cast("short").alias("security_level"))


def name_rejects(lookup: DataFrame, width: int) -> DataFrame:
    """Rows of a lookup table (id, name) whose name is too long for its dimension."""
    return lookup.filter(exceeds_width("name", width)).withColumn("reason", F.lit("too_long"))


# ---------------------------------------------------------------- articles

def article_fits() -> F.Column:
    """An article row fits the dimension: title width, status 0-4, level 0-255."""
    return (~exceeds_width("title", TITLE_WIDTH)
            & F.col("status").isNotNull() & F.col("status").between(STATUS_MIN, STATUS_MAX)
            & F.col("security_level").isNotNull()
            & F.col("security_level").between(LEVEL_MIN, LEVEL_MAX))


def dim_article(articles: DataFrame) -> DataFrame:
    """Article dimension (overwrite-on-change): identity, title, body, status and
    required clearance. Rows that do not fit the target columns are left out."""
    fits = articles.select("article_id", "title", "content", "status", "security_level") \
        .filter(article_fits())
    # Only the ids are sorted to number them, not the bodies.
    keys = assign_keys(fits.select("article_id"), "article_sk", ["article_id"])
    return fits.join(keys, "article_id").select("article_sk", "article_id", "title", "content", "status",
                        "security_level")


def dim_article_rejects(articles: DataFrame) -> DataFrame:
    reason = (F.when(exceeds_width("title", TITLE_WIDTH), "too_long")
              .when(F.col("status").isNull(), "status")
              .when(~F.col("status").between(STATUS_MIN, STATUS_MAX), "status")
              .when(F.col("security_level").isNull(), "level")
              .when(~F.col("security_level").between(LEVEL_MIN, LEVEL_MAX),
                    "level"))
    return (articles.select("article_id", "title", "status", "security_level")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- users

def users_with_roles(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Staff rows with their role's level (null when the role is unknown) and
    whether they can enter the user dimension."""
    r = roles.select("role_id", F.col("security_level").alias("role_level"))
    joined = users.join(r, "role_id", "left")
    ok = F.col("role_level").isNotNull() & F.col("role_level").between(LEVEL_MIN, LEVEL_MAX)
    return joined.withColumn("in_dimension", ok)


def dim_user(users: DataFrame, roles: DataFrame,
             load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """User dimension with history columns: one open version per staff member at
    their role's clearance, plus the anonymous unknown member (key -1)."""
    eligible = users_with_roles(users.select("user_id", "first_name", "last_name", "email",
                                             "role_id"), roles).filter("in_dimension")
    keyed = assign_keys(eligible, "user_sk", ["user_id"])
    dim = keyed.select("user_sk", "user_id", "first_name", "last_name", "email",
                       F.col("role_level").cast("short").alias("security_level"),
                       *[v.alias(k) for k, v in _history(load_ts).items()])
    return with_unknown_member(dim, {
        "user_sk": UNKNOWN_KEY, "user_id": UNKNOWN_KEY, "first_name": "Anonymous",
        "last_name": "Viewer", "email": "N/A", "security_level": 0,
        "valid_from": UNKNOWN_VALID_FROM, "valid_to": None, "is_current": True,
        "created_by": INITIAL_CREATED_BY, "change_reason": UNKNOWN_REASON})


def dim_user_rejects(users: DataFrame, roles: DataFrame) -> DataFrame:
    joined = users_with_roles(users.select("user_id", "role_id"), roles)
    reason = F.when(F.col("role_level").isNull(), "role").otherwise("level")
    return (joined.filter(~F.col("in_dimension"))
            .select("user_id", "role_id", "role_level", reason.alias("reason")))


# ---------------------------------------------------------------- departments

def dim_department(departments: DataFrame,
                   load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Department dimension with history columns at level 1, plus the unknown
    member (key -1). Names are kept as delivered, blanks included."""
    fits = departments.filter(~exceeds_width("name", DEPARTMENT_WIDTH))
    keyed = assign_keys(fits, "department_sk", ["department_id"],
                        num_partitions=LOOKUP_RANGES)
    dim = keyed.select("department_sk", "department_id", F.col("name").alias("department"),
                       F.lit(1).cast("short").alias("security_level"),
                       *[v.alias(k) for k, v in _history(load_ts).items()])
    return with_unknown_member(dim, {
        "department_sk": UNKNOWN_KEY, "department_id": UNKNOWN_KEY, "department": "Unknown",
        "security_level": 0, "valid_from": UNKNOWN_VALID_FROM, "valid_to": None,
        "is_current": True, "created_by": INITIAL_CREATED_BY, "change_reason": UNKNOWN_REASON})
