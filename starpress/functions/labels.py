"""Fixed vocabularies of the newsroom workflow, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import text_key

# The seven workflow actions in their canonical spelling.
WORKFLOW_ACTIONS = ("Draft", "Submit", "Review", "Approve", "Reject", "RequestChange", "Publish")

# Clearance level each action requires; any other action requires level 1.
ACTION_LEVELS = {"Draft": 1, "Submit": 1, "Review": 3, "Approve": 3, "Reject": 3,
                 "RequestChange": 3, "Publish": 8}
DEFAULT_ACTION_LEVEL = 1

# Article status codes and their labels.
STATUS_LABELS = {0: "Draft", 1: "Submitted", 2: "Approved", 3: "Rejected", 4: "ChangesRequested"}
UNKNOWN_STATUS_LABEL = "Unknown"

# Article status implied by an article's latest workflow action.
IMPLIED_STATUS = {"Draft": 0, "Submit": 1, "Review": 1, "Approve": 2, "Publish": 2, "Reject": 3,
                  "RequestChange": 4}

# What an article's previous action must be for a workflow action to be in order; None: there is none.
PERMITTED_AFTER = {"Draft": (None,), "Submit": ("Draft", "RequestChange"), "Review": ("Submit",),
                   "Approve": ("Review",), "Reject": ("Review",), "RequestChange": ("Review",),
                   "Publish": ("Approve",)}

# Notification raised by a workflow step, and who receives it.
NOTIFICATION_TYPES = {"Submit": "ArticleSubmitted", "Approve": "ArticleApproved",
                      "Reject": "ArticleRejected", "RequestChange": "ChangesRequested",
                      "Publish": "ArticlePublished"}
REVIEWER_NOTIFIED = ("Submit",)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(key: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k),
                                                                                F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def canonical_action(c: str | Column) -> Column:
    """The canonical spelling of a workflow action matched ignoring case and
    trailing blanks, or null for any other action."""
    key = text_key(c)
    return _lookup(key, {a.lower(): a for a in WORKFLOW_ACTIONS})


def action_level(canonical: str | Column) -> Column:
    """Required clearance of a canonical action; unlisted actions get the default."""
    return _lookup(_col(canonical), ACTION_LEVELS, DEFAULT_ACTION_LEVEL).cast("short")


def status_label(c: str | Column) -> Column:
    """Label of an article status; null or out-of-range codes are 'Unknown'."""
    return _lookup(_col(c), STATUS_LABELS, UNKNOWN_STATUS_LABEL)


def implied_status(canonical: str | Column) -> Column:
    return _lookup(_col(canonical), IMPLIED_STATUS).cast("short")


def notification_type(canonical: str | Column) -> Column:
    return _lookup(_col(canonical), NOTIFICATION_TYPES)
