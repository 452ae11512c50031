"""Declared schemas and constraints of the newsroom source extract.

Every source table is read with the schema declared here; nothing is inferred.
The constraint metadata (keys, required columns, text widths, references) drives
the integrity checks and the validating ingest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (ArrayType, IntegerType, LongType, ShortType, StringType, StructField,
                               StructType, TimestampNTZType)

# A default that stands for the time of the insert.
INSERT_TIME = "time of the insert"


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """A source table: its schema, key, required columns, widths and references."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    # Whether identical repeated deliveries of a key are expected (event logs, feeds).
    repeats_expected: bool = False
    required: tuple[str, ...] = ()
    # Column -> largest number of characters the source column holds.
    widths: dict[str, int] = field(default_factory=dict)
    # Column -> least and greatest value allowed.
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    # Column -> value of a column that an insert doesn't name.
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


LONG, SHORT, INT, TEXT, TS = LongType(), ShortType(), IntegerType(), StringType(), TimestampNTZType()


def _all_but(schema: StructType, *optional: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in optional)


_departments = _schema(("department_id", LONG), ("name", TEXT))
_roles = _schema(("role_id", LONG), ("role_name", TEXT), ("security_level", SHORT))
_categories = _schema(("category_id", LONG), ("name", TEXT))
_tags = _schema(("tag_id", LONG), ("name", TEXT))
_users = _schema(("user_id", LONG), ("first_name", TEXT), ("last_name", TEXT), ("email", TEXT),
                 ("department_id", LONG), ("role_id", LONG))
_articles = _schema(("article_id", LONG), ("title", TEXT), ("content", TEXT), ("status", SHORT),
                    ("security_level", SHORT), ("created_at", TS), ("published_at", TS),
                    ("category_id", LONG), ("tag_id", LONG), ("department_id", LONG),
                    ("user_id", LONG))
_article_tags = _schema(("article_id", LONG), ("tag_id", LONG))
_audit = _schema(("log_id", LONG), ("action", TEXT), ("event_ts", TS), ("user_id", LONG),
                 ("article_id", LONG), ("received_at", TS))
_views = _schema(("view_id", LONG), ("event_ts", TS), ("article_id", LONG), ("user_id", LONG),
                 ("duration", INT), ("received_at", TS))
_notifications = _schema(("notification_id", LONG), ("type", TEXT), ("created_at", TS),
                         ("article_id", LONG), ("user_id", LONG))
_user_changes = _schema(("change_id", LONG), ("user_id", LONG), ("first_name", TEXT),
                        ("last_name", TEXT), ("email", TEXT), ("department_id", LONG),
                        ("role_id", LONG), ("changed_at", TS))
_article_updates = _schema(("update_id", LONG), ("article_id", LONG), ("title", TEXT),
                           ("content", TEXT), ("status", SHORT), ("security_level", SHORT),
                           ("category_id", LONG), ("tag_id", LONG), ("updated_at", TS))

SOURCE_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in [
        TableSpec("departments", _departments, ("department_id",),
                  required=_all_but(_departments), widths={"name": 50}),
        TableSpec("security_roles", _roles, ("role_id",),
                  required=_all_but(_roles), widths={"role_name": 25}),
        TableSpec("categories", _categories, ("category_id",),
                  required=_all_but(_categories), widths={"name": 25}),
        TableSpec("tags", _tags, ("tag_id",), required=_all_but(_tags), widths={"name": 25}),
        TableSpec("newsroom_users", _users, ("user_id",), required=_all_but(_users),
                  widths={"first_name": 50, "last_name": 50, "email": 100}),
        TableSpec("articles", _articles, ("article_id",),
                  required=_all_but(_articles, "published_at", "tag_id"), widths={"title": 255},
                  ranges={"status": (0, 4), "security_level": (0, 255)},
                  defaults={"status": 0, "security_level": 1, "created_at": INSERT_TIME}),
        TableSpec("article_tags", _article_tags, ("article_id", "tag_id"), repeats_expected=True,
                  required=_all_but(_article_tags)),
        TableSpec("audit_events", _audit, ("log_id",), repeats_expected=True,
                  required=_all_but(_audit), widths={"action": 50}, defaults={"event_ts": INSERT_TIME}),
        TableSpec("view_events", _views, ("view_id",), repeats_expected=True,
                  required=_all_but(_views, "user_id", "duration"), defaults={"event_ts": INSERT_TIME}),
        TableSpec("notifications", _notifications, ("notification_id",),
                  required=_all_but(_notifications), widths={"type": 50},
                  defaults={"created_at": INSERT_TIME}),
        TableSpec("user_changes", _user_changes, ("change_id",), repeats_expected=True,
                  required=_all_but(_user_changes),
                  widths={"first_name": 50, "last_name": 50, "email": 100}),
        TableSpec("article_updates", _article_updates, ("update_id",), repeats_expected=True,
                  required=_all_but(_article_updates, "content", "tag_id"), widths={"title": 255}),
    ]
}

# New articles sent by clients: ``given`` names the columns of the register that the insert fills.
ARTICLE_INSERTS = TableSpec(
    "article_inserts", StructType([StructField("insert_id", LONG), StructField("received_at", TS),
                                   StructField("given", ArrayType(TEXT)), *_articles.fields[1:]]), ("insert_id",),
    repeats_expected=True)

# The ten tables of the source model proper (the change feeds came later).
MODEL_TABLES = ("departments", "security_roles", "categories", "tags", "newsroom_users",
                "articles", "article_tags", "audit_events", "view_events", "notifications")

# References of the source model: (child table, child column, parent table, parent column).
REFERENCES = (
    ("newsroom_users", "department_id", "departments", "department_id"),
    ("newsroom_users", "role_id", "security_roles", "role_id"),
    ("articles", "category_id", "categories", "category_id"),
    ("articles", "tag_id", "tags", "tag_id"),
    ("articles", "department_id", "departments", "department_id"),
    ("articles", "user_id", "newsroom_users", "user_id"),
    ("article_tags", "article_id", "articles", "article_id"),
    ("article_tags", "tag_id", "tags", "tag_id"),
    ("notifications", "article_id", "articles", "article_id"),
    ("notifications", "user_id", "newsroom_users", "user_id"),
    ("view_events", "article_id", "articles", "article_id"),
    ("view_events", "user_id", "newsroom_users", "user_id"),
    ("audit_events", "user_id", "newsroom_users", "user_id"),
    ("audit_events", "article_id", "articles", "article_id"),
)

# References of the change feeds. Edits may bring new articles, so their article needs no row.
FEED_REFERENCES = (
    ("user_changes", "user_id", "newsroom_users", "user_id"),
    ("user_changes", "department_id", "departments", "department_id"),
    ("user_changes", "role_id", "security_roles", "role_id"),
    ("article_updates", "category_id", "categories", "category_id"),
    ("article_updates", "tag_id", "tags", "tag_id"),
)
