"""A stored warehouse that is brought up to date instead of rebuilt.

The first load writes all tables. Every update then applies the changes of staff and articles and
the actions seen for the first time to the dimensions, and appends the events that can be loaded now.
Events that can't be loaded yet are kept with the reason, and tried again by the next update. So an
update reads the events that arrived since the last one and those kept back, and of the facts only
the ids of the months that they touch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import canonical_action, exceeds_width, text_key
from ..operators.dedup import distinct_by_key
from ..operators.keys import UNKNOWN_KEY
from ..operators.scd import scd0_merge, scd1_merge, with_open_start
from ..session import scratch_path
from ..sources import Source
from ..sources.sinks import month_id, stored
from ..sources.store import TableStore, table_changes
from . import dimensions as D
from . import facts as FCT
from .history import (article_update_rejects, latest_article_values, merge_user_changes, stage_article_updates,
                      stage_user_changes, user_change_list)
from .star import Star

# The first load takes events that arrived before this time.
FIRST_LOAD_END = dt.datetime(2025, 7, 1)
KEYS = {"dim_date": "date_id", "dim_action": "action_sk", "dim_category": "category_sk", "dim_tag": "tag_sk",
        "dim_article": "article_sk", "dim_user": "user_sk", "dim_department": "department_sk"}
# Fact -> its log and id.
LOGS = {"fact_audit_log": ("audit_events", "log_id"), "fact_article_view": ("view_events", "view_id")}


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def stage_facts(src: Source, events: dict[str, DataFrame], dims: dict[str, DataFrame], articles: DataFrame,
                versions: DataFrame | None) -> dict[str, DataFrame]:
    """Per fact all given events with the fact's columns and ``reason`` (null when the event loads)."""
    return {"fact_audit_log": FCT.stage_audit_events(events["fact_audit_log"], articles, src.newsroom_users, dims,
                                                     versions),
            "fact_article_view": FCT.stage_view_events(events["fact_article_view"], src.newsroom_users,
                                                       src.security_roles, dims, versions)}


def write_facts(store: TableStore, staged: dict[str, DataFrame], events: dict[str, DataFrame]) -> tuple[dict, dict]:
    """Write the events that load to their facts and the others, as they arrived, to a list of their own:
    the written steps of both."""
    columns = {"fact_audit_log": FCT.AUDIT_FACT_COLUMNS, "fact_article_view": FCT.VIEW_FACT_COLUMNS}
    facts, waiting = {}, {}
    for fact, (log, key) in LOGS.items():
        judged = stored(staged[fact].select(*columns[fact], "reason"), f"staged-{log}")
        facts[fact] = store.write(fact, judged.where("reason is null").drop("reason"), by_month=key)
        reasons = judged.where("reason is not null").select(key, "reason")
        waiting[f"{log}_waiting"] = store.write(f"{log}_waiting", events[fact].drop("reason").join(reasons, key))
    return facts, waiting


def first_load(store: TableStore, src: Source, end: dt.datetime = FIRST_LOAD_END) -> None:
    """Write all tables, with the events that arrived before ``end``."""
    until = end.isoformat(sep=" ")
    events = {fact: distinct_by_key(src.table(log).where(F.col("received_at") < _ts(until)), key)
              for fact, (log, key) in LOGS.items()}
    built = {**Star(store.spark, src.root).dims, "dim_action": D.dim_action(events["fact_audit_log"])}
    dims = {name: stored(dim, name) for name, dim in built.items()}  # fixes the surrogate keys
    facts, waiting = write_facts(store, stage_facts(src, events, dims, src.articles, None), events)
    store.commit({**{name: store.write(name, dim) for name, dim in dims.items()}, **facts, **waiting}, {},
                 {"received_to": until})


def current_articles(src: Source, dim_article: DataFrame) -> DataFrame:
    """Every article of the dimension with its present body, category and tag. An article that only
    the edits know has no time of creation."""
    register = src.articles.select("article_id", "created_at", "category_id", "tag_id", F.lit(True).alias("_known"))
    edits = (stage_article_updates(src.article_updates.drop("content")).where("reason is null").groupBy("article_id")
             .agg(F.max(F.struct("updated_at", "update_id", "category_id", "tag_id")).alias("_last")))
    both = dim_article.select("article_id", "content").join(register, "article_id", "left").join(edits, "article_id", "left")
    edited = F.col("_last").isNotNull()
    return both.select("article_id", "content", "created_at",
                       *[F.when(edited, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in ("category_id", "tag_id")])


def update_dimensions(src: Source, dims: dict[str, DataFrame], arrived: DataFrame) -> dict[str, DataFrame]:
    """The dimensions that changes can touch, after all changes. Existing surrogate keys stay."""
    latest = latest_article_values(src.article_updates)
    actions = D.action_spellings(arrived).where(~exceeds_width("action", D.ACTION_WIDTH)).select(
        "action_key", "action", D.action_level("action").alias("security_level"), F.lit(None).cast("long").alias("action_sk"))
    known = dims["dim_action"].withColumn("action_key", text_key("action"))
    return {
        "dim_user": merge_user_changes(dims["dim_user"], src.user_changes, src.security_roles),
        "dim_article": scd1_merge(dims["dim_article"], latest, "article_id", "article_sk",
                                  ["title", "content", "status", "security_level"], keep_if_null=["content"]),
        "dim_action": scd0_merge(known, actions, "action_key", "action_sk").drop("action_key")}


def new_events(store: TableStore, src: Source, fact: str) -> DataFrame:
    """Events that arrived since the last commit and those kept back, without the ones in the fact.

    Events of the commit's last instant are read again, as more may have arrived in it.
    """
    log, key = LOGS[fact]
    arrived = src.table(log).where(F.col("received_at") >= _ts(store.notes["received_to"]))
    waiting = store.read(f"{log}_waiting").drop("reason")
    found = stored(distinct_by_key(arrived.unionByName(waiting), key), f"new-{log}")
    # At most one row per month; as literals they prune the fact's folders.
    months = [r[0] for r in found.select(F.year("event_ts") * 100 + F.month("event_ts")).distinct().collect()]
    loaded = store.read(fact).where(F.col("month_id").isin(months)).select(key)
    return found.join(loaded, key, "left_anti")


def update(store: TableStore, src: Source) -> DataFrame:
    """Apply everything that is new to the stored tables: rows before, added, changed and after per table."""
    names = list(KEYS)
    dims = {name: store.read(name) for name in names}
    events = {fact: new_events(store, src, fact) for fact in LOGS}
    changed = {name: store.write(name, dim.select(*dims[name].columns))
               for name, dim in update_dimensions(src, dims, events["fact_audit_log"]).items()}
    after = {**dims, **{name: store.read(name, [load]) for name, load in changed.items()}}
    changes = stage_user_changes(src.user_changes, src.security_roles, dims["dim_user"])
    left_out = {
        "user_changes_rejected": store.write("user_changes_rejected", user_change_list(changes)),
        "article_updates_rejected": store.write("article_updates_rejected", article_update_rejects(src.article_updates))}
    people = with_open_start(after["dim_user"].where(F.col("user_sk") != UNKNOWN_KEY), "user_id")
    staged = stage_facts(src, events, after, current_articles(src, after["dim_article"]), people)
    before = {fact: store.read(fact) for fact in LOGS}
    facts, waiting = write_facts(store, staged, events)

    reports = [table_changes(dims[name], after[name], KEYS[name]).withColumn("table_name", F.lit(name)) for name in names]
    for fact, load in facts.items():
        # The fact's earlier files stay as they are, so none of its rows can have changed.
        rows = before[fact].select(F.lit(True).alias("old")).union(store.read(fact, [load]).select(F.lit(False)))
        reports.append(rows.agg(F.count_if("old").alias("rows_before"), F.count_if(~F.col("old")).alias("rows_added"),
                                F.lit(0).cast("long").alias("rows_changed"), F.count(F.lit(1)).alias("rows_after"))
                       .withColumn("table_name", F.lit(fact)))
    report = reduce(DataFrame.unionByName, reports).select("table_name", "rows_before", "rows_added", "rows_changed", "rows_after")
    written = store.write("changes", report)
    result = store.read("changes", [written])
    counts = {r["table_name"]: r["rows_added"] + r["rows_changed"] for r in result.collect()}  # one row per table
    times = [src.table(log).agg(F.max("received_at").cast("string")).first()[0] for log, _ in LOGS.values()]
    store.commit({**{name: step for name, step in changed.items() if counts[name]}, **waiting, **left_out},
                 {**{fact: step for fact, step in facts.items() if counts[fact]}, "changes": written},
                 {"received_to": max([store.notes["received_to"], *filter(None, times)])})
    return result


def nightly_warehouse_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the warehouse stored in ``out`` up to date and report what changed per table.

    Where nothing is stored yet, the first load is made before. A second update of the same source
    adds and changes nothing.
    """
    store, src = TableStore(spark, out or scratch_path(spark, "nightly-warehouse")), Source(spark, root)
    if not store.number:
        first_load(store, src)
    return update(store, src)


# ---------------------------------------------------------------- article milestones

# Column of the milestone fact -> the action whose first date it holds.
MILESTONES = {"drafted": "Draft", "submitted": "Submit", "reviewed": "Review", "approved": "Approve",
              "rejected": "Reject", "published": "Publish"}
COUNTED = {"submissions": "Submit", "change_requests": "RequestChange"}


def milestones(steps: DataFrame) -> DataFrame:
    """Per article the first (process_time, date_id) of every milestone and the number of submissions and
    change requests. Such rows of several batches can be merged by ``merge_milestones``."""
    first = F.struct("process_time", "date_id")
    return steps.groupBy("article_sk").agg(
        *[F.min(F.when(F.col("action") == action, first)).alias(name) for name, action in MILESTONES.items()],
        *[F.count_if(F.col("action") == action).alias(name) for name, action in COUNTED.items()])


def merge_milestones(parts: DataFrame) -> DataFrame:
    return parts.groupBy("article_sk").agg(*[F.min(name).alias(name) for name in MILESTONES],
                                           *[F.sum(name).alias(name) for name in COUNTED])


def fact_article_lifecycle(spark: SparkSession, root: str, out: str | None = None,
                           until: dt.datetime | None = None) -> DataFrame:
    """One row per article with the dates of its workflow steps, revised by the events that arrived
    since the last run (before ``until``, or all).

    The ids of counted events are stored with the result and take effect with it, so a run that stops
    halfway is repeated without counting an event twice. The dimensions are those of the first run.
    """
    store, src = TableStore(spark, out or scratch_path(spark, "article-lifecycle")), Source(spark, root)
    steps = {}
    if not store.number:
        for name, dim in Star(spark, root).dims.items():
            steps[name] = store.write(name, dim)
    dims = {name: store.read(name, [steps[name]] if steps else None) for name in KEYS}
    events = src.audit_events
    if store.number:
        events = events.where(F.col("received_at") >= _ts(store.notes["received_to"]))
    if until is not None:
        events = events.where(F.col("received_at") < _ts(until.isoformat(sep=" ")))
    found = FCT.stage_audit_events(events, src.articles, src.newsroom_users, dims).where("reason is null")
    found = stored(found.select("log_id", "article_sk", "date_id", "process_time",
                                canonical_action("action").alias("action")), "lifecycle-steps")
    if store.number:
        months = [r[0] for r in found.select(month_id()).distinct().collect()]  # at most one row per month
        counted = store.read("counted_events").where(F.col("month_id").isin(months))
        found = found.join(counted.select("log_id"), "log_id", "left_anti")
    rows = milestones(found)
    if store.number:
        rows = merge_milestones(rows.unionByName(store.read("milestones")))
    last = events.agg(F.max("received_at").cast("string")).first()[0]
    if last or not store.number:
        store.commit({**steps, "milestones": store.write("milestones", rows)},
                     {"counted_events": store.write("counted_events", found.select("log_id", "date_id"), by_month="log_id")},
                     {"received_to": last or "0001-01-01"})
    articles = store.read("dim_article").select("article_id", "article_sk")
    return articles.join(store.read("milestones"), "article_sk", "left").select(
        "article_id", "article_sk", *[F.col(f"{name}.date_id").alias(f"{name}_date_id") for name in MILESTONES],
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTED],
        (F.col("published.process_time") - F.col("submitted.process_time")).alias("submit_to_publish_sec"))
