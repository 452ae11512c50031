"""Ordered work on busy keys, and the backlog against a day-by-day replay."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starpress.operators.ranges import with_previous, with_running_total
from starpress.operators.scd import as_of_join
from starpress.plans import timelines

STATUS = {"draft": 0, "submit": 1, "review": 1, "approve": 2, "publish": 2, "reject": 3, "requestchange": 4}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_backlog_equals_a_daily_replay(spark, data_dir, which):
    def table(name):
        return pq.read_table(os.path.join(data_dir, which, f"{name}.parquet")).to_pylist()

    articles = {a["article_id"] for a in table("articles")}
    events = sorted({(e["event_ts"], e["log_id"], e["article_id"], STATUS[key]) for e in table("audit_events")
                     if (key := e["action"].rstrip(" ").lower()) in STATUS and e["article_id"] in articles
                     and 2020 <= e["event_ts"].year <= 2030})
    state, want, at = {}, set(), 0
    day, last = events[0][0].date(), events[-1][0].date()
    while day <= last:
        while at < len(events) and events[at][0].date() <= day:
            state[events[at][2]] = events[at][3], events[at][0].date()
            at += 1
        for status in {s for s, _ in state.values()}:
            held = [since for s, since in state.values() if s == status]
            want.add((day, status, len(held), min(held)))
        day += dt.timedelta(days=1)
    got = timelines.workflow_backlog(spark, os.path.join(data_dir, which)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.fixture()
def busy(spark):
    """Made-up rows, a third of them with one key and some without any."""
    rng = random.Random(9)
    rows = [(i, rng.choice([7, None, *range(20)]) if i % 3 else 7, rng.choice([None, *range(500)]), rng.randrange(-5, 9))
            for i in range(3000)]
    return rows, spark.createDataFrame(rows, "id long, key long, at long, n long").repartition(4)


def test_previous_rows_and_running_totals_across_ranges(busy):
    rows, table = busy
    want, last, total = {}, {}, {}
    for i, key, at, n in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0])):
        total[key] = total.get(key, 0) + n
        want[i] = last.get(key), total[key]
        last[key] = (i, n)
    got = with_previous(table, "key", ["at", "id"], ["id", "n"], ranges=16)
    assert {r["id"]: r["previous"] and tuple(r["previous"]) for r in got.collect()} == {i: w[0] for i, w in want.items()}
    got = with_running_total(table, "key", ["at", "id"], F.col("n"), "total", ranges=16)
    assert {r["id"]: r["total"] for r in got.collect()} == {i: w[1] for i, w in want.items()}
    assert with_previous(table.where("false"), "key", ["at", "id"], ["n"]).count() == 0


def test_a_busy_key_is_spread_over_tasks(spark, busy):
    """Versions valid in [lookup_from, valid_to), joined without broadcasting them."""
    rows, table = busy
    start = dt.datetime(2024, 1, 1)
    when = F.timestamp_add("HOUR", "at", F.lit("2024-01-01").cast("timestamp_ntz"))
    events = table.where("at is not null").withColumn("at", when)
    changes = [100, 101, 250, 499]
    versions = [(key, number, None if not number else changes[number - 1], changes[number] if number < 4 else None)
                for key in range(15) for number in range(5)]
    held = spark.createDataFrame(versions, "key long, version int, f long, t long").select(
        "key", "version", *[F.timestamp_add("HOUR", c, F.lit("2024-01-01").cast("timestamp_ntz")).alias(name)
                            for c, name in (("f", "lookup_from"), ("t", "valid_to"))])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = as_of_join(events, held, "key", "at", "left", ranges=32).withColumn("task", F.spark_partition_id())
        got = joined.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = {i: None if key is None or key > 14 else sum(at >= c for c in changes)
            for i, key, at, _ in rows if at is not None}
    assert {r["id"]: r["version"] for r in got} == want and len(got) == len(want)
    assert {r["at"] >= start for r in got} == {True}
    assert len({r["task"] for r in got if r["key"] == 7}) > 4
