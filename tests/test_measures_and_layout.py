"""The catalogue of measures, and the layout that serves filters on several keys."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starpress.operators.measures import merge_measures, partial_measures
from starpress.plans import jobs, reports
from starpress.plans.star import Star

WANTED = {"seconds": ("process_time", "sum"), "mean": ("process_time", "average"), "longest": ("article_word_count", "greatest"),
          "rate": ("is_escalated", "rate")}


def test_any_attributes_can_be_chosen(spark, small):
    star = Star(spark, small)
    by = ("dim_department.department", "dim_action.action", "dim_date.week_name")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.measure_rollup(spark, small, by).collect()}
    rows = (star.fact_audit_log.join(star.dim_department.select("department_sk", "department"), "department_sk")
            .join(star.dim_action.select("action_sk", "action"), "action_sk")
            .join(star.dim_date.select("date_id", "week_name"), "date_id").collect())
    groups = defaultdict(list)
    for r in rows:
        groups[r["department"], r["action"], r["week_name"]].append(r)
    for key, found in groups.items():
        escalated = sum(r["is_escalated"] for r in found)
        assert got.pop(key) == (len(found), sum(r["process_time"] for r in found), escalated, escalated / len(found),
                                max(r["article_word_count"] for r in found))
    assert not got


@pytest.mark.parametrize("column, how", [("article_word_count", "sum"), ("article_word_count", "average"),
                                         ("is_escalated", "sum"), ("process_time", "rate"), ("log_id", "sum")])
def test_what_a_measure_does_not_allow_is_refused(spark, small, column, how):
    with pytest.raises(ValueError, match=column):
        partial_measures(Star(spark, small).fact_audit_log, reports.WORKFLOW_MEASURES, ["date_id"], {"x": (column, how)})


def test_unknown_attributes_are_refused(spark, small):
    for name in ("dim_date.colour", "dim_weather.year"):
        with pytest.raises((ValueError, KeyError)):
            reports.measure_rollup(spark, small, [name])


def test_stored_parts_can_be_merged_later(spark, small):
    fact = Star(spark, small).fact_audit_log
    parts = [partial_measures(fact.where(half), reports.WORKFLOW_MEASURES, ["date_id", "action_sk"], WANTED)
             for half in (F.col("log_id") % 2 == 0, F.col("log_id") % 2 == 1)]
    merged = merge_measures(parts[0].unionByName(parts[1]), ["action_sk"], WANTED)
    whole = merge_measures(partial_measures(fact, reports.WORKFLOW_MEASURES, ["action_sk"], WANTED), ["action_sk"], WANTED)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_filters_on_date_or_article_skip_most_row_groups(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    report = jobs.fact_layout_clustered(spark, root, scratch, files=32)
    star = Star(spark, root)
    assert report.where("fact_name = 'fact_article_view'").agg(F.sum("row_count")).first()[0] == star.fact_article_view.count()
    folder = f"{scratch}/fact_article_view"
    groups = []
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            meta = pq.read_metadata(os.path.join(folder, name))
            names = [meta.schema.column(i).name for i in range(meta.num_columns)]
            for g in range(meta.num_row_groups):
                stats = {c: meta.row_group(g).column(names.index(c)).statistics for c in ("date_id", "article_sk")}
                groups.append({c: (s.min, s.max) for c, s in stats.items()})
    assert len(groups) >= 20
    for column in ("date_id", "article_sk"):
        values = [r[0] for r in spark.read.parquet(folder).select(column).distinct().collect()]
        read = sum(low <= v <= high for v in values for low, high in (g[column] for g in groups))
        assert read / len(values) < 0.5 * len(groups), column
