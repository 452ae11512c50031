import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starpress.operators.dedup import distinct_by_key
from starpress.operators.joins import join_slice
from starpress.operators.keys import assign_keys, with_unknown_member
from starpress.operators.scd import as_of_join, interval_problems, scd1_merge, scd2_merge, with_open_start
from starpress.operators.topk import top_k_per_group

T0 = dt.datetime(2024, 1, 1)


def test_keys_are_dense_ordered_and_independent_of_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    a = {r.k: r.sk for r in assign_keys(df.repartition(5), "sk", ["k"], num_partitions=4).collect()}
    b = {r.k: r.sk for r in assign_keys(df.repartition(3), "sk", ["k"], num_partitions=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 1001))
    assert all(a[k] == k + 1 for k in a)


def test_keys_continue_after_start(spark):
    df = spark.createDataFrame([(3,), (1,)], "k int")
    assert sorted(r.sk for r in assign_keys(df, "sk", ["k"], start=10).collect()) == [11, 12]


def test_unknown_member_row(spark):
    dim = spark.createDataFrame([(1, "a")], "sk long, name string")
    rows = with_unknown_member(dim, {"sk": -1, "name": "Unknown"}).collect()
    assert sorted((r.sk, r.name) for r in rows) == [(-1, "Unknown"), (1, "a")]


def test_left_join_with_null_keys_keeps_every_row(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, None), (4, 99)], "id long, k long")
    dim = spark.createDataFrame([(10, "x")], "k long, v string")
    out = {r.id: r.v for r in join_slice(fact, dim, "k", "left", salt_by=["id"]).collect()}
    assert out == {1: "x", 2: None, 3: None, 4: None}


def test_many_tasks_share_the_rows_of_one_key(spark):
    fact = spark.range(4000).select("id", F.when(F.col("id") % 4 > 0, 10).cast("long").alias("k"))
    dim = spark.createDataFrame([(10, "x")], "k long, v string").hint("merge")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined = join_slice(fact, dim, "k", "left", salt_nulls=False, salt_by=["id"], spread=16)
    tasks = joined.withColumn("task", F.spark_partition_id()).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted((r.id, r.v) for r in tasks) == [(i, "x" if i % 4 else None) for i in range(4000)]
    assert len({r.task for r in tasks if r.v}) > 1


def test_top_k_matches_a_single_window(spark):
    rows = [(g, i, (i * 37 + g) % 11) for g in range(3) for i in range(200)]
    rows += [(9, i, 5) for i in range(500)]  # one hot group with many ties
    df = spark.createDataFrame(rows, "g int, item int, score int")
    order = [F.desc("score"), F.asc("item")]
    got = top_k_per_group(df, ["g"], order, 10, salt_by=["item"], salt_buckets=8)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 10")
    assert sorted(got.collect()) == sorted(want.collect())


def _versions(spark, rows):
    return spark.createDataFrame(rows, "sk long, key long, level int, valid_from timestamp_ntz, "
                                       "valid_to timestamp_ntz, is_current boolean")


def test_scd2_levels_1_1_4_1_give_three_versions_and_replay_adds_none(spark):
    dim = _versions(spark, [(1, 7, 1, T0, None, True), (-1, -1, 0, dt.datetime(2000, 1, 1), None, True)])
    ch = spark.createDataFrame([(7, 1, T0 + dt.timedelta(days=1)), (7, 4, T0 + dt.timedelta(days=2)),
                                (7, 1, T0 + dt.timedelta(days=3))], "key long, level int, at timestamp_ntz")
    merged = scd2_merge(dim, ch, "key", "sk", ["level"], "at")
    rows = sorted((r.key, r.level, r.valid_from, r.valid_to, r.is_current, r.sk) for r in merged.collect())
    assert rows[0][0] == -1
    versions = [r for r in rows if r[0] == 7]
    assert [(v[1], v[4]) for v in sorted(versions, key=lambda v: v[2])] == [(1, False), (4, False), (1, True)]
    assert sorted(v[5] for v in versions)[0] == 1
    assert len({v[5] for v in versions}) == 3
    assert interval_problems(merged, "key", "sk").count() == 0
    replay = scd2_merge(merged, ch.filter(F.col("at") > T0 + dt.timedelta(days=3)), "key", "sk", ["level"], "at")
    assert replay.count() == merged.count()


def test_scd2_change_equal_to_current_adds_nothing(spark):
    dim = _versions(spark, [(1, 7, 2, T0, None, True)])
    ch = spark.createDataFrame([(7, 2, T0 + dt.timedelta(days=5))], "key long, level int, at timestamp_ntz")
    assert scd2_merge(dim, ch, "key", "sk", ["level"], "at").count() == 1


def test_scd1_overwrites_with_null_and_keeps_keys(spark):
    dim = spark.createDataFrame([(1, 100, "t", "body"), (2, 200, "u", "b2")],
                                "sk long, id long, title string, content string")
    latest = spark.createDataFrame([(100, None, None), (300, "new", "nb")], "id long, title string, content string")
    out = {r.id: r for r in scd1_merge(dim, latest, "id", "sk", ["title", "content"], keep_if_null=["content"]).collect()}
    assert (out[100].sk, out[100].title, out[100].content) == (1, None, "body")
    assert (out[200].sk, out[200].title) == (2, "u")
    assert out[300].sk == 3 and out[300].title == "new"


def test_as_of_picks_version_starting_at_the_instant(spark):
    versions = _versions(spark, [(1, 7, 1, T0, T0 + dt.timedelta(days=1), False),
                                 (2, 7, 4, T0 + dt.timedelta(days=1), None, True)])
    ev = spark.createDataFrame([(1, 7, T0 + dt.timedelta(days=1)), (2, 7, T0 - dt.timedelta(days=9)),
                                (3, None, T0)], "e long, key long, ts timestamp_ntz")
    j = as_of_join(ev, with_open_start(versions, "key"), "key", "ts", "left", salt_by=["e"])
    got = {r.e: r.sk for r in j.collect()}
    assert got == {1: 2, 2: 1, 3: None}


def test_interval_problems_find_each_fault(spark):
    far = None
    rows = [(1, 1, 0, T0, T0 + dt.timedelta(days=5), False), (2, 1, 0, T0 + dt.timedelta(days=2), far, True),
            (3, 2, 0, T0, T0, True), (3, 3, 0, T0, far, False)]
    got = {(r.key, r.problem) for r in interval_problems(_versions(spark, rows), "key", "sk").collect()}
    assert (1, "overlap") in got
    assert {(2, "bad_interval"), (2, "current_closed"), (2, "sk_reused")} <= got
    assert {(3, "no_current"), (3, "sk_reused")} <= got


def test_no_input_split_is_held_in_memory_to_remove_copies(spark, capsys):
    rows = spark.range(10).union(spark.range(5)).withColumn("half", F.col("id") / 2)
    found = distinct_by_key(rows, "id")
    assert sorted(r.half for r in found.collect()) == [i / 2 for i in range(10)]
    found.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
