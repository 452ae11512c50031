import datetime as dt

from pyspark.sql import functions as F

from starpress.functions import (dim_date, hour_start, iso_week_start, seconds_between,
                                 status_label, text_key, word_count)
from starpress.functions.labels import action_level, canonical_action


def test_word_count_counts_blanks_not_at_the_end(spark):
    texts = ["", "a b", "a  b", " a", "a b  ", "a\nb", "a\tb c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_count("t")).collect()]
    assert got == [1, 2, 3, 2, 2, 1, 2]


def test_seconds_between_counts_second_boundaries(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    row = df.select(seconds_between("a", "b").alias("fwd"), seconds_between("b", "a").alias("back")).first()
    assert (row.fwd, row.back) == (1, -1)


def test_seconds_between_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        df = spark.createDataFrame([("2024-03-31 01:30:00", "2024-03-31 03:00:00")], "a string, b string")
        df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        assert df.select(seconds_between("a", "b")).first()[0] == 5400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_key_ignores_case_and_trailing_blanks_only(spark):
    df = spark.createDataFrame([("Publish",), ("publish",), ("Publish ",), (" Publish",), ("Säkerhet",), ("Sakerhet",)], "a string")
    keys = [r[0] for r in df.select(text_key("a")).collect()]
    assert keys[0] == keys[1] == keys[2]
    assert keys[3] != keys[0]
    assert keys[4] != keys[5]


def test_actions_and_levels(spark):
    df = spark.createDataFrame([("publish",), ("Publish ",), ("review",), ("Archive",), ("RequestChange",)], "a string")
    rows = df.select(canonical_action("a").alias("c")).select("c", action_level(F.coalesce("c", F.lit("Archive"))).alias("l")).collect()
    assert [(r.c, r.l) for r in rows] == [("Publish", 8), ("Publish", 8), ("Review", 3), (None, 1), ("RequestChange", 3)]


def test_status_labels(spark):
    df = spark.createDataFrame([(0,), (4,), (5,), (None,)], "s short")
    assert [r[0] for r in df.select(status_label("s")).collect()] == ["Draft", "ChangesRequested", "Unknown", "Unknown"]


def test_calendar(spark):
    dd = dim_date(spark)
    assert dd.count() == 4018
    rows = {r.date_id: (r.week, r.week_name, r.month_name) for r in
            dd.filter(F.col("date_id").isin(20200101, 20210101, 20241230, 20301231)).collect()}
    assert rows == {20200101: (1, "Wednesday", "January"), 20210101: (53, "Friday", "January"),
                    20241230: (1, "Monday", "December"), 20301231: (1, "Tuesday", "December")}


def test_week_and_hour_starts(spark):
    df = spark.createDataFrame([("2024-01-07 23:59:59.5",), ("2024-01-08 00:00:00",)], "t string") \
        .select(F.col("t").cast("timestamp_ntz").alias("t"))
    rows = df.select(iso_week_start("t").alias("w"), hour_start("t").alias("h")).collect()
    assert [r.w for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert rows[0].h == dt.datetime(2024, 1, 7, 23, 0)
