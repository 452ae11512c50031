from starpress import session
from starpress.sources import Source


def test_shuffles_split_further_as_the_logs_grow(spark, small, monkeypatch):
    before = spark.conf.get(session.FIRST_PARTITIONS, None)
    rows = Source(spark, small).view_events.count()
    try:
        monkeypatch.setattr(session, "PARTITION_ROWS", -(-rows // 40))
        reads = Source(spark, small).view_events
        assert session.partition_count(spark) in (39, 40)
        spread = reads.groupBy("view_id").count()
        assert spread.count() == reads.select("view_id").distinct().count()
        monkeypatch.setattr(session, "PARTITION_ROWS", rows)
        Source(spark, small).view_events
        assert session.partition_count(spark) in (39, 40)  # never lowered
    finally:
        spark.conf.unset(session.FIRST_PARTITIONS) if before is None else spark.conf.set(session.FIRST_PARTITIONS, before)
