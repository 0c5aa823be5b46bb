"""Shuffle partitions follow the number of rows."""

from deliverylake import session


def test_more_rows_start_shuffles_with_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    own = spark.newSession()  # settings of the shared session stay as they are
    for adaptive, name in (("true", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"), ("false", "spark.sql.shuffle.partitions")):
        own.conf.set("spark.sql.adaptive.enabled", adaptive)
        session.fit_shuffles(own.range(95))
        assert own.conf.get(name) == "10"
        session.fit_shuffles(own.range(5))
        assert own.conf.get(name) == "10"
