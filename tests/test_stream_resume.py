"""Streams consume input in several files across two runs (stop, then resume from the
checkpoint) with one file replayed, and still end equal to the batch result."""

import pytest
from pyspark.sql import functions as F

from deliverylake.sources.raw import read_raw, stream_raw
from deliverylake.streaming import  queries_sql, reports as late_reports
from deliverylake.plans.warehouse import Warehouse


def _split_copy(spark, src_root, name, order_col, parts):
    """Table ``name`` cut into ``parts`` frames by ranges of ``order_col`` (in arrival order)."""
    df = read_raw(spark, src_root, name)
    key = F.col(order_col)
    if dict(df.dtypes)[order_col] == "timestamp":
        key = F.unix_micros(key)
    df = df.withColumn("_k", key.cast("double"))
    bounds = df.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    frames, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_k") > lo)
        if hi is not None:
            cond = cond & (F.col("_k") <= hi)
        frames.append(df.where(cond).drop("_k"))
        lo = hi
    return frames


def _append(frame, dst_root, name):
    frame.coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")


@pytest.fixture
def copy_root(tmp_path):
    return str(tmp_path / "tables")


def test_late_reports_resume(spark, small_root, copy_root, tmp_path):
    from tests.compare import assert_same_rows
    parts = _split_copy(spark, small_root, "restaurant_reports", "arrived_at", 3)
    table, cp = str(tmp_path / "reports"), str(tmp_path / "cp")
    _append(parts[0], copy_root, "restaurant_reports")
    late_reports.stream_late_reports(stream_raw(spark, copy_root, "restaurant_reports", 1), table, cp)
    for p in parts[1:] + [parts[1]]:
        _append(p, copy_root, "restaurant_reports")
    late_reports.stream_late_reports(stream_raw(spark, copy_root, "restaurant_reports", 1), table, cp)
    assert_same_rows(late_reports.read_stored_reports(spark, table), queries_sql.STREAM_LATE_REPORTS, small_root)


def test_a_late_report_never_displaces_a_newer_date(spark, tmp_path):
    import datetime as dt

    from deliverylake import schemas
    from deliverylake.operators import reports
    root = str(tmp_path / "tables")
    t0 = dt.datetime(2024, 5, 3, 2, 0)
    on_time = [(dt.date(2024, 5, 2), "R1", 20.0, 4.5, 10, 0.1, 1.0, "restaurant_perf.csv", t0)]
    late = [(dt.date(2024, 4, 30), "R1", 30.0, 3.0, 5, 0.2, 0.5, "late_perf.csv", t0 + dt.timedelta(days=2))]
    table, cp = str(tmp_path / "reports"), str(tmp_path / "cp")
    for rows in (on_time, late):
        spark.createDataFrame(rows, schemas.RESTAURANT_REPORTS).coalesce(1).write.mode("append") \
            .parquet(f"{root}/restaurant_reports.parquet")
        late_reports.stream_late_reports(stream_raw(spark, root, "restaurant_reports", 1), table, cp)
    stored = late_reports.read_stored_reports(spark, table)
    assert stored.count() == 2
    latest = reports.latest_restaurant_report(stored).collect()[0]
    assert latest.report_date == dt.date(2024, 5, 2) and latest.avg_prep_time == 20.0
