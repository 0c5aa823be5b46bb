"""Merging small files changes no row, runs once, and survives a stop in the middle."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deliverylake.sources import compaction


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "orders")
    rows = spark.range(3000).select(F.col("id"), F.array(F.col("id"), F.lit(None)).alias("items"), F.expr("if(id % 7 = 0, null, string(id))").alias("name"),
                                    F.expr("date_add(date'2024-04-01', int(id % 3))").alias("order_date"))
    for part in range(4):
        rows.where((F.col("id") % 4 == part) & ((F.col("order_date") != "2024-04-03") | (part == 0))).coalesce(1).write.mode("append").partitionBy("order_date").parquet(path)
    return path


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).select("id", "items", "name", "order_date").collect()))


def _files(spark, path):
    return sorted(spark.read.parquet(path).inputFiles())


def test_files_are_merged_once(spark, table):
    before, kept = _rows(spark, table), [f for f in _files(spark, table) if "2024-04-03" in f]
    result = [tuple(r)[2:] for r in compaction.compact(spark, table, "order_date", "id").collect()]
    assert result == [(4, 1), (4, 1), (1, 1)]
    files = _files(spark, table)
    assert _rows(spark, table) == before and set(kept) < set(files)
    assert [tuple(r)[2:] for r in compaction.compact(spark, table, "order_date", "id").collect()] == [(1, 1)] * 3
    assert _files(spark, table) == files


def test_a_large_partition_keeps_several_files(spark, table):
    before = _rows(spark, table)
    size = compaction.data_files(spark, table, "order_date", "n").where("order_date = '2024-04-01'").first()["bytes"]
    result = compaction.compact(spark, table, "order_date", "id", size // 2 + 1).collect()
    assert all(r.files_after <= 2 for r in result) and _rows(spark, table) == before


def test_a_stopped_run_is_finished_by_the_next(spark, table, monkeypatch):
    before = _rows(spark, table)

    def lose_a_partition(rows, path, partition):
        """Made up for the test: the old files of a date are gone when the run stops."""
        rows.limit(0).drop("_file", partition).write.mode("overwrite").parquet(f"{path}/{partition}=2024-04-01")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "_replace", lose_a_partition)
        with pytest.raises(RuntimeError):
            compaction.compact(spark, table, "order_date", "id")
    assert _rows(spark, table) != before
    compaction.compact(spark, table, "order_date", "id")
    assert _rows(spark, table) == before


def test_rows_are_moved_between_tasks_once(spark, table, monkeypatch):
    frame, moved = type(spark.range(1)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *by: moved.append(by) or repartition(self, *by))
    compaction.compact(spark, table, "order_date", "id")
    assert moved == [("order_date", "_file")]


def test_a_copy_that_differs_is_not_used(spark, table, monkeypatch):
    files, wanted = _files(spark, table), compaction._fingerprint
    # made up for the test: the copy seems to have lost a row
    seen = iter([0, 1])
    monkeypatch.setattr(compaction, "_fingerprint", lambda columns: [(F.count("*") - next(seen)).alias("rows"), *wanted(columns)[1:]])
    with pytest.raises(ValueError):
        compaction.compact(spark, table, "order_date", "id")
    assert _files(spark, table) == files


def test_missing_dates_and_repeated_rows_stay(spark, tmp_path):
    path = str(tmp_path / "odd")
    rows = spark.sql("select * from values (1L, 'a', date'2024-04-01'), (1L, 'a', date'2024-04-01'), (null, null, date'2024-04-01'), (2L, 'b', null) as t(id, name, order_date)")
    for _ in range(3):
        rows.coalesce(1).write.mode("append").partitionBy("order_date").parquet(path)
    before = sorted(map(str, spark.read.parquet(path).collect()))
    assert [tuple(r)[1:] for r in compaction.compact(spark, path, "order_date", "id").collect()] == [(9, 3, 1)]
    assert sorted(map(str, spark.read.parquet(path).collect())) == before
    assert len(list(Path(path).glob("*HIVE_DEFAULT*/*.parquet"))) == 3
