"""Streaming queries: each is ``f(spark, root)``.

Each call opens the raw table under ``root`` as a file stream, runs the
stream until everything available is consumed, and returns the published
result as a batch DataFrame.  Silver orders, live orders and running figures
keep their progress and state in one place per input root and go on where the last call stopped; the
other streams start in a new run folder under the shared checkpoint location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deliverylake.operators import reports
from deliverylake.operators import warehouse as wh
from deliverylake.plans.dashboard import clean_kpi
from deliverylake.plans.warehouse import Warehouse
from deliverylake.session import run_folder
from deliverylake.sources.published import Publications
from deliverylake.sources.raw import stream_raw
from deliverylake.sources.sinks import read_if_exists
from deliverylake.streaming import reports as late_reports


def stream_late_reports(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream-late-reports")
    late_reports.stream_late_reports(stream_raw(spark, root, "restaurant_reports"), f"{run}/reports",
                                     f"{run}/_checkpoint")
    return late_reports.read_stored_reports(spark, f"{run}/reports")
