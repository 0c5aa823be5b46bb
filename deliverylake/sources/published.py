"""Where jobs publish tables and models, so that later jobs and sessions find them.

Each input root has one fixed folder under the session's warehouse.  A job
writes into a new folder there and then logs what it published, so a reader
sees either the earlier version or the complete new one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylake.sources.sinks import TableStore, read_if_exists

LOG_SCHEMA = "name string, path string, published_at timestamp"


class Publications:
    """The published tables and models of one input root."""

    def __init__(self, spark: SparkSession, root: str):
        key = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self.spark, self.folder = spark, f"{warehouse}/deliverylake-published/{key}"

    def new_store(self) -> TableStore:
        return TableStore(f"{self.folder}/{uuid.uuid4().hex}")

    def stream_folder(self, name: str) -> str:
        """Where stream ``name`` keeps its progress and tables between calls."""
        return f"{self.folder}/streams/{name}"

    def publish(self, store: TableStore, names: list[str]) -> None:
        """Make the written ``names`` of ``store`` the current versions."""
        now = dt.datetime.now(dt.timezone.utc)
        log = self.spark.createDataFrame([(name, store.path(name), now) for name in names], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def path(self, name: str) -> str | None:
        """Folder of the current version of ``name``; None if it was never published."""
        log = read_if_exists(self.spark, f"{self.folder}/log")
        if log is None:
            return None
        return log.where(F.col("name") == name).agg(F.max_by("path", "published_at")).first()[0]

    def read(self, name: str) -> DataFrame | None:
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None
