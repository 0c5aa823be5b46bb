"""Spark session settings and the shared work folder for materialised data."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion from real
# shuffle sizes), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Rows that one task sorts or merges at most, on average; some hundred MB of orders.
ROWS_PER_TASK = 500_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "deliverylake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context), and without one a folder under the session's warehouse, which
    all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/deliverylake-work"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the shared folder and read it back.

    This cuts the lineage (nothing upstream is recomputed, e.g. after the
    loss of an executor, and sampled range bounds are fixed) with a single
    pass, where an eager ``checkpoint()`` of an uncached plan computes it
    twice.  Later scans prune columns and push filters into the table.
    """
    path = f"{checkpoint_root(df.sparkSession)}/materialized/{uuid.uuid4().hex}"
    # A private, uniquely named table read only after the job succeeds: the
    # committer may move task output into place at task commit (algorithm 2)
    # instead of renaming every file again at job commit.
    (df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").option("compression", "zstd").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fit_shuffles(rows: DataFrame) -> None:
    """Let shuffles in the session of ``rows`` start with enough partitions for that many rows.

    Adaptive execution merges small partitions but never splits one that must
    be sorted or merged as a whole, so a number that is right for a small table
    makes tasks on a large one outgrow their memory.  The number is only ever
    raised.  The session of a micro-batch belongs to its stream alone.
    """
    spark = rows.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled") == "true"
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum" if adaptive else "spark.sql.shuffle.partitions"
    wanted = math.ceil(rows.count() / ROWS_PER_TASK)
    if wanted > int(spark.conf.get(name, None) or shuffle_partitions(spark)):
        spark.conf.set(name, str(wanted))
