"""Typed scans of the raw input tables.

Each raw table is a Parquet dataset named after the table under one root
folder.  The declared schema is always passed, so nothing is inferred and
the scan reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverylake import schemas

RAW_TABLES = tuple(schemas.RAW)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``root`` with its declared schema."""
    if name not in schemas.RAW:
        raise KeyError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    return spark.read.schema(schemas.RAW[name]).parquet(raw_path(root, name))


def stream_raw(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open raw table ``name`` under ``root`` as a file stream with its declared schema.

    New Parquet files that appear under the table's path are picked up by
    later micro-batches; the stream's checkpoint records which files were
    consumed.  A table stored as a single file is matched by a glob, so the
    same call serves both layouts.
    """
    path = raw_path(root, name)
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class turns the path into a glob that matches the
    # table whether it is stored as one file or as a folder of files.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
