"""One registry of table paths, and the writers and readers that use it."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # the folder of a table may exist before its first file does
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def clustered_for_write(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Range-partition ``df`` on the table's partition columns plus a splitting key, sorted within tasks.

    No partition count is fixed, so adaptive execution sizes the ranges from
    the data actually written.  Sorting by the key inside each task makes the
    files' row-group statistics on the key narrow, so key lookups skip most
    row groups.
    """
    cols = [*partition_by, *(cluster_by or [])]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


class TableStore:
    """Maps table names to folders under one root; CSV exports live under ``exports/``.

    Every write replaces the whole table, partitions that the new rows no
    longer reach included.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def csv_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              cluster_by: list[str] | None = None) -> str:
        """Replace table ``name``; the rows of a partition value are brought together first.

        Adaptive execution then splits large partition values between tasks
        and merges small ones, by their real size, so a task writes a few
        files rather than one per partition value.  Ranges would need a sample
        for their bounds, and so compute ``df`` twice.
        """
        if partition_by:
            df = df.hint("rebalance", *map(F.col, partition_by)).sortWithinPartitions(*partition_by, *(cluster_by or []))
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
        writer.save(self.path(name))
        return self.path(name)

    def export_csv(self, df: DataFrame, name: str) -> str:
        """Headed CSV export without an index column; one folder of part files per table."""
        (df.write.mode("overwrite").option("header", True)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(self.csv_path(name)))
        return self.csv_path(name)

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def row_counts(self, spark: SparkSession, names: list[str], label: str = "table_name") -> DataFrame:
        """One row per table: its name and row count, counted by Spark from the written files."""
        parts = [self.read(spark, n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias(label), F.col("rows")) for n in names]
        return reduce(DataFrame.unionByName, parts)
