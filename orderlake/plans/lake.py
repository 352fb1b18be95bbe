"""Lake tables: Parquet folders under one root, partitioned by date.

Parquet has no row-level writes, so every change is a partition rewrite:

* ``overwrite`` replaces the whole table (catalogue reloads, backfills);
* ``replace_partitions`` rewrites only the partitions present in the new rows
  (dynamic partition overwrite), which is how a merge touches only the dates
  it changed;
* ``replace_slice`` rewrites exactly one partition, also when the new rows are
  empty, which is how a daily rerun clears a day that no longer has rows.

Reads go through the declared schema; a table that was never written reads as
an empty frame, so a first run and a rerun take the same code path.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from orderlake.session import checkpoint_dir

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _partition_value(value) -> str:
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Ask AQE for evenly sized write tasks clustered by the partition columns.

    A partitioned write otherwise opens one file per date in every task; the
    rebalance groups a date's rows into few tasks, and AQE splits a date that
    is too large for one task and merges dates that are too small.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


class Lake:
    """A set of named tables under ``root`` (any Hadoop path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Jobs cut lineage with checkpoints; without a session setting they go beside the tables.
        checkpoint_dir(spark, fallback=f"{self.root}/_checkpoints")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
            return df.select(*schema.fieldNames())
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def as_stored(self, table: str) -> DataFrame | None:
        """The table with the columns that its files have; None before its first write."""
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return None

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        writer = rebalanced(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        """Rewrite the partitions that ``df`` has rows for; leave the others."""
        rebalanced(df, partition_by).write.mode("overwrite").options(**DYNAMIC).partitionBy(*partition_by).parquet(self.path(table))

    def replace_slice(self, df: DataFrame, table: str, spec: dict) -> None:
        """Rewrite exactly the partition ``spec`` (column -> value) with ``df``.

        ``df`` holds the non-partition columns. An empty ``df`` leaves the
        partition present but empty, so its old rows are gone.
        """
        sub = "/".join(f"{k}={_partition_value(v)}" for k, v in spec.items())
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{sub}")
