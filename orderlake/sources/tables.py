"""Typed readers for the input tables.

Each reader takes the folder that holds the tables and reads one Parquet table
with its declared schema. The scans stay lazy, so Catalyst prunes columns and
pushes filters (for example a date range) into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with the columns that its files have, whatever is declared."""
    return spark.read.parquet(table_path(folder, name))


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as the daily fetches delivered them (``fetched_at``, ``line_no`` = arrival)."""
    return read_table(spark, folder, "order_feed", schemas.ORDER_FEED)


def bronze_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bronze files: ``path``, ``landed_at`` and the raw ``body`` text."""
    return read_table(spark, folder, "bronze_docs", schemas.BRONZE_DOCS)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded responses of the source API, failed ones included."""
    return read_table(spark, folder, "api_responses", schemas.API_RESPONSES)


def seller_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seller_catalog", schemas.SELLER_CATALOG)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog", schemas.PRODUCT_CATALOG)


def anomaly_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stored anomaly rows written by earlier runs and other detectors."""
    return read_table(spark, folder, "anomaly_log", schemas.ANOMALIES)


def table_glob(folder: str, name: str) -> str:
    """A path pattern for streaming a table that may be a single Parquet file or a folder.

    A file stream source needs a folder or a glob; this pattern matches the
    table's file (or folder) and nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (folder or glob) read as a stream of newly landed files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
