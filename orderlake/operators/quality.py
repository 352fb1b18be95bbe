"""Data-quality checks and the gate that runs them.

Each check returns a small report DataFrame (so a dashboard or a test can
read it) and has a companion that raises :class:`DataQualityError`. The
reports are aggregations, never collections of the checked rows: only a
bounded sample (five keys) is ever brought to the driver, for the message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_KEYS = 5


class DataQualityError(ValueError):
    """A quality check failed; the message names the check."""


def null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any key column (an empty string is a value)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def null_key_report(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: ``table_name``, ``violations`` = rows with a NULL key, ``passed``."""
    counted = null_keys(df, keys).agg(F.count(F.lit(1)).alias("violations"))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.col("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count ``n``; NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def unique_key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Duplicates under a UNIQUE constraint: keys holding a NULL never conflict."""
    return duplicate_keys(df.where(~_any_null(keys)), keys)


def _any_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def missing_columns(spark: SparkSession, df: DataFrame, expected: Sequence[str] | None) -> DataFrame:
    """Expected column names absent from ``df``: case-sensitive, types and order ignored."""
    present = set(df.columns)
    missing = [c for c in (expected or []) if c not in present]
    schema = T.StructType([T.StructField("column_name", T.StringType())])
    return spark.createDataFrame([(c,) for c in missing], schema)


def check_null_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> None:
    bad = null_keys(df, keys).select(*keys).limit(1).collect()
    if bad:
        n = null_keys(df, keys).count()
        raise DataQualityError(f"null_keys check failed on {table_name}: {n} rows with a NULL in {list(keys)}")


def check_duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str], unique_only: bool = False) -> None:
    dups = unique_key_duplicates(df, keys) if unique_only else duplicate_keys(df, keys)
    sample = dups.orderBy(F.col("n").desc(), *keys).limit(SAMPLE_KEYS).collect()
    if sample:
        shown = ", ".join(f"{tuple(r[k] for k in keys)} x{r['n']}" for r in sample)
        raise DataQualityError(f"duplicate_keys check failed on {table_name}: {shown}")


def check_schema(spark: SparkSession, df: DataFrame, table_name: str, expected: Sequence[str] | None) -> None:
    missing = [r["column_name"] for r in missing_columns(spark, df, expected).collect()]
    if missing:
        raise DataQualityError(f"schema check failed on {table_name}: missing columns {missing}")


def gate_report(
    spark: SparkSession,
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    expected_columns: Sequence[str] | None = None,
    check_nulls: bool = True,
    check_duplicates: bool = True,
    stored: DataFrame | None = None,
) -> DataFrame:
    """``(seq, check, violations, passed)`` for the enabled checks, in gate order.

    ``stored`` is the table as its files have it, for the schema check; ``df``
    may have been read with a declared schema, which adds missing columns.
    """
    parts = []
    if check_nulls:
        parts.append(
            null_keys(df, keys).agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(1).alias("seq"), F.lit("null_keys").alias("check"), "violations"
            )
        )
    if check_duplicates:
        parts.append(
            duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(2).alias("seq"), F.lit("duplicate_keys").alias("check"), "violations"
            )
        )
    if expected_columns:
        parts.append(
            missing_columns(spark, df if stored is None else stored, expected_columns).agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(3).alias("seq"), F.lit("schema").alias("check"), "violations"
            )
        )
    schema = "seq INT, check STRING, violations BIGINT"
    report = spark.createDataFrame([], schema)
    for part in parts:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("violations") == 0)


def tables_report(tables: Mapping[str, tuple[DataFrame, Sequence[str], Sequence[str]]]) -> DataFrame:
    """``(table_name, check, violations, passed)`` for several tables, each with its key and expected columns.

    The frames must have the columns that are stored, not declared ones. A
    table without a key has only the schema check.
    """
    reports = [
        gate_report(df.sparkSession, df, name, keys, expected, check_nulls=bool(keys), check_duplicates=bool(keys)).select(
            F.lit(name).alias("table_name"), "check", "violations", "passed"
        )
        for name, (df, keys, expected) in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def run_gate(
    spark: SparkSession,
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    expected_columns: Sequence[str] | None = None,
    check_nulls: bool = True,
    check_duplicates: bool = True,
    stored: DataFrame | None = None,
) -> None:
    """Run the enabled checks in the order nulls, duplicates, schema; raise at the first failure.

    ``stored`` is as in :func:`gate_report`.
    """
    if check_nulls:
        check_null_keys(df, table_name, keys)
    if check_duplicates:
        check_duplicate_keys(df, table_name, keys)
    if expected_columns:
        check_schema(spark, df if stored is None else stored, table_name, expected_columns)


def key_report(df: DataFrame, table_name: str, keys: Sequence[str], primary: bool = True) -> DataFrame:
    """``(table_name, null_keys, duplicate_keys)`` for a primary or a UNIQUE key.

    A primary key forbids NULLs and repeats; a UNIQUE key allows NULLs, and
    repeated keys holding a NULL do not conflict.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    has_null = _any_null(keys)
    nulls = F.sum(F.when(has_null, F.col("n"))) if primary else F.lit(0)
    repeated = F.count_if((F.col("n") > 1) & (F.lit(primary) | ~has_null))
    return counted.agg(F.coalesce(nulls, F.lit(0)).cast("bigint").alias("null_keys"), repeated.alias("duplicate_keys")).select(
        F.lit(table_name).alias("table_name"), "null_keys", "duplicate_keys"
    )


def require_keys(df: DataFrame, table_name: str, keys: Sequence[str], primary: bool = True) -> None:
    """Refuse a write whose key is broken (NULL or repeated for a primary key, repeated for UNIQUE).

    One aggregation pass counts both violations; the samples for the error
    message are only queried when a count is above zero.
    """
    report = key_report(df, table_name, keys, primary).first()
    if report["null_keys"]:
        check_null_keys(df, table_name, keys)
    if report["duplicate_keys"]:
        check_duplicate_keys(df, table_name, keys, unique_only=not primary)
