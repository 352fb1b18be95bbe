"""Reports on landed bronze files before they are loaded: what would stop a load, and what the source changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import variants as V
from orderlake.plans import warehouse
from orderlake.session import checkpoint_dir
from orderlake.sources import bronze
from orderlake.sources import tables as sources


# Stands for an order itself among its keys; longer than any that a source would send.
_ORDER = "\0" * 64


def load_readiness(docs: DataFrame) -> DataFrame:
    """For each path date, its files and orders, and the outcome that a strict daily load would have.

    The first of these that applies: ``bad_file``, ``missing_dimension_key``,
    ``bad_order``; else ``loads``. Files without a date are ``undated``.
    """
    rows = warehouse.listed_orders(docs)
    # Every file has one row that is its first order or stands for having none.
    is_file = F.coalesce(F.col("position"), F.lit(0)) == 0
    is_order = F.col("position").isNotNull()
    counts = rows.groupBy("path_dt").agg(
        F.count_if(is_file).alias("files"),
        F.count_if(F.col("file_status").isin(*bronze.INVALID)).alias("bad_files"),
        F.count_if(is_order).alias("orders"),
        F.count_if(is_order & warehouse.missing_dimension_key()).alias("keyless_orders"),
        F.count_if(is_order & F.col("error").isNotNull()).alias("bad_orders"),
    )
    outcome = (
        F.when(F.col("path_dt").isNull(), "undated")
        .when(F.col("bad_files") > 0, "bad_file")
        .when(F.col("keyless_orders") > 0, "missing_dimension_key")
        .when(F.col("bad_orders") > 0, "bad_order")
        .otherwise("loads")
    )
    return counts.withColumn("outcome", outcome)


def schema_drift(docs: DataFrame) -> DataFrame:
    """For each key of the landed order objects and each JSON type it has: orders, first and last path date.

    Orders that lack a key count as its type ``absent``. Orders that are not
    objects don't count. A key repeated in an order counts with its last value.
    """
    keys = F.try_variant_get("order", "$", "map<string,variant>")
    orders = bronze.unnested(docs).select("path_dt", keys.alias("keys")).where(F.col("keys").isNotNull())
    kind = V.kind(F.col("value"))
    json_type = (
        F.when(V.is_json_null(F.col("value")), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    # An entry without a key counts the orders themselves. Everything after this has a few rows for each date.
    entries = orders.select("path_dt", F.explode_outer(F.map_concat("keys", F.create_map(F.lit(_ORDER), F.parse_json(F.lit("true"))))))
    counts = entries.groupBy("key", "path_dt", json_type.alias("json_type")).agg(F.count("*").alias("orders")).checkpoint()
    found = counts.where(F.col("key") != _ORDER)
    totals = counts.where(F.col("key") == _ORDER).select("path_dt", F.col("orders").alias("total"))
    by_date = found.groupBy("key", "path_dt").agg(F.sum("orders").alias("present"))
    dates = totals.agg(F.collect_list(F.struct("path_dt", "total")).alias("dates")).scalar()
    every = found.select("key").distinct().select("key", F.inline(dates)).alias("e")
    same = (F.col("e.key") == F.col("p.key")) & F.col("e.path_dt").eqNullSafe(F.col("p.path_dt"))
    absent = every.join(by_date.alias("p"), same, "left").select(
        "e.key", "e.path_dt", F.lit("absent").alias("json_type"), (F.col("total") - F.coalesce("present", F.lit(0))).alias("orders")
    )
    rows = found.unionByName(absent.where("orders > 0"))
    return rows.groupBy("key", "json_type").agg(
        F.sum("orders").alias("orders"), F.min("path_dt").alias("first_dt"), F.max("path_dt").alias("last_dt")
    )


# ------------------------------------------------------------------- queries


def warehouse_load_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """For every bronze date, whether the strict daily load would accept it."""
    return load_readiness(sources.bronze_docs(spark, tables))


def bronze_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Keys and JSON types of all landed orders."""
    checkpoint_dir(spark)
    return schema_drift(sources.bronze_docs(spark, tables))


# ------------------------------------------------------ reference SQL (DuckDB)

WAREHOUSE_LOAD_READINESS_SQL = f"""WITH {warehouse.TYPED_CTE},
by_file AS (
  SELECT path_dt, count(*) AS files, count(*) FILTER (status IN ('not_object', 'not_list')) AS bad_files FROM files GROUP BY path_dt),
by_order AS (
  SELECT path_dt, count(*) AS orders, count(*) FILTER (error IS NOT NULL) AS bad_orders,
         count(*) FILTER (coalesce(json_type(e -> 'seller_id'), 'NULL') = 'NULL' OR coalesce(json_type(e -> 'customer_id'), 'NULL') = 'NULL'
                          OR coalesce(json_type(e -> 'product_id'), 'NULL') = 'NULL') AS keyless_orders
  FROM typed GROUP BY path_dt)
SELECT f.path_dt, files, bad_files, coalesce(orders, 0) AS orders, coalesce(keyless_orders, 0) AS keyless_orders,
       coalesce(bad_orders, 0) AS bad_orders,
       CASE WHEN f.path_dt IS NULL THEN 'undated' WHEN bad_files > 0 THEN 'bad_file'
            WHEN keyless_orders > 0 THEN 'missing_dimension_key' WHEN bad_orders > 0 THEN 'bad_order' ELSE 'loads' END AS outcome
FROM by_file f LEFT JOIN by_order o ON f.path_dt IS NOT DISTINCT FROM o.path_dt"""

BRONZE_SCHEMA_DRIFT_SQL = f"""WITH {warehouse.TYPED_CTE},
objects AS (SELECT path, position, path_dt, e FROM typed WHERE json_type(e) = 'OBJECT'),
keys AS (SELECT DISTINCT unnest(json_keys(e)) AS key FROM objects),
states AS (
  SELECT key, path_dt, CASE coalesce(json_type(e -> ('$."' || key || '"')), 'absent')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'absent' THEN 'absent' ELSE 'number' END AS json_type
  FROM objects, keys)
SELECT key, json_type, count(*) AS orders, min(path_dt) AS first_dt, max(path_dt) AS last_dt FROM states GROUP BY key, json_type"""
