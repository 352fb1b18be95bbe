"""Quality-gate queries over the landed feed and the merged warehouse outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators import kpis as kpi_ops, merge, quality
from orderlake.plans.analytics import KPI_KEY, KPI_TABLE, KPIS_CTE
from orderlake.sources import tables as sources

FEED_TABLE = "order_feed"
# Merging facts and counting their keys holds every key about so many times, so the rows go to as many more tasks.
KEY_COPIES = 4
# For each stored table the key and the columns of the warehouse table that it feeds.
STORED_TABLES = {
    "order_feed": (schemas.FACT_KEY, schemas.FACT_COLUMNS),
    "seller_catalog": (["seller_id"], schemas.DIM_SELLER.fieldNames()),
    "product_catalog": (["product_id"], schemas.DIM_PRODUCT.fieldNames()),
    "anomaly_log": ([], schemas.ANOMALIES.fieldNames()),
}


def dq_null_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Landed feed rows with a NULL fact key (order_id or dt), as a one-row report."""
    return quality.null_key_report(sources.order_feed(spark, tables), FEED_TABLE, schemas.FACT_KEY)


def dq_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Fact keys landed more than once, with their counts."""
    return quality.duplicate_keys(sources.order_feed(spark, tables), schemas.FACT_KEY)


def dq_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Expected fact columns missing from the landed feed."""
    return quality.missing_columns(spark, sources.as_stored(spark, tables, FEED_TABLE), schemas.FACT_COLUMNS)


def dq_gate(spark: SparkSession, tables: str) -> DataFrame:
    """The null, duplicate and schema checks of the feed, in gate order."""
    return quality.gate_report(
        spark, sources.order_feed(spark, tables), FEED_TABLE, schemas.FACT_KEY, schemas.FACT_COLUMNS,
        stored=sources.as_stored(spark, tables, FEED_TABLE),
    )


def dq_stored_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Null keys, repeated keys and missing columns of every stored table, by what its files hold."""
    return quality.tables_report({name: (sources.as_stored(spark, tables, name), keys, expected) for name, (keys, expected) in STORED_TABLES.items()})


def key_constraints(spark: SparkSession, tables: str) -> DataFrame:
    """Key checks of the merged fact table (primary key) and KPI table (unique key)."""
    feed = sources.order_feed(spark, tables)
    tasks = KEY_COPIES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    facts = merge.facts_from_feed(feed.repartition(tasks, *schemas.FACT_KEY), values=["seller_id", "total_amount"])
    kpis = kpi_ops.kpis_backfill(kpi_ops.seller_revenue_daily(facts))
    return quality.key_report(facts, "fact_orders", schemas.FACT_KEY, primary=True).unionByName(
        quality.key_report(kpis, KPI_TABLE, KPI_KEY, primary=False)
    )


# ------------------------------------------------------ reference SQL (DuckDB)

DQ_NULL_KEYS_SQL = """
SELECT 'order_feed' AS table_name, count(*) AS violations, count(*) = 0 AS passed
FROM order_feed WHERE order_id IS NULL OR dt IS NULL"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT order_id, dt, count(*) AS n FROM order_feed GROUP BY order_id, dt HAVING count(*) > 1"""

DQ_SCHEMA_SQL = """
SELECT column_name FROM (VALUES ('order_id'), ('seller_id'), ('customer_id'), ('product_id'),
                                ('dt'), ('quantity'), ('total_amount'), ('status')) e(column_name)
WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE order_feed))"""

DQ_GATE_SQL = f"""
SELECT 1 AS seq, 'null_keys' AS "check", violations, violations = 0 AS passed FROM ({DQ_NULL_KEYS_SQL})
UNION ALL
SELECT 2, 'duplicate_keys', count(*), count(*) = 0 FROM ({DQ_DUPLICATE_KEYS_SQL})
UNION ALL
SELECT 3, 'schema', count(*), count(*) = 0 FROM ({DQ_SCHEMA_SQL})"""

DQ_STORED_TABLES_SQL = """
WITH expected(table_name, column_name) AS (VALUES
  ('order_feed', 'order_id'), ('order_feed', 'seller_id'), ('order_feed', 'customer_id'), ('order_feed', 'product_id'),
  ('order_feed', 'dt'), ('order_feed', 'quantity'), ('order_feed', 'total_amount'), ('order_feed', 'status'),
  ('seller_catalog', 'seller_id'), ('seller_catalog', 'name'), ('seller_catalog', 'country'), ('seller_catalog', 'joined_date'),
  ('product_catalog', 'product_id'), ('product_catalog', 'name'), ('product_catalog', 'category'), ('product_catalog', 'base_price'),
  ('anomaly_log', 'seller_id'), ('anomaly_log', 'dt'), ('anomaly_log', 'metric'), ('anomaly_log', 'value'), ('anomaly_log', 'threshold')),
found AS (
  SELECT table_name, 'schema' AS "check", count(*) FILTER (column_name NOT IN (
           SELECT c.column_name FROM information_schema.columns c WHERE c.table_name = e.table_name)) AS violations
  FROM expected e GROUP BY table_name
  UNION ALL SELECT 'order_feed', 'null_keys', count(*) FROM order_feed WHERE order_id IS NULL OR dt IS NULL
  UNION ALL SELECT 'order_feed', 'duplicate_keys', count(*) FROM (SELECT 1 FROM order_feed GROUP BY order_id, dt HAVING count(*) > 1)
  UNION ALL SELECT 'seller_catalog', 'null_keys', count(*) FROM seller_catalog WHERE seller_id IS NULL
  UNION ALL SELECT 'seller_catalog', 'duplicate_keys', count(*) FROM (SELECT 1 FROM seller_catalog GROUP BY seller_id HAVING count(*) > 1)
  UNION ALL SELECT 'product_catalog', 'null_keys', count(*) FROM product_catalog WHERE product_id IS NULL
  UNION ALL SELECT 'product_catalog', 'duplicate_keys', count(*) FROM (SELECT 1 FROM product_catalog GROUP BY product_id HAVING count(*) > 1))
SELECT table_name, "check", violations, violations = 0 AS passed FROM found"""

KEY_CONSTRAINTS_SQL = f"""WITH {KPIS_CTE}
SELECT 'fact_orders' AS table_name,
       (SELECT count(*) FROM facts WHERE order_id IS NULL OR dt IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT 1 FROM facts GROUP BY order_id, dt HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'seller_revenue_daily', 0,
       (SELECT count(*) FROM (SELECT 1 FROM kpis WHERE seller_id IS NOT NULL AND dt IS NOT NULL
                              GROUP BY seller_id, dt HAVING count(*) > 1))"""
