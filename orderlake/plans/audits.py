"""Audit queries over the delivered feed and the catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import audits
from orderlake.sources import tables as sources


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch date: how many delivered orders were late, and by how much."""
    return audits.late_arrivals(sources.order_feed(spark, tables))


def fact_conflict_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Orders delivered more than once, with differing versions and first/last values."""
    return audits.conflicting_deliveries(sources.order_feed(spark, tables))


def catalog_mismatch_sellers(spark: SparkSession, tables: str) -> DataFrame:
    """Seller attributes sent with orders that differ from the seller catalogue."""
    return audits.seller_catalog_mismatches(sources.order_feed(spark, tables), sources.seller_catalog(spark, tables))


def catalog_mismatch_products(spark: SparkSession, tables: str) -> DataFrame:
    """Product attributes sent with orders that differ from the product catalogue."""
    return audits.product_catalog_mismatches(
        sources.order_feed(spark, tables), sources.product_catalog(spark, tables)
    )


# ------------------------------------------------------ reference SQL (DuckDB)

DELIVERED_CTE = """
delivered AS (SELECT DISTINCT ON (fetched_at, line_no) * FROM order_feed)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {DELIVERED_CTE}
SELECT batch_date, count(*) AS rows, count(DISTINCT fetched_at) AS fetches,
       count(*) FILTER (WHERE dt < batch_date) AS late_rows,
       count(*) FILTER (WHERE dt IS NULL) AS null_dt_rows,
       max(batch_date - dt) FILTER (WHERE dt < batch_date)::INT AS max_days_late
FROM delivered GROUP BY batch_date"""

FACT_CONFLICT_AUDIT_SQL = f"""WITH {DELIVERED_CTE},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, dt ORDER BY fetched_at, line_no) AS first_rn,
            row_number() OVER (PARTITION BY order_id, dt ORDER BY fetched_at DESC, line_no DESC) AS last_rn,
            count(*) OVER (PARTITION BY order_id, dt) AS deliveries
  FROM delivered WHERE order_id IS NOT NULL AND dt IS NOT NULL
)
SELECT order_id, dt, any_value(deliveries) AS deliveries,
       count(DISTINCT (seller_id, customer_id, product_id, quantity, total_amount, status)) AS versions,
       max(total_amount) FILTER (WHERE first_rn = 1) AS first_amount,
       max(total_amount) FILTER (WHERE last_rn = 1) AS last_amount,
       max(status) FILTER (WHERE last_rn = 1) AS last_status
FROM ordered WHERE deliveries > 1 GROUP BY order_id, dt"""

CATALOG_MISMATCH_SELLERS_SQL = f"""WITH {DELIVERED_CTE},
sent AS (SELECT seller_id, seller_name, seller_country, count(*) AS rows
         FROM delivered WHERE seller_id IS NOT NULL GROUP BY ALL)
SELECT s.seller_id, s.seller_name AS sent_name, s.seller_country AS sent_country,
       c.name AS catalog_name, c.country AS catalog_country, c.seller_id IS NOT NULL AS in_catalog, s.rows
FROM sent s LEFT JOIN seller_catalog c ON s.seller_id = c.seller_id
WHERE c.seller_id IS NULL OR s.seller_name IS DISTINCT FROM c.name OR s.seller_country IS DISTINCT FROM c.country"""

CATALOG_MISMATCH_PRODUCTS_SQL = f"""WITH {DELIVERED_CTE},
sent AS (SELECT product_id, product_name, product_category, base_price, count(*) AS rows
         FROM delivered WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT s.product_id, s.product_name, s.product_category, s.base_price,
       c.name AS catalog_name, c.category AS catalog_category, c.base_price AS catalog_price,
       c.product_id IS NOT NULL AS in_catalog, s.rows
FROM sent s LEFT JOIN product_catalog c ON s.product_id = c.product_id
WHERE c.product_id IS NULL OR s.product_name IS DISTINCT FROM c.name
   OR s.product_category IS DISTINCT FROM c.category OR s.base_price IS DISTINCT FROM c.base_price"""
