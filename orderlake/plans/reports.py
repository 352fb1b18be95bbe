"""Dashboard and calendar queries over the KPI, fact and anomaly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import approx, dimensions, kpis as kpi_ops, reports
from orderlake.plans import analytics
from orderlake.plans.analytics import KPIS_CTE
from orderlake.plans.facts import FACTS_CTE, feed_facts
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import tables as sources

DETAIL_SELLER = "S0000000"
DIM_DATE_TABLE = "dim_date"


def kpi_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The KPI table of the feed (every date), as a lazy plan."""
    return kpi_ops.kpis_backfill(kpi_ops.seller_revenue_daily(feed_facts(spark, tables, "seller_id", "total_amount")))


def headline_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The four headline figures of the dashboard, with euro labels."""
    return reports.headline_kpis(kpi_rows(spark, tables))


def daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per date for the trend chart."""
    return reports.daily_revenue(kpi_rows(spark, tables))


def seller_totals(spark: SparkSession, tables: str) -> DataFrame:
    """All-time revenue per seller."""
    return reports.seller_totals(kpi_rows(spark, tables))


def top_sellers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten sellers with the highest all-time revenue."""
    return reports.top_sellers(reports.seller_totals(kpi_rows(spark, tables)))


def product_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per product name through the feed's product dimension."""
    feed = sources.order_feed(spark, tables)
    return reports.product_revenue(feed_facts(spark, tables, "product_id", "total_amount"), reports.product_names(feed))


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten product names with the highest revenue."""
    return reports.top_products(product_revenue(spark, tables))


def anomaly_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored anomaly after the refresh, newest first."""
    return reports.anomaly_feed(analytics.anomaly_replace_day_metric(spark, tables))


def seller_detail(spark: SparkSession, tables: str, seller: str = DETAIL_SELLER) -> DataFrame:
    """One seller's daily series for the drill-down chart."""
    return reports.seller_detail(kpi_rows(spark, tables), seller)


def revenue_explorer(spark: SparkSession, tables: str) -> DataFrame:
    """The whole KPI table with the dashboard's column names."""
    return reports.revenue_explorer(kpi_rows(spark, tables))


def seller_list(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct sellers of the KPI table."""
    return reports.seller_list(kpi_rows(spark, tables))


def dim_date(spark: SparkSession, tables: str) -> DataFrame:
    """The calendar over the span of the fact table, written as the date dimension."""
    lake = Lake(spark, scratch_lake(spark, "dim-date"))
    lake.overwrite(dimensions.dim_date(feed_facts(spark, tables)), DIM_DATE_TABLE)
    return lake.read(DIM_DATE_TABLE, schemas.DIM_DATE)


def monthly_seller_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, orders and active days per seller and calendar month, via the date dimension."""
    facts = feed_facts(spark, tables, "seller_id", "total_amount")
    # One row per seller and day meets the calendar, not every order.
    daily = facts.groupBy("seller_id", "dt").agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("orders"))
    return (
        daily.join(dimensions.dim_date(facts), "dt")
        .groupBy("seller_id", "year", "month")
        .agg(
            F.sum("amount").cast(schemas.REVENUE).alias("revenue"),
            F.sum("orders").alias("orders"),
            F.count(F.lit(1)).alias("active_days"),
        )
    )


def _per_day_attribute(facts: DataFrame, key: str, catalog: DataFrame, attribute: str) -> DataFrame:
    """Revenue and orders per ``(dt, attribute)`` where ``attribute`` comes from a catalogue.

    Facts are summed per ``(dt, key)`` first, so the catalogue lookup joins
    one row per key and day instead of one per order.
    """
    per_key = facts.groupBy("dt", key).agg(
        F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_orders")
    )
    joined = per_key.join(catalog.select(key, attribute), key, "left")
    return joined.groupBy("dt", attribute).agg(
        F.sum("_rev").cast(schemas.REVENUE).alias("revenue"), F.sum("_orders").cast("bigint").alias("orders")
    )


def category_revenue_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily revenue per catalogue product category (unknown products under NULL)."""
    return _per_day_attribute(feed_facts(spark, tables, "product_id", "total_amount"), "product_id", sources.product_catalog(spark, tables), "category")


def country_revenue_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily revenue per catalogue seller country (unknown sellers under NULL)."""
    return _per_day_attribute(feed_facts(spark, tables, "seller_id", "total_amount"), "seller_id", sources.seller_catalog(spark, tables), "country")


def approx_active_sellers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct active sellers per day."""
    return approx.active_sellers_daily(feed_facts(spark, tables, "seller_id"))


def approx_customers_per_seller(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per seller."""
    return approx.customers_per_seller(feed_facts(spark, tables, "seller_id", "customer_id"))


def approx_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products holding at least 1% of all facts."""
    return approx.heavy_products(feed_facts(spark, tables, "product_id"))


# ------------------------------------------------------ reference SQL (DuckDB)

HEADLINE_KPIS_SQL = f"""WITH {KPIS_CTE},
agg AS (
  SELECT count(*) AS n, coalesce(sum(revenue), 0) AS total_revenue, avg(revenue)::DOUBLE AS avg_revenue,
         count(DISTINCT seller_id) AS active_sellers, max(revenue) AS best_day
  FROM kpis)
SELECT total_revenue, avg_revenue, active_sellers, best_day,
       replace(format('{{:,}}', round_even(total_revenue, 0)::HUGEINT), ',', ' ') || ' €' AS total_label,
       replace(format('{{:,}}', round_even(avg_revenue::DECIMAL(38,10), 0)::HUGEINT), ',', ' ') || ' €' AS avg_label,
       replace(format('{{:,}}', round_even(best_day, 0)::HUGEINT), ',', ' ') || ' €' AS best_label
FROM agg WHERE n > 0"""

DAILY_REVENUE_SQL = f"""WITH {KPIS_CTE}
SELECT dt AS date, coalesce(sum(revenue), 0) AS revenue FROM kpis GROUP BY dt ORDER BY dt"""

SELLER_TOTALS_SQL = f"""WITH {KPIS_CTE}
SELECT seller_id AS vendeur, coalesce(sum(revenue), 0) AS revenue
FROM kpis WHERE seller_id IS NOT NULL GROUP BY seller_id"""

TOP_SELLERS_SQL = f"""WITH {KPIS_CTE}
SELECT seller_id AS vendeur, coalesce(sum(revenue), 0) AS revenue
FROM kpis WHERE seller_id IS NOT NULL GROUP BY seller_id
ORDER BY revenue DESC, vendeur COLLATE "C" ASC LIMIT 10"""

PRODUCT_DIM_CTE = """
first_names AS (
  SELECT product_id, product_name AS name FROM (
    SELECT product_id, product_name,
           row_number() OVER (PARTITION BY product_id ORDER BY fetched_at, line_no) AS rn
    FROM order_feed WHERE product_id IS NOT NULL) WHERE rn = 1
)"""

PRODUCT_REVENUE_SQL = f"""WITH {FACTS_CTE}, {PRODUCT_DIM_CTE}
SELECT p.name AS produit, sum(f.total_amount) AS revenue
FROM facts f JOIN first_names p ON f.product_id = p.product_id
GROUP BY p.name"""

TOP_PRODUCTS_SQL = PRODUCT_REVENUE_SQL + """
ORDER BY revenue DESC NULLS FIRST, produit COLLATE "C" ASC NULLS FIRST LIMIT 10"""

SELLER_DETAIL_SQL = f"""WITH {KPIS_CTE}
SELECT seller_id AS vendeur, dt AS date, revenue, avg_7d, drop_flag
FROM kpis WHERE seller_id = 'S0000000' ORDER BY dt"""

REVENUE_EXPLORER_SQL = f"""WITH {KPIS_CTE}
SELECT seller_id AS vendeur, dt AS date, revenue, avg_7d, drop_flag FROM kpis"""

SELLER_LIST_SQL = f"""WITH {KPIS_CTE} SELECT DISTINCT seller_id AS vendeur FROM kpis"""

DIM_DATE_SQL = f"""WITH {FACTS_CTE},
days AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM facts)
SELECT dt, year(dt)::INT AS year, month(dt)::INT AS month, isodow(dt)::INT AS day_of_week FROM days"""

MONTHLY_SELLER_REVENUE_SQL = f"""WITH {FACTS_CTE}
SELECT seller_id, year(dt)::INT AS year, month(dt)::INT AS month, sum(total_amount) AS revenue,
       count(*) AS orders, count(DISTINCT dt) AS active_days
FROM facts GROUP BY seller_id, year(dt), month(dt)"""

CATEGORY_REVENUE_DAILY_SQL = f"""WITH {FACTS_CTE}
SELECT f.dt, c.category, sum(f.total_amount) AS revenue, count(*) AS orders
FROM facts f LEFT JOIN product_catalog c ON f.product_id = c.product_id
GROUP BY f.dt, c.category"""

COUNTRY_REVENUE_DAILY_SQL = f"""WITH {FACTS_CTE}
SELECT f.dt, c.country, sum(f.total_amount) AS revenue, count(*) AS orders
FROM facts f LEFT JOIN seller_catalog c ON f.seller_id = c.seller_id
GROUP BY f.dt, c.country"""

ANOMALY_FEED_SQL = f"""SELECT seller_id AS vendeur, dt AS date, metric, value, threshold
FROM ({analytics.ANOMALY_REPLACE_DAY_METRIC_SQL})
ORDER BY date DESC NULLS FIRST, vendeur"""
