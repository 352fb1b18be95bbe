"""Dashboard reports over the KPI, fact and anomaly tables.

Every report is an aggregation or a projection that stays distributed; the
top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.labels import euro_label
from orderlake.operators import merge

TOP_K = 10
MONEY_TOTAL = "decimal(38,2)"


def headline_kpis(kpis: DataFrame) -> DataFrame:
    """Total, mean and best seller-day revenue and the number of active sellers, with labels.

    The mean is over seller-day rows and the best day is the largest single
    seller-day. No row when the KPI table is empty.
    """
    agg = kpis.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("total_revenue"),
        (F.sum("revenue").cast("double") / F.count("revenue")).alias("avg_revenue"),
        F.countDistinct("seller_id").alias("active_sellers"),
        F.max("revenue").alias("best_day"),
    )
    return agg.where(F.col("_rows") > 0).select(
        "total_revenue",
        "avg_revenue",
        "active_sellers",
        "best_day",
        euro_label(F.col("total_revenue")).alias("total_label"),
        euro_label(F.col("avg_revenue")).alias("avg_label"),
        euro_label(F.col("best_day")).alias("best_label"),
    )


def daily_revenue(kpis: DataFrame) -> DataFrame:
    """Revenue per date over all sellers (NULL seller included), 0 when all are NULL, by date."""
    return (
        kpis.groupBy("dt")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
        .select(F.col("dt").alias("date"), "revenue")
        .orderBy("date")
    )


def seller_totals(kpis: DataFrame) -> DataFrame:
    """All-time revenue per non-NULL seller, named ``vendeur``; 0 when all are NULL."""
    return (
        kpis.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
        .select(F.col("seller_id").alias("vendeur"), "revenue")
    )


def top_sellers(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` sellers with the highest revenue, ties by ``vendeur``."""
    return totals.orderBy(F.col("revenue").desc(), F.col("vendeur").asc()).limit(k)


def product_names(feed: DataFrame) -> DataFrame:
    """Product dimension of the feed: per product id, the name of its first delivery."""
    rows = feed.where(F.col("product_id").isNotNull())
    return merge.earliest_per_key(rows, ["product_id"], merge.FEED_ARRIVAL, ["product_name"]).select(
        "product_id", F.col("product_name").alias("name")
    )


def product_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name (``produit``); ids sharing a name merge, NULL names form one group.

    Facts are summed per product id before the join, so the join sees one
    row per product however skewed the sales are.
    """
    per_product = (
        facts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    joined = per_product.join(products, "product_id")
    return joined.groupBy(F.col("name").alias("produit")).agg(
        F.sum("_rev").cast("decimal(28,2)").alias("revenue")
    )


def top_products(revenue: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` names with the highest revenue: NULL revenue first, ties by name (NULL first)."""
    return revenue.orderBy(F.col("revenue").desc_nulls_first(), F.col("produit").asc_nulls_first()).limit(k)


def _dashboard_names(kpis: DataFrame) -> DataFrame:
    return kpis.withColumnsRenamed({"seller_id": "vendeur", "dt": "date"})


def revenue_explorer(kpis: DataFrame) -> DataFrame:
    """The KPI table with the dashboard's column names."""
    return _dashboard_names(kpis).select("vendeur", "date", "revenue", "avg_7d", "drop_flag")


def seller_detail(kpis: DataFrame, seller: str) -> DataFrame:
    """One seller's KPI rows in date order (the id compares exactly)."""
    return revenue_explorer(kpis.where(F.col("seller_id") == F.lit(seller))).orderBy("date")


def seller_list(kpis: DataFrame) -> DataFrame:
    """Distinct sellers of the KPI table; NULL, if present, is one row."""
    return kpis.select(F.col("seller_id").alias("vendeur")).distinct()


def anomaly_feed(anomalies: DataFrame) -> DataFrame:
    """Every anomaly, newest first (NULL dates first), then by seller (NULL last)."""
    return (
        anomalies.select(
            F.col("seller_id").alias("vendeur"), F.col("dt").alias("date"), "metric", "value", "threshold"
        ).orderBy(F.col("date").desc_nulls_first(), F.col("vendeur").asc_nulls_last())
    )
