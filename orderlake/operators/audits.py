"""Audits of the delivered feed: lateness, conflicting re-deliveries and catalogue drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators import merge


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per batch date: delivered rows, fetches, late rows, rows without a date and the worst lateness."""
    rows = merge.delivered(feed)
    late = F.col("dt") < F.col("batch_date")
    return rows.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("fetched_at").alias("fetches"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("dt").isNull(), 1)).alias("null_dt_rows"),
        F.max(F.when(late, F.datediff("batch_date", "dt"))).cast("int").alias("max_days_late"),
    )


VERSION_COLUMNS = ["seller_id", "customer_id", "product_id", "quantity", "total_amount", "status"]


def conflicting_deliveries(feed: DataFrame) -> DataFrame:
    """Orders delivered more than once: deliveries, distinct versions, first and last values.

    A version is the tuple of the six value columns; NULL equals NULL, since
    distinct structs compare their fields as grouping keys do.
    """
    rows = merge.fact_rows(merge.delivered(feed))
    arrival = F.struct(*merge.FEED_ARRIVAL)
    return (
        rows.groupBy("order_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct(F.struct(*VERSION_COLUMNS)).alias("versions"),
            F.min_by("total_amount", arrival).alias("first_amount"),
            F.max_by("total_amount", arrival).alias("last_amount"),
            F.max_by("status", arrival).alias("last_status"),
        )
        .where(F.col("deliveries") > 1)
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def seller_catalog_mismatches(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Seller attributes sent with orders that differ from the catalogue, or sellers it lacks.

    Tuples are counted before the lookup, so the join sees one row per
    distinct tuple rather than one per order.
    """
    sent = (
        merge.delivered(feed)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "seller_name", "seller_country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    cat = catalog.select(
        "seller_id", F.col("name").alias("catalog_name"), F.col("country").alias("catalog_country"), F.lit(True).alias("_in")
    )
    joined = sent.join(cat, "seller_id", "left")
    in_catalog = F.coalesce(F.col("_in"), F.lit(False))
    differs = (~in_catalog) | _differs(F.col("seller_name"), F.col("catalog_name")) | _differs(
        F.col("seller_country"), F.col("catalog_country")
    )
    return joined.where(differs).select(
        "seller_id",
        F.col("seller_name").alias("sent_name"),
        F.col("seller_country").alias("sent_country"),
        "catalog_name",
        "catalog_country",
        in_catalog.alias("in_catalog"),
        "rows",
    )


def product_catalog_mismatches(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product attributes sent with orders that differ from the catalogue, or products it lacks."""
    keys = ["product_id", "product_name", "product_category", "base_price"]
    sent = (
        merge.delivered(feed)
        .where(F.col("product_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    cat = catalog.select(
        "product_id",
        F.col("name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        F.col("base_price").alias("catalog_price"),
        F.lit(True).alias("_in"),
    )
    joined = sent.join(cat, "product_id", "left")
    in_catalog = F.coalesce(F.col("_in"), F.lit(False))
    differs = (
        (~in_catalog)
        | _differs(F.col("product_name"), F.col("catalog_name"))
        | _differs(F.col("product_category"), F.col("catalog_category"))
        | _differs(F.col("base_price"), F.col("catalog_price"))
    )
    return joined.where(differs).select(
        *keys, "catalog_name", "catalog_category", "catalog_price", in_catalog.alias("in_catalog"), "rows"
    )
