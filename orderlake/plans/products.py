"""Reports by product: where a seller's missing revenue comes from, and what price changes did to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import anomalies
from orderlake.plans import responses
from orderlake.plans.analytics import ANOMALIES_CTE
from orderlake.plans.facts import FACT_TABLE, feed_facts
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import tables as sources

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def drop_drivers(facts: DataFrame, days: int = anomalies.BASELINE_DAYS) -> DataFrame:
    """For every revenue drop of a seller, its products by how much of the drop each explains.

    A product's ``baseline`` is its share of the drop's own: its revenue on the
    days before, divided by the number of days that the seller's baseline has.
    So both columns add up to the seller's figures. The product with the
    largest fall has rank 1; orders without a product count as one product.

    Facts are summed per seller, day and product before anything is joined, and
    only the days around a drop are. As one seller may hold a large share of all
    orders, single days are dealt out. The join gives each sum to every drop that
    it counts for, so the rows go to as many more tasks.
    """
    tasks = (days + 1) * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = facts.where(F.col("seller_id").isNotNull()).select("seller_id", "dt", "product_id", "total_amount").repartition(tasks, "seller_id", "dt")
    sold = dealt.groupBy("seller_id", "dt", "product_id").agg(F.sum("total_amount").alias("revenue"))
    seller_days = anomalies.with_trailing_parts(sold.groupBy("seller_id", "dt").agg(F.sum("revenue").cast(schemas.REVENUE).alias("revenue")), days)
    drops = seller_days.where(anomalies.drop_hit()).select(
        "seller_id", F.col("dt").alias("day"), F.col("_n").alias("days_used"), F.explode(F.sequence(F.date_sub("dt", days), "dt")).alias("dt")
    ).repartition(tasks, "seller_id", "dt")
    today = F.col("dt") == F.col("day")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast(schemas.REVENUE)

    around = sold.join(drops.hint("shuffle_hash"), ["seller_id", "dt"]).repartition(tasks, "seller_id", "day")
    products = around.groupBy("seller_id", "day", "days_used", "product_id").agg(
        total(today).alias("revenue"), total(~today).alias("before")
    )
    # Compared without dividing, so equal falls are ties.
    change = F.col("revenue") * F.col("days_used") - F.col("before")
    largest_fall = Window.partitionBy("seller_id", "day").orderBy(change, "product_id")
    return products.select(
        "seller_id", F.col("day").alias("dt"), "product_id", "revenue", (F.col("before").cast("double") / F.col("days_used")).alias("baseline"),
        F.row_number().over(largest_fall).alias("rank"),
    )


def price_effect(facts: DataFrame, history: DataFrame) -> DataFrame:
    """What each listed version of a product (a name and price, with its period) sold while it was in force.

    A day's orders belong to the version in force when the day ends, in UTC.
    Versions that sold nothing have zeros; orders of days on which a product
    wasn't listed share one row with a NULL version. ``days`` counts the days at
    whose end a version was in force, up to the last date of all facts.

    Sales are summed per product and day first. Versions and sales then stand in
    one timeline per product, where each sale takes the last version before it.
    """
    version = F.struct("valid_from", "valid_to", "name", "base_price")
    figures = {"orders": "bigint", "units": "bigint", "revenue": schemas.REVENUE}
    nothing = [F.lit(0).cast(kind).alias(name) for name, kind in figures.items()]
    listed = history.where(~F.col("valid_from").eqNullSafe(F.col("valid_to"))).select(
        "product_id", F.col("valid_from").alias("at"), F.lit(0).alias("sale"), version.alias("version"), *nothing
    )
    day_end = F.timestamp_seconds((F.unix_date("dt") + 1).cast("long") * (DAY_MICROS // 1_000_000))
    sales = facts.groupBy("product_id", day_end.alias("at")).agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum("total_amount").cast(schemas.REVENUE).alias("revenue")
    )
    timeline = listed.unionByName(sales.withColumn("sale", F.lit(1)), allowMissingColumns=True)
    latest = F.last("version", ignorenulls=True).over(Window.partitionBy("product_id").orderBy("at", "sale"))
    in_force = F.col("version.valid_to").isNull() | (F.col("at") < F.col("version.valid_to"))
    totals = (
        timeline.withColumn("version", latest)
        .withColumn("version", F.when(in_force, F.col("version")))
        .groupBy("product_id", "version")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in figures.items()])
    )
    last_end = F.coalesce(facts.agg((F.unix_date(F.max("dt")) + 1).alias("last")).scalar(), F.lit(0))
    # Day ends from valid_from on and before valid_to, as numbers of days.
    first, stop = _next_midnight("version.valid_from"), _next_midnight("version.valid_to")
    days = F.greatest(F.least(last_end, stop - 1) - first + 1, F.lit(0)).cast("int")
    return totals.select(
        "product_id", "version.valid_from", "version.name", "version.base_price",
        F.when(F.col("version").isNotNull(), days).alias("days"), *figures,
    )


def _next_midnight(moment: str) -> Column:
    """The number of the day that begins at a moment or next after it."""
    return F.expr(f"(unix_micros({moment}) + {DAY_MICROS - 1}) div {DAY_MICROS}")


# ------------------------------------------------------------------- queries


def revenue_drop_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """The products behind every revenue drop in the feed's facts."""
    return drop_drivers(feed_facts(spark, tables, "seller_id", "product_id", "total_amount"))


def product_price_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Sales per catalogue version, with facts and versions both loaded from the recorded API responses."""
    lake = Lake(spark, scratch_lake(spark, "price-effect"))
    recorded = sources.api_responses(spark, tables)
    responses.load_warehouse(lake, recorded)
    lake.overwrite(responses.product_history(recorded), responses.PRODUCT_HISTORY_TABLE)
    return price_effect(lake.read(FACT_TABLE, schemas.FACT_ORDERS), lake.read(responses.PRODUCT_HISTORY_TABLE, schemas.PRODUCT_HISTORY))


# ------------------------------------------------------ reference SQL (DuckDB)

REVENUE_DROP_DRIVERS_SQL = f"""WITH {ANOMALIES_CTE},
totals AS (SELECT seller_id, dt, sum(total_amount) AS total FROM facts GROUP BY seller_id, dt),
lengths AS (
  SELECT d.seller_id, d.dt, count(total) AS n
  FROM drops d JOIN totals t ON t.seller_id = d.seller_id AND t.dt BETWEEN d.dt - 7 AND d.dt - 1 GROUP BY d.seller_id, d.dt),
sold AS (
  SELECT l.seller_id, l.dt, n, product_id, coalesce(sum(total_amount) FILTER (f.dt = l.dt), 0) AS revenue,
         coalesce(sum(total_amount) FILTER (f.dt < l.dt), 0) AS before
  FROM lengths l JOIN facts f ON f.seller_id = l.seller_id AND f.dt BETWEEN l.dt - 7 AND l.dt GROUP BY l.seller_id, l.dt, n, product_id)
SELECT seller_id, dt, product_id, revenue::DECIMAL(28,2) AS revenue, before::DOUBLE / n AS baseline,
       row_number() OVER (PARTITION BY seller_id, dt ORDER BY n * revenue - before, product_id NULLS FIRST)::INT AS rank
FROM sold"""
