"""Approximate distinct counts and heavy hitters over the fact table.

Distinct counts use HyperLogLog sketches, which merge map-side. There are few
dates, so those take sketches of a fixed size; sellers are many, so theirs grow
with what they hold, and a small seller costs a few bytes per task. Heavy
hitters count exactly per product (a partial aggregate, one row per product
per task) and compare with the fact count taken as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: errors stay far inside 5%.
SKETCH_RSD = 0.01
# A sketch grows to 2**14 registers at most: a relative standard deviation of 0.7%.
SKETCH_LOG_SIZE = 14
# Products holding at least this share of all facts are heavy hitters.
HEAVY_SHARE = 0.01


def active_sellers_daily(facts: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct non-NULL sellers per fact date."""
    return facts.groupBy("dt").agg(F.approx_count_distinct("seller_id", rsd).alias("sellers"))


def customers_per_seller(facts: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct non-NULL customers per non-NULL seller."""
    return (
        facts.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("customers"))
    )


def heavy_products(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products (NULL counts as one) holding at least ``share`` of all facts, with their counts."""
    total = facts.select(F.count(F.lit(1))).scalar()
    counts = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("facts"))
    return counts.where(F.col("facts") >= F.lit(share) * total)
