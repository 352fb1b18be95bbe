"""Revenue-drop detection against the previous seven calendar days.

The baseline is a range window over the day number: the seller's daily
revenues on ``dt-7 .. dt-1``; days without facts are skipped, not zero, and the
current day never counts. This replaces a per-seller lookup query with one
windowed plan over all sellers and dates.

The 30% test is exact. With ``t`` and ``n`` the sum and count of the baseline
revenues, ``(t/n - r) / (t/n) >= 0.3`` becomes ``sign(t) * (t - n*r) >=
0.3 * |t|`` on decimals, so an exact 30% drop is always an anomaly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC = "revenue_drop"
# A drop of this share of the baseline or more is an anomaly.
THRESHOLD = Decimal("0.30")
BASELINE_DAYS = 7


def with_trailing_parts(revenue_daily: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Add ``_t``/``_n`` over the seller's revenues of the ``days`` calendar days before ``dt``.

    Rows with a NULL seller are dropped: that group matches no seller.
    """
    w = Window.partitionBy("seller_id").orderBy(F.unix_date("dt")).rangeBetween(-days, -1)
    return (
        revenue_daily.where(F.col("seller_id").isNotNull())
        .withColumn("_t", F.sum("revenue").over(w))
        .withColumn("_n", F.count("revenue").over(w))
    )


def trailing_baseline(revenue_daily: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Per seller-day: the mean daily revenue of the previous ``days`` days and how many days it used."""
    parts = with_trailing_parts(revenue_daily, days)
    return parts.select(
        "seller_id",
        "dt",
        F.when(F.col("_n") > 0, F.col("_t").cast("double") / F.col("_n")).alias("baseline"),
        F.col("_n").cast("int").alias("days_used"),
    )


def drop_hit(threshold: Decimal = THRESHOLD) -> Column:
    """True when a seller-day with ``revenue``, ``_t`` and ``_n`` is a drop of ``threshold`` or more."""
    t, n, r = F.col("_t"), F.col("_n"), F.col("revenue")
    gap = t - n * r
    # Decimal sign branch (signum would turn the test into double arithmetic).
    signed_gap = F.when(t > 0, gap).otherwise(-gap)
    return r.isNotNull() & (n > 0) & (t != 0) & (signed_gap >= F.lit(threshold) * F.abs(t))


def drop_value() -> Column:
    """The drop ``(baseline - revenue) / baseline`` as a double."""
    t, n, r = F.col("_t"), F.col("_n"), F.col("revenue")
    return (t - n * r).cast("double") / t.cast("double")


def drops_from_parts(parts: DataFrame, threshold: Decimal = THRESHOLD) -> DataFrame:
    """Anomaly rows from seller-days carrying ``revenue``, ``_t`` and ``_n``."""
    return parts.where(drop_hit(threshold)).select(
        "seller_id",
        "dt",
        F.lit(METRIC).alias("metric"),
        drop_value().alias("value"),
        F.lit(float(threshold)).alias("threshold"),
    )


def revenue_drops(revenue_daily: DataFrame, days: int = BASELINE_DAYS, threshold: Decimal = THRESHOLD) -> DataFrame:
    """Anomaly rows ``(seller_id, dt, 'revenue_drop', drop, 0.3)`` for every seller-day.

    A seller-day is examined when seller and revenue are present; no row for a
    missing or zero baseline; negative baselines are allowed; spikes give no row.
    """
    return drops_from_parts(with_trailing_parts(revenue_daily, days), threshold)
