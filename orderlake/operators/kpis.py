"""Seller revenue per day, its 7-row rolling mean and the drop flag.

Revenue is aggregated first (partial then final aggregate on ``(seller_id,
dt)``), so the window only sees one row per seller-day: a seller's window
partition holds at most one row per calendar day however many orders the
seller has, which keeps a hot seller from becoming a hot task.

The flag is decided exactly: with ``t`` and ``n`` the sum and count of the
non-NULL revenues in the frame, ``revenue < 0.7 * t / n`` is tested as
``revenue * n < 0.7 * t`` on decimals, so an exact 30% drop is never flagged
because of a rounded mean.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas

# The flag fires when revenue falls below this share of the rolling mean.
FLAG_RATIO = Decimal("0.7")
ROLLING_ROWS = 7


def seller_revenue_daily(facts: DataFrame) -> DataFrame:
    """Sum of ``total_amount`` per ``(seller_id, dt)``; NULL when every amount is NULL.

    A NULL seller forms its own group per date; status is not filtered.
    """
    return facts.groupBy("seller_id", "dt").agg(
        F.sum("total_amount").cast(schemas.REVENUE).alias("revenue")
    )


def _rolling(rows: int) -> Window:
    return Window.partitionBy("seller_id").orderBy("dt").rowsBetween(-(rows - 1), Window.currentRow)


def with_rolling_avg(kpi: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Add ``_t``/``_n``: sum and count of the non-NULL revenues in the seller's last ``rows`` rows.

    Rows are the seller's own KPI rows ordered by date, however far apart. The
    NULL seller never matches a seller, so its frame is left empty.
    """
    w = _rolling(rows)
    has_seller = F.col("seller_id").isNotNull()
    return kpi.withColumn("_t", F.when(has_seller, F.sum("revenue").over(w))).withColumn(
        "_n", F.when(has_seller, F.count("revenue").over(w)).otherwise(F.lit(0))
    )


def avg_from_parts() -> Column:
    return F.when(F.col("_n") > 0, F.col("_t").cast("double") / F.col("_n"))


def flag_from_parts(ratio: Decimal = FLAG_RATIO) -> Column:
    """True exactly when the mean exists and ``revenue * n < ratio * t``; never NULL."""
    test = (F.col("_n") > 0) & (F.col("revenue") * F.col("_n") < F.lit(ratio) * F.col("_t"))
    return F.coalesce(test, F.lit(False))


def kpis_backfill(revenue_daily: DataFrame, rows: int = ROLLING_ROWS, ratio: Decimal = FLAG_RATIO) -> DataFrame:
    """The KPI table for every date: revenue, ``avg_7d`` and ``drop_flag``.

    Equal to running the daily KPI job for each date in ascending order,
    because the rolling window only looks back.
    """
    parts = with_rolling_avg(revenue_daily.select("seller_id", "dt", "revenue"), rows)
    return parts.select(
        "seller_id",
        "dt",
        "revenue",
        avg_from_parts().alias("avg_7d"),
        flag_from_parts(ratio).alias("drop_flag"),
    )
