"""Dimension helpers: the calendar dimension and insert-only loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_date(facts: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last fact date, gaps included.

    ``day_of_week`` runs from 1 for Monday to 7 for Sunday. The calendar has
    one row per day of the span, so its size is bounded by the span.
    """
    span = facts.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("dt"))
    return days.select(
        "dt",
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        (F.weekday("dt") + 1).alias("day_of_week"),
    )


def insert_unseen(stored: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key is not stored yet: a stored row is never updated."""
    return candidates.join(stored.select(key), key, "left_anti")
