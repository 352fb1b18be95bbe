"""Keyed merges: last arrival wins for facts, first arrival wins for dimensions.

Both are one aggregation keyed on the merge key. ``max_by``/``min_by`` over an
explicit arrival struct make the winner deterministic (``dropDuplicates``
would keep an arbitrary row), keep a winning NULL value (a later NULL amount
overwrites an earlier one), and run as partial aggregates, so repeated
deliveries collapse before the shuffle. Rows that are exact copies (the same
arrival position landed twice) have the same arrival key and the same values,
so they merge without a separate de-duplication pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas

FEED_ARRIVAL = ("fetched_at", "line_no")


def arrival_key(order_by: Sequence[str | Column]) -> Column:
    """When a row arrived, as one value to compare."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], values: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is last in ``order_by``."""
    won = F.max_by(F.struct(*values), arrival_key(order_by))
    return df.groupBy(*keys).agg(won.alias("_won")).select(*keys, *[F.col(f"_won.{v}").alias(v) for v in values])


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], values: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is first in ``order_by``."""
    won = F.min_by(F.struct(*values), arrival_key(order_by))
    return df.groupBy(*keys).agg(won.alias("_won")).select(*keys, *[F.col(f"_won.{v}").alias(v) for v in values])


def delivered(feed: DataFrame) -> DataFrame:
    """Feed rows with copies of the same delivered line (same ``fetched_at``, ``line_no``) collapsed."""
    return feed.dropDuplicates(list(FEED_ARRIVAL))


def fact_rows(rows: DataFrame) -> DataFrame:
    """Rows that can become facts: both key columns present."""
    return rows.where(F.col("order_id").isNotNull() & F.col("dt").isNotNull())


def facts_from_feed(
    feed: DataFrame, order_by: Sequence[str | Column] = FEED_ARRIVAL, values: Sequence[str] = tuple(schemas.FACT_VALUES)
) -> DataFrame:
    """The order fact table of a delivered feed: per ``(order_id, dt)`` the last delivery wins.

    Keys and text compare exactly. Rows with a NULL ``order_id`` or ``dt`` are
    not facts (see :func:`feed_quarantine`). An order re-sent under another
    ``dt`` is another fact; nothing is deleted and ``status`` is not filtered.
    The merge reads and shuffles only the key and ``values``, so a report should
    name those it needs.
    """
    winners = latest_per_key(fact_rows(feed), schemas.FACT_KEY, order_by, list(values))
    return winners.select(*[c for c in schemas.FACT_COLUMNS if c in winners.columns])


QUARANTINE_REASONS = [
    ("order_id", "null_order_id"),
    ("dt", "null_dt"),
    ("seller_id", "null_seller_id"),
    ("customer_id", "null_customer_id"),
    ("product_id", "null_product_id"),
]


def quarantine_reason(columns: Sequence[tuple[str, str]] = QUARANTINE_REASONS) -> Column:
    """The first reason that applies to a row, NULL when the row is loadable."""
    expr = F.lit(None).cast("string")
    for column, reason in reversed(list(columns)):
        expr = F.when(F.col(column).isNull(), F.lit(reason)).otherwise(expr)
    return expr


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Delivered feed rows that cannot become facts or dimension rows, with the reason.

    Empty or blank strings are values, not NULLs. Copies of a delivered
    line are identical rows with the same reason, so the rows are filtered
    before copies are collapsed and only the few bad rows are shuffled.
    """
    bad = feed.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    return delivered(bad).select("fetched_at", "line_no", "batch_date", "order_id", "dt", "reason")
