"""Streaming order feed: facts, seller revenue with retractions, and revenue drops.

Lake tables maintained per micro-batch:

* ``fact_orders`` - facts with the arrival of the delivery that won, merged as
  in the batch loads; only touched dates are rewritten.
* ``seller_revenue`` - per ``(seller_id, dt)`` the exact sum of amounts and the
  count of non-NULL ones. All seller-days of a touched date are summed again
  from its facts, so a replaced order never counts twice.
* ``anomalies`` - revenue-drop rows under ``metric=revenue_drop/dt=...``;
  a revised seller-day can change its own anomaly and those of the seven
  following days, so exactly those dates are recomputed. A date that lost all
  its anomalies keeps one row without values, which readers skip: so all dates
  are replaced in one write.
"""

from __future__ import annotations

import datetime as dt_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.operators import anomalies as anomaly_ops
from orderlake.operators import merge
from orderlake.plans.facts import FACT_TABLE, arriving_facts, batch_dates, stored_of_dates, upsert_facts
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import tables as sources
from orderlake.streaming.runner import run_available

REVENUE = "seller_revenue"
ANOMALIES = "anomalies"
QUARANTINE = "feed_quarantine"

REVENUE_STATE = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 2)),
        T.StructField("amounts", T.LongType()),
        T.StructField("dt", T.DateType()),
    ]
)
DROPS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("dt", T.DateType()),
    ]
)


class FeedStream:
    """The lake tables a streaming order feed maintains, and its micro-batch step."""

    def __init__(self, lake: Lake, with_revenue: bool = True, with_anomalies: bool = True):
        self.lake = lake
        self.with_revenue = with_revenue or with_anomalies
        self.with_anomalies = with_anomalies

    # -- one micro-batch --------------------------------------------------
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        lake = self.lake
        rows = batch.checkpoint()
        lake.replace_slice(merge.feed_quarantine(rows), QUARANTINE, {"epoch": epoch_id})

        new = arriving_facts(rows)
        upsert_facts(lake, new)
        if self.with_revenue:
            revised = batch_dates(new)
            # From the stored facts alone, so a batch that is replayed after a crash gives the same tables.
            self._replace_revenue(stored_of_dates(lake, FACT_TABLE, schemas.FACT_ORDERS, revised))
            if self.with_anomalies:
                self._refresh_drops(revised)

    def _replace_revenue(self, facts: DataFrame) -> None:
        """Sum the revenue of every date in ``facts``, which holds all facts of its dates."""
        summed = facts.groupBy("seller_id", "dt").agg(
            F.sum(F.col("total_amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("amount"),
            F.count("total_amount").alias("amounts"),
        )
        self.lake.replace_partitions(summed.select(*REVENUE_STATE.fieldNames()), REVENUE, ["dt"])

    def _refresh_drops(self, revised: list[dt_.date]) -> None:
        """Recompute all anomalies of the revised dates and of the seven days after each."""
        if not revised:
            return
        lake, table = self.lake, f"{ANOMALIES}/metric={anomaly_ops.METRIC}"
        days = sorted({d + dt_.timedelta(days=n) for d in revised for n in range(anomaly_ops.BASELINE_DAYS + 1)})
        since = days[0] - dt_.timedelta(days=anomaly_ops.BASELINE_DAYS)
        revenue = current_revenue(lake).where(F.col("seller_id").isNotNull() & F.col("dt").between(F.lit(since), F.lit(days[-1])))
        drops = anomaly_ops.revenue_drops(revenue).where(F.col("dt").isin(days)).select(*DROPS.fieldNames()).checkpoint()
        stored = self.anomalies().where((F.col("metric") == anomaly_ops.METRIC) & F.col("dt").isin(days))
        emptied = set(batch_dates(stored)) - set(batch_dates(drops))
        cleared = lake.spark.createDataFrame([(None, None, None, day) for day in sorted(emptied)], DROPS)
        lake.replace_partitions(drops.union(cleared), table, ["dt"])

    # -- reading the maintained tables -------------------------------------
    def facts(self) -> DataFrame:
        return self.lake.read(FACT_TABLE, schemas.FACT_ORDERS)

    def revenue(self) -> DataFrame:
        return current_revenue(self.lake)

    def anomalies(self) -> DataFrame:
        return self.lake.read(ANOMALIES, schemas.ANOMALIES).where(F.col("value").isNotNull())


def current_revenue(lake: Lake) -> DataFrame:
    """``(seller_id, dt, revenue)`` from the revenue state; NULL when no amount is known."""
    return lake.read(REVENUE, REVENUE_STATE).select(
        "seller_id",
        "dt",
        F.when(F.col("amounts") > 0, F.col("amount")).cast(schemas.REVENUE).alias("revenue"),
    )


def run_feed_stream(spark: SparkSession, feed_path: str, lake: Lake, max_files_per_trigger: int | None = None,
                    with_revenue: bool = True, with_anomalies: bool = True) -> FeedStream:
    """Stream the order feed at ``feed_path`` into ``lake`` until every landed file is processed."""
    stream = FeedStream(lake, with_revenue, with_anomalies)
    source = sources.stream_table(spark, feed_path, schemas.ORDER_FEED, max_files_per_trigger)
    run_available(source, stream.process, lake.path("_streams/feed"))
    return stream


# ------------------------------------------------------------------- queries


def _run(spark: SparkSession, tables: str, name: str, **kw) -> FeedStream:
    lake = Lake(spark, scratch_lake(spark, name))
    return run_feed_stream(spark, sources.table_glob(tables, "order_feed"), lake, **kw)


def stream_feed_to_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table kept current by streaming the order feed."""
    return _run(spark, tables, "stream-facts", with_revenue=False, with_anomalies=False).facts()


def stream_seller_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Seller revenue per day maintained from the streaming feed, with retractions."""
    return _run(spark, tables, "stream-revenue", with_anomalies=False).revenue()


def stream_revenue_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue-drop anomalies maintained from the streaming feed."""
    return _run(spark, tables, "stream-drops").anomalies()
