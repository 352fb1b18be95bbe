"""The chained daily run: ingest, warehouse, KPIs and anomalies for one batch date."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import envelopes, kpis, merge, quality
from orderlake.plans import analytics, daily
from orderlake.plans.facts import FACT_TABLE
from orderlake.plans.lake import Lake

DAYS = (dt.date(2026, 6, 30), dt.date(2026, 7, 1))


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=str)


def expected_facts(feed, days):
    """Brute force: the latest fetch of each day, rows without an id set aside, last delivery wins."""
    fetched = envelopes.latest_fetches(feed.where(F.col("batch_date").isin(*days)))
    loadable = fetched.where(
        F.col("seller_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return merge.facts_from_feed(loadable)


def test_two_days_load_the_latest_fetches_and_refresh_each_day(spark, small_tables, lake_root):
    feed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{small_tables}/order_feed.parquet")
    lake = Lake(spark, lake_root)
    for ds in DAYS:
        daily.run_day(lake, feed, ds, strict=False)
    facts = lake.read(FACT_TABLE, schemas.FACT_ORDERS)
    assert _rows(facts, schemas.FACT_COLUMNS) == _rows(expected_facts(feed, DAYS), schemas.FACT_COLUMNS)

    # Each day's KPI revenue is that of the facts as they stood after that day's load.
    kpi = lake.read(analytics.KPI_TABLE, schemas.SELLER_REVENUE_DAILY)
    for i, ds in enumerate(DAYS):
        then = kpis.seller_revenue_daily(expected_facts(feed, DAYS[: i + 1])).where(F.col("dt") == F.lit(ds))
        assert _rows(kpi.where(F.col("dt") == F.lit(ds)), ["seller_id", "revenue"]) == _rows(then, ["seller_id", "revenue"])

    before = {name: _rows(lake.read(name, schema), schema.fieldNames()) for name, schema in [
        (FACT_TABLE, schemas.FACT_ORDERS),
        (analytics.KPI_TABLE, schemas.SELLER_REVENUE_DAILY),
        (analytics.ANOMALY_TABLE, schemas.ANOMALIES),
    ]}
    daily.run_day(lake, feed, DAYS[-1], strict=False)
    for name, schema in [
        (FACT_TABLE, schemas.FACT_ORDERS),
        (analytics.KPI_TABLE, schemas.SELLER_REVENUE_DAILY),
        (analytics.ANOMALY_TABLE, schemas.ANOMALIES),
    ]:
        assert _rows(lake.read(name, schema), schema.fieldNames()) == before[name], name


def test_all_dates_at_once_load_every_latest_fetch(spark, small_tables):
    feed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{small_tables}/order_feed.parquet")
    days = [r.batch_date for r in feed.select("batch_date").distinct().collect()]
    # The later batch date wins, whenever it was fetched.
    by_date = envelopes.latest_fetches(feed).withColumn("fetched_at", F.col("batch_date").cast("timestamp"))
    want = kpis.kpis_backfill(kpis.seller_revenue_daily(expected_facts(by_date, days)))
    columns = schemas.SELLER_REVENUE_DAILY.fieldNames()
    assert _rows(daily.daily_run(spark, small_tables), columns) == _rows(want, columns)


def test_strict_day_stops_before_the_analytics_stages(spark, lake_root):
    # A made-up fetch of two orders; the second was sent without a customer id.
    day = dt.date(2026, 3, 2)
    fetched_at = dt.datetime(2026, 3, 2, 6)
    order = dict(batch_date=day, fetched_at=fetched_at, seller_id="S1", product_id="P1", quantity=1,
                 total_amount=Decimal("10.00"), status="completed", dt=day)
    rows = [dict(order, line_no=0, order_id="O1", customer_id="C1"),
            dict(order, line_no=1, order_id="O2", customer_id=None)]
    feed = spark.createDataFrame([{f: r.get(f) for f in schemas.ORDER_FEED.fieldNames()} for r in rows],
                                 schemas.ORDER_FEED)
    lake = Lake(spark, lake_root)
    with pytest.raises(quality.DataQualityError):
        daily.run_day(lake, feed, day)
    assert lake.read(FACT_TABLE, schemas.FACT_ORDERS).count() == 0
    assert lake.read(analytics.KPI_TABLE, schemas.SELLER_REVENUE_DAILY).count() == 0
    daily.run_day(lake, feed, day, strict=False)
    assert _rows(lake.read(analytics.KPI_TABLE, schemas.SELLER_REVENUE_DAILY), ["seller_id", "dt", "revenue"]) == [
        ("S1", day, Decimal("10.00"))
    ]
