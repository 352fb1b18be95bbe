"""Restatements, cohorts and the forecast on small cases with known results."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from orderlake import schemas
from orderlake.plans import trends
from orderlake.plans.facts import feed_facts

DAY = dt.date(2026, 1, 1)


def test_corrections_replace_earlier_amounts(spark):
    at = lambda hour: dt.datetime(2026, 1, 2, hour)
    lines = [
        (at(1), 0, "1", DAY, 10), (at(1), 1, "1", DAY, 12), (at(1), 2, "2", DAY, 5), (at(1), 2, "2", DAY, 5), (at(2), 0, "1", DAY, None),
        (at(3), 0, "2", DAY, None), (at(4), 0, "3", DAY, 7), (at(4), 1, None, DAY, 7), (at(4), 2, "4", None, 7),
    ]
    feed = spark.createDataFrame(lines, "fetched_at timestamp, line_no int, order_id string, dt date, total_amount int")
    feed = feed.withColumn("total_amount", feed.total_amount.cast(schemas.MONEY))
    got = sorted((r.fetched_at.hour, r.orders, r.new_orders, r.revenue) for r in trends.revenue_restatements(feed).collect())
    assert got == [(1, 2, 2, Decimal(17)), (2, 2, 0, Decimal(5)), (3, 2, 0, None), (4, 3, 1, Decimal(7))]


def test_cohorts_follow_customers_over_months(spark):
    facts = [("a", "2025-12-31", 1), ("a", "2026-02-01", 2), ("a", "2026-02-28", None), ("b", "2025-12-01", 4), ("c", "2026-02-01", None), (None, "2026-02-01", 8)]
    frame = spark.createDataFrame(facts, "customer_id string, dt string, total_amount int").selectExpr("customer_id", "cast(dt as date) dt", "cast(total_amount as decimal(18,2)) total_amount")
    got = sorted(map(tuple, trends.customer_cohorts(frame).collect()), key=str)
    assert got == [(dt.date(2025, 12, 1), 0, 2, 2, 5), (dt.date(2025, 12, 1), 2, 2, 1, 2), (dt.date(2026, 2, 1), 0, 1, 1, None)]


def facts_of(spark, rows):
    return spark.createDataFrame(rows, "seller_id string, dt date, total_amount decimal(18,2)")


def test_steady_sellers_are_forecast_exactly(spark):
    days = [DAY + dt.timedelta(days=n) for n in range(280)]
    # Seller A sells the same every day, B only on Mondays; C began a few days ago.
    rows = [("A", d, Decimal(10)) for d in days] + [("B", d, Decimal(70)) for d in days if d.weekday() == 0] + [("C", days[-1], None), (None, days[-1], Decimal(5))]
    found = trends.revenue_forecast(facts_of(spark, rows)).collect()
    totals = Counter()
    for r in found:
        totals[r.origin, r.seller_id] += r.forecast
    assert {k: round(v, 6) for k, v in totals.items()} == {(days[-29], "A"): 280, (days[-29], "B"): 280, (days[-1], "A"): 280, (days[-1], "B"): 280, (days[-1], "C"): 0}
    assert all((r.actual is None) == (r.origin == days[-1]) for r in found)
    assert sum(r.actual for r in found if r.seller_id == "A" and r.actual) == 280


def test_later_facts_leave_the_backtest_alone(spark):
    rows = [("A", DAY + dt.timedelta(days=n), Decimal(n % 9)) for n in range(200)]
    changed = [(s, d, a + 50 if d > rows[-1][1] - dt.timedelta(days=28) else a) for s, d, a in rows]
    backtests = [
        sorted((r.dt, r.forecast) for r in trends.revenue_forecast(facts_of(spark, made)).collect() if r.actual is not None) for made in (rows, changed)
    ]
    assert len(backtests[0]) == 28 and backtests[0] == backtests[1]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_backtest_beats_repeating_the_last_weeks(spark, data_root, name):
    rows = trends.seller_revenue_forecast(spark, f"{data_root}/{name}").collect()
    off, naive = Counter(), Counter()
    tested = [r for r in rows if r.actual is not None]
    for r in tested:
        off[r.seller_id] += r.forecast - float(r.actual)
        naive[r.seller_id] -= float(r.actual)
    origin = tested[0].origin
    for r in feed_facts(spark, f"{data_root}/{name}", "seller_id", "total_amount").collect():
        if r.seller_id in naive and origin - dt.timedelta(days=28) < r.dt <= origin:
            naive[r.seller_id] += float(r.total_amount or 0)
    assert sum(map(abs, off.values())) <= sum(map(abs, naive.values()))
