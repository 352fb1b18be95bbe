"""Product reports on small cases, against figures counted one by one."""

import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal

from orderlake import schemas
from orderlake.plans import products

DAY = dt.date(2026, 3, 1)
MIDNIGHT = dt.datetime(2026, 3, 1)


def facts_of(spark, rows):
    """Facts as (seller, product, date, quantity, amount)."""
    made = [(str(n), seller, "C", product, day, quantity, amount, "completed") for n, (seller, product, day, quantity, amount) in enumerate(rows)]
    return spark.createDataFrame(made, schemas.FACT_ORDERS)


def test_drivers_add_up_to_the_drop(spark):
    before, day = DAY - dt.timedelta(days=1), DAY
    rows = [("S", "a", before, 1, Decimal(60)), ("S", None, before, 1, Decimal(40)), ("S", "b", DAY - dt.timedelta(days=7), 1, Decimal(100))]
    rows += [("S", "b", day, 1, Decimal(20)), ("S", "c", day, 1, None), ("S", "old", DAY - dt.timedelta(days=8), 1, Decimal(1)), ("T", "a", day, 1, Decimal(1))]
    got = [(r.product_id, r.revenue, r.baseline, r["rank"]) for r in products.drop_drivers(facts_of(spark, rows)).where("seller_id = 'S' and dt = '2026-03-01'").orderBy("rank").collect()]
    assert got == [("a", 0, 30.0, 1), ("b", 20, 50.0, 2), (None, 0, 20.0, 3), ("c", 0, 0.0, 4)]


def test_each_day_counts_for_the_version_at_its_end(spark):
    rng = random.Random(5)
    hours = lambda n: MIDNIGHT + dt.timedelta(hours=n)
    history = []
    for product in "abc":
        bounds = sorted(rng.sample(range(0, 240, 12), 7))
        # The third period is left out: the product wasn't listed then.
        periods = [(hours(x), hours(y)) for x, y in zip(bounds, bounds[1:])][:2] + [(hours(bounds[3]), hours(bounds[4])), (hours(bounds[4]), hours(bounds[4])), (hours(bounds[4]), None)]
        history += [(product, product, None, Decimal(n), start, end) for n, (start, end) in enumerate(periods)]
    rows = [("S", rng.choice(["a", "b", "unlisted", None]), DAY + dt.timedelta(days=rng.randrange(-2, 12)), rng.choice([None, 1, 2]), rng.choice([None, Decimal(3)])) for _ in range(300)]
    end_of = lambda day: dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
    holds = lambda version, moment: version[4] <= moment and (version[5] is None or moment < version[5])
    orders, units, revenue = Counter(), Counter(), Counter()
    for _, product, day, quantity, amount in rows:
        key = next(((product, v[3]) for v in history if v[0] == product and holds(v, end_of(day))), (product, None))
        orders[key] += 1
        units[key] += quantity or 0
        revenue[key] += amount or 0
    last = max(r[2] for r in rows)
    calendar = [last - dt.timedelta(days=n) for n in range(30)]
    want = {(v[0], v[3]): sum(holds(v, end_of(day)) for day in calendar) for v in history if v[4] != v[5]} | {k: None for k in orders if k[1] is None}
    frame = spark.createDataFrame(history, schemas.PRODUCT_HISTORY)
    got = {(r.product_id, r.base_price): (r.days, r.orders, r.units, r.revenue) for r in products.price_effect(facts_of(spark, rows), frame).collect()}
    assert got == {k: (days, orders[k], units[k], revenue[k]) for k, days in want.items()}


def test_versions_without_any_facts(spark):
    history = spark.createDataFrame([("a", "A", None, Decimal(1), MIDNIGHT, None)], schemas.PRODUCT_HISTORY)
    assert [(r.days, r.orders, r.revenue) for r in products.price_effect(facts_of(spark, []), history).collect()] == [(0, 0, 0)]
    assert products.price_effect(facts_of(spark, []), history.limit(0)).count() == 0


def test_the_days_of_a_large_seller_are_dealt_out(spark):
    plan = products.drop_drivers(facts_of(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[seller_id#\d+, dt#\d+\]", plan)
    # Sums and drops are dealt out alike, so neither is gathered by seller for the join.
    assert len(re.findall(r"hashpartitioning\(seller_id#\d+, dt#\d+, \d+\), REPARTITION_BY_NUM", plan)) == 3
