"""The fact merge on generated feeds, against a plain-Python model of "last delivery wins".

Feeds are small and made up for the test: a few fetches of a few lines each,
with copies of delivered lines, orders re-sent with new values or under a new
date, NULL keys, NULL values and a seller id with a trailing space.
"""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake import schemas
from orderlake.operators import merge
from orderlake.plans import facts as fact_plans
from orderlake.plans.lake import Lake

FETCH_TIMES = [dt.datetime(2026, 1, 1, 6) + dt.timedelta(days=d, hours=h) for d in range(3) for h in (0, 5)]
ORDER_DATES = [dt.date(2025, 12, 30), dt.date(2026, 1, 1), dt.date(2026, 1, 2), None]
ORDER_IDS = ["O1", "O2", "O3", "O4", None]
SELLERS = ["S1", "S1 ", "S2", None]
AMOUNTS = [Decimal("10.00"), Decimal("0.00"), Decimal("-3.50"), Decimal("123.45"), None]
STATUSES = ["completed", " Completed", "refunded", None]

settings.register_profile("merge", max_examples=20, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@st.composite
def feeds(draw):
    """Delivered lines keyed by (fetched_at, line_no), then the landed rows with some copies."""
    lines = {}
    for fetched_at in draw(st.lists(st.sampled_from(FETCH_TIMES), min_size=1, max_size=4, unique=True)):
        for line_no in range(draw(st.integers(1, 5))):
            lines[(fetched_at, line_no)] = dict(
                batch_date=fetched_at.date(),
                fetched_at=fetched_at,
                line_no=line_no,
                order_id=draw(st.sampled_from(ORDER_IDS)),
                seller_id=draw(st.sampled_from(SELLERS)),
                customer_id=draw(st.sampled_from(["C1", "C2", None])),
                product_id=draw(st.sampled_from(["P1", "P2", None])),
                quantity=draw(st.sampled_from([1, 2, 0, None])),
                total_amount=draw(st.sampled_from(AMOUNTS)),
                status=draw(st.sampled_from(STATUSES)),
                dt=draw(st.sampled_from(ORDER_DATES)),
            )
    keys = list(lines)
    copies = draw(st.lists(st.sampled_from(keys), max_size=4))
    seed = draw(st.integers(0, 2**16))
    return lines, keys + copies, seed


def feed_frame(spark, lines, keys, seed):
    rows = [lines[k] for k in keys]
    random.Random(seed).shuffle(rows)
    full = [{f: r.get(f) for f in schemas.ORDER_FEED.fieldNames()} for r in rows]
    return spark.createDataFrame(full, schemas.ORDER_FEED).repartition(3)


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def model_facts(lines):
    """Last delivered line per non-NULL (order_id, dt), by (fetched_at, line_no)."""
    won = {}
    for arrival in sorted(lines):
        r = lines[arrival]
        if r["order_id"] is not None and r["dt"] is not None:
            won[(r["order_id"], r["dt"])] = r
    return sorted((tuple(r[c] for c in schemas.FACT_COLUMNS) for r in won.values()), key=_order)


def rows_of(df):
    return sorted((tuple(r[c] for c in schemas.FACT_COLUMNS) for r in df.select(*schemas.FACT_COLUMNS).collect()), key=_order)


@settings(settings.get_profile("merge"))
@given(feed=feeds())
def test_merge_equals_the_model_in_any_row_order_and_with_copies(spark, feed):
    lines, keys, seed = feed
    want = model_facts(lines)
    assert rows_of(merge.facts_from_feed(feed_frame(spark, lines, keys, seed))) == want
    assert rows_of(merge.facts_from_feed(feed_frame(spark, lines, keys + keys, seed + 1))) == want


@settings(settings.get_profile("merge"), max_examples=8)
@given(feed=feeds())
def test_loading_in_two_batches_equals_loading_once(spark, feed):
    lines, keys, seed = feed
    fetches = sorted({k[0] for k in keys})
    cut = fetches[len(fetches) // 2]
    lake = Lake(spark, tempfile.mkdtemp(prefix="orderlake-merge-law-"))
    early = [k for k in keys if k[0] < cut]
    late = [k for k in keys if k[0] >= cut]
    for batch in (early, late, late):  # the second load of the late batch must change nothing
        if batch:
            fact_plans.load_feed(lake, feed_frame(spark, lines, batch, seed))
    assert rows_of(lake.read(fact_plans.FACT_TABLE, schemas.FACT_ORDERS)) == model_facts(lines)
