"""Hand-built cases for the exact semantics of the KPI, anomaly, merge and check operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.labels import euro_label
from orderlake.operators import anomalies, kpis, merge, quality
from orderlake.plans import analytics
from orderlake.plans.lake import Lake

D = dt.date


def facts_of(spark, rows):
    """Facts with one order per (seller, day, amount) row."""
    data = [
        (f"O{i}", seller, "C1", "P1", day, 1, None if amount is None else Decimal(str(amount)), "completed")
        for i, (seller, day, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.FACT_ORDERS)


SERIES = [
    ("A", D(2026, 4, 1), 100), ("A", D(2026, 4, 2), 70),
    ("B", D(2026, 4, 1), 100), ("B", D(2026, 4, 2), 90),
    ("C", D(2026, 4, 1), 0), ("C", D(2026, 4, 2), 50),
    ("D", D(2026, 4, 1), 100), ("D", D(2026, 4, 8), 50), ("D", D(2026, 4, 16), 10),
    ("E", D(2026, 4, 1), 100), ("E", D(2026, 4, 2), None), ("E", D(2026, 4, 3), 40),
    ("F", D(2026, 4, 1), 130), ("F", D(2026, 4, 2), 70),
    ("G", D(2026, 4, 1), -100), ("G", D(2026, 4, 2), -50),
]

# (seller, day) -> (avg_7d, drop_flag, anomaly value or None)
EXPECTED = {
    ("A", D(2026, 4, 1)): (100, False, None), ("A", D(2026, 4, 2)): (85, False, 0.3),
    ("B", D(2026, 4, 1)): (100, False, None), ("B", D(2026, 4, 2)): (95, False, None),
    ("C", D(2026, 4, 1)): (0, False, None), ("C", D(2026, 4, 2)): (25, False, None),
    ("D", D(2026, 4, 1)): (100, False, None), ("D", D(2026, 4, 8)): (75, True, 0.5),
    ("D", D(2026, 4, 16)): (160 / 3, True, None),
    ("E", D(2026, 4, 1)): (100, False, None), ("E", D(2026, 4, 2)): (100, False, None),
    ("E", D(2026, 4, 3)): (70, True, 0.6),
    ("F", D(2026, 4, 1)): (130, False, None), ("F", D(2026, 4, 2)): (100, False, 60 / 130),
    ("G", D(2026, 4, 1)): (-100, True, None), ("G", D(2026, 4, 2)): (-75, False, 0.5),
}


def test_rolling_average_flag_and_drop_detector(spark):
    revenue = kpis.seller_revenue_daily(facts_of(spark, SERIES))
    table = {(r.seller_id, r.dt): r for r in kpis.kpis_backfill(revenue).collect()}
    drops = {(r.seller_id, r.dt): r.value for r in anomalies.revenue_drops(revenue).collect()}
    assert set(table) == set(EXPECTED)
    for key, (avg, flag, drop) in EXPECTED.items():
        assert table[key].avg_7d == pytest.approx(avg), key
        assert table[key].drop_flag is flag, key
        assert drops.get(key) == (None if drop is None else pytest.approx(drop, rel=1e-9)), key


def test_drop_threshold_boundary_cases(spark):
    # 70 against a baseline of 100 is a 0.30 drop and triggers; 90 is 0.10 and does not;
    # a zero baseline gives no value and no error.
    rows = [("A", D(2026, 1, 1), 100), ("A", D(2026, 1, 2), 70),
            ("B", D(2026, 1, 1), 100), ("B", D(2026, 1, 2), 90),
            ("Z", D(2026, 1, 1), 0), ("Z", D(2026, 1, 2), 50)]
    drops = anomalies.revenue_drops(kpis.seller_revenue_daily(facts_of(spark, rows))).collect()
    assert [(r.seller_id, r.dt, round(r.value, 12), r.metric, r.threshold) for r in drops] == [
        ("A", D(2026, 1, 2), 0.3, "revenue_drop", 0.3)
    ]


def test_trailing_baseline_counts_days_used(spark):
    revenue = kpis.seller_revenue_daily(facts_of(spark, SERIES))
    rows = {(r.seller_id, r.dt): (r.baseline, r.days_used) for r in anomalies.trailing_baseline(revenue).collect()}
    assert rows[("D", D(2026, 4, 8))] == (100.0, 1)
    assert rows[("D", D(2026, 4, 16))] == (None, 0)
    assert rows[("E", D(2026, 4, 3))] == (100.0, 1)
    assert rows[("A", D(2026, 4, 1))] == (None, 0)


def test_null_seller_has_no_average_and_no_anomaly(spark):
    rows = [(None, D(2026, 4, 1), 100), (None, D(2026, 4, 2), 10)]
    revenue = kpis.seller_revenue_daily(facts_of(spark, rows))
    table = kpis.kpis_backfill(revenue).collect()
    assert {(r.avg_7d, r.drop_flag) for r in table} == {(None, False)}
    assert anomalies.revenue_drops(revenue).count() == 0


def test_daily_kpi_rerun_leaves_later_flags_stale(spark, lake_root):
    lake = Lake(spark, lake_root)
    analytics.build_kpis(lake, facts_of(spark, SERIES))
    changed = [("B", d, 300 if (s, d) == ("B", D(2026, 4, 1)) else a) if s == "B" else (s, d, a) for s, d, a in SERIES]
    facts = facts_of(spark, changed)
    analytics.run_kpis_daily(lake, facts, D(2026, 4, 1))
    row = lake.read("seller_revenue_daily", schemas.SELLER_REVENUE_DAILY).where(
        "seller_id = 'B' AND dt = DATE'2026-04-02'").first()
    assert row.avg_7d == pytest.approx(195) and row.drop_flag is False
    analytics.run_kpis_daily(lake, facts, D(2026, 4, 2))
    row = lake.read("seller_revenue_daily", schemas.SELLER_REVENUE_DAILY).where(
        "seller_id = 'B' AND dt = DATE'2026-04-02'").first()
    assert row.drop_flag is True
    # A rerun of the same day changes nothing.
    before = sorted(lake.read("seller_revenue_daily", schemas.SELLER_REVENUE_DAILY).collect())
    analytics.run_kpis_daily(lake, facts, D(2026, 4, 2))
    assert sorted(lake.read("seller_revenue_daily", schemas.SELLER_REVENUE_DAILY).collect()) == before


def test_daily_kpi_run_clears_a_day_without_facts(spark, lake_root):
    lake = Lake(spark, lake_root)
    analytics.build_kpis(lake, facts_of(spark, SERIES))
    remaining = [r for r in SERIES if r[1] != D(2026, 4, 2)]
    analytics.run_kpis_daily(lake, facts_of(spark, remaining), D(2026, 4, 2))
    table = lake.read("seller_revenue_daily", schemas.SELLER_REVENUE_DAILY)
    assert table.where("dt = DATE'2026-04-02'").count() == 0
    assert table.where("seller_id = 'E' AND dt = DATE'2026-04-03'").first().avg_7d == pytest.approx(70)


def test_daily_anomaly_run_replaces_only_its_slice(spark, lake_root):
    lake = Lake(spark, lake_root)
    other = spark.createDataFrame(
        [("E", D(2026, 4, 3), "refund_rate", 0.5, 0.1), ("E", D(2026, 4, 3), "revenue_drop", 0.9, 0.3)],
        schemas.ANOMALIES,
    )
    analytics.load_anomaly_state(lake, other)
    changed = [(s, d, 100 if (s, d) == ("E", D(2026, 4, 3)) else a) for s, d, a in SERIES]
    analytics.run_anomalies_daily(lake, facts_of(spark, changed), D(2026, 4, 3))
    rows = sorted((r.seller_id, r.metric) for r in lake.read("anomalies", schemas.ANOMALIES).collect())
    assert rows == [("E", "refund_rate")]


def test_feed_merge_last_delivery_wins_even_with_null(spark):
    t0 = dt.datetime(2026, 4, 1, 8, 0)
    rows = [
        (D(2026, 4, 1), t0, 0, "O1", "S1", "C1", "P1", "First", None, None, None, None, 1, Decimal("10.00"), "completed", D(2026, 4, 1), None, None),
        (D(2026, 4, 1), t0, 1, "O1", "S1", "C1", "P1", "Second", None, None, None, None, 1, None, "completed", D(2026, 4, 1), None, None),
        (D(2026, 4, 2), t0, 2, "O1", "S2", "C1", "P1", None, None, None, None, None, 1, Decimal("30.00"), "completed", D(2026, 4, 2), None, None),
        (D(2026, 4, 2), t0, 3, "O2", "S3", "C1", "P1", None, None, None, None, None, 1, Decimal("40.00"), "completed", D(2026, 4, 2), None, None),
        # The same line landed twice, and a row without an order id.
        (D(2026, 4, 2), t0, 3, "O2", "S3", "C1", "P1", None, None, None, None, None, 1, Decimal("40.00"), "completed", D(2026, 4, 2), None, None),
        (D(2026, 4, 2), t0, 4, None, "S3", "C1", "P1", None, None, None, None, None, 1, Decimal("5.00"), "completed", D(2026, 4, 2), None, None),
    ]
    feed = spark.createDataFrame(rows, schemas.ORDER_FEED)
    facts = sorted((r.order_id, r.dt, r.total_amount) for r in merge.facts_from_feed(feed).collect())
    assert facts == [("O1", D(2026, 4, 1), None), ("O1", D(2026, 4, 2), Decimal("30.00")), ("O2", D(2026, 4, 2), Decimal("40.00"))]
    reasons = [(r.line_no, r.reason) for r in merge.feed_quarantine(feed).collect()]
    assert reasons == [(4, "null_order_id")]


def test_quality_checks_and_gate_order(spark):
    rows = [("O1", D(2026, 4, 1)), ("O1", D(2026, 4, 1)), ("O1", D(2026, 4, 2)),
            (None, D(2026, 4, 1)), (None, D(2026, 4, 1)), ("O2", None)]
    df = spark.createDataFrame(rows, "order_id string, dt date")
    keys = ["order_id", "dt"]
    assert quality.null_key_report(df, "t", keys).first().violations == 3
    assert quality.duplicate_keys(df, keys).count() == 2
    missing = [r.column_name for r in quality.missing_columns(spark, df, ["order_id", "dt", "status"]).collect()]
    assert missing == ["status"]
    assert quality.missing_columns(spark, df, []).count() == 0
    report = [(r.seq, r.check, r.violations, r.passed) for r in
              quality.gate_report(spark, df, "t", keys, ["order_id", "dt", "status"]).orderBy("seq").collect()]
    assert report == [(1, "null_keys", 3, False), (2, "duplicate_keys", 2, False), (3, "schema", 1, False)]
    with pytest.raises(quality.DataQualityError, match="null_keys"):
        quality.run_gate(spark, df, "t", keys, ["order_id", "dt", "status"])
    with pytest.raises(quality.DataQualityError, match="duplicate_keys"):
        quality.run_gate(spark, df, "t", keys, ["order_id", "dt", "status"], check_nulls=False)
    with pytest.raises(quality.DataQualityError, match="schema"):
        quality.run_gate(spark, df.dropDuplicates().where("order_id IS NOT NULL AND dt IS NOT NULL"),
                         "t", keys, ["order_id", "dt", "status"])


def test_unique_key_allows_repeated_nulls(spark):
    df = spark.createDataFrame([(None, D(2026, 4, 1)), (None, D(2026, 4, 1)), ("S1", D(2026, 4, 1))],
                               "seller_id string, dt date")
    report = quality.key_report(df, "kpi", ["seller_id", "dt"], primary=False).first()
    assert (report.null_keys, report.duplicate_keys) == (0, 0)
    quality.require_keys(df, "kpi", ["seller_id", "dt"], primary=False)
    with pytest.raises(quality.DataQualityError):
        quality.require_keys(df, "facts", ["seller_id", "dt"], primary=True)


@pytest.mark.parametrize(
    "value, label",
    [("1234.5", "1 234 €"), ("1235.5", "1 236 €"), ("1234567.49", "1 234 567 €"),
     ("-1234.5", "-1 234 €"), ("-0.4", "0 €"), ("0", "0 €"), (None, None)],
)
def test_euro_labels(spark, value, label):
    df = spark.createDataFrame([(None if value is None else Decimal(value),)], "v decimal(20,2)")
    assert df.select(euro_label(F.col("v")).alias("l")).first().l == label


def test_euro_label_of_a_double_mean(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (1234.5,)], "v double")
    assert [r.l for r in df.select(euro_label(F.col("v")).alias("l")).collect()] == ["2 €", "4 €", "1 234 €"]


def test_reloading_a_feed_batch_changes_nothing(spark, small_tables, lake_root):
    from orderlake.plans import facts as fact_jobs

    feed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{small_tables}/order_feed.parquet")
    lake = Lake(spark, lake_root)
    fact_jobs.load_feed(lake, feed)
    first = (sorted(lake.read("fact_orders", schemas.FACT_ORDERS).collect()),
             sorted(lake.read("feed_quarantine", fact_jobs.QUARANTINE).collect()))
    fact_jobs.load_feed(lake, feed.unionByName(feed.limit(50)))
    again = (sorted(lake.read("fact_orders", schemas.FACT_ORDERS).collect()),
             sorted(lake.read("feed_quarantine", fact_jobs.QUARANTINE).collect()))
    assert again == first
