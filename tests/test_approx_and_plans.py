"""Approximate counts stay inside their error bounds; plans keep work on the JVM and pruned."""

import re

from pyspark.sql import functions as F

from orderlake.operators import approx
from orderlake.plans import analytics, facts, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_counts_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fact_rows = facts.feed_facts(spark, folder)
    exact = {r.dt: r.n for r in fact_rows.groupBy("dt").agg(F.countDistinct("seller_id").alias("n")).collect()}
    est = {r.dt: r.sellers for r in reports.approx_active_sellers_daily(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= round(0.05 * exact[d]) for d in exact)
    exact = {r.seller_id: r.n for r in fact_rows.where("seller_id IS NOT NULL").groupBy("seller_id")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    est = {r.seller_id: r.customers for r in reports.approx_customers_per_seller(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= round(0.05 * exact[s]) for s in exact)


def test_sellers_without_known_customers_have_none(spark):
    rows = [("A", None), ("B", "x"), ("B", "x"), ("B", "y"), ("B", None), (None, "x")]
    got = approx.customers_per_seller(spark.createDataFrame(rows, "seller_id string, customer_id string"))
    assert {r.seller_id: r.customers for r in got.collect()} == {"A": 0, "B": 2}


def test_heavy_products_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fact_rows = facts.feed_facts(spark, folder)
    n = fact_rows.count()
    counts = {r.product_id: r.c for r in fact_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_id: r.facts for r in reports.approx_top_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {p for p in got if counts[p] < 0.005 * n}
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_heavy_products_counts_null_as_a_product(spark):
    # 200 facts: NULL holds 2.5%, P1 97%, P2 0.5% (below the 1% bar), P3 exactly 1%.
    df = spark.createDataFrame([(None,)] * 5 + [("P1",)] * 192 + [("P2",)] + [("P3",)] * 2, "product_id string")
    got = sorted((r.product_id or "", r.facts) for r in approx.heavy_products(df).collect())
    assert got == [("", 5), ("P1", 192), ("P3", 2)]


def test_no_python_in_any_plan(spark, small_tables):
    for query in (analytics.seller_revenue_daily, analytics.detector_disagreement, reports.headline_kpis,
                  reports.product_revenue, analytics.trailing_baseline):
        plan = _plan(query(spark, small_tables))
        assert "Python" not in plan and "ArrowEval" not in plan, query.__name__


def test_day_slice_pushes_the_date_range_into_the_scan(spark, small_tables):
    plan = _plan(facts.day_slice_query(spark, small_tables))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(dt), GreaterThanOrEqual(dt" in plan


def test_detector_disagreement_shuffles_once_for_both_windows(spark, small_tables):
    plan = _plan(analytics.detector_disagreement(spark, small_tables))
    # One exchange for the fact merge, one for the seller-day sums, one for both windows.
    assert len(re.findall(r"Exchange hashpartitioning\(seller_id#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange") == 3


def test_product_revenue_aggregates_before_joining(spark, small_tables):
    plan = _plan(reports.product_revenue(spark, small_tables))
    assert "partial_sum" in plan


def test_fact_merge_reads_only_touched_date_folders(spark, small_tables, lake_root):
    import datetime as dt

    from orderlake import schemas
    from orderlake.plans.lake import Lake

    lake = Lake(spark, lake_root)
    facts.load_feed(lake, facts.sources.order_feed(spark, small_tables))
    stored = facts.stored_of_dates(lake, facts.FACT_TABLE, schemas.FACT_ORDERS, [dt.date(2026, 6, 1)])
    plan = _plan(stored)
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "dt#" in partition_filters and "2026-06-01" in partition_filters
    assert {r.dt for r in stored.select("dt").distinct().collect()} <= {dt.date(2026, 6, 1)}


def test_cluster_settings_scale_with_input():
    from orderlake.session import MIN_SHUFFLE_PARTITIONS, TARGET_PARTITION_BYTES, cluster_conf

    small = cluster_conf(10 * 1024**3, total_cores=16)
    assert int(small["spark.sql.shuffle.partitions"]) == MIN_SHUFFLE_PARTITIONS
    big = cluster_conf(100 * 1024**4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) * TARGET_PARTITION_BYTES == 100 * 1024**4
    mid = cluster_conf(5 * 1024**4, total_cores=8000)
    assert int(mid["spark.sql.shuffle.partitions"]) == 24000
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_cluster_session_without_checkpoint_folder_is_refused():
    import pytest

    from orderlake.session import checkpoint_dir

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

        def setCheckpointDir(self, path):
            raise AssertionError(f"set {path}")

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session())
    with pytest.raises(AssertionError, match="set s3a://shared/ckpt"):
        checkpoint_dir(Session(), fallback="s3a://shared/ckpt")


def test_key_checks_read_only_what_they_need(spark, small_tables):
    from orderlake.plans import checks

    plan = _plan(checks.key_constraints(spark, small_tables))
    assert "total_amount" in plan and "customer_id" not in plan and "status" not in plan
