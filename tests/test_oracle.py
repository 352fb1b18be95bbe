"""Every query with reference SQL returns what DuckDB computes from the same tables.

Runs on the smallest table set and on the odd set (NULLs, repeated rows and
repeated keys).
"""

import os

import pytest

from orderlake.plans import analytics, audits, checks, facts, ingest, products, readiness, reports, responses, retention, trends, warehouse
from orderlake.streaming import bronze as bronze_stream
from orderlake.streaming import feed as feed_stream
from tests.compare import assert_same, duck

CASES = [
    (facts.feed_to_fact_orders, facts.FACT_ORDERS_SQL),
    (facts.day_slice_query, facts.DAY_SLICE_SQL),
    (facts.feed_quarantine, facts.FEED_QUARANTINE_SQL),
    (analytics.seller_revenue_daily, analytics.SELLER_REVENUE_DAILY_SQL),
    (analytics.trailing_baseline, analytics.TRAILING_BASELINE_SQL),
    (analytics.kpis_backfill, analytics.KPIS_BACKFILL_SQL),
    (analytics.anomalies_backfill, analytics.ANOMALIES_BACKFILL_SQL),
    (analytics.detector_disagreement, analytics.DETECTOR_DISAGREEMENT_SQL),
    (analytics.seller_kpis_daily, analytics.SELLER_KPIS_DAILY_SQL),
    (analytics.kpi_late_correction, analytics.KPI_LATE_CORRECTION_SQL),
    (analytics.revenue_drop_daily, analytics.REVENUE_DROP_DAILY_SQL),
    (analytics.anomaly_replace_day_metric, analytics.ANOMALY_REPLACE_DAY_METRIC_SQL),
    (analytics.kpi_fact_reconciliation, analytics.KPI_FACT_RECONCILIATION_SQL),
    (reports.headline_kpis, reports.HEADLINE_KPIS_SQL),
    (reports.daily_revenue, reports.DAILY_REVENUE_SQL),
    (reports.seller_totals, reports.SELLER_TOTALS_SQL),
    (reports.top_sellers, reports.TOP_SELLERS_SQL),
    (reports.product_revenue, reports.PRODUCT_REVENUE_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.anomaly_feed, reports.ANOMALY_FEED_SQL),
    (reports.seller_detail, reports.SELLER_DETAIL_SQL),
    (reports.revenue_explorer, reports.REVENUE_EXPLORER_SQL),
    (reports.seller_list, reports.SELLER_LIST_SQL),
    (reports.dim_date, reports.DIM_DATE_SQL),
    (reports.monthly_seller_revenue, reports.MONTHLY_SELLER_REVENUE_SQL),
    (reports.category_revenue_daily, reports.CATEGORY_REVENUE_DAILY_SQL),
    (reports.country_revenue_daily, reports.COUNTRY_REVENUE_DAILY_SQL),
    (audits.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL),
    (audits.fact_conflict_audit, audits.FACT_CONFLICT_AUDIT_SQL),
    (audits.catalog_mismatch_sellers, audits.CATALOG_MISMATCH_SELLERS_SQL),
    (audits.catalog_mismatch_products, audits.CATALOG_MISMATCH_PRODUCTS_SQL),
    (checks.dq_null_keys, checks.DQ_NULL_KEYS_SQL),
    (checks.dq_duplicate_keys, checks.DQ_DUPLICATE_KEYS_SQL),
    (checks.dq_schema, checks.DQ_SCHEMA_SQL),
    (checks.dq_gate, checks.DQ_GATE_SQL),
    (checks.dq_stored_tables, checks.DQ_STORED_TABLES_SQL),
    (checks.key_constraints, checks.KEY_CONSTRAINTS_SQL),
    (warehouse.bronze_validate, warehouse.BRONZE_VALIDATE_SQL),
    (warehouse.bronze_date_mismatch, warehouse.BRONZE_DATE_MISMATCH_SQL),
    (warehouse.orders_typed, warehouse.ORDERS_TYPED_SQL),
    (warehouse.fact_upsert, warehouse.FACT_UPSERT_SQL),
    (warehouse.dim_seller, warehouse.DIM_SELLER_SQL),
    (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL),
    (warehouse.warehouse_backfill, warehouse.WAREHOUSE_BACKFILL_SQL),
    (readiness.warehouse_load_readiness, readiness.WAREHOUSE_LOAD_READINESS_SQL),
    (readiness.bronze_schema_drift, readiness.BRONZE_SCHEMA_DRIFT_SQL),
    (responses.api_catalog_landing, responses.API_CATALOG_LANDING_SQL),
    (responses.dim_product_history, responses.DIM_PRODUCT_HISTORY_SQL),
    (trends.restatements, trends.REVENUE_RESTATEMENTS_SQL),
    (trends.cohorts, trends.CUSTOMER_COHORTS_SQL),
    (trends.outages, trends.SELLER_OUTAGES_SQL),
    (products.revenue_drop_drivers, products.REVENUE_DROP_DRIVERS_SQL),
    (retention.customer_data_retention, retention.CUSTOMER_DATA_RETENTION_SQL),
    (ingest.raw_orders_load, ingest.RAW_ORDERS_LOAD_SQL),
    (ingest.ingest_orders_daily, ingest.INGEST_ORDERS_DAILY_SQL),
    (ingest.catalog_ingest, ingest.CATALOG_INGEST_SQL),
    (feed_stream.stream_feed_to_facts, facts.FACT_ORDERS_SQL),
    (feed_stream.stream_seller_revenue, analytics.SELLER_REVENUE_DAILY_SQL),
    (feed_stream.stream_revenue_drop, analytics.ANOMALIES_BACKFILL_SQL),
    (bronze_stream.stream_bronze_autoload, warehouse.WAREHOUSE_BACKFILL_SQL),
]

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck(folder)


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, table_set, query, sql):
    folder, con = table_set
    assert_same(query(spark, folder), con, sql)


@pytest.mark.parametrize("query, sql, keys", [
    (reports.daily_revenue, reports.DAILY_REVENUE_SQL, ["date"]),
    (reports.seller_detail, reports.SELLER_DETAIL_SQL, ["date"]),
    (reports.top_sellers, reports.TOP_SELLERS_SQL, ["vendeur"]),
    (reports.top_products, reports.TOP_PRODUCTS_SQL, ["produit"]),
    (reports.anomaly_feed, reports.ANOMALY_FEED_SQL, ["date", "vendeur"]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_reports_keep_their_row_order(spark, table_set, query, sql, keys):
    folder, con = table_set
    got = [tuple(row) for row in query(spark, folder).select(*keys).collect()]
    assert got == con.sql(sql).select(*keys).fetchall()
