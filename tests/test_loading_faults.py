"""Loads that meet late or undated files, empty days, odd JSON, missing columns and crashes."""

import datetime as dt
import json

import pytest

from orderlake import schemas
from orderlake.operators import quality
from orderlake.plans import checks, ingest, warehouse
from orderlake.plans.lake import Lake
from orderlake.sources import bronze
from orderlake.sources import tables as sources
from orderlake.streaming.feed import FeedStream


def order(order_id, day="2026-01-02", amount=5.0):
    # A made-up order.
    return {
        "order_id": order_id, "seller_id": "S1", "customer_id": "C1", "product_id": "P1", "quantity": 1,
        "total_amount": amount, "status": "completed", "dt": day,
    }


def file(name, orders, at):
    return (f"bronze/orders/{name}.json", dt.datetime(2026, 1, 5, at), json.dumps({"date": "2026-01-02", "orders": orders}))


def facts(lake):
    return sorted((r.order_id, float(r.total_amount)) for r in lake.read(warehouse.FACT_TABLE, schemas.FACT_ORDERS).collect())


def test_undated_and_late_files_are_loaded(spark, tmp_path):
    files = [
        file("dt=2026-01-03/b", [order("1", amount=7.0), order("2")], 2), file("undated", [order("3")], 3),
        file("dt=2026-01-02/late", [order("1", amount=1.0), order("4")], 4),
    ]
    docs = [spark.createDataFrame(files[:n], schemas.BRONZE_DOCS) for n in (1, 2, 3)]
    lake, whole = Lake(spark, str(tmp_path / "steps")), Lake(spark, str(tmp_path / "whole"))
    for known in docs:
        warehouse.backfill(lake, known, dates_per_run=1)
    warehouse.backfill(whole, docs[-1])
    assert facts(lake) == facts(whole) == [("1", 7.0), ("2", 5.0), ("3", 5.0), ("4", 5.0)]
    assert warehouse.pending_files(lake, docs[-1]).count() == 0


def test_corrected_files_replace_their_earlier_version(spark, tmp_path):
    def quarantine(lake):
        orders = lake.read(warehouse.BAD_ORDERS_TABLE, warehouse.BAD_ORDERS).collect()
        files = lake.read(warehouse.BAD_FILES_TABLE, warehouse.BAD_FILES).collect()
        return sorted((r.path, r.reason) for r in [*orders, *files])

    keyless = order("8") | {"seller_id": None}
    first = [file("dt=2026-01-02/a", [order("1", amount=10.0), keyless], 1), file("dt=2026-01-02/b", [keyless], 1), file("dt=2026-01-03/c", [order("3", amount=3.0)], 1)]
    first.append(("bronze/orders/dt=2026-01-04/d.json", dt.datetime(2026, 1, 5, 1), "cut sho"))
    # The same paths landed again: one corrected order is also newer in a later date's file, which is not loaded again.
    again = [file("dt=2026-01-02/a", [order("1", amount=99.0), order("2"), order("3", amount=0.5)], 9), *first[1:3], file("dt=2026-01-04/d", [order("4")], 9)]
    lake, fresh = Lake(spark, str(tmp_path / "corrected")), Lake(spark, str(tmp_path / "fresh"))
    warehouse.backfill(lake, spark.createDataFrame(first, schemas.BRONZE_DOCS))
    assert quarantine(lake) == [(first[0][0], "null_seller_id"), (first[1][0], "null_seller_id"), (first[3][0], "not_object")]
    docs = spark.createDataFrame(again, schemas.BRONZE_DOCS)
    assert sorted(r.path for r in warehouse.pending_files(lake, docs).collect()) == [again[0][0], again[3][0]]
    warehouse.backfill(lake, docs)
    warehouse.backfill(fresh, docs)
    assert facts(lake) == facts(fresh) == [("1", 99.0), ("2", 5.0), ("3", 3.0), ("4", 5.0)]
    assert quarantine(lake) == quarantine(fresh) == [(first[1][0], "null_seller_id")]


@pytest.mark.parametrize("body, status", [
    ('{"orders":[{"a":1}]},0] junk', "not_object"), ('{"orders":[]},{"orders":[]}]', "not_object"),
    ('{"orders": [{"order_id": "1", "order_id": "2"}]}', "ok"), ('{"orders": [{}]} trailing', "not_object"),
    ('{"orders": [{}]}{}', "not_object"), ('{"orders": []}', "empty"), ("", "not_object"),
])
def test_json_is_one_value_and_its_last_repeated_key_counts(spark, body, status):
    docs = spark.createDataFrame([("dt=2026-01-02/a.json", dt.datetime(2026, 1, 2), body)], schemas.BRONZE_DOCS)
    assert bronze.validate(docs).first().status == status
    if status == "ok":
        assert json.loads(bronze.read_orders(docs).first().order_json) == {"order_id": "2"}


def test_missing_column_is_reported_and_stops_the_gate(spark, small_tables, tmp_path):
    sources.as_stored(spark, small_tables, "order_feed").drop("status").write.parquet(str(tmp_path / "order_feed.parquet"))
    assert [r.column_name for r in checks.dq_schema(spark, str(tmp_path)).collect()] == ["status"]
    lake = Lake(spark, str(tmp_path / "lake"))
    stored = spark.createDataFrame([], schemas.FACT_ORDERS).drop("status")
    stored.write.parquet(lake.path(warehouse.FACT_TABLE))
    docs = spark.createDataFrame([file("dt=2026-01-02/a", [order("1")], 1)], schemas.BRONZE_DOCS)
    with pytest.raises(quality.DataQualityError, match="schema"):
        warehouse.build_daily(lake, docs, dt.date(2026, 1, 2))


def test_empty_response_clears_the_day(spark, small_tables, tmp_path):
    lake, feed = Lake(spark, str(tmp_path)), sources.order_feed(spark, small_tables)
    day = feed.agg({"batch_date": "max"}).first()[0]
    ingest.ingest_daily(lake, feed, day)
    ingest.ingest_daily(lake, feed.limit(0), day)
    landed = ingest.read_landed(spark, f"{lake.path(ingest.BRONZE_ZONE)}/dt={day}")
    assert [r.status for r in bronze.validate(landed).collect()] == ["empty"]
    assert lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).count() == 0


@pytest.mark.parametrize("failing", ["_replace_revenue", "_refresh_drops"])
def test_replayed_batch_gives_the_same_revenue(spark, small_tables, tmp_path, monkeypatch, failing):
    feed = sources.order_feed(spark, small_tables)
    clean, crashed = FeedStream(Lake(spark, str(tmp_path / "clean"))), FeedStream(Lake(spark, str(tmp_path / "crashed")))
    clean.process(feed, 0)

    def crash(*_):
        raise RuntimeError("stopped between two writes")

    with monkeypatch.context() as patch:
        patch.setattr(crashed, failing, crash)
        with pytest.raises(RuntimeError):
            crashed.process(feed, 0)
    crashed.process(feed, 0)
    for table in ("revenue", "anomalies"):
        want, got = getattr(clean, table)(), getattr(crashed, table)()
        assert want.count() == got.count() > 0 and want.exceptAll(got).isEmpty()
