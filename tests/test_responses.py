"""Jobs over recorded API responses: failed, empty, wrapped, repeated and corrected ones."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderlake import schemas
from orderlake.plans import ingest, responses, warehouse
from orderlake.plans.lake import Lake

DAY = dt.date(2026, 3, 1)


def order(order_id, amount=5.0, **other):
    # A made-up order.
    made = {
        "order_id": order_id, "seller_id": "S1", "customer_id": "C1", "product_id": "P1", "quantity": 1,
        "total_amount": amount, "status": "completed", "dt": "2026-03-01",
    }
    return made | other


def recorded(spark, rows):
    """Responses as (endpoint, date, hour received, status, body); the id is the position."""
    made = [
        (n, endpoint, day, dt.datetime(2026, 3, 5, hour), status, body if body is None or isinstance(body, str) else json.dumps(body))
        for n, (endpoint, day, hour, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(made, schemas.API_RESPONSES)


def later(days):
    return DAY + dt.timedelta(days=days)


def landed(lake):
    return sorted(((r.dt, r.position, r.response_id, r.payload and json.loads(r.payload)["order_id"]) for r in responses.landed_orders(lake).collect()), key=str)


def test_latest_good_response_replaces_each_date(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    first = recorded(spark, [
        ("/orders", DAY, 1, 200, [order("1"), order("1"), order("2")]), ("/orders", later(1), 1, 200, {"orders": [order("3")]}),
        ("/orders", later(2), 1, 200, [order("4")]), ("/orders", later(3), 1, 500, [order("5")]), ("/orders", later(3), 2, 200, '[{"order_id": "6"'),
        ("/orders", later(4), 1, 200, []), ("/orders", None, 1, 200, [order("7")]), ("/products", None, 1, 200, []),
    ])
    for _ in range(2):  # a second run changes nothing
        assert [tuple(r) for r in responses.land_orders(lake, first).collect()] == [(later(3), 2)]
        assert landed(lake) == sorted([
            (DAY, 0, 0, "1"), (DAY, 1, 0, "1"), (DAY, 2, 0, "2"), (later(1), 0, 1, "3"), (later(2), 0, 2, "4"), (later(4), None, 5, None),
        ], key=str)
    # Fetched again: one date is now empty, one fails, and an older response comes after a newer one.
    again = recorded(spark, [
        ("/orders", DAY, 8, 200, [order("8")]), ("/orders", DAY, 7, 200, [order("9")]), ("/orders", later(1), 8, 200, []), ("/orders", later(2), 8, 200, "<html>"),
    ])
    responses.land_orders(lake, again)
    assert landed(lake) == sorted([(DAY, 0, 0, "8"), (later(1), None, 2, None), (later(2), 0, 2, "4"), (later(4), None, 5, None)], key=str)
    raw = lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).collect()
    assert sorted((r.dt, json.loads(r.payload)["order_id"]) for r in raw) == [(DAY, "8"), (later(2), "4")]


def test_landed_payloads_are_the_orders_as_sent(spark, small_tables):
    latest = {}
    for r in spark.read.parquet(f"{small_tables}/api_responses.parquet").where("endpoint = '/orders' and http_status < 400").collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        items = body.get("orders") if isinstance(body, dict) else body
        if isinstance(items, list) and r.request_date and (r.received_at, r.response_id) > latest.get(r.request_date, ((dt.datetime.min,),))[0][:2]:
            latest[r.request_date] = ((r.received_at, r.response_id), items)
    want = [(day, n, key[1], item) for day, (key, items) in latest.items() for n, item in (enumerate(items) if items else [(None, None)])]
    got = [(r.dt, r.position, r.response_id, r.payload and json.loads(r.payload)) for r in responses.api_orders_landing(spark, small_tables).collect()]
    key = lambda r: (r[0], r[1] or 0)
    assert sorted(got, key=key) == sorted(want, key=key) and len(got) > 100


def product(product_id, name="Lamp", **other):
    return {"product_id": product_id, "name": name, "category": "Home", "base_price": 9.995} | other


def test_catalogues_are_typed_and_replaced_whole(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = [
        ("/products", None, 1, 200, [product("P0")]),
        ("/products", None, 2, 200, [product("P1", "Old"), product("P1", " Lamp "), product(7), product("P2", None, base_price=None), {"product_id": "P3"}]),
        ("/products", None, 3, 200, {"products": []}), ("/products", None, 4, 503, [product("P9")]), ("/sellers", None, 1, 200, [{"seller_id": "S1", "name": "Ann"}]),
    ]
    for _ in range(2):
        responses.load_catalogs(lake, recorded(spark, rows))
        found = sorted(map(tuple, lake.read(ingest.PRODUCT_CATALOG_TABLE, schemas.PRODUCT_CATALOG).collect()))
        assert found == [("P1", " Lamp ", "Home", Decimal("10.00")), ("P2", None, "Home", None), ("P3", None, None, None)]
        assert [tuple(r) for r in lake.read(ingest.SELLER_CATALOG_TABLE, schemas.SELLER_CATALOG).collect()] == [("S1", "Ann", None)]
    responses.load_catalogs(lake, recorded(spark, rows[2:4]))  # nothing good: the tables stay
    assert lake.read(ingest.PRODUCT_CATALOG_TABLE, schemas.PRODUCT_CATALOG).count() == 3


def test_history_has_a_row_for_every_return(spark):
    cheap, dear = product("P1", base_price=1), product("P1", base_price=2)
    bodies = [[cheap], [cheap], [dear, product("P2")], [cheap], [], [cheap]]
    rows = [("/products", None, 2 * n, 200, body) for n, body in enumerate(bodies)]
    rows.insert(1, ("/products", None, 1, 500, []))  # a failure ends no period
    history = responses.product_history(recorded(spark, rows)).collect()
    periods = sorted((r.product_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, int(r.base_price)) for r in history)
    assert periods == [("P1", 0, 4, 1), ("P1", 4, 6, 2), ("P1", 6, 8, 1), ("P1", 10, None, 1), ("P2", 4, 6, 10)]


@pytest.mark.parametrize("at_once", [True, False])
def test_warehouse_follows_responses_in_order(spark, tmp_path, at_once):
    lake = Lake(spark, str(tmp_path))
    rows = [
        ("/orders", later(1), 1, 200, [order("1", 10.0), order("2"), order("3", seller_id=None), order("4", "many")]),
        ("/orders", DAY, 2, 200, [order("1", 20.0), order("5", customer_id=None)]),
        ("/orders", later(1), 3, 200, [order("2", None), order("6", seller_id=None)]), ("/orders", DAY, 4, 500, [order("1", 30.0)]),
    ]
    known = recorded(spark, rows)
    for part in [known] if at_once else [known.where("response_id < 2"), known.where("response_id >= 2"), known]:
        responses.load_warehouse(lake, part)
    facts = lake.read(warehouse.FACT_TABLE, schemas.FACT_ORDERS).collect()
    assert sorted((r.order_id, r.total_amount and float(r.total_amount)) for r in facts) == [("1", 20.0), ("2", None)]
    bad = lake.read(warehouse.BAD_ORDERS_TABLE, warehouse.BAD_ORDERS).collect()
    assert sorted((r.path_dt, json.loads(r.order_json)["order_id"]) for r in bad) == [(DAY, "5"), (later(1), "6")]


def test_an_envelope_is_parsed_once_for_all_its_orders(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    responses.land_orders(lake, recorded(spark, [("/orders", DAY, 1, 200, [order("1"), order("2")])]))
    above, _, below = responses.landed_orders(lake)._jdf.queryExecution().optimizedPlan().toString().partition("Generate")
    assert "parse" not in above.lower() and "parse" in below.lower()
