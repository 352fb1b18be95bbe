"""Blanking the data of customers who stopped ordering. All customers here are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import ingest, retention, warehouse
from orderlake.plans.lake import Lake

NOW = dt.datetime(2026, 6, 1)


def test_only_the_values_change():
    text = ' {"n" : 1.50, "orders": [ {"customer_id":"A", "customer_email" : "a\\"]}@x", "x":{"customer_email":"k"}, "total":1e2},\n 7, {"customer_city":"B\\u00fc", "customer_id":"B"}, {"customer_id":"\\u0041","customer_city":["C"]}], "customer_email":"top"}'
    want = text.replace('"a\\"]}@x"', "null").replace('["C"]', "null")
    assert retention.blanked_text(text, {"A"}, envelope=True) == want
    assert retention.blanked_text(text, set(), envelope=True) == text
    assert retention.blanked_text('{"customer_id":7,"customer_city":"x"}', {"7"}, envelope=False) == '{"customer_id":7,"customer_city":"x"}'
    assert retention.blanked_text('{"orders":null}', {"A"}, envelope=True) == '{"orders":null}'
    long_number = '{"customer_id":"A","n":' + "9" * 5000 + ',"customer_city":"x"}'
    assert retention.blanked_text(long_number, {"A"}, envelope=False) == long_number.replace('"x"', "null")


def order(customer, day, **data):
    return {"order_id": f"{customer}-{day}", "seller_id": "S", "customer_id": customer, "product_id": "P", "dt": day, **data}


def stored_bodies(lake):
    return {r.path: r.body for r in lake.read(retention.FILES_TABLE, retention.FILES).collect()}


def test_inactive_customers_are_blanked_everywhere(spark, lake_root):
    orders = {
        "dt=2026-06-01/a": [order("new", "2026-06-01", customer_email="n@x"), order("edge", "2026-03-03", customer_email="e@x")],
        "dt=2026-03-02/b": [order("old", "2026-03-02", customer_email="o@x", customer_city=None), order("new", "2026-03-02", customer_city="N")],
        "dt=2026-03-01/c": [order("old", "2026-03-01", customer_email=None), order(None, "2026-03-01", customer_city="?")],
        "elsewhere/d": [order("undated", None, customer_city="U")],
    }
    files = {path: json.dumps({"orders": rows}) for path, rows in orders.items()} | {"dt=2026-03-01/bad": '{"orders": [{"customer_email": "b@x"'}
    docs = spark.createDataFrame([(path, NOW, body) for path, body in files.items()], schemas.BRONZE_DOCS)
    lake = Lake(spark, lake_root)
    retention.store_files(lake, docs)
    warehouse.load_dimensions(lake, warehouse.prepared_orders(docs).checkpoint())
    raw = [(json.dumps(row), NOW.date()) for rows in orders.values() for row in rows]
    lake.replace_partitions(spark.createDataFrame(raw, schemas.RAW_ORDERS), ingest.RAW_TABLE, ["dt"])

    lost, invalid = retention.blank_inactive_customers(lake)
    assert sorted(map(tuple, lost.collect())) == [("dt=2026-03-02/b", 0), ("elsewhere/d", 0)]
    assert [tuple(r) for r in invalid.collect()] == [("dt=2026-03-01/bad", "not_object")]
    blank = lambda text: text.replace('"o@x"', "null").replace('"U"', "null")
    assert stored_bodies(lake) == {path: blank(body) for path, body in files.items()}
    assert sorted(r.payload for r in lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).collect()) == sorted(blank(text) for text, _ in raw)
    known = {r.customer_id: (r.email, r.city) for r in lake.read("dim_customer", schemas.DIM_CUSTOMER).collect()}
    assert known == {"new": ("unknown", "N"), "edge": ("e@x", "unknown"), "old": (None, None), "undated": (None, None)}

    again, _ = retention.blank_inactive_customers(lake)
    assert again.count() == 0


def test_an_empty_lake_has_nothing_to_blank(spark, lake_root):
    lost, invalid = retention.blank_inactive_customers(Lake(spark, lake_root))
    assert lost.count() == invalid.count() == 0


def test_python_gets_large_files_a_few_at_a_time(spark, lake_root, monkeypatch):
    count = F.pandas_udf(lambda texts, customers: texts.str[:0] + str(len(texts)), "string")
    monkeypatch.setattr(retention, "_blanked", lambda envelope: count)
    rows = [order("new", "2026-06-01"), order("old", "2026-01-01", customer_city="O", note="x" * 1_000_000)]
    docs = spark.range(24).select(F.format_string("dt=2026-01-01/%d", "id").alias("path"), F.lit(NOW).alias("landed_at"), F.lit(json.dumps({"orders": rows})).alias("body"))
    lake = Lake(spark, lake_root)
    retention.store_files(lake, docs.coalesce(1))
    retention.blank_inactive_customers(lake)
    sizes = [int(body) for body in stored_bodies(lake).values()]
    assert len(sizes) == 24 and max(sizes) <= 9
