"""The API source reads one partition per date through file:// responses (no server)."""

import json

import pytest

from orderlake.operators import envelopes
from orderlake.sources import api, bronze


@pytest.fixture()
def responses(tmp_path):
    # Made-up responses: one day as a bare array, one in the {"orders": [...]} shape.
    (tmp_path / "orders-2026-04-13.json").write_text(json.dumps([{"order_id": "O1"}, {"order_id": "O2"}]))
    (tmp_path / "orders-2026-04-14.json").write_text(json.dumps({"orders": [{"order_id": "O3", "dt": None}]}))
    (tmp_path / "sellers.json").write_text(json.dumps([{"seller_id": "S1", "name": "A", "country": "FR"}]))
    return tmp_path


def test_orders_per_date_in_response_order(spark, responses):
    api.register(spark)
    df = (spark.read.format(api.FORMAT)
          .option("url_template", f"file://{responses}/orders-{{date}}.json")
          .option("start", "2026-04-13").option("end", "2026-04-14").option("token", "made-up-token")
          .load())
    rows = sorted((r.dt.isoformat(), r.seq, json.loads(r.payload)) for r in df.collect())
    assert rows == [("2026-04-13", 0, {"order_id": "O1"}), ("2026-04-13", 1, {"order_id": "O2"}),
                    ("2026-04-14", 0, {"order_id": "O3", "dt": None})]
    assert df.rdd.getNumPartitions() == 2
    landed = envelopes.envelopes_from_payloads(df, size=1)
    docs = landed.selectExpr("concat('bronze/orders/dt=', dt, '/', offset) AS path",
                             "current_timestamp() AS landed_at", "body")
    back = sorted((r.path_dt.isoformat(), json.loads(r.order_json)["order_id"]) for r in bronze.read_orders(docs).collect())
    assert back == [("2026-04-13", "O1"), ("2026-04-13", "O2"), ("2026-04-14", "O3")]


def test_catalogue_endpoint_and_failed_request(spark, responses):
    api.register(spark)
    sellers = (spark.read.format(api.FORMAT).option("endpoint", "sellers")
               .option("url_template", f"file://{responses}/sellers.json").load())
    assert [json.loads(r.payload)["seller_id"] for r in sellers.collect()] == ["S1"]
    missing = (spark.read.format(api.FORMAT).option("url_template", f"file://{responses}/none-{{date}}.json")
               .option("dates", "2026-04-15").load())
    with pytest.raises(Exception):
        missing.collect()
