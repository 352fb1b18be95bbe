"""Bronze envelopes: classification, unnesting, typed casts, dimension and fact loads."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderlake import schemas
from orderlake.plans import warehouse as wh
from orderlake.plans.facts import FACT_TABLE
from orderlake.plans.lake import Lake
from orderlake.sources import bronze

T0 = dt.datetime(2026, 4, 1, 12, 0)


def docs_of(spark, bodies, day="2026-04-01"):
    """Bronze documents, one per body, landed one second apart under ``dt=day``."""
    rows = [(f"bronze/orders/dt={day}/part-{i:03d}.json", T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.BRONZE_DOCS)


@pytest.mark.parametrize(
    "body, status, n",
    [
        ('{"orders": [{"order_id": "O1"}, {"order_id": "O2"}]}', "ok", 2),
        ('{"orders": []}', "empty", 0),
        ("{}", "empty", 0),
        ('  {"date": "2026-04-01"}', "empty", 0),
        ('{"orders": null}', "not_list", None),
        ('{"orders": {"a": 1}}', "not_list", None),
        ('{"Orders": [1]}', "empty", 0),
        ("[]", "not_object", None),
        ("{bad", "not_object", None),
        ('"text"', "not_object", None),
    ],
)
def test_classification(spark, body, status, n):
    row = bronze.validate(docs_of(spark, [body])).first()
    assert (row.status, row.n_orders) == (status, n)


def test_unnest_keeps_position_offset_and_explicit_nulls(spark):
    docs = docs_of(spark, ['{"offset": 1000, "orders": [{"order_id": "O1", "x": null}, {"order_id": "O2"}]}', "{bad"])
    rows = bronze.read_orders(docs).orderBy("position").collect()
    assert [(r.offset, r.position, json.loads(r.order_json)) for r in rows] == [
        (1000, 0, {"order_id": "O1", "x": None}),
        (1000, 1, {"order_id": "O2"}),
    ]
    assert rows[0].path_dt == dt.date(2026, 4, 1)


def test_strict_load_rejects_invalid_or_missing_files(spark):
    with pytest.raises(bronze.BronzeError, match="not_list"):
        bronze.require_valid(docs_of(spark, ['{"orders": []}', '{"orders": null}']))
    with pytest.raises(bronze.BronzeError, match="no bronze file"):
        bronze.require_valid(docs_of(spark, []))
    bronze.require_valid(docs_of(spark, ['{"orders": []}', "{}"]))


def order(**kw):
    base = {"order_id": "O1", "seller_id": "S1", "customer_id": "C1", "product_id": "P1",
            "dt": "2026-04-01", "quantity": 1, "total_amount": 10, "status": "completed"}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def body(*orders):
    return json.dumps({"date": "2026-04-01", "orders": list(orders)})


def test_typed_casts_round_half_away_from_zero(spark):
    docs = docs_of(spark, [body(
        order(quantity=2.6, total_amount=1.005),
        order(order_id="O2", quantity="3", total_amount="12.345"),
        order(order_id="O3", total_amount="9,52"),
        order(order_id=..., dt="2026-04-01"),
        order(order_id="O5", dt=None),
        order(order_id="O6", dt="01/04/2026"),
        order(order_id="O7", seller_id=7),
        order(order_id="O8", quantity=-2.5, total_amount=-0.005),
    )])
    rows = {r.position: r for r in bronze.typed(bronze.unnested(docs)).collect()}
    assert (rows[0].quantity, rows[0].total_amount, rows[0].error) == (3, Decimal("1.01"), None)
    assert (rows[1].quantity, rows[1].total_amount, rows[1].error) == (3, Decimal("12.35"), None)
    assert (rows[2].total_amount, rows[2].error) == (None, "bad_value")
    assert rows[3].error == "missing_order_id"
    assert rows[4].error == "missing_dt"
    assert (rows[5].dt, rows[5].error) == (None, "bad_value")
    assert (rows[6].seller_id, rows[6].error) == (None, "bad_value")
    assert (rows[7].quantity, rows[7].total_amount) == (-3, Decimal("-0.01"))


def test_dimensions_first_arrival_and_facts_last_arrival(spark, lake_root):
    # Arrival order is the array order of one file.
    docs = docs_of(spark, [body(
        order(seller_name="First", total_amount=10.00),
        order(seller_name="Second", total_amount=None),
        order(seller_id="S2", dt="2026-04-02", total_amount=30.00, seller_name=...),
        order(order_id="O2", seller_id="S3", seller_name=None, dt="2026-04-02", total_amount=40.00),
    )])
    lake = Lake(spark, lake_root)
    orders = wh.prepared_orders(docs)
    wh.load_dimensions(lake, orders)
    wh.upsert_facts(lake, orders)
    sellers = sorted((r.seller_id, r.name) for r in lake.read("dim_seller", schemas.DIM_SELLER).collect())
    assert sellers == [("S1", "First"), ("S2", "unknown"), ("S3", None)]
    facts = sorted((r.order_id, r.dt, r.total_amount) for r in lake.read(FACT_TABLE, schemas.FACT_ORDERS).collect())
    assert facts == [("O1", dt.date(2026, 4, 1), None), ("O1", dt.date(2026, 4, 2), Decimal("30.00")),
                     ("O2", dt.date(2026, 4, 2), Decimal("40.00"))]
    # Loading the first order again (a later arrival) restores its amount and changes nothing else.
    again = wh.prepared_orders(docs_of(spark, [body(order(seller_name="Again", total_amount=10.00))], day="2026-04-03"))
    wh.load_dimensions(lake, again)
    wh.upsert_facts(lake, again)
    facts = sorted((r.order_id, r.dt, r.total_amount) for r in lake.read(FACT_TABLE, schemas.FACT_ORDERS).collect())
    assert facts[0] == ("O1", dt.date(2026, 4, 1), Decimal("10.00")) and facts[1:] == [
        ("O1", dt.date(2026, 4, 2), Decimal("30.00")), ("O2", dt.date(2026, 4, 2), Decimal("40.00"))]
    assert sorted((r.seller_id, r.name) for r in lake.read("dim_seller", schemas.DIM_SELLER).collect()) == sellers
    products = lake.read("dim_product", schemas.DIM_PRODUCT).collect()
    assert [(r.product_id, r.name, r.base_price) for r in products] == [("P1", "unknown", Decimal("0.00"))]


def test_strict_daily_load_stops_at_the_failing_stage(spark, lake_root):
    lake = Lake(spark, lake_root)
    docs = docs_of(spark, [body(order(), order(order_id="O2", quantity="many"))])
    with pytest.raises(ValueError, match="fact_cast"):
        wh.build_daily(lake, docs, dt.date(2026, 4, 1))
    assert lake.read("dim_seller", schemas.DIM_SELLER).count() == 1
    assert lake.read(FACT_TABLE, schemas.FACT_ORDERS).count() == 0
    with pytest.raises(ValueError, match="dimension_keys"):
        wh.build_daily(lake, docs_of(spark, [body(order(customer_id=None))]), dt.date(2026, 4, 1))


def test_id_of_another_type_stops_the_facts_but_not_the_dimensions(spark, lake_root):
    lake = Lake(spark, lake_root)
    with pytest.raises(ValueError, match="fact_cast"):
        wh.build_daily(lake, docs_of(spark, [body(order(seller_id=7))]), dt.date(2026, 4, 1))
    assert lake.read("dim_customer", schemas.DIM_CUSTOMER).count() == 1
    assert lake.read("dim_seller", schemas.DIM_SELLER).count() == 0
    assert lake.read(FACT_TABLE, schemas.FACT_ORDERS).count() == 0


def test_backfill_resumes_after_a_stop(spark, data_root, tmp_path):
    docs = spark.read.schema(schemas.BRONZE_DOCS).parquet(f"{data_root}/sf0.001/bronze_docs.parquet")
    whole = Lake(spark, str(tmp_path / "whole"))
    wh.backfill(whole, docs, dates_per_run=400)
    paused = Lake(spark, str(tmp_path / "paused"))
    wh.backfill(paused, docs, dates_per_run=4, stop_after=2)
    assert wh.finished_through(paused) is not None
    wh.backfill(paused, docs, dates_per_run=4)
    wh.backfill(paused, docs)  # nothing pending: changes nothing
    for table, schema in [(FACT_TABLE, schemas.FACT_ORDERS), ("dim_seller", schemas.DIM_SELLER),
                          ("dim_customer", schemas.DIM_CUSTOMER), ("dim_product", schemas.DIM_PRODUCT)]:
        a = sorted(whole.read(table, schema).collect())
        b = sorted(paused.read(table, schema).collect())
        assert a == b, table
    bad_files = {r.reason for r in paused.read(wh.BAD_FILES_TABLE, wh.BAD_FILES).collect()}
    assert bad_files <= {"not_object", "not_list"}
    bad = paused.read(wh.BAD_ORDERS_TABLE, wh.BAD_ORDERS).select("reason").distinct().collect()
    assert {r.reason for r in bad} <= {"missing_order_id", "missing_dt", "bad_value",
                                       "null_seller_id", "null_customer_id", "null_product_id"}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_read_orders_matches_duckdb_as_parsed_json(spark, data_root, table_set):
    import os

    from tests.compare import duck

    folder = os.path.join(data_root, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {table_set} tables")
    got = {
        (r.path, r.position): (r.path_dt, r.offset, json.loads(r.order_json))
        for r in bronze.read_orders(spark.read.schema(schemas.BRONZE_DOCS).parquet(f"{folder}/bronze_docs.parquet")).collect()
    }
    sql = wh.FILES_CTE.join(["WITH ", """
SELECT f.path, f.path_dt, coalesce(try_cast(f.j ->> 'offset' AS BIGINT), 0) AS off, i::INT AS position,
       ((f.j -> 'orders') -> i::INT)::VARCHAR AS e
FROM files f, range(json_array_length(f.j -> 'orders')::BIGINT) r(i) WHERE f.status = 'ok'"""])
    want = {(p, pos): (pdt, off, json.loads(e)) for p, pdt, off, pos, e in duck(folder).execute(sql).fetchall()}
    assert got == want
