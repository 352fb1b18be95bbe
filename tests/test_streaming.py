"""Streams give the batch results whatever order and batch sizes the files arrive in."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import anomalies, kpis, merge
from orderlake.plans import warehouse as wh
from orderlake.plans.lake import Lake
from orderlake.streaming import bronze as bronze_stream
from orderlake.streaming import feed as feed_stream


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return spark.read.schema(schemas.ORDER_FEED).parquet(f"{data_root}/sf0.001/order_feed.parquet")


def land_in_reverse(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, newest deliveries in the first file."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p:02d}")


def test_feed_stream_matches_batch_when_deliveries_arrive_out_of_order(spark, feed, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_reverse(feed, landing, 4, "fetched_at")
    lake = Lake(spark, str(tmp_path / "lake"))
    stream = feed_stream.run_feed_stream(spark, f"{landing}/part=*", lake, max_files_per_trigger=1)
    facts = merge.facts_from_feed(feed)
    revenue = kpis.seller_revenue_daily(facts)
    assert rows(stream.facts()) == rows(facts.select(*schemas.FACT_COLUMNS))
    assert rows(stream.revenue()) == rows(revenue)
    got = [(r.seller_id, r.dt, round(r.value, 9)) for r in rows(stream.anomalies())]
    want = [(r.seller_id, r.dt, round(r.value, 9)) for r in rows(anomalies.revenue_drops(revenue))]
    assert got == want
    # A restart from the checkpoint reads no file again and changes nothing.
    before = rows(stream.revenue())
    feed_stream.run_feed_stream(spark, f"{landing}/part=*", lake, max_files_per_trigger=1)
    assert rows(stream.revenue()) == before


def test_bronze_stream_matches_backfill_in_any_file_order(spark, data_root, tmp_path):
    docs = spark.read.schema(schemas.BRONZE_DOCS).parquet(f"{data_root}/sf0.001/bronze_docs.parquet")
    landing = str(tmp_path / "landing")
    land_in_reverse(docs, landing, 3, "landed_at")
    lake = Lake(spark, str(tmp_path / "stream"))
    stream = bronze_stream.run_bronze_stream(spark, f"{landing}/part=*", lake, max_files_per_trigger=1)
    batch = Lake(spark, str(tmp_path / "batch"))
    wh.backfill(batch, docs)
    assert rows(stream.facts()) == rows(batch.read("fact_orders", schemas.FACT_ORDERS))
    for spec in wh.DIMENSIONS:
        assert rows(stream.dimension(spec.table)) == rows(batch.read(spec.table, spec.schema)), spec.table


def test_feed_stream_moves_revenue_when_a_resent_order_changes_seller(spark, tmp_path):
    # Made-up deliveries: O1 first sent for seller S1, then re-sent for S2 on the same date,
    # so S1's seller-day loses its only fact and must disappear from the revenue.
    day = dt.date(2026, 2, 1)
    base = dict(batch_date=day, customer_id="C1", product_id="P1", quantity=1, status="completed", dt=day)
    first = dict(base, fetched_at=dt.datetime(2026, 2, 1, 6), line_no=0, order_id="O1", seller_id="S1",
                 total_amount=Decimal("10.00"))
    second = dict(base, fetched_at=dt.datetime(2026, 2, 2, 6), line_no=0, order_id="O1", seller_id="S2",
                  total_amount=Decimal("12.00"))
    landing = tmp_path / "landing"
    for i, row in enumerate([first, second]):
        frame = spark.createDataFrame([{f: row.get(f) for f in schemas.ORDER_FEED.fieldNames()}], schemas.ORDER_FEED)
        frame.coalesce(1).write.parquet(str(landing / f"part={i:02d}"))
        lake = Lake(spark, str(tmp_path / "lake"))
        stream = feed_stream.run_feed_stream(spark, f"{landing}/part=*", lake, max_files_per_trigger=1)
    assert [(r.seller_id, r.dt, r.revenue) for r in stream.revenue().collect()] == [("S2", day, Decimal("12.00"))]
    assert [(r.order_id, r.seller_id) for r in stream.facts().collect()] == [("O1", "S2")]


def test_a_corrected_day_loses_its_anomaly(spark, tmp_path):
    # Made-up deliveries: the second day first has a tenth of the first day's revenue, then all of it.
    day, lake = dt.date(2026, 2, 2), Lake(spark, str(tmp_path / "lake"))
    seen = []
    for n, amounts in enumerate([{day - dt.timedelta(days=1): 100, day: 10}, {day: 100}, {day: 20}]):
        sent = [
            dict(fetched_at=dt.datetime(2026, 2, 3 + n), line_no=i, order_id="O", seller_id="S", dt=date, total_amount=Decimal(amount))
            for i, (date, amount) in enumerate(amounts.items())
        ]
        frame = spark.createDataFrame([{f: row.get(f) for f in schemas.ORDER_FEED.fieldNames()} for row in sent], schemas.ORDER_FEED)
        frame.coalesce(1).write.parquet(str(tmp_path / f"landing/part={n}"))
        stream = feed_stream.run_feed_stream(spark, str(tmp_path / "landing/part=*"), lake)
        seen.append([(r.seller_id, r.dt, round(r.value, 6)) for r in stream.anomalies().collect()])
    assert seen == [[("S", day, 0.9)], [], [("S", day, 0.8)]]


def test_only_folders_of_changed_ids_are_rewritten(spark, tmp_path):
    # Made-up orders: the third file has an earlier order of S1, which the first file brought.
    def land(n, path_day, sellers):
        orders = [
            dict(order_id=f"O{n}{s}", seller_id=s, seller_name=f"{s} of file {n}", customer_id="C", product_id="P", quantity=1, total_amount=1, dt="2026-02-01")
            for s in sellers
        ]
        row = (f"bronze/orders/dt=2026-02-{path_day:02d}/{n}.json", dt.datetime(2026, 3, n), json.dumps({"date": "2026-02-01", "orders": orders}))
        spark.createDataFrame([row], schemas.BRONZE_DOCS).coalesce(1).write.parquet(str(tmp_path / f"landing/part={n}"))

    lake = Lake(spark, str(tmp_path / "lake"))
    files = []
    for n, path_day, sellers in [(1, 10, ["S1", "S2"]), (2, 11, ["S2", "S3"]), (3, 9, ["S1", "S4"])]:
        land(n, path_day, sellers)
        stream = bronze_stream.run_bronze_stream(spark, str(tmp_path / "landing/part=*"), lake)
        files.append({p.relative_to(tmp_path) for p in (tmp_path / "lake/dim_seller").rglob("*.parquet")})
    names = {r.seller_id: r.name for r in stream.dimension("dim_seller").collect()}
    assert names == {"S1": "S1 of file 3", "S2": "S2 of file 1", "S3": "S3 of file 2", "S4": "S4 of file 3"}
    assert files[0] < files[1] and {p.parts[2] for p in files[1] & files[2]} == {"epoch=1"}
