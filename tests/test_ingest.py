"""Landing fetched orders: envelopes round-trip, the raw table replaces whole days."""

import datetime as dt
import json

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import envelopes
from orderlake.plans import ingest
from orderlake.plans.lake import Lake
from orderlake.sources import bronze


def test_envelopes_round_trip_to_the_fetch(spark, small_tables, lake_root):
    feed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{small_tables}/order_feed.parquet")
    fetch = envelopes.latest_fetches(feed)
    lake = Lake(spark, lake_root)
    ingest.land_envelopes(lake, fetch, size=7)
    landed = bronze.read_orders(ingest.read_landed(spark, lake.path(ingest.BRONZE_ZONE)))
    got = sorted((r.path_dt, r.offset + r.position, json.loads(r.order_json)["order_id"]) for r in landed.collect())
    want = sorted((r.batch_date, r.line_no, r.order_id) for r in fetch.collect())
    assert got == want
    bodies = ingest.read_envelopes(spark, lake.path(ingest.BRONZE_ZONE)).collect()
    assert all(len(json.loads(b.body)["orders"]) <= 7 for b in bodies)
    assert all(json.loads(b.body)["date"] == b.dt.isoformat() for b in bodies)


def test_latest_fetch_replaces_earlier_fetches(spark):
    t1, t2 = dt.datetime(2026, 1, 2, 1), dt.datetime(2026, 1, 2, 9)
    day = dt.date(2026, 1, 1)
    base = (None,) * 8 + (None, None, None, None, None, None, None)
    rows = [(day, t1, 0, "O1") + base, (day, t2, 0, "O2") + base, (day, t2, 1, "O3") + base, (day, t2, 1, "O3") + base]
    feed = spark.createDataFrame([r[:4] + r[4:18] for r in rows], schemas.ORDER_FEED)
    got = sorted(r.order_id for r in envelopes.latest_fetches(feed).collect())
    assert got == ["O2", "O3"]


def test_daily_ingest_is_repeatable_and_clears_an_empty_day(spark, small_tables, lake_root):
    feed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{small_tables}/order_feed.parquet")
    lake = Lake(spark, lake_root)
    day = dt.date(2026, 6, 1)
    ingest.ingest_daily(lake, feed, day)
    first = sorted(lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).collect())
    ingest.ingest_daily(lake, feed, day)
    assert sorted(lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).collect()) == first
    payload = json.loads(first[0].payload)
    assert list(payload) == schemas.ORDER_KEYS
    ingest.ingest_daily(lake, feed.where(F.col("batch_date") != F.lit(day)), day)
    assert lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).where(F.col("dt") == F.lit(day)).count() == 0


def test_landed_envelopes_arrive_in_offset_order_across_files(spark, tmp_path):
    # Two files of one date folder, written in the "wrong" order: the older file
    # holds the later offset, and offset 1000 sorts before 200 as plain text.
    import os

    folder = tmp_path / "bronze" / "dt=2026-01-01"
    folder.mkdir(parents=True)
    envelope = '{{"date": "2026-01-01", "offset": {}, "orders": [{{"order_id": "O{}"}}]}}'
    (folder / "b.txt").write_text(envelope.format(1000, 1000) + "\n")
    (folder / "a.txt").write_text(envelope.format(0, 0) + "\n" + envelope.format(200, 200) + "\n")
    os.utime(folder / "b.txt", (1_700_000_000, 1_700_000_000))
    os.utime(folder / "a.txt", (1_700_000_500, 1_700_000_500))
    landed = ingest.read_landed(spark, str(tmp_path / "bronze")).collect()
    assert len({r.landed_at for r in landed}) == 1
    ordered = [json.loads(r.body)["offset"] for r in sorted(landed, key=lambda r: (r.landed_at, r.path))]
    assert ordered == [0, 200, 1000]
    orders = bronze.read_orders(ingest.read_landed(spark, str(tmp_path / "bronze")))
    assert {r.path_dt for r in orders.collect()} == {dt.date(2026, 1, 1)}


def test_only_latest_fetches_are_shuffled(spark, small_tables):
    from orderlake.operators import envelopes
    from orderlake.sources import tables as sources

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = envelopes.latest_fetches(sources.order_feed(spark, small_tables))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
