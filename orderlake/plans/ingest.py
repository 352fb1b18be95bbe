"""Daily ingest: land fetched orders in the bronze zone and the raw order table.

The bronze zone is JSON Lines under ``dt=<batch date>/`` folders, one bounded
envelope per line. A day's response is materialised once, and both the
envelopes and the raw rows are written from that one copy, so they always
hold the same orders.
"""

from __future__ import annotations

import datetime as dt_
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import envelopes
from orderlake.plans.lake import DYNAMIC, Lake, rebalanced
from orderlake.session import scratch_lake
from orderlake.sources import tables as sources

BRONZE_ZONE = "bronze/orders"
RAW_TABLE = "raw_orders"
SELLER_CATALOG_TABLE = "seller_catalog"
PRODUCT_CATALOG_TABLE = "product_catalog"
INGEST_DATE = dt_.date(2026, 6, 1)


def land_envelopes(lake: Lake, fetch: DataFrame, size: int = envelopes.ENVELOPE_ORDERS) -> None:
    """Write envelopes of ``fetch`` as JSON lines; a date written again is replaced whole."""
    write_envelopes(lake, envelopes.envelopes(fetch, size))


def write_envelopes(lake: Lake, rows: DataFrame) -> None:
    """Replace the dates of ``(dt, offset, body)`` rows in the bronze zone."""
    rebalanced(rows.select("body", "dt"), ["dt"]).write.mode("overwrite").options(**DYNAMIC).partitionBy("dt").text(
        lake.path(BRONZE_ZONE)
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed envelopes in the shape of bronze documents: ``(path, landed_at, body)``.

    Bronze arrival order is (path date, ``landed_at``, ``path``, array
    position). A date's envelopes are written by one ingest run, possibly
    into several files in any order, so every envelope of a date folder
    gets that folder's newest file time as ``landed_at``, and ``path`` is
    the folder followed by ``#`` and the zero-padded offset: sorting by path
    then follows line order whichever file an envelope landed in.
    """
    lines = spark.read.text(root).select("value", "_metadata.file_path", "_metadata.file_modification_time")
    offset = F.coalesce(F.try_variant_get(F.try_parse_json("value"), "$.offset", "bigint"), F.lit(0))
    rows = lines.select(
        F.regexp_extract("file_path", "^(.*)/[^/]*$", 1).alias("folder"),
        "file_modification_time",
        offset.alias("offset"),
        "value",
    )
    # One row per date folder, so the lookup is small however large a day is.
    landed = rows.groupBy("folder").agg(F.max("file_modification_time").alias("landed_at"))
    return rows.join(landed, "folder").select(
        F.concat("folder", F.lit("#"), F.lpad(F.col("offset").cast("string"), 12, "0")).alias("path"),
        "landed_at",
        F.col("value").alias("body"),
    )


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Landed envelopes as ``(dt, offset, body)``."""
    lines = spark.read.text(root)
    offset = F.coalesce(F.try_variant_get(F.try_parse_json("value"), "$.offset", "bigint"), F.lit(0))
    return lines.select(F.col("dt").cast("date").alias("dt"), offset.alias("offset"), F.col("value").alias("body"))


def ingest_daily(lake: Lake, feed: DataFrame, ds: dt_.date) -> None:
    """Land the latest fetch of ``ds`` under ``dt=ds`` and replace ``ds`` in the raw table.

    Repeated orders of the response stay separate raw rows. An empty response
    is a valid day: it clears the raw rows and lands one envelope without orders.
    """
    fetch = envelopes.latest_fetches(feed.where(F.col("batch_date") == F.lit(ds))).checkpoint()
    if fetch.isEmpty():
        body = json.dumps({"date": ds.isoformat(), "offset": 0, "orders": []})
        nothing = lake.spark.range(1).select(F.lit(body).alias("value"))
        nothing.write.mode("overwrite").text(f"{lake.path(BRONZE_ZONE)}/dt={ds.isoformat()}")
    else:
        land_envelopes(lake, fetch)
    lake.replace_slice(envelopes.raw_rows(fetch).select("payload"), RAW_TABLE, {"dt": ds})


def load_raw(lake: Lake, feed: DataFrame) -> None:
    """Fill the raw table for every batch date from its latest fetch, replacing whole dates."""
    lake.replace_partitions(envelopes.raw_rows(envelopes.latest_fetches(feed)), RAW_TABLE, ["dt"])


def load_catalogs(lake: Lake, sellers: DataFrame, products: DataFrame) -> None:
    """Replace both catalogue tables whole, values exactly as given."""
    lake.overwrite(sellers.select(*schemas.SELLER_CATALOG.fieldNames()), SELLER_CATALOG_TABLE)
    lake.overwrite(products.select(*schemas.PRODUCT_CATALOG.fieldNames()), PRODUCT_CATALOG_TABLE)


# ------------------------------------------------------------------- queries


def raw_orders_load(spark: SparkSession, tables: str) -> DataFrame:
    """The raw order table filled for every batch date from its latest fetch."""
    lake = Lake(spark, scratch_lake(spark, "raw"))
    load_raw(lake, sources.order_feed(spark, tables))
    return lake.read(RAW_TABLE, schemas.RAW_ORDERS)


def bronze_write(spark: SparkSession, tables: str) -> DataFrame:
    """Every batch date's latest fetch landed as bounded envelopes, read back as ``(dt, offset, body)``."""
    lake = Lake(spark, scratch_lake(spark, "bronze"))
    land_envelopes(lake, envelopes.latest_fetches(sources.order_feed(spark, tables)))
    return read_envelopes(spark, lake.path(BRONZE_ZONE))


def ingest_orders_daily(spark: SparkSession, tables: str, ds: dt_.date = INGEST_DATE) -> DataFrame:
    """The daily ingest of 2026-06-01; returns the raw table's rows for that date."""
    lake = Lake(spark, scratch_lake(spark, "ingest"))
    ingest_daily(lake, sources.order_feed(spark, tables), ds)
    return lake.read(RAW_TABLE, schemas.RAW_ORDERS).where(F.col("dt") == F.lit(ds))


def catalog_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Both catalogues loaded into typed tables; returns the seller table."""
    lake = Lake(spark, scratch_lake(spark, "catalogs"))
    load_catalogs(lake, sources.seller_catalog(spark, tables), sources.product_catalog(spark, tables))
    return lake.read(SELLER_CATALOG_TABLE, schemas.SELLER_CATALOG)


# ------------------------------------------------------ reference SQL (DuckDB)

CATALOG_INGEST_SQL = "SELECT seller_id, name, country FROM seller_catalog"

# Latest fetch per batch date, each order as a JSON object with nulls kept.
RAW_ORDERS_CTE = """
delivered AS (SELECT DISTINCT ON (fetched_at, line_no) * FROM order_feed),
latest AS (
  SELECT * FROM delivered
  WHERE (batch_date, fetched_at) IN (SELECT (batch_date, max(fetched_at)) FROM delivered GROUP BY batch_date)),
raw AS (
  SELECT to_json(struct_pack(order_id, seller_id, customer_id, product_id, seller_name, seller_country,
                             product_name, product_category, base_price, quantity, total_amount, status,
                             dt, customer_email, customer_city))::VARCHAR AS payload,
         batch_date AS dt
  FROM latest)"""

RAW_ORDERS_LOAD_SQL = f"WITH {RAW_ORDERS_CTE} SELECT payload, dt FROM raw"

INGEST_ORDERS_DAILY_SQL = f"WITH {RAW_ORDERS_CTE} SELECT payload, dt FROM raw WHERE dt = DATE '2026-06-01'"
