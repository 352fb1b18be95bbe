"""Jobs over the source API's recorded responses: landing, catalogues, product history, warehouse.

A request can fail, and a date or catalogue can be fetched again. A response is
good if its status is below 400 and its body is one valid JSON value of the
expected form. Failed responses change nothing that is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import variants as V
from orderlake.operators import envelopes
from orderlake.plans import ingest, warehouse
from orderlake.plans.facts import FACT_TABLE
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import bronze
from orderlake.sources import tables as sources

ORDERS, PRODUCTS, SELLERS = "/orders", "/products", "/sellers"
PRODUCT_HISTORY_TABLE = "dim_product_history"
#: What makes a response later than another.
RECEIVED = ["received_at", "response_id"]


def good_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Good responses of an endpoint, with their elements as ``items`` (an array of variants).

    A body is an array; for orders also an object whose key ``orders`` holds one.
    Responses are few and large, and one file often holds them all, so they are
    dealt out over the tasks before they are parsed.
    """
    v = F.col("v")
    items = F.try_variant_get(v, "$", "array<variant>")
    if endpoint == ORDERS:
        items = F.coalesce(items, F.try_variant_get(v, "$.orders", "array<variant>"))
    asked = responses.where((F.col("endpoint") == endpoint) & (F.col("http_status") < 400) & F.col("body").isNotNull())
    if endpoint == ORDERS:
        asked = asked.where(F.col("request_date").isNotNull())
    read = bronze.parsed(asked.repartition("response_id")).withColumn("items", items)
    # Not a filter: the optimizer would move it, and the parse with it, to before the rows are dealt out.
    good = F.explode(F.when(F.col("items").isNotNull(), F.array("items")))
    return read.select("response_id", "endpoint", "request_date", "received_at", good.alias("items"))


def latest_orders(responses: DataFrame) -> DataFrame:
    """The orders of each date's latest good response: dt, response_id, seq, payload.

    A day without orders has one row with a NULL ``seq`` and ``payload``.
    The latest responses are found by their keys, one for each date, and only they are read again.
    """
    good = good_responses(responses, ORDERS)
    latest = good.groupBy("request_date").agg(F.max(F.struct(*RECEIVED)).alias("last")).select("last.response_id")
    rows = good_responses(responses.join(F.broadcast(latest), "response_id", "left_semi"), ORDERS)
    return rows.select(F.col("request_date").alias("dt"), "response_id", F.posexplode_outer("items").alias("seq", "item")).select(
        "dt", "response_id", "seq", F.to_json("item").alias("payload")
    )


def failed_dates(responses: DataFrame) -> DataFrame:
    """Requested dates that no response is good for, with the number of attempts: dt, attempts."""
    good = good_responses(responses, ORDERS).select(F.col("request_date").alias("dt"))
    asked = responses.where((F.col("endpoint") == ORDERS) & F.col("request_date").isNotNull())
    return asked.groupBy(F.col("request_date").alias("dt")).agg(F.count("*").alias("attempts")).join(good, "dt", "left_anti")


def land_orders(lake: Lake, responses: DataFrame) -> DataFrame:
    """Replace every successfully fetched date in the bronze zone and the raw table; returns the failed dates.

    A day without orders gets an envelope with an empty list, and its raw rows
    go. Dates whose every response failed keep what is stored for them.
    """
    rows = latest_orders(responses).checkpoint()
    ingest.write_envelopes(lake, envelopes.envelopes_from_payloads(rows))
    orders = rows.where(F.col("payload").isNotNull()).select("payload", "dt")
    emptied = lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS).select("dt").distinct().join(
        rows.where(F.col("payload").isNull()), "dt", "left_semi"
    )
    # Days that had orders and now have none: few, and bounded by the calendar.
    for (day,) in emptied.collect():
        lake.replace_slice(orders.limit(0).select("payload"), ingest.RAW_TABLE, {"dt": day})
    lake.replace_partitions(orders, ingest.RAW_TABLE, ["dt"])
    return failed_dates(responses)


def landed_orders(lake: Lake) -> DataFrame:
    """Orders read back from landed envelopes: dt, position, response_id, payload. Empty days have one row."""
    envelope = F.try_parse_json("body")
    # Read before the orders are unnested, or each order would parse its whole envelope again.
    envelopes_read = ingest.read_envelopes(lake.spark, lake.path(ingest.BRONZE_ZONE)).select(
        "dt", "offset", F.try_variant_get(envelope, "$.response_id", "bigint").alias("response_id"),
        F.try_variant_get(envelope, "$.orders", "array<variant>").alias("orders"),
    )
    rows = envelopes_read.select("dt", "offset", "response_id", F.posexplode_outer("orders").alias("at", "order"))
    return rows.select("dt", (F.col("offset") + F.col("at")).cast("int").alias("position"), "response_id", F.to_json("order").alias("payload"))


def catalog_rows(good: DataFrame, key: str, *others: str) -> DataFrame:
    """Typed elements of catalogue responses, one row per response and id; of a repeated id the last element counts.

    Elements without a string id are left out. Text is as sent; ``base_price``
    is rounded to cents, half away from zero.
    """
    item = F.col("item")
    typed = [
        (V.decimal(V.field(item, name), 2, precision=18) if name == "base_price" else V.text(V.field(item, name))).alias(name)
        for name in (key, *others)
    ]
    rows = good.select(*RECEIVED, F.posexplode("items").alias("at", "item")).select(*RECEIVED, "at", *typed)
    last = rows.where(F.col(key).isNotNull()).groupBy(*RECEIVED, key).agg(F.max_by(F.struct(*others), "at").alias("last"))
    return last.select(*RECEIVED, key, "last.*")


def load_catalogs(lake: Lake, responses: DataFrame) -> None:
    """Replace the product and seller tables whole by their latest good response; without one, a table stays."""
    for endpoint, table, schema in (
        (PRODUCTS, ingest.PRODUCT_CATALOG_TABLE, schemas.PRODUCT_CATALOG),
        (SELLERS, ingest.SELLER_CATALOG_TABLE, schemas.SELLER_CATALOG),
    ):
        good = good_responses(responses, endpoint)
        latest = good.orderBy(*map(F.desc, RECEIVED)).select("response_id").first()
        if latest:
            rows = catalog_rows(good.where(F.col("response_id") == latest[0]), *schema.fieldNames())
            lake.overwrite(rows.select(*schema.fieldNames()), table)


def product_history(responses: DataFrame) -> DataFrame:
    """Every version of a product in the catalogue, and the period in which it was listed so.

    A version is a name, category and price. It holds from the first of
    consecutive good responses that list it until the next one that doesn't;
    ``valid_to`` is NULL if that has not happened. A product that returns, or
    goes back to an old price, gets a new row.
    """
    good = good_responses(responses, PRODUCTS)
    # One row per fetched catalogue, numbered in the order of arrival.
    fetches = good.select(*RECEIVED).withColumn("fetch", F.row_number().over(Window.orderBy(*RECEIVED))).checkpoint()
    attributes = [name for name in schemas.PRODUCT_CATALOG.fieldNames() if name != "product_id"]
    listed = catalog_rows(good, "product_id", *attributes).join(fetches.select("response_id", "fetch"), "response_id")
    by_product = Window.partitionBy("product_id").orderBy("fetch")
    version = F.struct(*attributes)
    goes_on = (F.lag("fetch").over(by_product) == F.col("fetch") - 1) & F.lag(version).over(by_product).eqNullSafe(version)
    runs = (
        listed.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(by_product))
        .groupBy("product_id", "run")
        .agg(F.first(version).alias("version"), F.min("fetch").alias("first"), (F.max("fetch") + 1).alias("next"))
    )
    begins = fetches.select(F.col("fetch").alias("first"), F.col("received_at").alias("valid_from"))
    ends = fetches.select(F.col("fetch").alias("next"), F.col("received_at").alias("valid_to"))
    return runs.join(begins, "first").join(ends, "next", "left").select("product_id", "version.*", "valid_from", "valid_to")


def load_warehouse(lake: Lake, responses: DataFrame) -> None:
    """Load every good response into the warehouse, as if each had been loaded when it came in.

    An order keeps the values of the last response that held it, whatever date
    was asked for; dimensions keep the first. Bad orders are set aside, and
    those of a date's earlier responses go. Responses can be loaded in any
    number of runs; only their own order dates are rewritten.
    """
    land_orders(lake, responses)
    day = F.date_format("request_date", "yyyy-MM-dd")
    rows = good_responses(responses, ORDERS).select(
        F.concat(F.lit(f"{ingest.BRONZE_ZONE}/dt="), day).alias("path"), F.col("request_date").alias("path_dt"),
        F.col("received_at").alias("landed_at"), F.lit(bronze.OK).alias("file_status"), "response_id",
        F.posexplode_outer("items").alias("position", "order"),
    )
    # Deliveries are ordered by response, not by the date asked for.
    arrival = {"path_dt": F.lit(None).cast("date"), "path": F.lpad(F.col("response_id").cast("string"), 19, "0")}
    warehouse.load_listed(lake, warehouse.with_attributes(rows), arrival)


# ------------------------------------------------------------------- queries


def api_orders_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Every date's latest good response landed, read back from the bronze zone."""
    lake = Lake(spark, scratch_lake(spark, "api-orders"))
    land_orders(lake, sources.api_responses(spark, tables))
    return landed_orders(lake)


def api_catalog_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Both catalogues loaded from their latest good responses; returns the product table."""
    lake = Lake(spark, scratch_lake(spark, "api-catalogs"))
    load_catalogs(lake, sources.api_responses(spark, tables))
    return lake.read(ingest.PRODUCT_CATALOG_TABLE, schemas.PRODUCT_CATALOG)


def dim_product_history(spark: SparkSession, tables: str) -> DataFrame:
    """The product dimension with history, written and read back."""
    lake = Lake(spark, scratch_lake(spark, "product-history"))
    lake.overwrite(product_history(sources.api_responses(spark, tables)), PRODUCT_HISTORY_TABLE)
    return lake.read(PRODUCT_HISTORY_TABLE, schemas.PRODUCT_HISTORY)


def api_warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after loading every good response in the order of arrival."""
    lake = Lake(spark, scratch_lake(spark, "api-warehouse"))
    load_warehouse(lake, sources.api_responses(spark, tables))
    return lake.read(FACT_TABLE, schemas.FACT_ORDERS)


# ------------------------------------------------------ reference SQL (DuckDB)

# Catalogue responses with a valid JSON array, numbered by arrival, and their typed elements.
PRODUCTS_CTE = """
good AS (
  SELECT *, row_number() OVER (ORDER BY received_at, response_id) AS nth FROM (
    SELECT received_at, response_id, try_cast(body AS JSON) AS j FROM api_responses
    WHERE endpoint = '/products' AND http_status < 400)
  WHERE json_type(j) = 'ARRAY'),
elements AS (
  SELECT nth, i, j -> i::INT AS e FROM good, range(json_array_length(j)::BIGINT) r(i)),
typed AS (
  SELECT nth, i, e ->> 'product_id' AS product_id,
         CASE WHEN json_type(e -> 'name') = 'VARCHAR' THEN e ->> 'name' END AS name,
         CASE WHEN json_type(e -> 'category') = 'VARCHAR' THEN e ->> 'category' END AS category,
         try_cast(e ->> 'base_price' AS DECIMAL(18,2)) AS base_price
  FROM elements WHERE json_type(e -> 'product_id') = 'VARCHAR'),
listed AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY nth, product_id ORDER BY i DESC) = 1)"""

API_CATALOG_LANDING_SQL = f"""WITH {PRODUCTS_CTE}
SELECT product_id, name, category, base_price FROM listed WHERE nth = (SELECT max(nth) FROM good)"""

DIM_PRODUCT_HISTORY_SQL = f"""WITH {PRODUCTS_CTE},
grouped AS (
  SELECT *, nth - row_number() OVER (PARTITION BY product_id, name, category, base_price ORDER BY nth) AS run FROM listed),
runs AS (
  SELECT product_id, name, category, base_price, min(nth) AS first, max(nth) AS last
  FROM grouped GROUP BY product_id, name, category, base_price, run)
SELECT product_id, name, category, base_price, a.received_at AS valid_from, b.received_at AS valid_to
FROM runs JOIN good a ON a.nth = first LEFT JOIN good b ON b.nth = last + 1"""
