"""Retention of personal data: customers who stopped ordering lose their e-mail address and city everywhere.

The job blanks them in the landed order files, in the raw order table and in
the customer dimension. Facts hold no personal data and don't change. In JSON
text only the values themselves are replaced: key order, spacing, number
formats and unknown keys stay as they were sent.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions import variants as V
from orderlake.plans import ingest, warehouse
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import bronze
from orderlake.sources import tables as sources

#: Landed files as a table, in one partition for each date folder (``none`` for files outside of one).
FILES_TABLE = "bronze_files"
FILES = schemas.with_fields(schemas.BRONZE_DOCS, T.StructField("folder", T.StringType()))
#: Days without an order after which a customer's data goes.
KEEP_DAYS = 90
PERSONAL = ("customer_email", "customer_city")
#: Bytes of files that a Python worker gets at once; a larger file comes alone.
BYTES_AT_ONCE = 8_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Numbers stay text: they are only skipped, and can be longer than Python converts.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)
_SPACE = re.compile(r"[ \t\n\r]*")


def _parts(text: str, at: int) -> Iterator[tuple[str | None, int, int]]:
    """Members of the JSON object, or elements of the array, that begins at a position: key, start and end of each value."""
    keyed = text[at] == "{"
    at = _SPACE.match(text, at + 1).end()
    while text[at] not in "]}":
        key = None
        if keyed:
            key, colon = _DECODER.raw_decode(text, at)
            at = _SPACE.match(text, _SPACE.match(text, colon).end() + 1).end()
        _, end = _DECODER.raw_decode(text, at)
        yield key, at, end
        at = _SPACE.match(text, end).end()
        if text[at] == ",":
            at = _SPACE.match(text, at + 1).end()


def _personal_values(text: str, at: int, customers: set[str]) -> list[tuple[int, int]]:
    """Where the order that begins at a position holds data of one of the customers."""
    members = list(_parts(text, at)) if text[at] == "{" else []
    # Of a repeated key the last value counts.
    ids = [text[start:end] for key, start, end in members if key == "customer_id"][-1:]
    known = any(_DECODER.decode(i) in customers for i in ids if i.startswith('"'))
    return [(start, end) for key, start, end in members if key in PERSONAL] if known else []


def blanked_text(text: str, customers: set[str], envelope: bool) -> str:
    """An order, or an envelope of orders, in which the personal data of these customers is null."""
    at = _SPACE.match(text).end()
    orders = [at]
    if envelope:
        lists = [start for key, start, _ in _parts(text, at) if key == "orders" and text[start] == "["]
        orders = [start for first in lists for _, start, _ in _parts(text, first)]
    kept, done = [], 0
    for start, end in (span for order in orders for span in _personal_values(text, order, customers)):
        kept += [text[done:start], "null"]
        done = end
    return "".join([*kept, text[done:]])


def _blanked(envelope: bool):
    def blank(texts: pd.Series, customers: pd.Series) -> pd.Series:
        return pd.Series([t if c is None else blanked_text(t, set(c), envelope) for t, c in zip(texts, customers)], dtype=object)

    return F.pandas_udf(blank, "string")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Whole files reach Python by their size, not by the thousands of rows that suit small values."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(BYTES_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def inactive_customers(orders: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Customers without an order in the ``keep_days`` before the last date of all orders; none if no order has a date."""
    last = orders.agg(F.max("dt").alias("last")).scalar()
    by_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("dt").alias("latest"))
    stopped = F.col("latest").isNull() | (F.col("latest") < F.date_sub(last, keep_days))
    return by_customer.where(last.isNotNull() & stopped).select("customer_id")


def _holds_personal_data(order: str) -> Column:
    email, city = (V.field(F.col(order), key) for key in PERSONAL)
    return (email.isNotNull() & ~V.is_json_null(email)) | (city.isNotNull() & ~V.is_json_null(city))


def store_files(lake: Lake, docs: DataFrame) -> None:
    """Keep landed files (path, landed_at, body) in the lake; the folders of new files are replaced whole."""
    folder = F.coalesce(bronze.path_date(F.col("path")).cast("string"), F.lit("none"))
    lake.replace_partitions(docs.select(*schemas.BRONZE_DOCS.fieldNames(), folder.alias("folder")), FILES_TABLE, ["folder"])


def blank_inactive_customers(lake: Lake, keep_days: int = KEEP_DAYS) -> tuple[DataFrame, DataFrame]:
    """Blank the data of inactive customers in all stored tables.

    Returns the orders that lost a value (path, position) and the invalid files
    (path, status), which can't be searched and may still hold such data. Date
    folders and tables in which nothing is to be blanked aren't written. The
    files go last: they tell who is inactive and what is left to do, so a run
    that was stopped is completed by the next one.
    """
    files = lake.read(FILES_TABLE, FILES)
    classified = bronze.classified(files)
    orders = bronze.typed(bronze.unnested_from(classified)).select(
        "path", "position", "customer_id", "dt", _holds_personal_data("order").alias("personal")
    ).checkpoint()
    inactive = inactive_customers(orders, keep_days).checkpoint()
    lost = orders.where("personal").join(inactive, "customer_id", "left_semi").select("path", "position", "customer_id").checkpoint()
    invalid = classified.where(F.col("status").isin(*bronze.INVALID)).select("path", "status").checkpoint()

    _blank_dimension(lake, inactive)
    _blank_raw_orders(lake, inactive)
    customers = lost.groupBy("path").agg(F.collect_set("customer_id").alias("customers"))
    # One row for each date folder with something to blank.
    folders = [r[0] for r in files.join(customers, "path", "left_semi").select("folder").distinct().collect()]
    if folders:
        touched = files.where(F.col("folder").isin(folders)).join(customers, "path", "left")
        rows = touched.withColumn("body", _blanked(envelope=True)("body", "customers"))
        with _small_batches(lake.spark):
            lake.replace_partitions(rows.select(*FILES.fieldNames()), FILES_TABLE, ["folder"])
    return lost.select("path", "position"), invalid


def _blank_dimension(lake: Lake, inactive: DataFrame) -> None:
    spec = warehouse.DIMENSION_BY_TABLE["dim_customer"]
    stored = lake.read(spec.table, spec.schema)
    gone = inactive.withColumn("gone", F.lit(True))
    rows = stored.join(gone, "customer_id", "left").withColumn("changes", F.col("gone") & (F.col("email").isNotNull() | F.col("city").isNotNull()))
    rows = rows.checkpoint()
    if not rows.where("changes").isEmpty():
        kept = [F.when(F.col("gone").isNull(), F.col(name)).alias(name) if name in ("email", "city") else name for name in spec.schema.fieldNames()]
        lake.overwrite(rows.select(*kept), spec.table)


def _blank_raw_orders(lake: Lake, inactive: DataFrame) -> None:
    order = F.try_parse_json("payload")
    raw = lake.read(ingest.RAW_TABLE, schemas.RAW_ORDERS)
    rows = raw.select("*", V.text(V.field(order, "customer_id")).alias("customer_id"), order.alias("order")).select(
        "payload", "dt", "customer_id", _holds_personal_data("order").alias("personal")
    )
    days = [r[0] for r in rows.where("personal").join(inactive, "customer_id", "left_semi").select("dt").distinct().collect()]
    if days:
        gone = inactive.withColumn("customers", F.array("customer_id"))
        touched = rows.where(F.col("dt").isin(days)).join(gone, "customer_id", "left")
        lake.replace_partitions(touched.select(_blanked(envelope=False)("payload", "customers").alias("payload"), "dt"), ingest.RAW_TABLE, ["dt"])


def stored_customer_data(lake: Lake) -> DataFrame:
    """Personal data in the stored files, one row per order: path, position, customer_id, customer_email, customer_city."""
    orders = bronze.unnested(lake.read(FILES_TABLE, FILES))
    values = [F.try_variant_get("order", f"$.{key}", "string").alias(key) for key in PERSONAL]
    return orders.select("path", "position", V.text(V.field(F.col("order"), "customer_id")).alias("customer_id"), *values)


# ------------------------------------------------------------------- queries


def customer_data_retention(spark: SparkSession, tables: str) -> DataFrame:
    """All landed files and the customers in them after a retention run, with the orders that it changed."""
    lake = Lake(spark, scratch_lake(spark, "retention"))
    docs = sources.bronze_docs(spark, tables)
    store_files(lake, docs)
    warehouse.load_dimensions(lake, warehouse.prepared_orders(docs).checkpoint())
    lost, _ = blank_inactive_customers(lake)
    rows = stored_customer_data(lake).join(lost.withColumn("lost", F.lit(True)), ["path", "position"], "left")
    return rows.select("path", "position", "customer_id", *PERSONAL, F.coalesce("lost", F.lit(False)).alias("blanked"))


# ------------------------------------------------------ reference SQL (DuckDB)

CUSTOMER_DATA_RETENTION_SQL = f"""WITH {warehouse.TYPED_CTE},
inactive AS (
  SELECT customer_id FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING count(*) FILTER (dt >= (SELECT max(dt) FROM typed) - {KEEP_DAYS}) = 0),
sent AS (
  SELECT path, position, customer_id, e ->> 'customer_email' AS email, e ->> 'customer_city' AS city,
         coalesce(customer_id IN (SELECT customer_id FROM inactive), false) AS gone
  FROM typed)
SELECT path, position, customer_id, CASE WHEN NOT gone THEN email END AS customer_email, CASE WHEN NOT gone THEN city END AS customer_city,
       gone AND (email IS NOT NULL OR city IS NOT NULL) AS blanked
FROM sent"""
