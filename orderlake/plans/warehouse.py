"""Bronze to star schema: dimension inserts, fact upserts, daily and backfill loads.

Arrival order of bronze orders is (path date, landing time, path, array
position). Dimensions keep the first row loaded per id and are insert-only;
facts keep the last arrival per ``(order_id, dt)`` and rewrite only the fact
dates they touch.

* :func:`build_daily` is the strict daily load: any invalid file, missing
  dimension key or uncastable order stops it with an error.
* :func:`backfill` loads every pending date, setting bad files and bad orders
  aside in quarantine tables, and records finished dates so that a restart
  resumes after the last one. Work is set-based: a run over many dates is
  one plan, equal to the dates run one by one in order.
"""

from __future__ import annotations

import datetime as dt_
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions import variants as V
from orderlake.operators import dimensions, merge, quality
from orderlake.plans.facts import FACT_TABLE, upsert_facts
from orderlake.plans.lake import Lake
from orderlake.session import checkpoint_dir, scratch_lake
from orderlake.sources import bronze
from orderlake.sources import tables as sources

log = logging.getLogger(__name__)

PROGRESS_TABLE = "warehouse_progress"
BAD_FILES_TABLE = "quarantine_files"
BAD_ORDERS_TABLE = "quarantine_orders"
# Path dates that a backfill loads in one step; a stop loses at most one step's work.
DATES_PER_STEP = 92

PROGRESS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("path_dt", T.DateType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)
BAD_FILES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("path_dt", T.DateType())]
)
BAD_ORDERS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("order_json", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("path_dt", T.DateType()),
    ]
)


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    key: str
    attributes: tuple[tuple[str, str], ...]  # (dimension column, order key)
    constants: tuple[tuple[str, object, T.DataType], ...]  # (column, value, type)
    schema: T.StructType

    def constant_columns(self) -> list[Column]:
        return [F.lit(value).cast(dtype).alias(name) for name, value, dtype in self.constants]


DIMENSIONS = (
    DimensionSpec(
        "dim_seller", "seller_id", (("name", "seller_name"), ("country", "seller_country")),
        (("joined_date", None, T.DateType()),), schemas.DIM_SELLER,
    ),
    DimensionSpec(
        "dim_customer", "customer_id", (("email", "customer_email"), ("city", "customer_city")),
        (("signup_date", None, T.DateType()),), schemas.DIM_CUSTOMER,
    ),
    DimensionSpec(
        "dim_product", "product_id", (("name", "product_name"), ("category", "product_category")),
        (("base_price", 0, schemas.MONEY),), schemas.DIM_PRODUCT,
    ),
)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}


def prepared_orders(docs: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Unnested orders of the ``ok`` files with fact columns, ``error`` and dimension attributes.

    ``files`` may pass the documents already classified (and materialised),
    so their bodies are not parsed again. The ``order`` variant is kept, so
    the JSON text is only produced for the few orders that are set aside.
    """
    return with_attributes(bronze.unnested_from(files if files is not None else bronze.classified(docs)))


def with_attributes(orders: DataFrame) -> DataFrame:
    """Unnested orders with fact columns, ``error`` and dimension attributes."""
    o = F.col("order")
    attrs = [
        V.attribute_or_unknown(V.field(o, src)).alias(f"_{src}")
        for spec in DIMENSIONS
        for _, src in spec.attributes
    ]
    return bronze.typed(orders.select("*", *attrs))


def dimension_rows(orders: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-NULL id: the attributes of its first arriving order."""
    names = [name for name, _ in spec.attributes]
    rows = orders.where(F.col(spec.key).isNotNull()).select(
        *bronze.ARRIVAL, spec.key, *[F.col(f"_{src}").alias(name) for name, src in spec.attributes]
    )
    won = merge.earliest_per_key(rows, [spec.key], bronze.ARRIVAL, names)
    return won.select(spec.key, *names, *spec.constant_columns())


def load_dimensions(lake: Lake, orders: DataFrame) -> None:
    """Append sellers, customers and products not stored yet; stored rows never change."""
    for spec in DIMENSIONS:
        stored = lake.read(spec.table, spec.schema)
        new = dimensions.insert_unseen(stored, dimension_rows(orders, spec), spec.key).checkpoint()
        quality.require_keys(new, spec.table, [spec.key], primary=True)
        lake.append(new, spec.table)


def missing_dimension_key() -> Column:
    """Whether an order lacks a seller, customer or product id, or has null there."""
    seller, customer, product = (bronze.missing(V.field(F.col("order"), spec.key)) for spec in DIMENSIONS)
    return seller | customer | product


def build_daily(lake: Lake, docs: DataFrame, ds: dt_.date) -> None:
    """Strict daily load of the files under ``dt=ds``.

    Order of stages: validate every envelope of ``ds`` (no file is an error),
    run the quality gate on the stored fact table, check dimension keys,
    insert unseen dimension rows, then upsert facts. A failing stage raises
    and leaves the later stages undone, so a bad order stops the fact stage
    after the dimension rows were inserted.
    """
    day = docs.where(bronze.path_date(F.col("path")) == F.lit(ds))
    bronze.require_valid(day)
    stored = lake.read(FACT_TABLE, schemas.FACT_ORDERS)
    quality.run_gate(lake.spark, stored, FACT_TABLE, schemas.FACT_KEY, schemas.FACT_COLUMNS, stored=lake.as_stored(FACT_TABLE))
    orders = prepared_orders(day).checkpoint()
    missing = orders.where(missing_dimension_key()).select("path", "position").limit(5).collect()
    if missing:
        shown = ", ".join(f"{r['path']}#{r['position']}" for r in missing)
        raise quality.DataQualityError(f"dimension_keys check failed: orders without a dimension id: {shown}")
    load_dimensions(lake, orders)
    errors = orders.where(F.col("error").isNotNull()).select("path", "position", "error").limit(5).collect()
    if errors:
        shown = ", ".join(f"{r['path']}#{r['position']} ({r['error']})" for r in errors)
        raise quality.DataQualityError(f"fact_cast check failed: orders that cannot load: {shown}")
    upsert_facts(lake, orders)


def order_reason() -> Column:
    """Why an order is set aside: its cast error, else the first missing dimension id."""
    return F.coalesce(
        F.col("error"),
        F.when(F.col("seller_id").isNull(), F.lit("null_seller_id"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(F.col("product_id").isNull(), F.lit("null_product_id")),
    )


def replace_quarantine(lake: Lake, table: str, schema: T.StructType, bad: DataFrame, loaded: DataFrame) -> None:
    """Put the loaded files' bad rows in place of those that their earlier versions left.

    ``loaded`` has the loaded files' ``path`` and ``path_dt``. Rows of other
    files stay. A date whose last bad row is gone is cleared.
    """
    dates = [r[0] for r in loaded.select("path_dt").distinct().collect()]
    same_dates = F.col("path_dt").isin([d for d in dates if d]) | (F.col("path_dt").isNull() if None in dates else F.lit(False))
    stored = lake.read(table, schema).where(same_dates)
    rows = stored.join(loaded.select("path"), "path", "left_anti").unionByName(bad.select(*schema.fieldNames())).checkpoint()
    before = {r[0] for r in stored.select("path_dt").distinct().collect()}
    lake.replace_partitions(rows, table, ["path_dt"])
    for date in before - {r[0] for r in rows.select("path_dt").distinct().collect()}:
        lake.replace_slice(rows.limit(0).drop("path_dt"), table, {"path_dt": date or "__HIVE_DEFAULT_PARTITION__"})


def listed_orders(docs: DataFrame) -> DataFrame:
    """One typed row for each order of every file, and one with a NULL position for each file without orders."""
    files = bronze.classified(docs)
    # The array is chosen before it is exploded, so each body is parsed once.
    orders = F.when(F.col("status") == bronze.OK, F.col("_orders"))
    return with_attributes(
        files.select(
            "path", bronze.path_date(F.col("path")).alias("path_dt"), "landed_at", F.col("status").alias("file_status"),
            F.posexplode_outer(orders).alias("position", "order"),
        )
    )


def load_tolerant(lake: Lake, docs: DataFrame) -> None:
    """Load a set of files, setting invalid files and bad orders aside.

    A file that was loaded before is loaded again: its orders win over those of
    its earlier version, and its old quarantine rows go. Orders that only the
    earlier version had stay, as nothing is ever deleted from the facts.
    """
    load_listed(lake, listed_orders(docs))


def load_listed(lake: Lake, rows: DataFrame, arrival: dict[str, Column] | None = None) -> None:
    """:func:`load_tolerant` for rows as :func:`listed_orders` gives them.

    ``arrival`` may replace columns that order the deliveries. If a file comes
    in several versions, all are loaded and the last one's bad rows are kept.
    """
    is_order = F.col("position").isNotNull()
    typed = rows.withColumn("_reason", order_reason())
    text = F.when(is_order & F.col("_reason").isNotNull(), F.to_json("order"))
    staged = typed.withColumn("order_json", text).drop("order").checkpoint()
    loaded = staged.groupBy("path", "path_dt").agg(F.max("landed_at").alias("landed_at"))
    current = staged.join(loaded, ["path", "landed_at"], "left_semi")
    bad_files = current.where(F.col("file_status").isin(*bronze.INVALID)).withColumn("reason", F.col("file_status"))
    replace_quarantine(lake, BAD_FILES_TABLE, BAD_FILES, bad_files, loaded)
    bad_orders = current.where(is_order & F.col("_reason").isNotNull()).withColumn("reason", F.col("_reason"))
    replace_quarantine(lake, BAD_ORDERS_TABLE, BAD_ORDERS, bad_orders, loaded)
    kept = staged.where(is_order & F.col("_reason").isNull()).withColumns(arrival or {})
    load_dimensions(lake, kept)
    upsert_facts(lake, kept)


def finished_through(lake: Lake) -> dt_.date | None:
    """The last path date a backfill finished, if any."""
    return lake.read(PROGRESS_TABLE, PROGRESS).agg(F.max("path_dt")).collect()[0][0]


def pending_files(lake: Lake, docs: DataFrame) -> DataFrame:
    """The files that no backfill has finished in their present version, with their path date as ``_path_dt``.

    A file landed again at the same path has another ``landed_at`` and is
    pending once more. Facts keep their arrival, so a late or corrected file
    does not bring later dates with it.
    """
    finished = lake.read(PROGRESS_TABLE, PROGRESS).select("path", "landed_at").distinct()
    return docs.join(finished, ["path", "landed_at"], "left_anti").withColumn("_path_dt", bronze.path_date(F.col("path")))


def backfill(lake: Lake, docs: DataFrame, dates_per_run: int = DATES_PER_STEP, stop_after: int | None = None) -> None:
    """Load every file that is not finished, by path date in ascending order, undated ones first.

    ``dates_per_run`` bounds how many dates one set-based step loads; the files
    of each finished step are recorded, so a stop between steps resumes with
    the others. ``stop_after`` ends the run after that many steps (to pause a
    long backfill).
    """
    pending = pending_files(lake, docs.select(*schemas.BRONZE_DOCS.fieldNames()))
    dates = [r[0] for r in pending.select("_path_dt").distinct().orderBy(F.asc_nulls_first("_path_dt")).collect()]
    for step, first in enumerate(range(0, len(dates), dates_per_run)):
        if stop_after is not None and step >= stop_after:
            return
        chunk = dates[first : first + dates_per_run]
        wanted = F.col("_path_dt").isin([d for d in chunk if d])
        # The progress table grows below, so each step's files are settled first.
        part = pending.where(wanted | F.col("_path_dt").isNull() if None in chunk else wanted).select("path", "landed_at", "_path_dt").checkpoint()
        load_tolerant(lake, docs.join(part.select("path", "landed_at"), ["path", "landed_at"], "left_semi"))
        finished = part.select("path", "landed_at", F.col("_path_dt").alias("path_dt")).distinct()
        lake.append(finished.withColumn("finished_at", F.current_timestamp()), PROGRESS_TABLE)


# ------------------------------------------------------------------- queries


def bronze_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Every bronze file classified as ok, empty, not_list or not_object."""
    return bronze.validate(sources.bronze_docs(spark, tables))


def bronze_read(spark: SparkSession, tables: str) -> DataFrame:
    """One row per order of every well-formed bronze file."""
    return bronze.read_orders(sources.bronze_docs(spark, tables))


def bronze_date_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Loadable bronze files whose envelope date differs from their date folder."""
    checkpoint_dir(spark)
    files = bronze.classified(sources.bronze_docs(spark, tables))
    # One row per file, materialised so that the filters below do not re-parse the bodies.
    rows = files.select(
        "path",
        "status",
        bronze.path_date(F.col("path")).alias("path_dt"),
        V.text(V.field(F.col("v"), "date")).alias("envelope_date"),
    ).checkpoint()
    rows = rows.where(F.col("status").isin(bronze.OK, bronze.EMPTY)).drop("status")
    return rows.where(
        F.col("envelope_date").isNull() | (F.col("envelope_date") != F.date_format("path_dt", "yyyy-MM-dd"))
        | F.col("path_dt").isNull()
    )


def orders_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Every bronze order cast to the fact columns, with its load error."""
    return bronze.typed(bronze.unnested(sources.bronze_docs(spark, tables))).select(*bronze.typed_columns())



def fact_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Loadable bronze orders upserted into an empty fact table."""
    lake = Lake(spark, scratch_lake(spark, "fact-upsert"))
    orders = bronze.typed(bronze.unnested(sources.bronze_docs(spark, tables))).drop("order").checkpoint()
    upsert_facts(lake, orders.where(F.col("error").isNull()))
    return lake.read(FACT_TABLE, schemas.FACT_ORDERS)


def _dimension_query(spark: SparkSession, tables: str, table: str) -> DataFrame:
    spec = DIMENSION_BY_TABLE[table]
    lake = Lake(spark, scratch_lake(spark, table))
    orders = prepared_orders(sources.bronze_docs(spark, tables))
    stored = lake.read(spec.table, spec.schema)
    lake.append(dimensions.insert_unseen(stored, dimension_rows(orders, spec), spec.key), spec.table)
    return lake.read(spec.table, spec.schema)


def dim_seller(spark: SparkSession, tables: str) -> DataFrame:
    """Seller dimension from bronze orders: first arrival per seller, absent attributes 'unknown'."""
    return _dimension_query(spark, tables, "dim_seller")


def dim_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Customer dimension from bronze orders: first arrival per customer."""
    return _dimension_query(spark, tables, "dim_customer")


def dim_product(spark: SparkSession, tables: str) -> DataFrame:
    """Product dimension from bronze orders: first arrival per product, price 0."""
    return _dimension_query(spark, tables, "dim_product")


def warehouse_build_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The strict daily load of the earliest bronze date into empty tables.

    Returns the fact table after the run. When a check refuses the run the
    error is logged and the table is returned as the failed run left it.
    """
    docs = sources.bronze_docs(spark, tables)
    ds = docs.agg(F.min(bronze.path_date(F.col("path")))).collect()[0][0]
    lake = Lake(spark, scratch_lake(spark, "warehouse-daily"))
    try:
        build_daily(lake, docs, ds)
    except (quality.DataQualityError, bronze.BronzeError) as err:
        log.warning("daily warehouse load of %s refused: %s", ds, err)
    return lake.read(FACT_TABLE, schemas.FACT_ORDERS)


def warehouse_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Every bronze file loaded into the star schema, bad files and orders set aside."""
    lake = Lake(spark, scratch_lake(spark, "warehouse-backfill"))
    backfill(lake, sources.bronze_docs(spark, tables))
    return lake.read(FACT_TABLE, schemas.FACT_ORDERS)


# ------------------------------------------------------ reference SQL (DuckDB)

# Files with their parsed body and status.
FILES_CTE = """
parsed AS (
  SELECT path, landed_at, try_cast(body AS JSON) AS j,
         try_cast(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS path_dt
  FROM bronze_docs),
files AS (
  SELECT *,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN (j -> 'orders') IS NOT NULL AND json_type(j -> 'orders') <> 'ARRAY' THEN 'not_list'
         WHEN (j -> 'orders') IS NULL OR json_array_length(j -> 'orders') = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM parsed)"""

# Orders of ok files, cast to fact columns with their error.
TYPED_CTE = FILES_CTE + """,
elems AS (
  SELECT f.path, f.path_dt, f.landed_at, i::INT AS position, (f.j -> 'orders') -> i::INT AS e
  FROM files f, range(json_array_length(f.j -> 'orders')::BIGINT) r(i)
  WHERE f.status = 'ok'),
cast_orders AS (
  SELECT path, path_dt, landed_at, position, e,
    CASE WHEN json_type(e -> 'order_id') = 'VARCHAR' THEN e ->> 'order_id' END AS order_id,
    CASE WHEN json_type(e -> 'seller_id') = 'VARCHAR' THEN e ->> 'seller_id' END AS seller_id,
    CASE WHEN json_type(e -> 'customer_id') = 'VARCHAR' THEN e ->> 'customer_id' END AS customer_id,
    CASE WHEN json_type(e -> 'product_id') = 'VARCHAR' THEN e ->> 'product_id' END AS product_id,
    CASE WHEN json_type(e -> 'dt') = 'VARCHAR' AND regexp_full_match(e ->> 'dt', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(e ->> 'dt' AS DATE) END AS dt,
    CASE WHEN json_type(e -> 'quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(e -> 'quantity') = 'VARCHAR'
               AND regexp_full_match(e ->> 'quantity', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN try_cast(try_cast(e ->> 'quantity' AS DECIMAL(38,0)) AS INT) END AS quantity,
    CASE WHEN json_type(e -> 'total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(e -> 'total_amount') = 'VARCHAR'
               AND regexp_full_match(e ->> 'total_amount', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN try_cast(e ->> 'total_amount' AS DECIMAL(18,2)) END AS total_amount,
    CASE WHEN json_type(e -> 'status') = 'VARCHAR' THEN e ->> 'status' END AS status
  FROM elems),
typed AS (
  SELECT *,
    CASE WHEN (e -> 'order_id') IS NULL OR json_type(e -> 'order_id') = 'NULL' THEN 'missing_order_id'
         WHEN (e -> 'dt') IS NULL OR json_type(e -> 'dt') = 'NULL' THEN 'missing_dt'
         WHEN (json_type(e -> 'dt') <> 'NULL' AND dt IS NULL)
           OR (json_type(e -> 'quantity') <> 'NULL' AND quantity IS NULL)
           OR (json_type(e -> 'total_amount') <> 'NULL' AND total_amount IS NULL)
           OR (json_type(e -> 'seller_id') NOT IN ('NULL', 'VARCHAR'))
           OR (json_type(e -> 'customer_id') NOT IN ('NULL', 'VARCHAR'))
           OR (json_type(e -> 'product_id') NOT IN ('NULL', 'VARCHAR'))
           OR (json_type(e -> 'status') NOT IN ('NULL', 'VARCHAR'))
         THEN 'bad_value' END AS error
  FROM cast_orders)"""

BRONZE_VALIDATE_SQL = f"""WITH {FILES_CTE}
SELECT path, status,
       CASE status WHEN 'ok' THEN json_array_length(j -> 'orders')::INT WHEN 'empty' THEN 0 END AS n_orders
FROM files"""

BRONZE_DATE_MISMATCH_SQL = f"""WITH {FILES_CTE},
dated AS (
  SELECT path, path_dt,
         CASE WHEN json_type(j -> 'date') = 'VARCHAR' THEN j ->> 'date' END AS envelope_date
  FROM files WHERE status IN ('ok', 'empty'))
SELECT * FROM dated
WHERE envelope_date IS NULL OR path_dt IS NULL OR envelope_date <> strftime(path_dt, '%Y-%m-%d')"""

ORDERS_TYPED_SQL = f"""WITH {TYPED_CTE}
SELECT path, position, order_id, seller_id, customer_id, product_id, dt, quantity, total_amount, status, error
FROM typed"""

FACT_UPSERT_SQL = f"""WITH {TYPED_CTE}
SELECT order_id, seller_id, customer_id, product_id, dt, quantity, total_amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, dt
                               ORDER BY path_dt DESC, landed_at DESC, path DESC, position DESC) AS rn
  FROM typed WHERE error IS NULL)
WHERE rn = 1"""


def _dimension_sql(key: str, first: str, second: str, columns: str, constant: str) -> str:
    """First arriving order per id; absent attributes become 'unknown', JSON null stays NULL."""
    attr = (
        "CASE WHEN (e -> '{k}') IS NULL THEN 'unknown' WHEN json_type(e -> '{k}') = 'NULL' THEN NULL "
        "ELSE e ->> '{k}' END"
    )
    return f"""WITH {TYPED_CTE},
ranked AS (
  SELECT {key}, {attr.format(k=first)} AS a1, {attr.format(k=second)} AS a2,
         row_number() OVER (PARTITION BY {key} ORDER BY path_dt, landed_at, path, position) AS rn
  FROM typed WHERE {key} IS NOT NULL)
SELECT {key}, a1 AS {columns.split(',')[0]}, a2 AS {columns.split(',')[1]}, {constant}
FROM ranked WHERE rn = 1"""


DIM_SELLER_SQL = _dimension_sql("seller_id", "seller_name", "seller_country", "name,country", "NULL::DATE AS joined_date")
DIM_CUSTOMER_SQL = _dimension_sql("customer_id", "customer_email", "customer_city", "email,city", "NULL::DATE AS signup_date")
DIM_PRODUCT_SQL = _dimension_sql("product_id", "product_name", "product_category", "name,category", "0::DECIMAL(18,2) AS base_price")

WAREHOUSE_BACKFILL_SQL = f"""WITH {TYPED_CTE}
SELECT order_id, seller_id, customer_id, product_id, dt, quantity, total_amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, dt
                               ORDER BY path_dt DESC, landed_at DESC, path DESC, position DESC) AS rn
  FROM typed
  WHERE error IS NULL AND seller_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND path_dt IS NOT NULL)
WHERE rn = 1"""
