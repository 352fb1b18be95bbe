"""The bronze zone: landed JSON envelopes ``{"date", "offset", "orders": [...]}``.

Files are classified before anything loads, then unnested to one row per
order with its file and array position, then cast to the fact columns. All of
it is column expressions over variants, evaluated per file in parallel; a
file is never read through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import variants as V

OK, EMPTY, NOT_LIST, NOT_OBJECT = "ok", "empty", "not_list", "not_object"
INVALID = (NOT_OBJECT, NOT_LIST)
# The partition date of a bronze path: ``.../dt=YYYY-MM-DD/...``.
PATH_DATE = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
# JSON insignificant whitespace, then the opening brace of an object.
JSON_OBJECT_START = r"^[ \t\n\r]*[{]"


def path_date(path: Column) -> Column:
    return F.regexp_extract(path, PATH_DATE, 1).try_cast("date")


def parsed(docs: DataFrame) -> DataFrame:
    """Add ``v``: the body parsed to a variant (NULL when it is not one JSON value).

    The parser stops after the first value, so the body is read as the first
    of two array elements: text after the value then makes the array invalid.
    The second element is a hash of the body, which no body can hold of itself
    to end the array early.
    Of a repeated key the last value counts, which is a setting of the session.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    seal = F.sha2("body", 256)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), seal, F.lit('"]'))), "$", "array<variant>")
    return docs.withColumn("v", F.when((F.size(pair) == 2) & (F.try_variant_get(pair[1], "$", "string") == seal), pair[0]))


def _orders_array(v: Column) -> Column:
    return F.try_variant_get(v, "$.orders", "array<variant>")


def classified(docs: DataFrame) -> DataFrame:
    """Add ``status``, ``n_orders`` and ``_orders`` (the orders array) to parsed documents.

    ``not_object`` for bad JSON or a non-object top level; ``not_list`` when
    ``orders`` is present but not an array (JSON null included); ``empty``
    when it is absent or an empty array; otherwise ``ok``. The array is
    extracted once and reused by the status and by :func:`unnested`.
    """
    v = F.col("v")
    # A valid JSON text is an object exactly when its first non-blank character is '{'.
    is_object = v.isNotNull() & F.col("body").rlike(JSON_OBJECT_START)
    with_array = parsed(docs).withColumn("_orders", _orders_array(v))
    orders_raw = V.field(v, "orders")
    arr = F.col("_orders")
    status = (
        F.when(~is_object, F.lit(NOT_OBJECT))
        .when(orders_raw.isNotNull() & arr.isNull(), F.lit(NOT_LIST))
        .when(orders_raw.isNull() | (F.size(arr) == 0), F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    with_status = with_array.withColumn("status", status)
    n_orders = F.when(F.col("status") == OK, F.size(arr)).when(F.col("status") == EMPTY, F.lit(0))
    return with_status.withColumn("n_orders", n_orders.cast("int"))


def validate(docs: DataFrame) -> DataFrame:
    """``(path, status, n_orders)`` for every file."""
    return classified(docs).select("path", "status", "n_orders")


class BronzeError(ValueError):
    """A bronze file of a strict load is invalid, or the date has no file."""


def require_valid(docs: DataFrame) -> None:
    """Raise when any file is invalid (naming up to five), or when there is no file at all."""
    # Materialised so that the status filter does not re-parse each body per branch.
    report = classified(docs).select("path", "status").checkpoint()
    bad = report.where(F.col("status").isin(*INVALID)).select("path", "status").orderBy("path").limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['path']} ({r['status']})" for r in bad)
        raise BronzeError(f"invalid bronze files: {shown}")
    if report.limit(1).count() == 0:
        raise BronzeError("no bronze file for the requested date")


def unnested(docs: DataFrame) -> DataFrame:
    """One row per order of every ``ok`` file.

    Columns: ``path``, ``path_dt``, ``landed_at``, ``offset`` (0 when absent),
    ``position`` (0-based index in the array) and ``order`` (the element as a
    variant). Files of other statuses give no rows.
    """
    return unnested_from(classified(docs))


def unnested_from(files: DataFrame) -> DataFrame:
    """:func:`unnested` over already classified documents.

    Only ``ok`` files have their array exploded; the others explode a NULL
    array and give no rows. There is deliberately no filter on the status: the
    optimizer would push it below the parse and evaluate the parse once per
    branch of the status test.
    """
    ok_orders = F.when(F.col("status") == OK, F.col("_orders"))
    return files.select(
        "path",
        path_date(F.col("path")).alias("path_dt"),
        "landed_at",
        F.coalesce(F.try_variant_get(F.col("v"), "$.offset", "bigint"), F.lit(0)).alias("offset"),
        F.posexplode(ok_orders).alias("position", "order"),
    )


def read_orders(docs: DataFrame) -> DataFrame:
    """:func:`unnested` with each order as JSON text (``order_json``)."""
    return unnested(docs).select(
        "path", "path_dt", "landed_at", "offset", "position", F.to_json("order").alias("order_json")
    )


# Arrival order of bronze orders: path date, landing time, path, array position.
ARRIVAL = ("path_dt", "landed_at", "path", "position")

TEXT_FIELDS = ["order_id", "seller_id", "customer_id", "product_id", "status"]


def missing(raw: Column) -> Column:
    """Whether an order's field is absent or null; a value of another type is not missing."""
    return raw.isNull() | V.is_json_null(raw)


def typed(orders: DataFrame) -> DataFrame:
    """Cast unnested orders to the fact columns and mark the ones that cannot load.

    Text fields take the JSON string as is; ``dt`` an ISO date string;
    ``quantity`` rounds half away from zero to an integer (2.6 gives 3);
    ``total_amount`` rounds half away from zero to cents from its decimal text
    (1.005 gives 1.01), a plain decimal string counting as that number. A
    value that does not cast becomes NULL and the order's ``error`` is
    ``bad_value``, after ``missing_order_id`` and ``missing_dt``.

    Each field is extracted once into its own column before the casts, so
    the casts do not look the field up again.
    """
    o = F.col("order")
    keys = TEXT_FIELDS + ["dt", "quantity", "total_amount"]
    extracted = orders.select("*", *[V.field(o, k).alias(f"_raw_{k}") for k in keys])
    raw = {k: F.col(f"_raw_{k}") for k in keys}
    quantity = V.decimal(raw["quantity"], 0).try_cast("int")
    amount = V.decimal(raw["total_amount"], 2, precision=18)
    dt = V.iso_date(raw["dt"])
    cast = extracted.select(
        "*",
        *[V.text(raw[k]).alias(f"_{k}") for k in TEXT_FIELDS],
        dt.alias("_dt"),
        quantity.alias("_quantity"),
        amount.alias("_total_amount"),
    )
    bad = (
        V.failed(raw["dt"], F.col("_dt"))
        | V.failed(raw["quantity"], F.col("_quantity"))
        | V.failed(raw["total_amount"], F.col("_total_amount"))
    )
    for k in TEXT_FIELDS:
        bad = bad | V.text_failed(raw[k])
    error = (
        F.when(missing(raw["order_id"]), F.lit("missing_order_id"))
        .when(missing(raw["dt"]), F.lit("missing_dt"))
        .when(bad, F.lit("bad_value"))
    )
    return cast.select(
        *orders.columns,
        *[F.col(f"_{k}").alias(k) for k in schemas.FACT_COLUMNS],
        error.alias("error"),
    )


def typed_columns() -> list[str]:
    return ["path", "position", *schemas.FACT_COLUMNS, "error"]
