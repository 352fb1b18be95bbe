"""Declared schemas of the input tables and of the lake tables.

Every read goes through one of these so that a file with a drifted or
inferred type fails loudly instead of silently changing results.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
REVENUE = T.DecimalType(28, 2)

ORDER_FEED = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("seller_country", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("base_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_city", T.StringType()),
    ]
)

# The 15 keys of one order as the source API sends it, in payload order.
ORDER_KEYS = [
    "order_id",
    "seller_id",
    "customer_id",
    "product_id",
    "seller_name",
    "seller_country",
    "product_name",
    "product_category",
    "base_price",
    "quantity",
    "total_amount",
    "status",
    "dt",
    "customer_email",
    "customer_city",
]

BRONZE_DOCS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SELLER_CATALOG = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", MONEY),
    ]
)

ANOMALIES = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", MONEY),
        T.StructField("status", T.StringType()),
    ]
)
FACT_COLUMNS = FACT_ORDERS.fieldNames()
FACT_KEY = ["order_id", "dt"]
# Columns a later delivery of the same (order_id, dt) overwrites.
FACT_VALUES = ["seller_id", "customer_id", "product_id", "quantity", "total_amount", "status"]

SELLER_REVENUE_DAILY = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("revenue", REVENUE),
        T.StructField("avg_7d", T.DoubleType()),
        T.StructField("drop_flag", T.BooleanType()),
    ]
)

DIM_SELLER = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("joined_date", T.DateType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", MONEY),
    ]
)

PRODUCT_HISTORY = T.StructType(
    [
        *PRODUCT_CATALOG.fields,
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("dt", T.DateType()),
    ]
)


def with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """A copy of ``schema`` with extra fields appended."""
    return T.StructType(list(schema.fields) + list(fields))
