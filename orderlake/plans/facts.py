"""Order facts from the delivered feed: merge job, slices and quarantine.

The merge is set-based: per ``(order_id, dt)`` the last delivery in arrival
order wins (one aggregation over stored and new rows, partial before the
shuffle), and only the dates that a batch touches are read and rewritten. Rows that cannot become facts go to a quarantine table.
"""

from __future__ import annotations

import datetime as dt_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.operators import merge, quality
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import tables as sources

FACT_TABLE = "fact_orders"
QUARANTINE_TABLE = "feed_quarantine"

# What orders the deliveries of a fact: for bronze files the date folder, landing time, file and array
# position; for the feed the fetch time and line.
ARRIVAL = ["path_dt", "landed_at", "path", "position"]
STORED_FACTS = schemas.with_fields(
    schemas.FACT_ORDERS,
    T.StructField("path_dt", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("position", T.IntegerType()),
)

QUARANTINE = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)


def batch_dates(batch: DataFrame) -> list[dt_.date]:
    """The distinct dates of a batch; bounded by the calendar, so safe to bring to the driver."""
    return [r[0] for r in batch.select("dt").distinct().collect()]


def stored_of_dates(lake: Lake, table: str, schema: T.StructType, dates: list[dt_.date]) -> DataFrame:
    """Stored rows of ``dates`` only: a partition filter, so no other date folder is read."""
    return lake.read(table, schema).where(F.col("dt").isin(dates))


def upsert_facts(lake: Lake, rows: DataFrame, table: str = FACT_TABLE) -> None:
    """Upsert orders into the stored facts: per ``(order_id, dt)`` the last arrival wins every column.

    ``rows`` have the fact columns and ARRIVAL, in any order and number per key.
    Stored facts keep the arrival of the order that won, so files can be loaded
    in any order, and loading one again changes nothing. Stored and new rows go
    through one keyed aggregation, and only the dates of new rows are read and
    rewritten. A NULL key refuses the write; a repeated one can't come out.
    """
    # Two small columns: the dates are bounded by the calendar.
    by_date = rows.groupBy("dt").agg(F.count_if(F.col("order_id").isNull() | F.col("dt").isNull()).alias("broken")).collect()
    if any(r["broken"] for r in by_date):
        quality.check_null_keys(rows, table, schemas.FACT_KEY)
    stored = stored_of_dates(lake, table, STORED_FACTS, [r["dt"] for r in by_date])
    both = stored.unionByName(rows.select(*STORED_FACTS.fieldNames()))
    merged = merge.latest_per_key(both, schemas.FACT_KEY, ARRIVAL, [*schemas.FACT_VALUES, *ARRIVAL])
    # The old folders are replaced when all new files are written, so they can be read until then.
    lake.replace_partitions(merged.select(*STORED_FACTS.fieldNames()), table, ["dt"])


def merge_quarantine(lake: Lake, rows: DataFrame) -> None:
    """Add quarantined feed rows, keyed by delivery position; reloading a batch changes nothing.

    The table is partitioned by batch date and only the batch dates of the
    new rows are rewritten.
    """
    rows = rows.checkpoint()
    days = [r[0] for r in rows.select("batch_date").distinct().collect()]
    touched = lake.read(QUARANTINE_TABLE, QUARANTINE).where(F.col("batch_date").isin(days))
    merged = merge.delivered(touched.unionByName(rows.select(*QUARANTINE.fieldNames())))
    lake.replace_partitions(merged.checkpoint(), QUARANTINE_TABLE, ["batch_date"])


def arriving_facts(feed: DataFrame) -> DataFrame:
    """Delivered orders that can become facts, with their arrival."""
    arrival = [F.lit(None).cast("date").alias("path_dt"), F.col("fetched_at").alias("landed_at")]
    arrival += [F.lit(None).cast("string").alias("path"), F.col("line_no").alias("position")]
    return merge.fact_rows(feed).select(*schemas.FACT_COLUMNS, *arrival)


def load_feed(lake: Lake, feed: DataFrame) -> None:
    """Merge a delivered feed batch into the lake's fact table.

    Rows with a NULL key go to the quarantine table; the rest merge on
    ``(order_id, dt)``. Loading the same batch again changes neither table.
    """
    merge_quarantine(lake, merge.feed_quarantine(feed))
    upsert_facts(lake, arriving_facts(feed))


def day_slice(facts: DataFrame, ds: dt_.date, days_before: int = 7) -> DataFrame:
    """Facts of ``ds`` and of the ``days_before`` days before it; all statuses, NULL sellers included."""
    start = ds - dt_.timedelta(days=days_before)
    return facts.where(F.col("dt").between(F.lit(start), F.lit(ds)))


def feed_facts(spark: SparkSession, tables: str, *values: str) -> DataFrame:
    """The fact table of the whole delivered feed, as a lazy plan; with ``values``, only those besides the key."""
    return merge.facts_from_feed(sources.order_feed(spark, tables), values=values or schemas.FACT_VALUES)


# ---------------------------------------------------------------- queries


def feed_to_fact_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the whole order feed into an empty fact table and return the stored facts."""
    lake = Lake(spark, scratch_lake(spark, "facts"))
    load_feed(lake, sources.order_feed(spark, tables))
    return lake.read(FACT_TABLE, schemas.FACT_ORDERS)


def day_slice_query(spark: SparkSession, tables: str, ds: dt_.date = dt_.date(2026, 6, 1)) -> DataFrame:
    """Facts of 2026-06-01 and the seven days before: the input of that day's analytics runs.

    The date filter is on a grouping key of the merge, so Catalyst pushes it
    through the aggregation into the Parquet scan of the feed.
    """
    return day_slice(feed_facts(spark, tables), ds)


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Feed rows that cannot load, written to the quarantine table and read back."""
    lake = Lake(spark, scratch_lake(spark, "quarantine"))
    merge_quarantine(lake, merge.feed_quarantine(sources.order_feed(spark, tables)))
    return lake.read(QUARANTINE_TABLE, QUARANTINE)


# ------------------------------------------------------ reference SQL (DuckDB)

# Facts of the feed: per (order_id, dt) the row latest in (fetched_at, line_no).
FACTS_CTE = """
facts AS (
  SELECT order_id, seller_id, customer_id, product_id, dt, quantity, total_amount, status
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, dt ORDER BY fetched_at DESC, line_no DESC) AS rn
    FROM order_feed
    WHERE order_id IS NOT NULL AND dt IS NOT NULL
  ) ranked
  WHERE rn = 1
)"""

FACT_ORDERS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"

DAY_SLICE_SQL = f"""WITH {FACTS_CTE}
SELECT * FROM facts WHERE dt BETWEEN DATE '2026-06-01' - INTERVAL 7 DAY AND DATE '2026-06-01'"""

FEED_QUARANTINE_SQL = """
SELECT DISTINCT ON (fetched_at, line_no) fetched_at, line_no, batch_date, order_id, dt,
  CASE WHEN order_id IS NULL THEN 'null_order_id'
       WHEN dt IS NULL THEN 'null_dt'
       WHEN seller_id IS NULL THEN 'null_seller_id'
       WHEN customer_id IS NULL THEN 'null_customer_id'
       ELSE 'null_product_id' END AS reason
FROM order_feed
WHERE order_id IS NULL OR dt IS NULL OR seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL
"""
