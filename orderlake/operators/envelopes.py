"""Shaping fetched orders into payloads and bounded bronze envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import merge

# Orders per bronze envelope: bounds the size of one JSON line and of the
# list collected per envelope, whatever the size of a day.
ENVELOPE_ORDERS = 1000
JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def latest_fetches(feed: DataFrame) -> DataFrame:
    """Delivered rows of the latest fetch of every batch date (a later run replaces the day).

    The latest ``fetched_at`` per date has one row per calendar date, so it is
    broadcast whatever the size of the feed. Only rows of latest fetches are
    then shuffled to collapse their copies.
    """
    latest = feed.groupBy("batch_date").agg(F.max("fetched_at").alias("fetched_at"))
    return merge.delivered(feed.join(F.broadcast(latest), ["batch_date", "fetched_at"], "left_semi"))


def order_object() -> Column:
    """The 15 order keys as a struct, in payload order."""
    return F.struct(*[F.col(k) for k in schemas.ORDER_KEYS])


def payload() -> Column:
    """One order as a JSON object; NULLs written as JSON null, dates as ISO strings."""
    return F.to_json(order_object(), JSON_WITH_NULLS)


def raw_rows(fetch: DataFrame) -> DataFrame:
    """Raw table rows: one payload per order, stamped with the batch date."""
    return fetch.select(payload().alias("payload"), F.col("batch_date").alias("dt"))


def envelopes(fetch: DataFrame, size: int = ENVELOPE_ORDERS) -> DataFrame:
    """``(dt, offset, body)``: consecutive lines of a fetch, ``size`` at most per envelope.

    An envelope starting at line ``offset`` holds lines ``offset ..
    offset + size - 1`` in line order; bodies are
    ``{"date": ..., "offset": ..., "orders": [...]}``.
    """
    chunked = fetch.withColumn("offset", (F.floor(F.col("line_no") / size) * size).cast("bigint"))
    grouped = chunked.groupBy("batch_date", "offset").agg(
        F.sort_array(F.collect_list(F.struct("line_no", order_object().alias("o")))).alias("items")
    )
    body = F.to_json(
        F.struct(
            F.date_format("batch_date", "yyyy-MM-dd").alias("date"),
            F.col("offset").alias("offset"),
            F.transform("items", lambda item: item["o"]).alias("orders"),
        ),
        JSON_WITH_NULLS,
    )
    return grouped.select(F.col("batch_date").alias("dt"), "offset", body.alias("body"))


def envelopes_from_payloads(rows: DataFrame, size: int = ENVELOPE_ORDERS) -> DataFrame:
    """Envelopes ``(dt, offset, body)`` from ``(dt, seq, payload)`` rows of fetched responses.

    Payloads are JSON texts and are spliced into the body unchanged, so the
    landed orders keep every key exactly as the source sent it. A row with a
    NULL payload stands for a day without orders and gives an empty envelope.
    With a column ``response_id``, envelopes name the response they came from.
    """
    chunked = rows.withColumn("offset", (F.floor(F.coalesce("seq", F.lit(0)) / size) * size).cast("bigint"))
    listed = F.when(F.col("payload").isNotNull(), F.struct("seq", "payload"))
    source = ["response_id"] if "response_id" in rows.columns else []
    grouped = chunked.groupBy("dt", *source, "offset").agg(F.sort_array(F.collect_list(listed)).alias("items"))
    body = F.concat(
        F.lit('{"date": "'), F.date_format("dt", "yyyy-MM-dd"), F.lit('", "offset": '), F.col("offset").cast("string"),
        *[part for name in source for part in (F.lit(f', "{name}": '), F.col(name).cast("string"))], F.lit(', "orders": ['),
        F.array_join(F.transform("items", lambda item: item["payload"]), ", "), F.lit("]}"),
    )
    return grouped.select("dt", "offset", body.alias("body"))
