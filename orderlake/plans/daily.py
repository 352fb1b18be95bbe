"""Days of the order platform: ingest, warehouse load, KPIs and anomalies, in order.

The four daily jobs normally run one after the other for a batch date: the
fetched orders are landed as bronze envelopes and raw rows, the landed
envelopes of that date are loaded into the star schema, and the KPI and
anomaly tables are refreshed for that date from the warehouse's facts.
:func:`run_day` chains them on one lake. Each stage replaces only what the
date touches, so rerunning a day leaves the same tables. :func:`run_dates`
does the same for many dates at once.
"""

from __future__ import annotations

import datetime as dt_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import envelopes
from orderlake.plans import analytics, ingest, warehouse
from orderlake.plans.facts import FACT_TABLE
from orderlake.plans.lake import Lake
from orderlake.session import checkpoint_dir, scratch_lake
from orderlake.sources import bronze
from orderlake.sources import tables as sources


def landed_docs(lake: Lake, ds: dt_.date) -> DataFrame:
    """The bronze files landed for ``ds``, in the shape of bronze documents."""
    return ingest.read_landed(lake.spark, f"{lake.path(ingest.BRONZE_ZONE)}/dt={ds.isoformat()}")


def run_day(lake: Lake, feed: DataFrame, ds: dt_.date, strict: bool = True) -> None:
    """Run the four daily jobs for batch date ``ds``.

    ``strict`` loads the warehouse as the strict daily load does: an invalid
    file, a missing dimension key or an uncastable order raises and stops
    the day before the analytics stages. Otherwise bad files and orders are
    set aside in the quarantine tables and the rest loads.
    """
    ingest.ingest_daily(lake, feed, ds)
    docs = landed_docs(lake, ds)
    if strict:
        warehouse.build_daily(lake, docs, ds)
    else:
        warehouse.load_tolerant(lake, docs.where(bronze.path_date(F.col("path")) == F.lit(ds)))
    facts = lake.read(FACT_TABLE, schemas.FACT_ORDERS)
    analytics.run_kpis_daily(lake, facts, ds)
    analytics.run_anomalies_daily(lake, facts, ds)


def run_dates(lake: Lake, feed: DataFrame, first: dt_.date | None = None, last: dt_.date | None = None) -> None:
    """Run the four jobs for all batch dates from ``first`` to ``last`` (by default every one), each job once.

    Bad files and orders are set aside, and an order that several dates bring
    keeps the values of the latest date. The KPI and anomaly tables are then
    made anew from all facts, so that every date has its whole history.
    """
    day = F.col("batch_date")
    wanted = feed.where((day >= F.lit(first) if first else F.lit(True)) & (day <= F.lit(last) if last else F.lit(True)))
    checkpoint_dir(lake.spark)
    fetches = envelopes.latest_fetches(wanted.where(day.isNotNull())).checkpoint()
    if fetches.isEmpty():
        return
    ingest.land_envelopes(lake, fetches)
    lake.replace_partitions(envelopes.raw_rows(fetches), ingest.RAW_TABLE, ["dt"])
    docs = ingest.read_landed(lake.spark, lake.path(ingest.BRONZE_ZONE))
    path_dt = bronze.path_date(F.col("path"))
    dates = fetches.agg(F.min("batch_date"), F.max("batch_date")).first()
    warehouse.load_tolerant(lake, docs.where(path_dt.between(F.lit(dates[0]), F.lit(dates[1]))))
    facts = lake.read(FACT_TABLE, schemas.FACT_ORDERS)
    analytics.build_kpis(lake, facts)
    analytics.build_anomalies(lake, facts)


# ------------------------------------------------------------------- queries


def daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """The daily jobs over every batch date of the feed, tolerating bad orders; returns the KPI table."""
    lake = Lake(spark, scratch_lake(spark, "daily-run"))
    run_dates(lake, sources.order_feed(spark, tables))
    return lake.read(analytics.KPI_TABLE, schemas.SELLER_REVENUE_DAILY)
