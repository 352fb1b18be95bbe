"""KPI and anomaly jobs: the seller revenue table, daily reruns and backfills.

Tables (under a :class:`~orderlake.plans.lake.Lake`):

* ``seller_revenue_daily`` - KPI rows ``(seller_id, dt, revenue, avg_7d,
  drop_flag)``, partitioned by ``dt``.
* ``anomalies`` - ``(seller_id, dt, metric, value, threshold)``, partitioned by
  ``metric`` then ``dt``, so one detector's slice of one day is one folder.

Backfills compute every date in one plan. Daily runs replace one date and
rewrite only the dates whose stored values changed.
"""

from __future__ import annotations

import datetime as dt_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import anomalies as anomaly_ops
from orderlake.operators import kpis as kpi_ops
from orderlake.operators import merge, quality
from orderlake.plans.facts import FACTS_CTE, day_slice, feed_facts
from orderlake.plans.lake import Lake
from orderlake.session import scratch_lake
from orderlake.sources import tables as sources

KPI_TABLE = "seller_revenue_daily"
ANOMALY_TABLE = "anomalies"
KPI_KEY = ["seller_id", "dt"]


# ------------------------------------------------------------------ KPI jobs


def write_kpis(lake: Lake, kpis: DataFrame) -> None:
    """Replace the whole KPI table after checking its UNIQUE key."""
    staged = kpis.checkpoint()
    quality.require_keys(staged, KPI_TABLE, KPI_KEY, primary=False)
    lake.overwrite(staged, KPI_TABLE, ["dt"])


def build_kpis(lake: Lake, facts: DataFrame) -> None:
    """Backfill: the KPI table for every date of ``facts`` in one plan."""
    write_kpis(lake, kpi_ops.kpis_backfill(kpi_ops.seller_revenue_daily(facts)))


def run_kpis_daily(lake: Lake, facts: DataFrame, ds: dt_.date) -> None:
    """Daily KPI run for ``ds``.

    Replaces the rows of ``ds`` with that day's revenue per seller (clearing
    the day when it has no facts), recomputes ``avg_7d`` of every stored row
    and ``drop_flag`` of ``ds`` only; flags of other dates stay as stored.
    Only changed rows are staged, and only ``ds`` and the dates that hold such
    rows are rewritten.
    """
    stored = lake.read(KPI_TABLE, schemas.SELLER_REVENUE_DAILY)
    day = kpi_ops.seller_revenue_daily(facts.where(F.col("dt") == F.lit(ds)))
    table = (
        stored.where(F.col("dt") != F.lit(ds))
        .withColumn("_old_avg", F.col("avg_7d"))
        .unionByName(
            day.select(
                "seller_id",
                "dt",
                "revenue",
                F.lit(None).cast("double").alias("avg_7d"),
                F.lit(None).cast("boolean").alias("drop_flag"),
                F.lit(None).cast("double").alias("_old_avg"),
            )
        )
    )
    refreshed = (
        kpi_ops.with_rolling_avg(table)
        .select(
            "seller_id",
            "dt",
            "revenue",
            kpi_ops.avg_from_parts().alias("avg_7d"),
            F.when(F.col("dt") == F.lit(ds), kpi_ops.flag_from_parts()).otherwise(F.col("drop_flag")).alias("drop_flag"),
            "_old_avg",
        )
        .where((F.col("dt") == F.lit(ds)) | ~F.col("avg_7d").eqNullSafe(F.col("_old_avg")))
        .drop("_old_avg")
        .checkpoint()
    )
    today, others = refreshed.where(F.col("dt") == F.lit(ds)), refreshed.where(F.col("dt") != F.lit(ds))
    changed_dates = [r[0] for r in others.select("dt").distinct().collect()]  # bounded by the calendar
    quality.require_keys(today, KPI_TABLE, KPI_KEY, primary=False)
    lake.replace_slice(today.select("seller_id", "revenue", "avg_7d", "drop_flag"), KPI_TABLE, {"dt": ds})
    if changed_dates:
        # The other rows of a changed date go from its old files to the new ones.
        same = stored.where(F.col("dt").isin(changed_dates)).join(others.select(*KPI_KEY), KPI_KEY, "left_anti")
        rest = same.unionByName(others)
        lake.replace_partitions(rest.select(*schemas.SELLER_REVENUE_DAILY.fieldNames()), KPI_TABLE, ["dt"])


# -------------------------------------------------------------- anomaly jobs


def load_anomaly_state(lake: Lake, rows: DataFrame) -> None:
    """Replace the anomaly table with ``rows`` (for example a stored anomaly log)."""
    lake.overwrite(rows.select(*schemas.ANOMALIES.fieldNames()), ANOMALY_TABLE, ["metric", "dt"])


def drops_for_dates(facts: DataFrame, start: dt_.date, end: dt_.date) -> DataFrame:
    """Revenue-drop rows for ``start .. end``, reading only the facts those dates need."""
    needed = facts.where(
        F.col("dt").between(F.lit(start - dt_.timedelta(days=anomaly_ops.BASELINE_DAYS)), F.lit(end))
    )
    drops = anomaly_ops.revenue_drops(kpi_ops.seller_revenue_daily(needed))
    return drops.where(F.col("dt").between(F.lit(start), F.lit(end)))


def run_anomalies_daily(lake: Lake, facts: DataFrame, ds: dt_.date) -> None:
    """Daily anomaly run: replace the ``(ds, revenue_drop)`` slice, keep every other row."""
    drops = drops_for_dates(day_slice(facts, ds), ds, ds)
    lake.replace_slice(
        drops.select("seller_id", "value", "threshold"),
        ANOMALY_TABLE,
        {"metric": anomaly_ops.METRIC, "dt": ds},
    )


def refresh_anomalies(lake: Lake, facts: DataFrame, start: dt_.date, end: dt_.date) -> None:
    """Rerun the detector for every date ``start .. end`` in one plan.

    The ``revenue_drop`` slice of the table is rewritten as one folder: stored
    rows outside the run dates are carried over, rows of run dates replaced,
    so run dates without drops end up cleared. Other metrics are not touched.
    """
    stored = lake.read(ANOMALY_TABLE, schemas.ANOMALIES).where(F.col("metric") == anomaly_ops.METRIC)
    kept = stored.where(~F.col("dt").between(F.lit(start), F.lit(end)))
    new = drops_for_dates(facts, start, end)
    slice_rows = kept.unionByName(new.select(*schemas.ANOMALIES.fieldNames()))
    staged = slice_rows.drop("metric").checkpoint()
    lake.overwrite(staged, f"{ANOMALY_TABLE}/metric={anomaly_ops.METRIC}", ["dt"])


def build_anomalies(lake: Lake, facts: DataFrame) -> None:
    """Backfill: revenue-drop rows for every seller-day, as the whole anomaly table."""
    load_anomaly_state(lake, anomaly_ops.revenue_drops(kpi_ops.seller_revenue_daily(facts)))


def disagreements(revenue_daily: DataFrame) -> DataFrame:
    """Seller-days where the 7-row flag and the 7-calendar-day detector disagree.

    Both windows partition by seller, so they run one after the other on the
    same shuffled rows, and the anomaly test is evaluated on the same row as
    the flag: no join between a KPI and an anomaly table is needed.
    """
    parts = kpi_ops.with_rolling_avg(revenue_daily)
    kpi = parts.select(
        "seller_id", "dt", "revenue",
        kpi_ops.avg_from_parts().alias("avg_7d"),
        kpi_ops.flag_from_parts().alias("drop_flag"),
    )
    both = anomaly_ops.with_trailing_parts(kpi)
    hit = F.coalesce(anomaly_ops.drop_hit(), F.lit(False))
    return (
        both.withColumn("anomaly", hit)
        .withColumn("drop_value", F.when(hit, anomaly_ops.drop_value()))
        .where(F.col("drop_flag") != F.col("anomaly"))
        .select("seller_id", "dt", "revenue", "avg_7d", "drop_flag", "anomaly", "drop_value")
    )


def reconcile(facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per date: fact revenue, KPI revenue, and whether they agree (both NULL agrees)."""
    fact_rev = facts.groupBy("dt").agg(F.sum("total_amount").cast("decimal(38,2)").alias("fact_revenue"))
    kpi_rev = kpis.groupBy("dt").agg(F.sum("revenue").cast("decimal(38,2)").alias("kpi_revenue"))
    return fact_rev.join(kpi_rev, "dt", "full").select(
        "dt", "fact_revenue", "kpi_revenue", F.col("fact_revenue").eqNullSafe(F.col("kpi_revenue")).alias("matches")
    )


# ------------------------------------------------------------------- queries

DAILY_RUN_DATE = dt_.date(2026, 6, 1)
LATE_CORRECTION_DATE = dt_.date(2026, 3, 20)
LATE_CORRECTION_CUTOFF = dt_.date(2026, 4, 1)
REFRESH_START = dt_.date(2026, 1, 1)
REFRESH_END = dt_.date(2026, 7, 1)


def seller_revenue_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per seller and order date over the fact table of the feed."""
    return kpi_ops.seller_revenue_daily(feed_facts(spark, tables, "seller_id", "total_amount"))


def trailing_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Mean daily revenue of the previous seven calendar days for every seller-day."""
    return anomaly_ops.trailing_baseline(kpi_ops.seller_revenue_daily(feed_facts(spark, tables, "seller_id", "total_amount")))


def kpis_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The KPI table for every date, written partitioned by date and read back."""
    lake = Lake(spark, scratch_lake(spark, "kpis"))
    build_kpis(lake, feed_facts(spark, tables, "seller_id", "total_amount"))
    return lake.read(KPI_TABLE, schemas.SELLER_REVENUE_DAILY)


def anomalies_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue-drop anomalies for every seller-day, written partitioned by metric and date."""
    lake = Lake(spark, scratch_lake(spark, "anomalies"))
    build_anomalies(lake, feed_facts(spark, tables, "seller_id", "total_amount"))
    return lake.read(ANOMALY_TABLE, schemas.ANOMALIES)


def detector_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Seller-days where the drop flag and the anomaly detector disagree."""
    return disagreements(kpi_ops.seller_revenue_daily(feed_facts(spark, tables, "seller_id", "total_amount")))


def seller_kpis_daily(spark: SparkSession, tables: str, ds: dt_.date = DAILY_RUN_DATE) -> DataFrame:
    """The daily KPI run for 2026-06-01 over the table backfilled up to the day before."""
    lake = Lake(spark, scratch_lake(spark, "kpis-daily"))
    facts = feed_facts(spark, tables, "seller_id", "total_amount")
    build_kpis(lake, facts.where(F.col("dt") < F.lit(ds)))
    run_kpis_daily(lake, facts, ds)
    return lake.read(KPI_TABLE, schemas.SELLER_REVENUE_DAILY)


def kpi_late_correction(spark: SparkSession, tables: str, ds: dt_.date = LATE_CORRECTION_DATE,
                        cutoff: dt_.date = LATE_CORRECTION_CUTOFF) -> DataFrame:
    """Rerun the KPI job for one past date after late deliveries arrived.

    The stored table is the backfill over deliveries before ``cutoff``; the
    facts are then rebuilt from the whole feed and only ``ds`` is rerun, so
    flags of later dates stay as stored even where their new mean moved.
    """
    lake = Lake(spark, scratch_lake(spark, "kpis-late"))
    feed = sources.order_feed(spark, tables)
    early = merge.facts_from_feed(feed.where(F.col("batch_date") < F.lit(cutoff)))
    build_kpis(lake, early)
    run_kpis_daily(lake, merge.facts_from_feed(feed), ds)
    return lake.read(KPI_TABLE, schemas.SELLER_REVENUE_DAILY)


def revenue_drop_daily(spark: SparkSession, tables: str, ds: dt_.date = DAILY_RUN_DATE) -> DataFrame:
    """The daily anomaly run for 2026-06-01 over the stored anomaly log."""
    lake = Lake(spark, scratch_lake(spark, "anomalies-daily"))
    load_anomaly_state(lake, sources.anomaly_log(spark, tables))
    run_anomalies_daily(lake, feed_facts(spark, tables, "seller_id", "total_amount"), ds)
    return lake.read(ANOMALY_TABLE, schemas.ANOMALIES)


def anomaly_replace_day_metric(spark: SparkSession, tables: str, start: dt_.date = REFRESH_START,
                               end: dt_.date = REFRESH_END) -> DataFrame:
    """Refresh the stored anomaly log's revenue-drop rows for every batch date."""
    lake = Lake(spark, scratch_lake(spark, "anomalies-refresh"))
    load_anomaly_state(lake, sources.anomaly_log(spark, tables))
    refresh_anomalies(lake, feed_facts(spark, tables, "seller_id", "total_amount"), start, end)
    return lake.read(ANOMALY_TABLE, schemas.ANOMALIES)


def kpi_fact_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per date, whether the KPI table's revenue equals the fact table's revenue."""
    facts = feed_facts(spark, tables, "seller_id", "total_amount")
    return reconcile(facts, kpi_ops.kpis_backfill(kpi_ops.seller_revenue_daily(facts)))


# ------------------------------------------------------ reference SQL (DuckDB)

DAILY_CTE = FACTS_CTE + """,
daily AS (SELECT seller_id, dt, sum(total_amount) AS revenue FROM facts GROUP BY seller_id, dt)"""

# KPI rows: 7-row frame sums and counts, then the exact flag test.
KPI_PARTS = """
framed AS (
  SELECT seller_id, dt, revenue,
         sum(revenue) OVER w AS t, count(revenue) OVER w AS n
  FROM daily
  WINDOW w AS (PARTITION BY seller_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
kpis AS (
  SELECT seller_id, dt, revenue,
         CASE WHEN seller_id IS NOT NULL AND n > 0 THEN t::DOUBLE / n END AS avg_7d,
         coalesce(seller_id IS NOT NULL AND n > 0 AND revenue * n < 0.7 * t, false) AS drop_flag
  FROM framed
)"""

# Anomalies: a range self-join over the previous seven calendar days.
DROP_PARTS = """
based AS (
  SELECT d.seller_id, d.dt, d.revenue, sum(p.revenue) AS t, count(p.revenue) AS n
  FROM daily d JOIN daily p
    ON p.seller_id = d.seller_id AND p.dt >= d.dt - 7 AND p.dt < d.dt
  WHERE d.seller_id IS NOT NULL AND d.revenue IS NOT NULL
  GROUP BY d.seller_id, d.dt, d.revenue
),
drops AS (
  SELECT seller_id, dt, 'revenue_drop' AS metric,
         (t - n * revenue)::DOUBLE / t::DOUBLE AS value, 0.3::DOUBLE AS threshold
  FROM based
  WHERE n > 0 AND t <> 0
    AND CASE WHEN t > 0 THEN t - n * revenue ELSE n * revenue - t END >= 0.30 * abs(t)
)"""

KPIS_CTE = DAILY_CTE + "," + KPI_PARTS
ANOMALIES_CTE = DAILY_CTE + "," + DROP_PARTS

SELLER_REVENUE_DAILY_SQL = f"WITH {DAILY_CTE} SELECT seller_id, dt, revenue FROM daily"

TRAILING_BASELINE_SQL = f"""WITH {DAILY_CTE}
SELECT d.seller_id, d.dt, avg(p.revenue)::DOUBLE AS baseline, count(p.revenue)::INT AS days_used
FROM daily d LEFT JOIN daily p
  ON p.seller_id = d.seller_id AND p.dt >= d.dt - 7 AND p.dt < d.dt
WHERE d.seller_id IS NOT NULL
GROUP BY d.seller_id, d.dt"""

KPIS_BACKFILL_SQL = f"WITH {KPIS_CTE} SELECT * FROM kpis"

ANOMALIES_BACKFILL_SQL = f"WITH {ANOMALIES_CTE} SELECT * FROM drops"

DETECTOR_DISAGREEMENT_SQL = f"""WITH {KPIS_CTE}, {DROP_PARTS}
SELECT k.seller_id, k.dt, k.revenue, k.avg_7d, k.drop_flag,
       d.value IS NOT NULL AS anomaly, d.value AS drop_value
FROM kpis k LEFT JOIN drops d ON d.seller_id = k.seller_id AND d.dt = k.dt
WHERE k.seller_id IS NOT NULL AND k.drop_flag <> (d.value IS NOT NULL)"""

SELLER_KPIS_DAILY_SQL = f"WITH {KPIS_CTE} SELECT * FROM kpis WHERE dt <= DATE '2026-06-01'"

REVENUE_DROP_DAILY_SQL = f"""WITH {ANOMALIES_CTE}
SELECT * FROM anomaly_log WHERE NOT (metric = 'revenue_drop' AND dt = DATE '2026-06-01')
UNION ALL
SELECT * FROM drops WHERE dt = DATE '2026-06-01'"""

ANOMALY_REPLACE_DAY_METRIC_SQL = f"""WITH {ANOMALIES_CTE}
SELECT * FROM anomaly_log
WHERE NOT (metric = 'revenue_drop' AND dt BETWEEN DATE '2026-01-01' AND DATE '2026-07-01')
UNION ALL
SELECT * FROM drops WHERE dt BETWEEN DATE '2026-01-01' AND DATE '2026-07-01'"""

KPI_FACT_RECONCILIATION_SQL = f"""WITH {KPIS_CTE},
f AS (SELECT dt, sum(total_amount) AS fact_revenue FROM facts GROUP BY dt),
k AS (SELECT dt, sum(revenue) AS kpi_revenue FROM kpis GROUP BY dt)
SELECT coalesce(f.dt, k.dt) AS dt, f.fact_revenue, k.kpi_revenue,
       f.fact_revenue IS NOT DISTINCT FROM k.kpi_revenue AS matches
FROM f FULL JOIN k ON f.dt = k.dt"""

# The late correction: KPI rows backfilled from deliveries before the cutoff,
# then 2026-03-20 rerun over facts of the whole feed.
KPI_LATE_CORRECTION_SQL = """WITH
early_facts AS (
  SELECT order_id, seller_id, dt, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, dt ORDER BY fetched_at DESC, line_no DESC) AS rn
    FROM order_feed WHERE order_id IS NOT NULL AND dt IS NOT NULL AND batch_date < DATE '2026-04-01')
  WHERE rn = 1),
facts AS (
  SELECT order_id, seller_id, dt, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, dt ORDER BY fetched_at DESC, line_no DESC) AS rn
    FROM order_feed WHERE order_id IS NOT NULL AND dt IS NOT NULL)
  WHERE rn = 1),
early_daily AS (SELECT seller_id, dt, sum(total_amount) AS revenue FROM early_facts GROUP BY seller_id, dt),
early_framed AS (
  SELECT seller_id, dt, revenue, sum(revenue) OVER w AS t, count(revenue) OVER w AS n
  FROM early_daily
  WINDOW w AS (PARTITION BY seller_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
stored AS (
  SELECT seller_id, dt, revenue,
         coalesce(seller_id IS NOT NULL AND n > 0 AND revenue * n < 0.7 * t, false) AS drop_flag
  FROM early_framed),
tbl AS (
  SELECT seller_id, dt, revenue, drop_flag FROM stored WHERE dt <> DATE '2026-03-20'
  UNION ALL
  SELECT seller_id, dt, sum(total_amount), NULL FROM facts WHERE dt = DATE '2026-03-20' GROUP BY seller_id, dt),
framed AS (
  SELECT *, sum(revenue) OVER w AS t, count(revenue) OVER w AS n
  FROM tbl
  WINDOW w AS (PARTITION BY seller_id ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT seller_id, dt, revenue,
       CASE WHEN seller_id IS NOT NULL AND n > 0 THEN t::DOUBLE / n END AS avg_7d,
       CASE WHEN dt = DATE '2026-03-20'
            THEN coalesce(seller_id IS NOT NULL AND n > 0 AND revenue * n < 0.7 * t, false)
            ELSE drop_flag END AS drop_flag
FROM framed"""
