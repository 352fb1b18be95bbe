"""Reports that follow revenue and customers through time: restatements, cohorts and a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import merge
from orderlake.operators.anomalies import BASELINE_DAYS
from orderlake.operators.kpis import seller_revenue_daily
from orderlake.plans.facts import FACTS_CTE, feed_facts
from orderlake.session import checkpoint_dir
from orderlake.sources import tables as sources

#: Days that a forecast covers, which is also the length of the periods it is made from.
HORIZON = 28
#: A forecast is the mean of a seller's last periods, at most so many.
MOST_PERIODS = 6
#: How many past periods are predicted again to choose the number of periods.
TRIALS = 3


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """How each order date's figures changed with every fetch that delivered orders for it.

    Per ``(dt, fetched_at)``: the date's orders and revenue as known after that
    fetch, and how many orders it brought for the first time. Each delivery
    becomes a difference from the order's earlier amount, and the differences
    are summed per fetch before they are added up over time.
    """
    # What a fetch leaves for an order: its last line there.
    lines = merge.fact_rows(feed).groupBy(*schemas.FACT_KEY, "fetched_at").agg(F.max_by(F.struct("total_amount"), "line_no").alias("line"))
    amount = F.col("line.total_amount")
    earlier = F.lag("line").over(Window.partitionBy(*schemas.FACT_KEY).orderBy("fetched_at"))
    zero = F.lit(0).cast(schemas.MONEY)
    changes = lines.withColumn("earlier", earlier).select(
        "dt", "fetched_at", F.col("earlier").isNull().cast("long").alias("new"),
        (F.coalesce(amount, zero) - F.coalesce("earlier.total_amount", zero)).alias("amount"),
        (amount.isNotNull().cast("long") - F.col("earlier.total_amount").isNotNull().cast("long")).alias("amounts"),
    )
    by_fetch = changes.groupBy("dt", "fetched_at").agg(*[F.sum(name).alias(name) for name in ("new", "amount", "amounts")])
    so_far = Window.partitionBy("dt").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, 0)
    return by_fetch.select(
        "dt", "fetched_at", F.sum("new").over(so_far).alias("orders"), F.col("new").alias("new_orders"),
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("amount").over(so_far)).cast(schemas.REVENUE).alias("revenue"),
    )


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Customers by the month of their first order, followed over later months.

    Facts are summed per customer and month first, so a customer has at most
    one row a month after that.
    """
    month = F.trunc("dt", "month").alias("month")
    monthly = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month).agg(F.sum("total_amount").alias("revenue"))
    followed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    by_month = followed.groupBy("cohort", later).agg(F.count("*").alias("customers"), F.sum("revenue").cast(schemas.REVENUE).alias("revenue"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return by_month.select("cohort", "months_later", size.alias("cohort_size"), "customers", "revenue")


def _mean_error(periods: int) -> Column:
    """How far the mean of a seller's last ``periods`` periods was off, summed over TRIALS earlier periods."""
    misses = [F.abs(_mean(first + 1, periods) - _period(first)) for first in range(TRIALS)]
    return F.sum(sum(misses[1:], misses[0]))


def _period(n: int) -> Column:
    """Revenue of the n-th period before the origin, 0 being the last one."""
    return F.coalesce(F.try_element_at("periods", F.lit(n)), F.lit(0.0))


def _mean(first: int, periods: int) -> Column:
    total = _period(first)
    for n in range(first + 1, first + periods):
        total = total + _period(n)
    return total / periods


def revenue_forecast(facts: DataFrame) -> DataFrame:
    """Daily revenue of every seller for the next HORIZON days, and the same made HORIZON days earlier as a backtest.

    A seller's history is cut into periods of HORIZON days. The forecast for
    the next period is the mean of the last ones; how many is chosen by how
    well that would have predicted earlier periods, over all sellers. It is
    spread over the days by the weekdays' shares in the revenue of all
    sellers. Only facts up to an origin count for its forecast.
    """
    daily = facts.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "dt").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    daily = daily.checkpoint()
    last = facts.agg(F.max("dt")).first()[0]
    origins = F.array(F.date_sub(F.lit(last).cast("date"), HORIZON), F.lit(last).cast("date"))
    known = daily.select("*", F.explode(origins).alias("origin")).where(F.col("dt") <= F.col("origin"))
    age = F.datediff("origin", "dt")
    periods = (
        known.groupBy("origin", "seller_id", F.floor(age / HORIZON).cast("int").alias("period"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
        .groupBy("origin", "seller_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("period", "revenue"))).alias("periods"))
    )
    choices = range(1, MOST_PERIODS + 1)
    errors = periods.groupBy("origin").agg(*[_mean_error(n).alias(f"e{n}") for n in choices], F.max(F.array_max(F.map_keys("periods"))).alias("oldest"))
    # Means that reach back before the first full period would be too low.
    tried = [F.struct(F.when(F.col("oldest") > n + TRIALS, F.col(f"e{n}")).otherwise(float("inf")).alias("error"), F.lit(n).alias("n")) for n in choices]
    chosen = errors.select("origin", F.array_min(F.array(*tried))["n"].alias("n"))
    total = F.lit(None).cast("double")
    for n in choices:
        total = F.when(F.col("n") == n, _mean(0, n)).otherwise(total)
    expected = periods.join(chosen, "origin").select("origin", "seller_id", total.alias("total"))

    # Of the last periods, whole weeks only; weekdays that never sold more than they lost share equally with the rest.
    recent = known.where(age < HORIZON * 2).groupBy("origin", F.weekday("dt").alias("weekday")).agg(F.sum("revenue").cast("double").alias("revenue"))
    days = F.sequence(F.date_add("origin", 1), F.date_add("origin", HORIZON))
    whole = F.sum(F.greatest("revenue", F.lit(0.0))).over(Window.partitionBy("origin"))
    seven = F.count("*").over(Window.partitionBy("origin")) == 7
    share = F.when(seven & (whole > 0), F.greatest("revenue", F.lit(0.0)) / whole)
    shares = recent.select("origin", "weekday", share.alias("share"))
    forecast = expected.select("*", F.explode(days).alias("dt")).withColumn("weekday", F.weekday("dt")).join(shares, ["origin", "weekday"], "left")
    actual = F.when(F.col("origin") < F.lit(last), F.coalesce("revenue", F.lit(0)).cast(schemas.REVENUE))
    return forecast.join(daily, ["seller_id", "dt"], "left").select(
        "origin", "seller_id", "dt",
        (F.col("total") * F.coalesce("share", F.lit(1 / 7)) * 7 / HORIZON).alias("forecast"),
        actual.alias("actual"),
    )


def seller_outages(facts: DataFrame) -> DataFrame:
    """Every stretch of days without orders of a seller, with the revenue usual before it.

    A stretch lies between two dates with facts, or between a seller's last one
    and the last date of all facts; then it is ``ongoing``. ``usual_revenue`` is
    the mean of the daily revenues on the seven calendar days before it.
    """
    daily = seller_revenue_daily(facts.where(F.col("seller_id").isNotNull()))
    # The day itself belongs to the week before an outage that starts the next day.
    week = Window.partitionBy("seller_id").orderBy(F.unix_date("dt")).rangeBetween(1 - BASELINE_DAYS, 0)
    by_date = Window.partitionBy("seller_id").orderBy("dt")
    last = facts.agg(F.max("dt").alias("last")).scalar()
    sold_again = F.lead("dt").over(by_date)
    runs = daily.select(
        "seller_id", F.date_add("dt", 1).alias("first_day"), F.coalesce(F.date_sub(sold_again, 1), last).alias("last_day"),
        sold_again.isNull().alias("ongoing"), F.sum("revenue").over(week).alias("total"), F.count("revenue").over(week).alias("days_known"),
    ).where(F.col("last_day") >= F.col("first_day"))
    return runs.select(
        "seller_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "ongoing",
        F.try_divide(F.col("total").cast("double"), F.col("days_known")).alias("usual_revenue"),
    )


# ------------------------------------------------------------------- queries


def restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How late and corrected orders of the feed restated each order date."""
    return revenue_restatements(sources.order_feed(spark, tables))


def cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly customer cohorts of the feed's facts."""
    return customer_cohorts(feed_facts(spark, tables, "customer_id", "total_amount"))


def seller_revenue_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Four weeks of expected revenue per seller, with a backtest on the last four known weeks."""
    checkpoint_dir(spark)
    return revenue_forecast(feed_facts(spark, tables, "seller_id", "total_amount"))


def outages(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of days without orders, for every seller of the feed's facts."""
    return seller_outages(feed_facts(spark, tables, "seller_id", "total_amount"))


# ------------------------------------------------------ reference SQL (DuckDB)

SELLER_OUTAGES_SQL = f"""WITH {FACTS_CTE},
daily AS (SELECT seller_id, dt, sum(total_amount) AS revenue FROM facts WHERE seller_id IS NOT NULL GROUP BY seller_id, dt),
gaps AS (
  SELECT seller_id, dt + 1 AS first_day, lead(dt) OVER (PARTITION BY seller_id ORDER BY dt) AS again, (SELECT max(dt) FROM facts) AS last
  FROM daily)
SELECT seller_id, first_day, coalesce(again - 1, last) AS last_day, (coalesce(again - 1, last) - first_day + 1)::INT AS days,
       again IS NULL AS ongoing,
       (SELECT avg(revenue) FROM daily d WHERE d.seller_id = gaps.seller_id AND d.dt BETWEEN first_day - 7 AND first_day - 1) AS usual_revenue
FROM gaps WHERE coalesce(again - 1, last) >= first_day"""

# Every order as known after each fetch that touched its date.
REVENUE_RESTATEMENTS_SQL = """WITH
lines AS (
  SELECT order_id, dt, fetched_at, total_amount FROM order_feed WHERE order_id IS NOT NULL AND dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, dt, fetched_at ORDER BY line_no DESC) = 1),
held AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY order_id, dt ORDER BY fetched_at) AS replaced_at,
         row_number() OVER (PARTITION BY order_id, dt ORDER BY fetched_at) AS version FROM lines),
fetches AS (SELECT DISTINCT dt, fetched_at FROM lines)
SELECT f.dt, f.fetched_at, count(*) AS orders, count(*) FILTER (h.fetched_at = f.fetched_at AND version = 1) AS new_orders,
       sum(total_amount)::DECIMAL(28,2) AS revenue
FROM fetches f JOIN held h ON h.dt = f.dt AND h.fetched_at <= f.fetched_at AND (replaced_at IS NULL OR replaced_at > f.fetched_at)
GROUP BY f.dt, f.fetched_at"""

CUSTOMER_COHORTS_SQL = f"""WITH {FACTS_CTE},
first AS (SELECT customer_id, date_trunc('month', min(dt))::DATE AS cohort FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cohort, datediff('month', cohort, dt)::INT AS months_later,
       (SELECT count(*) FROM first s WHERE s.cohort = first.cohort) AS cohort_size,
       count(DISTINCT customer_id) AS customers, sum(total_amount)::DECIMAL(28,2) AS revenue
FROM facts JOIN first USING (customer_id) GROUP BY cohort, months_later"""
