"""Demand forecast per product and location.

Monthly gross demand (counted lines, at the order's location) is smoothed
exponentially and the smoothed level is the forecast for each of the next
``horizon`` months. Most products sell at a location only now and then, so the
smoothing starts with the first month of the whole history, not with a pair's
first sale, which would count for far more than one month. It has a closed form,

    level = sum_m a (1-a)^(L-m) y_m  +  y_first (1-a)^(L-first+1),

where L is the last month of the history and months without demand contribute
zero, so the level is a plain grouped aggregate over the observed months:
no recursion, no per-pair Python, and hot products are combined map-side.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.plans.demand import counted_lines, sales_tables
from stockmart.session import work_folder
from stockmart.sources.sinks import written

ALPHA = 0.2
HORIZON = 3
# First of the months that a backtest forecasts.
TEST_MONTH = "2025-10-01"


def monthly_pair_demand(lines: DataFrame, orders: DataFrame) -> DataFrame:
    c = counted_lines(lines, orders)
    return c.groupBy("product_id", "location_id", fn.month_start(F.col("order_ts")).alias("month")).agg(
        F.sum("qty_ordered").alias("demand"), F.sum("qty_ordered").cast("double").alias("qty")
    )


def _kept_monthly(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly demand in a work table, so that lines and orders are joined once however often it is read."""
    return written(monthly_pair_demand(lines, orders), f"{work_folder(lines.sparkSession, 'monthly')}/demand")


def demand_forecast(
    lines: DataFrame,
    orders: DataFrame,
    alpha: float = ALPHA,
    horizon: int = HORIZON,
    last_month: str | None = None,
) -> DataFrame:
    """Forecast rows: product, location, forecast month, quantity, history length."""
    return smoothed(_kept_monthly(lines, orders), last_month, alpha, horizon)


def smoothed(monthly: DataFrame, last_month: str | None = None, alpha: float = ALPHA, horizon: int = HORIZON) -> DataFrame:
    """The forecast from monthly demand (product, location, month, qty) up to ``last_month``, by default its latest."""
    first, latest = monthly.agg(F.min("month"), F.max("month")).first()
    start, last = (F.lit(day).cast("date") for day in (first, last_month or latest))
    age = F.months_between(last, F.col("month")).cast("int")
    decay = F.lit(1.0 - alpha)
    # The demand of the history's first month also stands for all that was before it.
    weight = F.lit(alpha) * F.pow(decay, age) + F.when(F.col("month") == start, F.pow(decay, age + 1)).otherwise(0.0)
    level = monthly.where(F.col("month") <= last).groupBy("product_id", "location_id").agg(
        F.sum(weight * F.col("qty")).alias("forecast_qty"),
        (F.max(age) + 1).alias("history_months"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("__h")
    return level.select("*", steps).select(
        "product_id",
        "location_id",
        F.add_months(last, F.col("__h")).alias("forecast_month"),
        "forecast_qty",
        F.col("history_months").cast("int"),
        F.lit("ses").alias("method"),
    )


def run_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = sales_tables(spark, folder)
    return demand_forecast(t.lines(), t.orders())


def forecast_backtest(lines: DataFrame, orders: DataFrame, first_test_month: str = TEST_MONTH, months: int = HORIZON, baseline_months: int = 12) -> DataFrame:
    """Forecast, plain mean and actual demand of the months from ``first_test_month``, per product and location.

    The forecast only sees orders before that month. ``baseline_qty`` is the mean of the
    ``baseline_months`` before it, months without demand included; pairs without any
    demand line in them are left out.
    """
    monthly = _kept_monthly(lines, orders)
    test = F.lit(first_test_month).cast("date")
    before = monthly.where(F.col("month") < test)
    recent = before.where(F.col("month") >= F.add_months(test, -baseline_months))
    baseline = recent.groupBy("product_id", "location_id").agg((F.sum("qty") / baseline_months).alias("baseline_qty"))
    last_month = str(date.fromisoformat(first_test_month).replace(day=1) - timedelta(days=1))[:7] + "-01"
    forecast = smoothed(before, last_month, horizon=months).withColumnRenamed("forecast_month", "month")
    actual = monthly.where(F.col("month") >= test).select("product_id", "location_id", "month", F.col("demand").alias("actual_qty"))
    rows = baseline.join(forecast, ["product_id", "location_id"]).join(actual, ["product_id", "location_id", "month"], "left")
    return rows.select(
        "product_id", "location_id", "month", F.greatest("forecast_qty", F.lit(0.0)).alias("forecast_qty"), "baseline_qty",
        F.coalesce("actual_qty", F.lit(0)).cast("decimal(15,2)").alias("actual_qty"),
    )


def run_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = sales_tables(spark, folder)
    return forecast_backtest(t.lines(), t.orders())
