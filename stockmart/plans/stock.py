"""Stock history rebuilt from the movement ledger, and stock snapshots.

Movements are first summed per product, location and day (map-side combined,
so a hot product or location costs one partial row per task), and only those
daily rows enter the running-sum window, which is partitioned by product and
location. A pair never has more daily rows than there are days, so the window
stays small whatever the data volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.operators.latest import latest_rows
from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.demand import counted_lines, sales_tables
from stockmart.plans.facts import stock_flags
from stockmart.plans.purchasing import WINDOW_END, WINDOW_START, _in_window, _window_days

MONEY = "decimal(15,2)"
PAIR = ["product_id", "location_id"]
# Default range of the filled daily stock (inclusive).
FILLED_START = "2025-12-01"
FILLED_END = "2025-12-31"
# Default day at whose end the stock's age is taken.
STOCK_DATE = "2025-12-31"


def _qty() -> F.Column:
    return F.coalesce(F.col("qty_delta"), F.lit(0).cast(MONEY))


def daily_net(movements: DataFrame) -> DataFrame:
    """Net movement per product, location and day (NULL quantities count 0)."""
    return movements.groupBy(*PAIR, F.to_date("movement_ts").alias("stock_date")).agg(
        F.sum(_qty()).alias("day_net")
    )


def daily_stock(movements: DataFrame) -> DataFrame:
    """End-of-day stock on each day a pair has movements: the running sum of
    all its movements up to and including that day."""
    w = Window.partitionBy(*PAIR).orderBy("stock_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_net(movements).select(
        *PAIR,
        "stock_date",
        F.col("day_net").cast(MONEY).alias("day_net"),
        F.sum("day_net").over(w).cast(MONEY).alias("end_of_day_stock"),
    )


def daily_stock_filled(movements: DataFrame, start: str = FILLED_START, end: str = FILLED_END) -> DataFrame:
    """End-of-day stock for every day of [start, end] and every pair with a
    movement on or before ``end``, carrying balances over quiet days.

    Movements are first summed per pair and day, those before ``start`` into one opening
    amount. Each balance is then repeated until the pair's next movement, and 0 before its
    first one, so only the result has a row for every day."""
    first = F.lit(start).cast("date")
    last = F.lit(end).cast("date")
    day = F.to_date("movement_ts")
    moves = movements.where(day <= last).select(*PAIR, F.greatest(day, first).alias("moved"), _qty().alias("q"))
    along = Window.partitionBy(*PAIR).orderBy("moved")
    stretches = moves.groupBy(*PAIR, "moved").agg(F.sum("q").alias("q")).select(
        *PAIR,
        "moved",
        F.sum("q").over(along.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias("balance"),
        F.when(F.row_number().over(along) == 1, first).otherwise(F.col("moved")).alias("from"),
        F.coalesce(F.date_sub(F.lead("moved").over(along), 1), last).alias("to"),
    )
    days = stretches.withColumn("stock_date", F.explode(F.sequence("from", "to")))
    balance = F.when(F.col("stock_date") >= F.col("moved"), F.col("balance")).otherwise(F.lit(0).cast(MONEY))
    return days.select(*PAIR, "stock_date", balance.alias("end_of_day_stock"))


def check_negative_stock(movements: DataFrame) -> DataFrame:
    """Days with movements on which a pair's rebuilt stock ends below zero."""
    return daily_stock(movements).where(F.col("end_of_day_stock") < 0).select(
        *PAIR, "stock_date", "end_of_day_stock"
    )


def stock_age(movements: DataFrame, as_of: str = STOCK_DATE) -> DataFrame:
    """What is on stock at the end of ``as_of``, by the inbound movement it came from and its age in days.

    Stock leaves in the order it came, so the balance of a pair is made up of its newest inbound
    movements. Sums per day tell which days count, and only their movements are read one by one.
    """
    day = F.to_date("movement_ts")
    moves = movements.where(day <= F.lit(as_of).cast("date")).select("movement_id", *PAIR, "movement_ts", _qty().alias("q"), day.alias("day"))
    inbound = F.when(F.col("q") > 0, F.col("q")).otherwise(0)
    pair = Window.partitionBy(*PAIR)
    later = F.sum("came").over(pair.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1))
    # What later days leave to be covered by a day's own inbound movements.
    needed = F.sum("net").over(pair) - F.coalesce(later, F.lit(0))
    days = moves.groupBy(*PAIR, "day").agg(F.sum("q").alias("net"), F.sum(inbound).alias("came")).select(*PAIR, "day", needed.alias("needed"))
    newest_first = Window.partitionBy(*PAIR, "day").orderBy(F.col("movement_ts").desc(), F.col("movement_id").desc())
    taken = F.coalesce(F.sum("q").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.least(F.col("q"), F.col("needed") - taken)
    came = moves.where("q > 0").join(days.where("needed > 0"), [*PAIR, "day"]).withColumn("left", left)
    return came.where("left > 0").select(
        "movement_id", *PAIR, "movement_ts",
        F.col("left").cast(MONEY).alias("remaining_qty"),
        F.datediff(F.lit(as_of).cast("date"), "day").alias("age_days"),
    )


def latest_inventory(inventory: DataFrame) -> DataFrame:
    """One stock state per pair: latest ``last_updated``, ties to the largest id;
    ``snapshots`` counts the pair's rows."""
    return latest_rows(
        inventory.drop("raw_file_path") if "raw_file_path" in inventory.columns else inventory,
        PAIR,
        [F.col("last_updated"), F.col("inventory_id")],
        count_as="snapshots",
    ).select(
        *PAIR, "inventory_id", "qty_on_hand", "qty_reserved", "min_stock_level", "reorder_point",
        "max_stock_level", "last_updated", F.col("snapshots").cast("bigint"),
    )


def stock_reconciliation(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Snapshot quantity versus the balance of all movements, per pair on
    either side. Built as a union and one aggregate instead of a full join."""
    snap = latest_inventory(inventory).select(
        *PAIR, F.col("qty_on_hand").alias("snapshot_qty"), F.lit(None).cast(MONEY).alias("q"), F.lit(0).alias("m")
    )
    moves = movements.select(*PAIR, F.lit(None).cast(MONEY).alias("snapshot_qty"), _qty().alias("q"), F.lit(1).alias("m"))
    agg = snap.unionByName(moves).groupBy(*PAIR).agg(
        F.max("snapshot_qty").alias("snapshot_qty"),
        F.sum("q").alias("__sum"),
        F.max("m").alias("__has_moves"),
    )
    ledger = F.when(F.col("__has_moves") == 1, F.col("__sum")).cast(MONEY)
    return agg.select(
        *PAIR,
        F.col("snapshot_qty").cast(MONEY).alias("snapshot_qty"),
        ledger.alias("ledger_qty"),
        (F.col("snapshot_qty") - ledger).cast(MONEY).alias("difference"),
    )


def stock_cover_days(
    inventory: DataFrame, lines: DataFrame, orders: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Available stock divided by mean daily served demand over the window."""
    days = _window_days(start, end)
    c = counted_lines(lines, orders.where(_in_window("order_ts", start, end)))
    served = c.groupBy(*PAIR).agg((F.sum("qty_fulfilled").cast("double") / F.lit(float(days))).alias("__avg"))
    state = stock_flags(latest_inventory(inventory)).select(*PAIR, "available_stock")
    j = state.join(served, PAIR, "left")
    avg = F.coalesce(F.col("__avg"), F.lit(0.0))
    return j.select(
        *PAIR,
        "available_stock",
        avg.alias("avg_daily_served"),
        F.when(avg != 0, F.col("available_stock").cast("double") / avg).alias("cover_days"),
    )


def monthly_movement_summary(movements: DataFrame) -> DataFrame:
    """Monthly count, inbound, outbound and net quantity per location and type."""
    q = F.col("qty_delta")
    zero = F.lit(0).cast(MONEY)
    return movements.groupBy(
        fn.month_start(F.col("movement_ts")).alias("month"), "location_id", "movement_type"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.coalesce(F.sum(F.when(q > 0, q)), zero).cast(MONEY).alias("inbound"),
        F.coalesce(F.sum(F.when(q < 0, -q)), zero).cast(MONEY).alias("outbound"),
        F.coalesce(F.sum(q), zero).cast(MONEY).alias("net"),
    )


def _t(spark: SparkSession, folder: str) -> CleanedTables:
    return CleanedTables(spark, folder)


# Movement columns the stock jobs read; notes and file paths stay out of the shuffle.
MOVE_COLUMNS = ["product_id", "location_id", "movement_ts", "qty_delta"]


def _moves(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return _t(spark, folder).distinct("inventory_movements", [*MOVE_COLUMNS, *extra])


def run_daily_stock(spark: SparkSession, folder: str) -> DataFrame:
    return daily_stock(_moves(spark, folder))


def run_daily_stock_filled(spark: SparkSession, folder: str) -> DataFrame:
    return daily_stock_filled(_moves(spark, folder))


def run_stock_age(spark: SparkSession, folder: str) -> DataFrame:
    return stock_age(_moves(spark, folder, "movement_id"))


def run_check_negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    return check_negative_stock(_moves(spark, folder))


def run_stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_reconciliation(t.distinct("inventory"), _moves(spark, folder))


def run_stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    s = sales_tables(spark, folder)
    return stock_cover_days(t.distinct("inventory"), s.lines(), s.orders())


def run_monthly_movement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_movement_summary(_moves(spark, folder, "movement_type"))
