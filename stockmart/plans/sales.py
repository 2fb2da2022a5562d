"""What sales earned, which products earn most, and who gets the stock that is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.operators.keys import dense_key
from stockmart.operators.running import total_before
from stockmart.plans.demand import counted_lines, sales_tables
from stockmart.plans.ledger import received_lines
from stockmart.plans.state import inventory_current_state
from stockmart.plans.stock import PAIR

MONEY = "decimal(15,2)"
#: Statuses of orders that still wait for goods.
OPEN_STATUSES = ("pending", "partial")
#: Products with less than this share of revenue sold by better ones are of the class.
ABC_LIMITS = (("A", "0.80"), ("B", "0.95"))
#: Products whose revenue is summed up at a time.
RANKS_AT_A_TIME = 100_000


def gross_margin(lines: DataFrame, orders: DataFrame, purchase_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Revenue, cost and margin of served sales per product and month.

    A line costs what its product cost at the latest receipt up to the sale (ties: largest line
    id). Receipts and sales of a product and day are sorted together, so each sale sees the last
    cost before it. Sales before the day's first receipt are only summed up; they take the cost
    that the product's earlier days end with. No product is ever sorted as a whole. Sales before
    any receipt count in ``uncosted_qty`` alone.
    """
    sold = counted_lines(lines, orders, header_columns=("order_ts", "status")).select(
        "product_id", F.col("order_ts").alias("ts"), F.lit(None).cast("bigint").alias("receipt"),
        F.col("qty_fulfilled").alias("qty"), "unit_price_eur", F.lit(None).cast(MONEY).alias("cost"),
    )
    received = received_lines(purchase_lines, purchase_orders).select(
        "product_id", F.col("movement_ts").alias("ts"), F.col("line_id").alias("receipt"),
        F.lit(None).cast(MONEY).alias("qty"), F.lit(None).cast(MONEY).alias("unit_price_eur"), F.col("unit_cost_eur").alias("cost"),
    )
    events = sold.unionByName(received).withColumn("day", F.to_date("ts"))
    # At the same time receipts come first.
    within_day = Window.partitionBy("product_id", "day").orderBy("ts", F.col("receipt").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("unit_cost", F.last("cost", ignorenulls=True).over(within_day))
    sale, costed = F.col("qty").isNotNull(), F.col("unit_cost").isNotNull()
    revenue = F.col("qty") * F.col("unit_price_eur")
    days = known.groupBy("product_id", "day").agg(
        F.count("qty").alias("sales"),
        F.sum(F.when(sale & costed, revenue)).alias("revenue"),
        F.sum(F.when(sale & costed, F.col("qty") * F.col("unit_cost"))).alias("cost"),
        F.sum(F.when(~costed, revenue)).alias("early_revenue"),
        F.sum(F.when(~costed, F.col("qty"))).alias("early_qty"),
        F.max_by("cost", F.when(F.col("cost").isNotNull(), F.struct("ts", "receipt"))).alias("last_cost"),
    )
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.last("last_cost", ignorenulls=True).over(earlier_days)).where("sales > 0")

    def total(c, early) -> F.Column:
        return F.round(F.coalesce(F.sum(F.coalesce(c, F.lit(0)) + F.coalesce(early, F.lit(0))), F.lit(0)), 2).cast(MONEY)

    carried = F.col("carried").isNotNull()
    months = days.groupBy("product_id", fn.month_start(F.col("day")).alias("month")).agg(
        total(F.col("revenue"), F.when(carried, F.col("early_revenue"))).alias("revenue"),
        total(F.col("cost"), F.col("early_qty") * F.col("carried")).alias("cost"),
        total(F.lit(0), F.when(~carried, F.col("early_qty"))).alias("uncosted_qty"),
    )
    return months.select("product_id", "month", "revenue", "cost", (F.col("revenue") - F.col("cost")).cast(MONEY).alias("margin"), "uncosted_qty")


def abc_classification(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by served revenue and classed by the share that better ones have.

    Every product of the catalogue or of a counted line is ranked, those without revenue last. If
    there is no revenue at all, shares are NULL and every class is C.
    """
    served = F.col("qty_fulfilled") * F.col("unit_price_eur")
    sold = counted_lines(lines, orders, header_columns=("status",)).select("product_id", served.alias("served"))
    listed = products.select("product_id", F.lit(0).cast(MONEY).alias("served"))
    revenue = sold.unionByName(listed).groupBy("product_id").agg(F.round(F.sum("served"), 2).cast(MONEY).alias("revenue"))
    ranked = dense_key(revenue, "revenue_rank", [F.col("revenue").desc(), F.col("product_id")])
    whole = F.lit(ranked.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,2)")).first()[0])
    group = F.floor((F.col("revenue_rank") - 1) / RANKS_AT_A_TIME)
    placed = total_before(ranked, [], group, ["revenue_rank"], "revenue", "better")
    any_revenue = whole > 0
    kind = F.lit("C")
    for name, limit in reversed(ABC_LIMITS):
        kind = F.when(any_revenue & (F.col("better") < whole * F.lit(limit).cast("decimal(3,2)")), name).otherwise(kind)
    share = (F.col("better") + F.col("revenue")).cast("double") / whole.cast("double")
    return placed.select("product_id", "revenue", "revenue_rank", F.when(any_revenue, share).alias("cumulative_share"), kind.alias("abc_class"))


def allocate_open_orders(lines: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """What each open line gets of the stock at its order's location, oldest orders first.

    A line gets what the lines before it leave, up to its open quantity. The quantities before it
    are summed up by day first, so a product with most of the open lines is no burden.
    """
    waiting = counted_lines(lines, orders, OPEN_STATUSES, ("order_ts", "status", "location_id"))
    waiting = waiting.withColumn("open_qty", (F.col("qty_ordered") - F.col("qty_fulfilled")).cast(MONEY)).where("open_qty > 0")
    queue = total_before(
        waiting.select("line_id", "order_id", *PAIR, "order_ts", "open_qty"),
        PAIR, F.to_date("order_ts"), ["order_ts", "order_id", "line_id"], "open_qty", "before",
    )
    available = inventory_current_state(inventory).select(*PAIR, (F.col("qty_on_hand") - F.col("qty_reserved")).alias("available"))
    left = F.coalesce("available", F.lit(0)) - F.col("before")
    allocated = F.greatest(F.least(left, F.col("open_qty")), F.lit(0)).cast(MONEY)
    return queue.join(available, PAIR, "left").withColumn("allocated_qty", allocated).select(
        "line_id", "order_id", *PAIR, "open_qty", "allocated_qty", (F.col("open_qty") - F.col("allocated_qty")).cast(MONEY).alias("short_qty")
    )


def run_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    t = sales_tables(spark, folder)
    return gross_margin(
        t.lines(), t.orders(),
        t.distinct("purchase_order_lines", ["po_id", "product_id", "qty_received", "unit_cost_eur"]),
        t.distinct("purchase_orders", ["supplier_id", "location_id", "actual_delivery"]),
    )


def run_abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    t = sales_tables(spark, folder)
    return abc_classification(t.lines(), t.orders(), t.kept("products"))


def run_allocate_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = sales_tables(spark, folder)
    return allocate_open_orders(t.lines(), t.orders(), t.distinct("inventory"))
