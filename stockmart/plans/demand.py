"""Demand and revenue analytics over sales lines.

"Counted lines" are distinct cleaned sales lines joined (inner, on
``order_id``) to distinct cleaned headers whose status is fulfilled or partial;
pending, cancelled, unknown and NULL statuses are excluded. All sums are exact
decimals; ratios are doubles. Aggregations combine map-side before shuffling,
so a product or location holding a large share of the lines does not
concentrate work on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.operators.latest import current_values
from stockmart.plans.cleaning import CleanedTables

# Order statuses whose lines count as demand.
DEMAND_STATUSES = ("fulfilled", "partial")
MONEY = "decimal(15,2)"


def _money_sum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def counted_lines(
    lines: DataFrame,
    orders: DataFrame,
    statuses: Sequence[str] | None = DEMAND_STATUSES,
    header_columns: Sequence[str] = ("order_ts", "status", "customer_id", "location_id", "source"),
) -> DataFrame:
    """Lines joined to their headers, limited to ``statuses`` (None keeps all)."""
    headers = orders
    if statuses is not None:
        headers = headers.where(F.col("status").isin(*statuses))
    return lines.join(headers.select("order_id", *header_columns), "order_id")


def demand(lines: DataFrame, orders: DataFrame, by: Sequence[str | Column] | None = None) -> DataFrame:
    """Gross (ordered) and served (fulfilled) demand per product and month."""
    c = counted_lines(lines, orders).withColumn("month", fn.month_start(F.col("order_ts")))
    keys = list(by) if by is not None else ["product_id", "month"]
    return c.groupBy(*keys).agg(
        _money_sum("qty_ordered").alias("gross_demand"),
        _money_sum("qty_fulfilled").alias("served_demand"),
    )


def demand_shortage(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Unserved demand, partial orders and fill rate per product and month."""
    c = counted_lines(lines, orders).withColumn("month", fn.month_start(F.col("order_ts")))
    agg = c.groupBy("product_id", "month").agg(
        _money_sum("qty_ordered").alias("gross_demand"),
        _money_sum("qty_fulfilled").alias("served_demand"),
        F.count_distinct(F.when(F.col("status") == "partial", F.col("order_id"))).alias("partial_orders"),
    )
    return agg.select(
        "product_id",
        "month",
        "gross_demand",
        "served_demand",
        (F.col("gross_demand") - F.col("served_demand")).cast(MONEY).alias("shortage"),
        F.col("partial_orders").cast("bigint"),
        _ratio("served_demand", "gross_demand").alias("fill_rate"),
    )


def demand_by_segment(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Demand by customer type and professional flag; a customer with several
    rows takes its smallest (type, flag); unknown customers group under NULL."""
    segment = customers.groupBy("customer_id").agg(
        F.min(F.struct("customer_type", "is_professional")).alias("__s")
    )
    c = counted_lines(lines, orders).join(segment, "customer_id", "left")
    return c.groupBy(
        F.col("__s.customer_type").alias("customer_type"),
        F.col("__s.is_professional").alias("is_professional"),
    ).agg(
        _money_sum("qty_ordered").alias("gross_demand"),
        _money_sum("qty_fulfilled").alias("served_demand"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def historical_revenue(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Served revenue at the price of each sale versus today's catalogue price."""
    c = counted_lines(lines, orders)
    served = c.groupBy("product_id").agg(
        F.sum("qty_fulfilled").alias("served_qty"),
        F.sum(F.col("qty_fulfilled") * F.col("unit_price_eur")).alias("revenue_at_sale_price"),
    )
    prices = current_values(products, "product_id", "updated_at", ["unit_price_eur"]).select(
        "product_id", F.col("unit_price_eur").alias("current_price")
    )
    j = served.join(prices, "product_id", "left")
    at_current = F.col("served_qty") * F.col("current_price")
    return j.select(
        "product_id",
        F.round("served_qty", 2).cast(MONEY).alias("served_qty"),
        F.round("revenue_at_sale_price", 2).cast(MONEY).alias("revenue_at_sale_price"),
        F.col("current_price").cast(MONEY).alias("current_price"),
        F.round(at_current, 2).cast(MONEY).alias("revenue_at_current_price"),
        F.round(at_current - F.col("revenue_at_sale_price"), 2).cast(MONEY).alias("price_gap"),
    )


def active_locations(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Headers placed at a location with at least one active row."""
    active = locations.where(F.col("is_active")).select("location_id")
    return orders.join(active, "location_id", "left_semi").select("order_id", "location_id", "order_ts", "status")


def monthly_category_demand(
    lines: DataFrame, orders: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Monthly gross and served demand, revenue and fill rate per category, at
    active locations. Category comes from the product's current row."""
    active = locations.where(F.col("is_active")).select("location_id")
    headers = orders.join(active, "location_id", "left_semi")
    category = current_values(products, "product_id", "updated_at", ["category"])
    c = counted_lines(lines, headers).join(category, "product_id", "left")
    agg = c.groupBy(fn.month_start(F.col("order_ts")).alias("month"), "category").agg(
        _money_sum("qty_ordered").alias("gross_demand"),
        _money_sum("qty_fulfilled").alias("served_demand"),
        _money_sum("line_total_eur").alias("revenue"),
    )
    return agg.withColumn("fill_rate", _ratio("served_demand", "gross_demand"))


def channel_monthly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly lines, quantity and revenue per channel and status, all statuses."""
    c = counted_lines(lines, orders, statuses=None)
    return c.groupBy(fn.month_start(F.col("order_ts")).alias("month"), "source", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _money_sum("qty_ordered").alias("qty_ordered"),
        _money_sum("line_total_eur").alias("revenue"),
    )


def region_monthly_revenue(lines: DataFrame, orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly served revenue by region and province of the selling location."""
    place = locations.groupBy("location_id").agg(F.min("region").alias("province"))
    place = place.withColumn("region", fn.province_region(F.col("province")))
    c = counted_lines(lines, orders).join(place, "location_id", "left")
    return c.groupBy(fn.month_start(F.col("order_ts")).alias("month"), "region", "province").agg(
        _money_sum("line_total_eur").alias("revenue"),
        _money_sum("qty_fulfilled").alias("served_qty"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


LINE_COLUMNS = ["line_id", "order_id", "product_id", "qty_ordered", "qty_fulfilled", "unit_price_eur", "line_total_eur"]
HEADER_COLUMNS = ["order_id", "customer_id", "location_id", "order_ts", "status", "source"]


class _Sales:
    """Distinct sales lines and headers, narrowed to the columns the analytics
    read. Deduplication hashes whole (narrow) rows, which include the unique
    line or order id, so it never concentrates a hot key; the line-header join
    that follows is a sort-merge join whose skewed partitions adaptive execution
    splits, or a broadcast when the planner's size check allows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.t = CleanedTables(spark, folder)

    def lines(self) -> DataFrame:
        return self.t.distinct("sales_order_lines", LINE_COLUMNS)

    def orders(self) -> DataFrame:
        return self.t.distinct("sales_orders", HEADER_COLUMNS)

    def __getattr__(self, name):
        return getattr(self.t, name)


def sales_tables(spark: SparkSession, folder: str) -> _Sales:
    return _Sales(spark, folder)


def _tables(spark: SparkSession, folder: str) -> _Sales:
    return _Sales(spark, folder)


def run_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return demand(t.lines(), t.orders())


def run_demand_shortage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return demand_shortage(t.lines(), t.orders())


def run_demand_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return demand_by_segment(t.lines(), t.orders(), t.distinct("customers"))


def run_historical_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return historical_revenue(t.lines(), t.orders(), t.kept("products"))


def run_active_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return active_locations(t.distinct("sales_orders", ["location_id", "order_ts", "status"]), t.kept("locations"))


def run_monthly_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monthly_category_demand(
        t.lines(), t.orders(), t.kept("products"), t.kept("locations")
    )


def run_channel_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return channel_monthly_revenue(t.lines(), t.orders())


def run_region_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return region_monthly_revenue(t.lines(), t.orders(), t.distinct("locations"))
