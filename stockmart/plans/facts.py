"""Facts of the star schema.

Lines join their headers (inner), then each natural id or label is swapped for
its dimension's surrogate key with a left join against a one-row-per-key
lookup (the smallest key when a natural id has several dimension rows), so a
lookup never multiplies fact rows. Date keys are computed, not joined: a day
inside the calendar span gets ``yyyyMMdd``, any other day NULL. Rows missing a
required key are dropped, and each fact is numbered 1..n by its line or
inventory id.

Join strategy is left to Spark: small lookups are broadcast by the planner's
size check (``spark.sql.autoBroadcastJoinThreshold``) or at run time by
adaptive execution, and large ones fall back to sort-merge joins whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.functions.dates import CALENDAR_END, CALENDAR_START
from stockmart.operators.keys import dense_key
from stockmart.operators.latest import smallest_key_lookup
from stockmart.plans import dimensions as dims
from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.demand import sales_tables
from stockmart.session import work_folder
from stockmart.sources.sinks import append_table, check_columns, written


@dataclass(frozen=True)
class Calendar:
    start: str = CALENDAR_START
    end: str = CALENDAR_END

    def key(self, day):
        return fn.date_key(day, self.start, self.end)


def _lookup(df: DataFrame, dim: DataFrame, natural: str, surrogate: str, on: str, alias: str | None = None) -> DataFrame:
    lookup = smallest_key_lookup(dim, natural, surrogate, alias)
    return df.join(lookup, df[on] == lookup[natural], "left").drop(lookup[natural])


def _required(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.dropna(subset=columns)


def sales_line_rows(
    lines: DataFrame,
    orders: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_location: DataFrame,
    dim_channel: DataFrame,
    dim_status: DataFrame,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """The rows of the sales line fact without its own key. All statuses are kept, cancelled included."""
    headers = orders.select("order_id", "customer_id", "location_id", "order_ts", "status", "source")
    j = lines.join(headers, "order_id")
    j = _lookup(j, dim_product, "product_id_source", "sk_dim_product", "product_id")
    j = _lookup(j, dim_customer, "customer_id_source", "sk_dim_customer", "customer_id")
    j = _lookup(j, dim_location, "location_id_source", "sk_dim_location", "location_id")
    j = _lookup(j, dim_channel, "source_name", "sk_dim_sales_channel", "source")
    j = _lookup(j, dim_status, "status_name", "sk_dim_sales_status", "status")
    rows = j.select(
        "sk_dim_product",
        "sk_dim_location",
        "sk_dim_customer",
        "sk_dim_sales_channel",
        "sk_dim_sales_status",
        calendar.key(F.col("order_ts")).alias("date_key"),
        F.col("line_id").alias("sales_order_line_id_dd"),
        F.col("order_id").alias("sales_order_id_dd"),
        "qty_ordered",
        "qty_fulfilled",
        "unit_price_eur",
        F.col("line_total_eur").alias("line_sales_amount_eur"),
    )
    return _required(
        rows,
        ["date_key", "sk_dim_product", "sk_dim_location", "sk_dim_customer",
         "sales_order_line_id_dd", "sales_order_id_dd"],
    )


def _keyed(rows: DataFrame, key: str, line_id: str) -> DataFrame:
    """``rows`` numbered 1..n by their line id, then their other columns."""
    return dense_key(rows, key, [line_id, *(c for c in rows.columns if c != line_id)])


def fact_sales_line(*tables: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Sales line fact, from the tables that ``sales_line_rows`` takes."""
    return _keyed(sales_line_rows(*tables, calendar=calendar), "sk_fact_sales_line", "sales_order_line_id_dd")


def append_facts(batch: DataFrame, path: str, key: str, line_id: str) -> DataFrame:
    """Append the rows of a new period to the fact table at ``path``, and return the table.

    New rows get keys that continue from the largest one. Rows whose line is in the table
    already are skipped, so an append may be repeated, also after one that failed half-way.
    Columns are matched by name; one that the table lacks is an error, and nothing is written.
    """
    spark = batch.sparkSession
    fact = spark.read.parquet(path)
    check_columns(batch, fact.columns, path)
    # Written first, as it is read several times.
    batch = written(batch.select(*(c for c in fact.columns if c in batch.columns and c != key)), f"{work_folder(spark, 'batch')}/rows")
    # The lines of the batch are looked up in the table, not the other way round: only their range is read.
    first, last = batch.agg(F.min(line_id), F.max(line_id)).first()
    known = fact.where(F.col(line_id).between(first, last)).select(line_id).join(batch.select(line_id), line_id, "left_semi")
    new = _keyed(batch.join(known.distinct(), line_id, "left_anti"), key, line_id)
    largest = fact.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    append_table(new.withColumn(key, F.col(key) + largest), path)
    return spark.read.parquet(path)


def append_sales_lines(batch: DataFrame, path: str) -> DataFrame:
    """Append rows of ``sales_line_rows`` to the sales line fact at ``path``; see ``append_facts``."""
    return append_facts(batch, path, "sk_fact_sales_line", "sales_order_line_id_dd")


def fact_purchase_line(
    lines: DataFrame,
    orders: DataFrame,
    dim_product: DataFrame,
    dim_supplier: DataFrame,
    dim_location: DataFrame,
    dim_status: DataFrame,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Purchase line fact with created, expected and actual date keys."""
    headers = orders.select(
        "po_id", "supplier_id", "location_id", "created_at", "expected_delivery", "actual_delivery", "status"
    )
    j = lines.join(headers, "po_id")
    j = _lookup(j, dim_product, "product_id_source", "sk_dim_product", "product_id")
    j = _lookup(j, dim_supplier, "supplier_id_source", "sk_dim_supplier", "supplier_id")
    j = _lookup(j, dim_location, "location_id_source", "sk_dim_location", "location_id")
    j = _lookup(j, dim_status, "status_name", "sk_dim_purchase_status", "status")
    rows = j.select(
        "sk_dim_product",
        "sk_dim_location",
        "sk_dim_supplier",
        "sk_dim_purchase_status",
        calendar.key(F.col("created_at")).alias("created_date_key"),
        calendar.key(F.col("expected_delivery")).alias("expected_date_key"),
        calendar.key(F.col("actual_delivery")).alias("actual_date_key"),
        F.col("line_id").alias("purchase_order_line_id_dd"),
        F.col("po_id").alias("purchase_order_id_dd"),
        "qty_ordered",
        "qty_received",
        "unit_cost_eur",
        F.col("line_total_eur").alias("gross_purchase_amount"),
    )
    rows = _required(
        rows,
        ["created_date_key", "expected_date_key", "sk_dim_product", "sk_dim_location",
         "sk_dim_supplier", "purchase_order_id_dd"],
    )
    order = ["purchase_order_line_id_dd"] + [c for c in rows.columns if c != "purchase_order_line_id_dd"]
    return dense_key(rows, "sk_fact_purchase", order)


def stock_flags(df: DataFrame) -> DataFrame:
    """Available stock and the rupture, below-minimum and below-reorder flags."""
    available = F.col("qty_on_hand") - F.col("qty_reserved")
    return df.withColumn("available_stock", available.cast("decimal(15,2)")).withColumns(
        {
            "is_ruptured": F.col("available_stock") <= 0,
            "is_below_min": F.col("available_stock") < F.col("min_stock_level"),
            "is_below_reorder": F.col("available_stock") < F.col("reorder_point"),
        }
    )


def fact_inventory_snapshot(
    inventory: DataFrame,
    dim_product: DataFrame,
    dim_location: DataFrame,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Inventory snapshot fact with stock flags per product and location."""
    j = _lookup(inventory, dim_product, "product_id_source", "sk_dim_product", "product_id")
    j = _lookup(j, dim_location, "location_id_source", "sk_dim_location", "location_id")
    rows = stock_flags(j).select(
        "sk_dim_product",
        "sk_dim_location",
        calendar.key(F.col("last_updated")).alias("last_updated_date_key"),
        F.col("inventory_id").alias("inventory_id_dd"),
        "qty_on_hand",
        "qty_reserved",
        "min_stock_level",
        "max_stock_level",
        "reorder_point",
        "available_stock",
        "is_ruptured",
        "is_below_min",
        "is_below_reorder",
    )
    rows = _required(rows, ["last_updated_date_key", "sk_dim_product", "sk_dim_location", "inventory_id_dd"])
    order = ["inventory_id_dd"] + [c for c in rows.columns if c != "inventory_id_dd"]
    return dense_key(rows, "sk_fact_inventory_snapshot", order)


def sales_dimensions(t: CleanedTables, orders: DataFrame) -> list[DataFrame]:
    """The dimensions that sales lines refer to, in the order ``sales_line_rows`` takes them."""
    return [
        dims.dim_product(t.kept("products")),
        dims.dim_customer(t.kept("customers")),
        dims.dim_location(t.kept("locations")),
        dims.dim_sales_channel(orders),
        dims.dim_sales_status(orders),
    ]


def run_fact_sales_line(spark: SparkSession, folder: str) -> DataFrame:
    t = sales_tables(spark, folder)
    orders = t.orders()
    fact = fact_sales_line(t.lines(), orders, *sales_dimensions(t, orders))
    return written(fact, f"{work_folder(spark, 'tables')}/fact_sales_line")


def run_fact_purchase_line(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    orders = t.distinct("purchase_orders")
    fact = fact_purchase_line(
        t.distinct("purchase_order_lines"),
        orders,
        dims.dim_product(t.kept("products")),
        dims.dim_supplier(t.kept("suppliers")),
        dims.dim_location(t.kept("locations")),
        dims.dim_purchase_status(orders),
    )
    return written(fact, f"{work_folder(spark, 'tables')}/fact_purchase_line")


def run_fact_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    fact = fact_inventory_snapshot(
        t.distinct("inventory"),
        dims.dim_product(t.kept("products")),
        dims.dim_location(t.kept("locations")),
    )
    return written(fact, f"{work_folder(spark, 'tables')}/fact_inventory_snapshot")
