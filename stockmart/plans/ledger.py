"""The stock-movement ledger derived from inventory, sales and purchases.

Opening balances, sales and receipts each become signed movements; the ledger
is their bag union with generated, rerun-stable movement ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.operators.keys import dense_key
from stockmart.operators.latest import current_values
from stockmart.plans.cleaning import CleanedTables
from stockmart.session import work_folder
from stockmart.sources.sinks import written

# Default time of the opening balance.
OPENING_TS = "2024-10-01 07:00:00"
# Receipts are booked at this time of day on the delivery date.
RECEIPT_TIME = "08:00:00"

LEDGER_COLUMNS = [
    "product_id", "location_id", "movement_type", "qty_delta", "ref_order_id",
    "ref_order_type", "movement_ts", "notes",
]


def price_order_lines(requests: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(line_id, order_id, product_id, qty) requests -> fully served lines
    priced at the current catalogue price.

    A request needs an existing order and product (semi joins). The price is the
    one of the product's row with the latest ``updated_at`` (ties: smallest
    non-NULL price); the total is quantity x price rounded half up to cents.
    """
    prices = current_values(products, "product_id", "updated_at", ["unit_price_eur"])
    kept = requests.join(orders.select("order_id").distinct(), "order_id", "left_semi").join(
        products.select("product_id").distinct(), "product_id", "left_semi"
    )
    qty = F.col("qty").cast("decimal(15,2)")
    return kept.join(prices, "product_id", "left").select(
        "line_id",
        "order_id",
        "product_id",
        qty.alias("qty_ordered"),
        qty.alias("qty_fulfilled"),
        F.col("unit_price_eur").cast("decimal(15,2)").alias("unit_price_eur"),
        F.round(qty * F.col("unit_price_eur"), 2).cast("decimal(15,2)").alias("line_total_eur"),
    )


def opening_movements(inventory: DataFrame, opening_ts: str = OPENING_TS) -> DataFrame:
    """One ``initial_stock`` movement per inventory row, at ``opening_ts``."""
    ts = F.lit(opening_ts).cast("timestamp_ntz")
    return inventory.select(
        "product_id",
        "location_id",
        F.lit("initial_stock").alias("movement_type"),
        F.col("qty_on_hand").cast("decimal(15,2)").alias("qty_delta"),
        F.lit(None).cast("bigint").alias("ref_order_id"),
        F.lit(None).cast("string").alias("ref_order_type"),
        ts.alias("movement_ts"),
        F.concat(F.lit("Opening stock balance "), F.date_format(ts, "yyyy-MM-dd")).alias("notes"),
    )


def sale_movements(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One outbound ``sale`` per served line, at the order's time and location."""
    j = lines.where(F.col("qty_fulfilled") > 0).join(
        orders.select("order_id", "location_id", "order_ts"), "order_id"
    )
    return j.select(
        "product_id",
        "location_id",
        F.lit("sale").alias("movement_type"),
        (-F.col("qty_fulfilled")).cast("decimal(15,2)").alias("qty_delta"),
        F.col("order_id").cast("bigint").alias("ref_order_id"),
        F.lit("sales_order").alias("ref_order_type"),
        F.col("order_ts").cast("timestamp_ntz").alias("movement_ts"),
        F.concat(F.lit("Fulfilled from sales order "), F.col("order_id").cast("string")).alias("notes"),
    )


def received_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Received lines of delivered orders, with the order's supplier and location
    and ``movement_ts``: 08:00 on the delivery date."""
    ts = F.to_timestamp_ntz(
        F.concat(F.date_format("actual_delivery", "yyyy-MM-dd"), F.lit(" " + RECEIPT_TIME)),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
    delivered = orders.where(F.col("actual_delivery").isNotNull()).select(
        "po_id", "supplier_id", "location_id", ts.alias("movement_ts")
    )
    return lines.where(F.col("qty_received") > 0).join(delivered, "po_id")


def receipt_movements(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One inbound ``po_receipt`` per received line of a delivered order."""
    return received_lines(lines, orders).select(
        "product_id",
        "location_id",
        F.lit("po_receipt").alias("movement_type"),
        F.col("qty_received").cast("decimal(15,2)").alias("qty_delta"),
        F.col("po_id").cast("bigint").alias("ref_order_id"),
        F.lit("purchase_order").alias("ref_order_type"),
        "movement_ts",
        F.concat(
            F.lit("Received from PO "),
            F.col("po_id").cast("string"),
            F.lit(" — supplier "),
            F.col("supplier_id").cast("string"),
        ).alias("notes"),
    )


def movement_ledger(opening: DataFrame, sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Bag union of the three movement kinds, with ``movement_id`` 1..n in
    (time, product, location, type, reference, quantity, note) order, so a
    rerun over the same input gives the same ids."""
    union = (
        opening.select(*LEDGER_COLUMNS)
        .unionByName(sales.select(*LEDGER_COLUMNS))
        .unionByName(receipts.select(*LEDGER_COLUMNS))
    )
    order = ["movement_ts", "product_id", "location_id", "movement_type", "ref_order_id",
             "ref_order_type", "qty_delta", "notes"]
    return dense_key(union, "movement_id", order)


SALE_LINE_COLUMNS = ["order_id", "product_id", "qty_fulfilled"]
SALE_HEADER_COLUMNS = ["location_id", "order_ts"]


def _sales(t) -> tuple[DataFrame, DataFrame]:
    # Narrow projections: only what a movement needs is deduplicated and shuffled.
    lines = t.distinct("sales_order_lines", SALE_LINE_COLUMNS)
    orders = t.distinct("sales_orders", SALE_HEADER_COLUMNS)
    return lines, orders


def ledger_from(t: CleanedTables, opening_ts: str = OPENING_TS) -> DataFrame:
    return movement_ledger(
        opening_movements(t.kept("inventory"), opening_ts),
        sale_movements(*_sales(t)),
        receipt_movements(t.distinct("purchase_order_lines"), t.distinct("purchase_orders")),
    )


def run_opening_movements(spark: SparkSession, folder: str) -> DataFrame:
    return opening_movements(CleanedTables(spark, folder).kept("inventory"))


def run_sale_movements(spark: SparkSession, folder: str) -> DataFrame:
    return sale_movements(*_sales(CleanedTables(spark, folder)))


def run_receipt_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    return receipt_movements(t.distinct("purchase_order_lines"), t.distinct("purchase_orders"))


def run_movement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return written(ledger_from(CleanedTables(spark, folder)), f"{work_folder(spark, 'tables')}/movement_ledger")
