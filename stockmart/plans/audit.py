"""Trace the stock ledger back to the orders it refers to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.ledger import SALE_HEADER_COLUMNS, SALE_LINE_COLUMNS, receipt_movements, sale_movements

MONEY = "decimal(15,2)"
DOCUMENT = ["ref_order_type", "ref_order_id", "product_id", "location_id"]


def ledger_order_audit(sales: DataFrame, receipts: DataFrame, movements: DataFrame) -> DataFrame:
    """Orders whose served or received quantities differ from the movements that refer to them.

    ``sales`` and ``receipts`` are the movements that the orders call for. Both sides are
    unioned and summed up once per document, product and location, so nothing is joined and
    no group is held by one task. A side without rows has a NULL sum and counts as 0 in
    ``difference``. A NULL document type is a type of its own.
    """
    none, zero = F.lit(None).cast(MONEY), F.lit(0).cast(MONEY)
    called_for = sales.select(*DOCUMENT, "qty_delta").unionByName(receipts.select(*DOCUMENT, "qty_delta"))
    booked = movements.where("ref_order_id is not null").select(*DOCUMENT, F.coalesce("qty_delta", zero).alias("ledger"), none.alias("document"))
    sides = called_for.select(*DOCUMENT, none.alias("ledger"), F.coalesce("qty_delta", zero).alias("document")).unionByName(booked)
    sums = sides.groupBy(*DOCUMENT).agg(F.sum("document").cast(MONEY).alias("document_qty"), F.sum("ledger").cast(MONEY).alias("ledger_qty"))
    difference = F.coalesce("document_qty", zero) - F.coalesce("ledger_qty", zero)
    return sums.where(~F.col("document_qty").eqNullSafe(F.col("ledger_qty"))).withColumn("difference", difference.cast(MONEY))


def run_ledger_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    sales = sale_movements(t.distinct("sales_order_lines", SALE_LINE_COLUMNS), t.distinct("sales_orders", SALE_HEADER_COLUMNS))
    receipts = receipt_movements(
        t.distinct("purchase_order_lines", ["po_id", "product_id", "qty_received"]),
        t.distinct("purchase_orders", ["supplier_id", "location_id", "actual_delivery"]),
    )
    return ledger_order_audit(sales, receipts, t.distinct("inventory_movements", [*DOCUMENT, "qty_delta"]))
