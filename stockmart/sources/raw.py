"""Raw extracts stored as one Parquet table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven operational extracts, parents before children.
RAW_TABLES = (
    "locations",
    "suppliers",
    "products",
    "customers",
    "product_suppliers",
    "inventory",
    "sales_orders",
    "sales_order_lines",
    "purchase_orders",
    "purchase_order_lines",
    "inventory_movements",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw extract (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
