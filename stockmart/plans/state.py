"""Current state tables maintained by upsert.

The catalogue and the stock snapshots arrive as repeated extracts. Each keeps
one current row per key; a newer extract is merged into the earlier result,
and merging gives the same rows as one run over all extracts. Both are plain
aggregates (``max_by`` over a version struct), combined map-side.

A table is a folder with one complete copy per merge, ``version=<n>``. A merge
that fails leaves the copy before it in use; older copies can be deleted at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.operators.latest import latest_rows
from stockmart.plans.cleaning import CleanedTables, clean
from stockmart.plans.stock import PAIR
from stockmart.session import work_folder
from stockmart.sources.sinks import overwrite_table

PRODUCT_COLUMNS = [
    "product_id", "sku", "product_name", "category", "subcategory", "brand", "unit_of_measure",
    "unit_weight_kg", "unit_price_eur", "lead_time_days", "min_order_qty", "is_active", "created_at",
    "updated_at",
]

#: Latest update, then the largest id, then the latest extract file; quantities settle rows of one file that tie.
INVENTORY_VERSION = ["last_updated", "inventory_id", "raw_file_path", "qty_on_hand", "qty_reserved",
                     "min_stock_level", "reorder_point", "max_stock_level"]


def product_version() -> list[Column]:
    # Latest update, then latest extract file, then the smallest price (NULL last).
    return [
        F.col("updated_at"),
        F.col("raw_file_path"),
        F.col("unit_price_eur").isNotNull(),
        -F.col("unit_price_eur"),
    ]


def product_current_state(products: DataFrame) -> DataFrame:
    """One current row per product from cleaned catalogue rows, with
    ``versions_seen`` = the number of distinct rows of that product."""
    picked = latest_rows(products.distinct(), "product_id", product_version(), count_as="versions_seen")
    return picked.select(*PRODUCT_COLUMNS, "raw_file_path", "versions_seen")


def inventory_current_state(inventory: DataFrame) -> DataFrame:
    """One current row per product and location from cleaned stock rows, with
    ``snapshots`` = the number of distinct rows of that pair, whichever file sent them."""
    states = latest_rows(inventory, PAIR, INVENTORY_VERSION)
    counts = inventory.drop("raw_file_path").distinct().groupBy(*PAIR).agg(F.count("*").alias("snapshots"))
    return states.join(counts, PAIR).select(*latest_inventory_columns(), "raw_file_path")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the last copy that was written to its end, 0 if there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=0)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the current-state table at ``path`` as of its last complete merge."""
    return spark.read.parquet(f"{path}/version={newest_version(spark, path)}")


def _upsert(spark: SparkSession, path: str, extract: DataFrame, keys: list[str], version: list[Column] | list[str],
            count_as: str, counted: list[str]) -> DataFrame:
    """Merge an extract into the current table at ``path`` and return the new table.

    ``<path>_seen`` keeps a digest of every distinct row merged so far, told apart by the
    ``counted`` columns. Counts come from there, and the greatest version stays current, so
    a merge that is repeated, or that starts again after a failure, changes nothing.
    """
    digest = F.xxhash64(*counted, *(F.col(c).isNull() for c in counted))
    rows = extract.select(*keys, digest.alias("digest")).distinct()
    seen = _existing(spark, f"{path}_seen")
    if seen is not None:
        rows = rows.join(seen, [*keys, "digest"], "left_anti")
    rows.write.mode("append").parquet(f"{path}_seen")
    counts = spark.read.parquet(f"{path}_seen").groupBy(*keys).agg(F.count("*").alias(count_as))
    last = newest_version(spark, path)
    both = current_table(spark, path).drop(count_as).unionByName(extract) if last else extract
    # What a failed merge has left under the next number is replaced.
    overwrite_table(latest_rows(both, keys, version).join(counts, keys), f"{path}/version={last + 1}")
    return current_table(spark, path)


def upsert_current_products(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Merge a cleaned catalogue extract into the current products table at
    ``path`` (created on first use) by ``product_id``; returns the new table."""
    extract = extract.select(*PRODUCT_COLUMNS, "raw_file_path")
    return _upsert(spark, path, extract, ["product_id"], product_version(), "versions_seen", extract.columns)


def upsert_current_inventory(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Merge a cleaned stock extract into the current stock table at ``path`` by
    product and location; returns the new table. A row that another file sends
    again unchanged counts once."""
    columns = [c for c in latest_inventory_columns() if c != "snapshots"]
    return _upsert(spark, path, extract.select(*columns, "raw_file_path"), PAIR, INVENTORY_VERSION, "snapshots", columns)


def latest_inventory_columns() -> list[str]:
    return ["product_id", "location_id", "inventory_id", "qty_on_hand", "qty_reserved", "min_stock_level",
            "reorder_point", "max_stock_level", "last_updated", "snapshots"]


def run_product_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue extract merged into a new current products table."""
    products = CleanedTables(spark, folder).kept("products")
    table = upsert_current_products(spark, f"{work_folder(spark, 'current')}/products", products)
    return table.select(*PRODUCT_COLUMNS, "versions_seen")


def run_inventory_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stock extract merged into a new current stock table."""
    inventory = CleanedTables(spark, folder).kept("inventory")
    table = upsert_current_inventory(spark, f"{work_folder(spark, 'current')}/inventory", inventory)
    return table.select(*latest_inventory_columns())


def run_stock_balance_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current stock table after merging the later stock extract into it.

    Raises ``ValueError`` if it differs from one run over both extracts.
    """
    first = CleanedTables(spark, folder).kept("inventory")
    later = clean(spark.read.parquet(f"{folder}/inventory_updates.parquet"), "inventory").kept
    path = f"{work_folder(spark, 'current')}/inventory"
    upsert_current_inventory(spark, path, first)
    merged = upsert_current_inventory(spark, path, later).select(*latest_inventory_columns())
    whole = inventory_current_state(first.unionByName(later)).select(*latest_inventory_columns())
    if not (merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()):
        raise ValueError("merging the later stock extract differs from one run over both extracts")
    return merged
