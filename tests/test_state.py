"""Current-state tables: merging extracts one by one equals one run over all."""

import os
import tempfile

from pyspark.sql import functions as F

from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.state import (
    current_table,
    latest_inventory_columns,
    product_current_state,
    upsert_current_inventory,
    upsert_current_products,
)
from stockmart.plans.stock import latest_inventory


def _split_by_file(df):
    files = sorted(r.raw_file_path for r in df.select("raw_file_path").distinct().collect())
    middle = files[len(files) // 2]
    return df.where(F.col("raw_file_path") < middle), df.where(F.col("raw_file_path") >= middle)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_product_upsert_equals_single_run(spark, odd):
    products = CleanedTables(spark, odd).kept("products")
    older, newer = _split_by_file(products)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current_products")
    upsert_current_products(spark, path, older)
    merged = upsert_current_products(spark, path, newer)
    whole = product_current_state(products)
    assert _rows(merged, whole.columns) == _rows(whole, whole.columns)
    assert merged.count() == products.select("product_id").distinct().count()


def test_inventory_upsert_equals_single_run(spark, odd):
    inventory = CleanedTables(spark, odd).kept("inventory")
    # Snapshots arrive in time order: the older half lands first.
    cut = inventory.select(F.percentile_approx("last_updated", 0.5)).first()[0]
    older, newer = inventory.where(F.col("last_updated") < cut), inventory.where(F.col("last_updated") >= cut)
    assert older.count() > 0 and newer.count() > 0
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current_inventory")
    upsert_current_inventory(spark, path, older)
    merged = upsert_current_inventory(spark, path, newer)
    whole = latest_inventory(inventory.distinct())
    cols = latest_inventory_columns()
    assert _rows(merged, cols) == _rows(whole, cols)


def test_merging_an_extract_again_changes_nothing(spark, odd):
    tables = CleanedTables(spark, odd)
    for upsert, extract in ((upsert_current_products, tables.kept("products")), (upsert_current_inventory, tables.kept("inventory"))):
        path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current")
        half = extract.where(F.xxhash64(extract.columns[0]) % 2 == 0)
        once = upsert(spark, path, extract)
        before = _rows(once, once.columns)
        for again in (extract, half):
            assert _rows(upsert(spark, path, again), once.columns) == before


def test_failed_merge_leaves_the_table_in_use(spark, odd):
    products = CleanedTables(spark, odd).kept("products")
    older, newer = _split_by_file(products)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current_products")
    first = upsert_current_products(spark, path, older)
    # What a merge leaves that was stopped while it wrote: rows without the mark of a complete table.
    first.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=2")
    assert _rows(current_table(spark, path), first.columns) == _rows(first, first.columns)
    merged = upsert_current_products(spark, path, newer)
    whole = product_current_state(products)
    assert _rows(merged, whole.columns) == _rows(whole, whole.columns)
