"""Physical plan checks: built-in expressions only, pruned scans, no
single-task exchange over a growing table."""

import pytest

from stockmart.plans import cleaning, demand, facts, history, quality, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_lines_scan_is_pruned(spark, small):
    plan = _plan(demand.run_demand(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "line_total_eur" in line]
    assert scans and all("raw_file_path" not in s for s in scans)


def test_movement_notes_stay_out_of_stock_jobs(spark, small):
    plan = _plan(stock.run_daily_stock(spark, small))
    assert "notes" not in plan


def test_unique_keys_read_each_table_once(spark, small):
    plan = _plan(quality.run_check_unique(spark, small))
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("FileScan parquet") == 11 and initial.count("Exchange hashpartitioning") == 1


def test_product_versions_are_picked_without_a_join(spark, small):
    products = cleaning.CleanedTables(spark, small).kept("products")
    assert "Join" not in _plan(history.product_versions(products))


def test_filled_days_are_made_after_the_last_shuffle(spark, small):
    plan = _plan(stock.run_daily_stock_filled(spark, small)).split("== Initial Plan ==")[-1]
    assert plan.count("FileScan parquet") == 1 and plan.index("Generate explode") < plan.index("Exchange")


def test_key_values_are_counted_in_many_partitions(spark):
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(quality.check_unique({"orders": spark.range(9).toDF("order_id")}))
    assert f", {quality.KEY_PARTITIONS * before})" in plan
