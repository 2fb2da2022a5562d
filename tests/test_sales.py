"""Worked examples of the margin, allocation, stock age and append jobs, on rows made up for them."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockmart.operators.running import total_before
from stockmart.plans import facts, forecast, sales, stock
from stockmart.plans.cleaning import CleanedTables
from stockmart.session import work_folder


def test_margin_takes_the_cost_known_at_the_sale(spark):
    orders = spark.createDataFrame(
        [(1, datetime(2025, 3, 1, 9), "fulfilled"), (2, datetime(2025, 3, 5, 8), "partial"), (3, datetime(2025, 3, 5, 7, 59), "fulfilled"), (4, datetime(2025, 4, 1), "fulfilled"), (5, datetime(2025, 4, 1), "cancelled")],
        "order_id bigint, order_ts timestamp_ntz, status string",
    )
    lines = spark.createDataFrame([(i, i, 7, D(2), D(10)) for i in range(1, 6)] + [(6, 4, 8, D(1), D(3))], "line_id bigint, order_id bigint, product_id bigint, qty_fulfilled decimal(15,2), unit_price_eur decimal(15,2)")
    deliveries = spark.createDataFrame([(1, 1, 1, date(2025, 3, 3)), (2, 1, 1, date(2025, 3, 5)), (3, 1, 1, None), (4, 1, 1, date(2025, 5, 1))], "po_id bigint, supplier_id bigint, location_id bigint, actual_delivery date")
    received = spark.createDataFrame(
        [(1, 1, 7, D(5), D(4)), (2, 2, 7, D(5), D(6)), (3, 2, 7, D(5), D(7)), (4, 2, 7, D(0), D(99)), (5, 3, 7, D(5), D(99)), (6, 4, 7, D(5), D(99))],
        "line_id bigint, po_id bigint, product_id bigint, qty_received decimal(15,2), unit_cost_eur decimal(15,2)",
    )
    got = {(r.product_id, r.month): tuple(map(float, r[2:])) for r in sales.gross_margin(lines, orders, received, deliveries).collect()}
    assert got == {
        # Order 1 comes before any receipt; order 3 a minute before the second one; order 2 at the same time as it, with the larger line id.
        (7, date(2025, 3, 1)): (40.0, 22.0, 18.0, 2.0),
        (7, date(2025, 4, 1)): (20.0, 14.0, 6.0, 0.0),
        (8, date(2025, 4, 1)): (0.0, 0.0, 0.0, 1.0),
    }


def test_oldest_orders_are_served_first_and_in_part(spark):
    orders = spark.createDataFrame([(i, datetime(2025, 1, 9 - i), "partial" if i % 2 else "pending", 1) for i in range(1, 5)], "order_id bigint, order_ts timestamp_ntz, status string, location_id bigint")
    lines = spark.createDataFrame([(i, i, 7, D(10), D(4 if i == 4 else 0)) for i in range(1, 5)] + [(9, 1, 8, D(1), D(0))], "line_id bigint, order_id bigint, product_id bigint, qty_ordered decimal(15,2), qty_fulfilled decimal(15,2)")
    inventory = spark.createDataFrame([(1, 7, 1, D(20), D(5), D(0), D(0), D(0), datetime(2025, 1, 1), "f")],
                                      "inventory_id bigint, product_id bigint, location_id bigint, qty_on_hand decimal(15,2), qty_reserved decimal(15,2), min_stock_level decimal(15,2), reorder_point decimal(15,2), max_stock_level decimal(15,2), last_updated timestamp_ntz, raw_file_path string")
    got = {r.line_id: (float(r.allocated_qty), float(r.short_qty)) for r in sales.allocate_open_orders(lines, orders, inventory).collect()}
    assert got == {4: (6, 0), 3: (9, 1), 2: (0, 10), 1: (0, 10), 9: (0, 1)}


def test_stock_is_what_came_in_last(spark):
    at = [datetime(2025, 6, d, h) for d, h in ((1, 8), (2, 8), (2, 9), (2, 9), (3, 8), (4, 8))]
    moves = spark.createDataFrame(list(zip(range(1, 7), [7] * 6, [1] * 6, at, map(D, (5, 5, 5, 5, -8, 5)))), "movement_id bigint, product_id bigint, location_id bigint, movement_ts timestamp_ntz, qty_delta decimal(15,2)")
    got = {r.movement_id: (float(r.remaining_qty), r.age_days) for r in stock.stock_age(moves, "2025-06-03").collect()}
    assert got == {4: (5, 1), 3: (5, 1), 2: (2, 1)}
    assert stock.stock_age(moves.where("movement_id = 5")).count() == 0


def test_remaining_stock_sums_to_the_balance(spark, small):
    moves = CleanedTables(spark, small).distinct("inventory_movements", stock.MOVE_COLUMNS)
    pair = ["product_id", "location_id"]
    aged = stock.stock_age(moves).groupBy(*pair).agg(F.sum("remaining_qty").alias("q"))
    balance = moves.groupBy(*pair).agg(F.sum("qty_delta").alias("q")).where("q > 0")
    assert aged.exceptAll(balance).isEmpty() and balance.exceptAll(aged).isEmpty()


def test_running_total_is_cut_into_stretches(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS k", "id AS n", "id % 7 AS v")
    got = {r.n: r.before for r in total_before(rows, ["k"], F.floor(F.col("n") / 90), ["n"], "v", "before").collect()}
    assert got == {n: sum(m % 7 for m in range(n % 2, n, 2)) for n in range(1000)}
    whole = {r.n: r.before for r in total_before(rows, [], F.floor(F.col("n") / 90), [F.col("n").desc()], "v", "before", newest_first=True).collect()}
    assert whole == {n: sum(m % 7 for m in range(n + 1, 1000)) for n in range(1000)}


def test_classes_rank_no_product_in_one_task(spark, small):
    plan = sales.run_abc_classification(spark, small)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    fed = [below for line, below in zip(lines, lines[1:]) if "SinglePartition" in line]
    # Only sizes of partitions and totals of whole groups of ranks meet in one task.
    assert fed and all("HashAggregate" in line or "Project" in line for line in fed)


def test_later_orders_change_only_what_was_sold(spark, small):
    t = CleanedTables(spark, small)
    lines, orders = t.distinct("sales_order_lines"), t.distinct("sales_orders")
    columns = ["product_id", "location_id", "month", "forecast_qty", "baseline_qty"]
    late = F.col("order_ts") >= "2025-10-01"
    whole = forecast.forecast_backtest(lines, orders)
    assert whole.where("forecast_qty is null or forecast_qty < 0").isEmpty()
    early = forecast.forecast_backtest(lines, orders.where(~late))
    assert sorted(map(tuple, whole.select(columns).collect())) == sorted(map(tuple, early.select(columns).collect()))
    assert early.where("actual_qty <> 0").isEmpty() and not whole.where("actual_qty <> 0").isEmpty()
    forecast_error, mean_error = whole.agg(*(F.sum((F.col(c) - F.col("actual_qty")) ** 2) for c in ("forecast_qty", "baseline_qty"))).first()
    assert forecast_error <= 1.25 * mean_error


def test_an_append_may_be_repeated_and_refuses_unknown_columns(spark):
    path = f"{work_folder(spark, 'tables')}/fact"
    spark.createDataFrame([(1, 10, "a"), (2, 11, "b")], "key bigint, line bigint, text string").write.parquet(path)
    batch = spark.createDataFrame([("z", 13), ("y", 12), ("b", 11)], "text string, line bigint")
    want = [(1, 10, "a"), (2, 11, "b"), (3, 12, "y"), (4, 13, "z")]
    for _ in range(2):
        assert sorted(map(tuple, facts.append_facts(batch, path, "key", "line").collect())) == want
    with pytest.raises(ValueError, match="more"):
        facts.append_facts(batch.withColumn("more", F.lit(1)), path, "key", "line")
    assert sorted(map(tuple, facts.append_facts(batch.where("line > 90"), path, "key", "line").collect())) == want


def test_an_appended_batch_is_computed_once(spark):
    path, computed = f"{work_folder(spark, 'tables')}/fact", spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            computed.add(rows.num_rows)
            yield rows

    spark.createDataFrame([(1, 10)], "key bigint, line bigint").write.parquet(path)
    batch = spark.range(11, 14).toDF("line").mapInArrow(counted, "line bigint")
    assert facts.append_facts(batch, path, "key", "line").count() == 4 and computed.value == 3
