"""Jobs against the DuckDB formulation, and invariants that hold on any input."""

from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockmart.operators.keys import dense_key
from stockmart.plans import  facts, forecast, ledger, quality, stock
from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.dimensions import dim_customer, dim_product
from stockmart.plans.refresh import full_refresh
from stockmart.sources.raw import RAW_TABLES
from stockmart.streaming.balance import run_stream_stock_balance


def _bag(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        return v

    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return con


def test_kept_plus_rejected_is_input(spark, odd):
    t = CleanedTables(spark, odd)
    for name in RAW_TABLES:
        r = t.result(name)
        kept, rejected, total = r.kept.count(), r.rejected.count(), t.raw(name).count()
        assert kept + rejected == total, name
        assert r.rejected.where(F.col("reject_column").isNull()).count() == 0


def test_dense_key_independent_of_partitioning(spark):
    rows = [(i % 37, f"v{i % 5}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    one = dense_key(df, "k", ["a", "b", "c"], partitions=1).collect()
    many = dense_key(df.repartition(7), "k", ["a", "b", "c"], partitions=5).collect()
    assert sorted(r.k for r in one) == list(range(1, 501))
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    expected = sorted(rows)
    assert [tuple(r)[1:] for r in sorted(one)] == expected


def test_dimension_keys_follow_natural_key(spark, small):
    t = CleanedTables(spark, small)
    dim = dim_customer(t.kept("customers")).collect()
    assert sorted(r.sk_dim_customer for r in dim) == list(range(1, len(dim) + 1))
    ordered = sorted(dim, key=lambda r: r.sk_dim_customer)
    assert [r.customer_id_source for r in ordered] == sorted(r.customer_id_source for r in dim)


def test_lookups_never_multiply_rows(spark, odd):
    t = CleanedTables(spark, odd)
    products = t.kept("products")
    # several dimension rows per product id exist in the odd data
    dims = dim_product(products)
    assert dims.count() > dims.select("product_id_source").distinct().count()
    lines = t.distinct("sales_order_lines")
    orders = t.distinct("sales_orders")
    fact = facts.run_fact_sales_line(spark, odd)
    joined = lines.join(orders, "order_id").count()
    assert fact.count() <= joined
    assert fact.select("sk_fact_sales_line").distinct().count() == fact.count()


def test_ledger_balances(spark, small):
    t = CleanedTables(spark, small)
    led = ledger.ledger_from(t)
    ids = [r.movement_id for r in led.select("movement_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    by_type = {r.movement_type: r.q for r in led.groupBy("movement_type").agg(F.sum("qty_delta").alias("q")).collect()}
    opening = t.kept("inventory").agg(F.sum("qty_on_hand")).first()[0]
    assert by_type["initial_stock"] == opening
    assert by_type["sale"] < 0 < by_type["po_receipt"]
    closing = led.agg(F.sum("qty_delta")).first()[0]
    assert closing == by_type["initial_stock"] + by_type["po_receipt"] + by_type["sale"]


def test_daily_stock_filled_matches_brute_force(spark, small):
    moves = CleanedTables(spark, small).distinct("inventory_movements")
    got = {(r.product_id, r.location_id, r.stock_date): r.end_of_day_stock
           for r in stock.daily_stock_filled(moves, "2025-12-20", "2025-12-31").collect()}
    pdf = moves.select("product_id", "location_id", F.to_date("movement_ts").alias("d"), "qty_delta").toPandas()
    pdf["qty_delta"] = pdf["qty_delta"].fillna(Decimal("0"))
    days = pd.date_range("2025-12-20", "2025-12-31").date
    want = {}
    for (p, l), g in pdf[pdf.d <= days[-1]].groupby(["product_id", "location_id"]):
        for d in days:
            want[(p, l, d)] = sum(g[g.d <= d].qty_delta, Decimal("0"))
    assert got == want


def test_stream_balance_equals_batch(spark, small):
    streamed = {(r.product_id, r.location_id): (r.balance, r.movements) for r in run_stream_stock_balance(spark, small).collect()}
    moves = CleanedTables(spark, small).distinct("inventory_movements")
    batch = moves.groupBy("product_id", "location_id").agg(
        F.sum(F.coalesce("qty_delta", F.lit(0))).cast("decimal(15,2)").alias("b"), F.count("*").alias("n")
    )
    assert streamed == {(r.product_id, r.location_id): (r.b, r.n) for r in batch.collect()}
    last_day = stock.daily_stock(moves).groupBy("product_id", "location_id").agg(
        F.max_by("end_of_day_stock", "stock_date").alias("e")
    )
    assert {(r.product_id, r.location_id): r.e for r in last_day.collect()} == {k: v[0] for k, v in streamed.items()}


def test_forecast_matches_recursive_smoothing(spark, small):
    t = CleanedTables(spark, small)
    lines, orders = t.distinct("sales_order_lines"), t.distinct("sales_orders")
    got = {(r.product_id, r.location_id): r.forecast_qty
           for r in forecast.demand_forecast(lines, orders, alpha=0.4, horizon=1, last_month="2025-12-01").collect()}
    monthly = forecast.monthly_pair_demand(lines, orders).toPandas()
    months = pd.period_range("2024-01", "2025-12", freq="M")
    want = {}
    for (p, l), g in monthly.groupby(["product_id", "location_id"]):
        series = {pd.Period(m, "M"): q for m, q in zip(g.month, g.qty)}
        level = None
        for m in months:
            y = series.get(m, 0.0)
            level = y if level is None else 0.4 * y + 0.6 * level
        want[(p, l)] = level
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_persisted_cleaning_holds_raw_values_of_rejected_rows_only(spark, small):
    result = CleanedTables(spark, small).result("sales_order_lines")
    once = result.persisted()
    try:
        for name in ("kept", "rejected"):
            before, after = getattr(result, name), getattr(once, name)
            assert after.columns == before.columns
            assert sorted(map(str, after.collect())) == sorted(map(str, before.collect()))
        assert once.rejected.count() > 0
        assert once.staged.where("reject_column IS NULL AND __raw_raw_file_path IS NOT NULL").isEmpty()
    finally:
        once.staged.unpersist()


def test_full_refresh_is_repeatable(spark, small, tmp_path_factory):
    base = spark.sparkContext.getCheckpointDir()
    first = {r.table_name: r.row_count for r in full_refresh(spark, small, f"{base}/refresh-a").collect()}
    second = {r.table_name: r.row_count for r in full_refresh(spark, small, f"{base}/refresh-a").collect()}
    assert len(first) == 22 and first == second
    t = CleanedTables(spark, small)
    assert first["sales_order_lines"] == t.kept("sales_order_lines").count()
    a = spark.read.parquet(f"{base}/refresh-a/fact_sales_line")
    assert a.count() == facts.run_fact_sales_line(spark, small).count()
