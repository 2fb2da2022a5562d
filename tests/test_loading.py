"""The operational load against a plain version of its rules, and a chain of quarantined parents."""

from collections import Counter

from stockmart.plans import loading, quality
from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.state import INVENTORY_VERSION
from stockmart.session import work_folder
from stockmart.sources.raw import RAW_TABLES

VERSIONS = {
    "products": lambda r: (r["updated_at"], r["raw_file_path"], r["unit_price_eur"] is not None, -(r["unit_price_eur"] or 0)),
    "inventory": lambda r: tuple(r[c] for c in INVENTORY_VERSION),
    "product_suppliers": lambda r: (-r["id"],),
}


def plain_load(tables):
    """Quarantined rows by table, rule by rule over lists of dictionaries."""
    loaded, out = {}, []
    for table, (columns, rows) in tables.items():
        required = {columns[0], *quality.REQUIRED_COLUMNS[table]}
        sets = {c: allowed for t, c, allowed in quality.DOMAINS if t == table}
        good = []
        for row in rows:
            null = [c for c in columns if c in required and row[c] is None]
            outside = [c for c in columns if c in sets and row[c] is not None and row[c] not in sets[c]]
            score = row.get("reliability_score")
            if null or outside:
                out.append((table, row[columns[0]], "null" if null else "domain", (null or outside)[0]))
            elif score is not None and not 0 <= score <= 1:
                out.append((table, row[columns[0]], "range", "reliability_score"))
            else:
                good.append(row)
        best = {}
        for key in [[columns[0]], *([loading.PAIR_KEYS[table]] if table in loading.PAIR_KEYS else [])]:
            for row in good:
                name = tuple(row[c] for c in key)
                best[name] = max(best.get(name, row), row, key=VERSIONS.get(table, lambda r: 0))
        first = [all(best[k] is r for k in best_keys(table, columns, r)) for r in good]
        kept = [r for r, is_first in zip(good, first) if is_first]
        out += [(table, r[columns[0]], "key", None) for r, is_first in zip(good, first) if not is_first]
        refs = {c: loaded[p] for t, c, p in quality.FOREIGN_KEYS if t == table}
        orphans = [(r, next((c for c in columns if c in refs and r[c] is not None and r[c] not in refs[c]), None)) for r in kept]
        out += [(table, r[columns[0]], "parent", c) for r, c in orphans if c]
        loaded[table] = {r[columns[0]] for r, c in orphans if not c}
    return out, loaded


def best_keys(table, columns, row):
    keys = [[columns[0]], *([loading.PAIR_KEYS[table]] if table in loading.PAIR_KEYS else [])]
    return [tuple(row[c] for c in key) for key in keys]


def test_load_equals_plain_rules(spark, odd):
    t = CleanedTables(spark, odd)
    tables = {n: t.distinct(n) for n in RAW_TABLES}
    target = work_folder(spark, "operational")
    got = Counter(map(tuple, loading.load_operational_tables(tables, target).collect()))
    want, loaded = plain_load({n: (df.columns, [r.asDict() for r in df.collect()]) for n, df in tables.items()})
    assert got == Counter(want) and {r[2] for r in want} >= {"null", "domain", "parent"}
    for n, df in tables.items():
        kept, out = spark.read.parquet(f"{target}/{n}"), spark.read.parquet(f"{target}/quarantine/{n}")
        assert kept.columns == df.columns and out.columns == [*df.columns, "rule", "column_name"]
        assert {r[0] for r in kept.select(df.columns[0]).collect()} == loaded[n] and kept.count() + out.count() == df.count()


def test_quarantined_rows_take_their_children_along(spark):
    locations = spark.createDataFrame([(1, "L1", "One", "sanicenter", True), (2, "L2", None, "sanicenter", True)],
                                      "location_id bigint, location_code string, location_name string, location_type string, is_active boolean")
    customers = spark.createDataFrame([(7, "C7", "Seven", "plumber", True, True)],
                                      "customer_id bigint, customer_code string, customer_name string, customer_type string, is_professional boolean, is_active boolean")
    orders = spark.sql("SELECT id AS order_id, 7L AS customer_id, id AS location_id, current_timestamp() AS order_ts, 'pending' AS status, 'phone' AS source FROM range(1, 4)")
    products = spark.sql("SELECT 5L AS product_id, 'S' AS sku, 'P' AS product_name, true AS is_active, current_timestamp() AS created_at, current_timestamp() AS updated_at, 1.5BD AS unit_price_eur, 'f' AS raw_file_path")
    lines = spark.sql("SELECT id + 10 AS line_id, id AS order_id, 5L AS product_id FROM range(1, 4)")
    tables = {"locations": locations, "products": products, "customers": customers, "sales_orders": orders, "sales_order_lines": lines}
    target = work_folder(spark, "operational")
    for _ in range(2):  # a second load replaces the first
        report = loading.load_operational_tables(tables, target)
        assert sorted(map(tuple, report.collect())) == [
            ("locations", 2, "null", "location_name"),
            ("sales_order_lines", 12, "parent", "order_id"), ("sales_order_lines", 13, "parent", "order_id"),
            ("sales_orders", 2, "parent", "location_id"), ("sales_orders", 3, "parent", "location_id"),
        ]
        assert [r.line_id for r in spark.read.parquet(f"{target}/sales_order_lines").collect()] == [11]


def test_copies_are_loaded_or_quarantined_once(spark):
    columns = "supplier_id bigint, supplier_code string, supplier_name string, reliability_score double, is_active boolean"
    rows = [(1, "a", "one", 0.5, True)] * 3 + [(2, "b", None, 0.5, True)] * 2 + [(None, "c", "three", 0.5, True)] * 2 + [(4, "d", "four", 2.0, True)]
    target = work_folder(spark, "operational")
    report = loading.load_operational_tables({"suppliers": spark.createDataFrame(rows, columns)}, target)
    found = Counter((r.row_id, r.rule, r.column_name) for r in report.collect())
    assert found == {(2, "null", "supplier_name"): 1, (None, "null", "supplier_id"): 1, (4, "range", "reliability_score"): 1}
    assert [tuple(r) for r in spark.read.parquet(f"{target}/suppliers").collect()] == [(1, "a", "one", 0.5, True)]
