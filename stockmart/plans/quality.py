"""Schema rules and data-quality checks.

The operational schema's rules (required columns, unique keys, references,
enumerations, ranges, defaults, declared types) are checks that return the
offending rows, so a load can report them instead of failing on the first.
The documented business checks (over-served lines, wrong totals, negative
stock, impossible deliveries, sales of inactive products) follow the same
pattern.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.operators.latest import current_values
from stockmart.plans.cleaning import CleanedTables
from stockmart.session import work_folder
from stockmart.sources.raw import RAW_TABLES
from stockmart.sources.sinks import overwrite_table

# Required columns per table, besides each table's first column.
REQUIRED_COLUMNS = {
    "locations": ["location_code", "location_name", "location_type", "is_active"],
    "suppliers": ["supplier_code", "supplier_name", "is_active"],
    "products": ["sku", "product_name", "is_active", "created_at", "updated_at"],
    "customers": ["customer_code", "customer_name", "is_professional", "is_active"],
    "product_suppliers": ["product_id", "supplier_id", "is_preferred"],
    "inventory": ["product_id", "location_id", "qty_on_hand", "qty_reserved", "min_stock_level",
                  "reorder_point", "max_stock_level", "last_updated"],
    "sales_orders": ["customer_id", "location_id", "order_ts"],
    "sales_order_lines": ["order_id", "product_id"],
    "purchase_orders": ["supplier_id", "location_id", "created_at"],
    "purchase_order_lines": ["po_id", "product_id"],
    "inventory_movements": ["product_id", "location_id", "qty_delta", "movement_ts"],
}

# Unique keys per table besides the first column.
UNIQUE_KEYS = {
    "locations": [["location_code"]],
    "suppliers": [["supplier_code"]],
    "products": [["sku"]],
    "customers": [["customer_code"]],
    "product_suppliers": [["product_id", "supplier_id"]],
    "inventory": [["product_id", "location_id"]],
}

# Keys are counted in so many times the session's shuffle partitions.
KEY_PARTITIONS = 8

# References: (child table, column, parent table).
FOREIGN_KEYS = [
    ("product_suppliers", "product_id", "products"),
    ("product_suppliers", "supplier_id", "suppliers"),
    ("inventory", "product_id", "products"),
    ("inventory", "location_id", "locations"),
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "location_id", "locations"),
    ("sales_order_lines", "order_id", "sales_orders"),
    ("sales_order_lines", "product_id", "products"),
    ("purchase_orders", "supplier_id", "suppliers"),
    ("purchase_orders", "location_id", "locations"),
    ("purchase_order_lines", "po_id", "purchase_orders"),
    ("purchase_order_lines", "product_id", "products"),
    ("inventory_movements", "product_id", "products"),
    ("inventory_movements", "location_id", "locations"),
]

# Allowed values of the enumerated columns.
DOMAINS = [
    ("locations", "location_type", ["sanicenter", "regional_warehouse"]),
    ("customers", "customer_type", ["plumber", "contractor", "architect", "retailer", "individual"]),
    ("sales_orders", "status", ["pending", "fulfilled", "partial", "cancelled"]),
    ("sales_orders", "source", ["counter", "phone", "online", "erp_import"]),
    ("purchase_orders", "status", ["draft", "sent", "confirmed", "received", "partial", "cancelled"]),
    ("inventory_movements", "movement_type", ["sale", "po_receipt", "adjustment", "transfer", "initial_stock"]),
]

# Column defaults applied when a column is omitted from an incoming table.
DEFAULTS = {
    "locations": {"is_active": True},
    "suppliers": {"is_active": True},
    "products": {"is_active": True, "created_at": "load_ts", "updated_at": "load_ts"},
    "customers": {"is_professional": True, "is_active": True},
    "product_suppliers": {"is_preferred": False},
    "inventory": {"qty_on_hand": 0, "qty_reserved": 0, "min_stock_level": 0, "reorder_point": 0,
                  "max_stock_level": 0, "last_updated": "load_ts"},
}

# Declared product column types: text length limits and decimal types.
PRODUCT_TEXT_LIMITS = {"sku": 20, "product_name": 150, "category": 50, "subcategory": 50, "brand": 50,
                       "unit_of_measure": 20}
PRODUCT_TYPES = {"unit_weight_kg": "decimal(8,3)", "unit_price_eur": "decimal(10,2)",
                 "min_order_qty": "decimal(8,2)", "lead_time_days": "int"}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _first(df: DataFrame) -> str:
    return df.columns[0]


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per row and required column holding NULL: table, first-column
    value, column. Empty strings are values."""
    frames = []
    for name, cols in required.items():
        df = tables[name]
        first = _first(df)
        misses = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in [first, *cols]]))
        frames.append(
            df.select(F.col(first).cast("bigint").alias("row_id"), F.explode(misses).alias("column_name"))
            .select(F.lit(name).alias("table_name"), "row_id", "column_name")
        )
    return _union(frames)


def check_unique(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[Sequence[str]]] = UNIQUE_KEYS) -> DataFrame:
    """One row per key value held by two or more rows (rows with a NULL key
    column are skipped). Each table is read once, and all keys are counted in one
    shuffle, where a key is known by its number. Nearly all values differ, so they
    are dealt out before they are counted, to several times the usual partitions:
    a task then holds few of them."""
    known, frames = [], []
    for name, df in tables.items():
        values = []
        for cols in [[_first(df)], *keys.get(name, [])]:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            value = F.struct(F.lit(len(known)).alias("key"), F.array(*[F.col(c).cast("string") for c in cols]).alias("value"))
            values.append(F.when(present, value))
            known.append((name, ",".join(cols)))
        frames.append(df.select(F.inline(F.array_compact(F.array(*values)))))
    parts = KEY_PARTITIONS * int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = _union(frames).repartition(parts, "key", "value").groupBy("key", "value").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    names, columns = (F.array(*map(F.lit, part)) for part in zip(*known))
    return repeated.select(
        names[F.col("key")].alias("table_name"),
        columns[F.col("key")].alias("key_columns"),
        F.array_join("value", "|").alias("key_value"),
        "row_count",
    )


def check_foreign_key(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """One row per child row whose non-NULL reference has no parent row.

    References to one parent are unioned first, so each parent's keys are
    read and deduplicated once and joined once (an anti join, whose skewed
    partitions adaptive execution splits)."""
    by_parent: dict[str, list[DataFrame]] = {}
    for child, column, parent in references:
        c = tables[child]
        by_parent.setdefault(parent, []).append(
            c.where(F.col(column).isNotNull()).select(
                F.lit(child).alias("child_table"),
                F.col(_first(c)).cast("bigint").alias("row_id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_value"),
            )
        )
    frames = []
    for parent, refs in by_parent.items():
        p = tables[parent]
        keys = p.select(F.col(_first(p)).cast("bigint").alias("missing_value")).distinct()
        frames.append(_union(refs).join(keys, "missing_value", "left_anti"))
    return _union(frames).select("child_table", "row_id", "column_name", "missing_value")


def check_domain(tables: Mapping[str, DataFrame], domains=DOMAINS) -> DataFrame:
    """One row per row and enumerated column holding a value outside its set."""
    frames = []
    for name, column, allowed in domains:
        df = tables[name]
        frames.append(
            df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).select(
                F.lit(name).alias("table_name"),
                F.col(_first(df)).cast("bigint").alias("row_id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
            )
        )
    return _union(frames)


def check_range(suppliers: DataFrame, low: float = 0, high: float = 1) -> DataFrame:
    """Suppliers whose reliability score is outside [low, high]; NULL passes."""
    score = F.col("reliability_score")
    return suppliers.where(score.isNotNull() & ((score < low) | (score > high))).select(
        "supplier_id", "reliability_score"
    )


def apply_defaults(df: DataFrame, table: str, load_ts: str, schema: Mapping[str, str]) -> DataFrame:
    """Add each column of ``schema`` that ``df`` omits, with its default value
    (``load_ts`` for load-time defaults, NULL when the schema has none). A column
    that is present keeps its values, explicit NULLs included."""
    defaults = DEFAULTS.get(table, {})
    cols = []
    for name, type_name in schema.items():
        if name in df.columns:
            cols.append(F.col(name).cast(type_name).alias(name))
            continue
        value = defaults.get(name)
        if value == "load_ts":
            expr = F.lit(load_ts).cast("timestamp_ntz")
        else:
            expr = F.lit(value)
        cols.append(expr.cast(type_name).alias(name))
    return df.select(*cols)


def _product_fit(products: DataFrame) -> dict[str, Column]:
    checks = {}
    for name, limit in PRODUCT_TEXT_LIMITS.items():
        checks[name] = F.col(name).isNull() | (F.char_length(F.col(name)) <= limit)
    for name, type_name in PRODUCT_TYPES.items():
        checks[name] = F.col(name).isNull() | F.col(name).try_cast(type_name).isNotNull()
    return checks


def schema_violations(products: DataFrame) -> DataFrame:
    """Product rows that do not fit the declared column types, with the first
    failing column."""
    checks = _product_fit(products)
    failing = F.coalesce(*[F.when(~ok, F.lit(c)) for c, ok in checks.items()])
    return products.withColumn("failed_column", failing).where(F.col("failed_column").isNotNull())


def conform_schema(products: DataFrame) -> DataFrame:
    """Cleaned products cast to the declared types; rows that do not fit are
    left out (``schema_violations`` lists them)."""
    checks = _product_fit(products)
    fits = reduce(lambda a, b: a & b, checks.values())
    return products.where(fits).select(
        "product_id", "sku", "product_name", "category", "subcategory", "brand", "unit_of_measure",
        F.col("unit_weight_kg").cast("decimal(8,3)").alias("unit_weight_kg"),
        F.col("unit_price_eur").cast("decimal(10,2)").alias("unit_price_eur"),
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        F.col("min_order_qty").cast("decimal(8,2)").alias("min_order_qty"),
        "is_active", "created_at", "updated_at",
    )


def check_over_fulfilled(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("qty_fulfilled") > F.col("qty_ordered")).select(
        "line_id", "order_id", "product_id", "qty_ordered", "qty_fulfilled"
    )


def check_over_received(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("qty_received") > F.col("qty_ordered")).select(
        "line_id", "po_id", "product_id", "qty_ordered", "qty_received"
    )


def _line_total_mismatch(lines: DataFrame, kind: str, order_col: str, price_col: str) -> DataFrame:
    expected = F.round(F.col("qty_ordered") * F.col(price_col), 2).cast("decimal(15,2)")
    return lines.withColumn("expected_total", expected).where(
        F.col("expected_total") != F.col("line_total_eur")
    ).select(
        F.lit(kind).alias("line_kind"),
        "line_id",
        F.col(order_col).alias("order_id"),
        "expected_total",
        "line_total_eur",
    )


def check_line_total(sales_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Lines whose total differs from quantity x unit price (rounded half up)."""
    return _line_total_mismatch(sales_lines, "sales", "order_id", "unit_price_eur").unionByName(
        _line_total_mismatch(purchase_lines, "purchase", "po_id", "unit_cost_eur")
    )


def check_delivery_order(purchase_orders: DataFrame) -> DataFrame:
    """Orders delivered on a day before the day they were created."""
    return purchase_orders.where(F.col("actual_delivery") < F.to_date("created_at")).select(
        "po_id", "supplier_id", "created_at", "actual_delivery"
    )


def check_inactive_products(
    products: DataFrame,
    sales_lines: DataFrame,
    sales_orders: DataFrame,
    purchase_lines: DataFrame,
    purchase_orders: DataFrame,
) -> DataFrame:
    """Lines dated after their product became inactive.

    A product's state is its latest catalogue row; if several rows share that
    time, any inactive one makes it inactive (``min`` of the flag)."""
    state = current_values(products, "product_id", "updated_at", ["is_active", "updated_at"]).where(
        ~F.col("is_active")
    ).select("product_id", F.col("updated_at").alias("inactive_since"))
    sales = sales_lines.select("line_id", "order_id", "product_id").join(
        sales_orders.select("order_id", F.col("order_ts").alias("txn_ts")), "order_id"
    )
    purchases = purchase_lines.select("line_id", "po_id", "product_id").join(
        purchase_orders.select("po_id", F.col("created_at").alias("txn_ts")), "po_id"
    )
    txns = sales.select(F.lit("sales").alias("line_kind"), "line_id", "product_id", "txn_ts").unionByName(
        purchases.select(F.lit("purchase").alias("line_kind"), "line_id", "product_id", "txn_ts")
    )
    return txns.join(state, "product_id").where(F.col("txn_ts") > F.col("inactive_since")).select(
        "line_kind", "line_id", "product_id", "txn_ts", "inactive_since"
    ).distinct()


def order_total_check(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose total differs from the sum of their lines' totals."""
    sums = lines.groupBy("order_id").agg(F.sum("line_total_eur").alias("lines_total"))
    return orders.join(sums, "order_id").where(F.col("total_amount_eur") != F.col("lines_total")).select(
        "order_id",
        F.col("total_amount_eur").alias("header_total"),
        F.col("lines_total").cast("decimal(15,2)").alias("lines_total"),
        (F.col("total_amount_eur") - F.col("lines_total")).cast("decimal(15,2)").alias("difference"),
    )


def _kept(t: CleanedTables, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: t.kept(n) for n in names}


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(_kept(CleanedTables(spark, folder)))


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique(_kept(CleanedTables(spark, folder)))


def run_check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_key(_kept(CleanedTables(spark, folder)))


def run_check_domain(spark: SparkSession, folder: str) -> DataFrame:
    names = sorted({d[0] for d in DOMAINS})
    return check_domain(_kept(CleanedTables(spark, folder), names))


def run_check_range(spark: SparkSession, folder: str) -> DataFrame:
    return check_range(CleanedTables(spark, folder).kept("suppliers"))


def run_conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The products that fit; those that don't are written to a work folder with the column that failed."""
    products = CleanedTables(spark, folder).kept("products")
    overwrite_table(schema_violations(products), f"{work_folder(spark, 'violations')}/products")
    return conform_schema(products)


def run_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned products that ``run_conform_schema`` leaves out: first failing column and its value."""
    found = schema_violations(CleanedTables(spark, folder).kept("products"))
    columns = [*PRODUCT_TEXT_LIMITS, *PRODUCT_TYPES]
    value = F.coalesce(*(F.when(F.col("failed_column") == c, F.col(c).cast("string")) for c in columns))
    return found.select("product_id", F.col("failed_column").alias("column_name"), value.alias("value"), "raw_file_path")


def run_check_over_fulfilled(spark: SparkSession, folder: str) -> DataFrame:
    lines = CleanedTables(spark, folder).distinct(
        "sales_order_lines", ["order_id", "product_id", "qty_ordered", "qty_fulfilled"]
    )
    return check_over_fulfilled(lines)


def run_check_over_received(spark: SparkSession, folder: str) -> DataFrame:
    return check_over_received(CleanedTables(spark, folder).distinct("purchase_order_lines"))


def run_check_line_total(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    sales = t.distinct("sales_order_lines", ["order_id", "qty_ordered", "unit_price_eur", "line_total_eur"])
    return check_line_total(sales, t.distinct("purchase_order_lines"))


def run_check_delivery_order(spark: SparkSession, folder: str) -> DataFrame:
    headers = CleanedTables(spark, folder).distinct("purchase_orders", ["supplier_id", "created_at", "actual_delivery"])
    return check_delivery_order(headers)


def run_check_inactive_products(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    return check_inactive_products(
        t.kept("products"),
        t.distinct("sales_order_lines", ["order_id", "product_id"]),
        t.distinct("sales_orders", ["order_ts"]),
        t.distinct("purchase_order_lines", ["po_id", "product_id"]),
        t.distinct("purchase_orders", ["created_at"]),
    )


def run_order_total_check(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    return order_total_check(
        t.distinct("sales_orders", ["total_amount_eur"]),
        t.distinct("sales_order_lines", ["order_id", "line_total_eur"]),
    )
