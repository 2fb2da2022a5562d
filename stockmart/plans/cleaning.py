"""Cleaning jobs: raw extract -> staging table, with rejected rows kept apart.

Every table's rules are listed below as data and applied by
``stockmart.operators.cleaning.apply_rules``: one narrow stage per table, no
shuffle, no Python evaluation. Duplicates pass through; deduplication is the
readers' choice (most analytics count exact duplicate rows once).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.operators.cleaning import CleanResult, Rule, TableRules, apply_compiled, compile_rules
from stockmart.session import use_utc, work_folder
from stockmart.sources.raw import RAW_TABLES, read_raw
from stockmart.sources.sinks import overwrite_table

MONEY = "decimal(15,2)"


@dataclass(frozen=True)
class CleaningOptions:
    """Settings that differ between a stand-alone cleaning and the connected
    pipeline.

    ``id_limit``: drop rows whose parsed id has ``abs(id) >= id_limit``
    (None keeps every non-NULL id). ``default_customer_type`` fills a missing
    customer type. ``warehouse_type`` is how the cleaned warehouse type is
    finally spelled (the enumeration uses ``regional_warehouse``).
    """

    id_limit: int | None = None
    default_customer_type: str = "individual"
    warehouse_type: str = "regional_warehouse"


DEFAULT_OPTIONS = CleaningOptions()


# ----------------------------------------------------------------- rule helpers

def _same(name: str) -> Rule:
    return Rule(name, lambda c, t, n=name: c[n])


def _text(name: str, f, required: bool = False, stage: int = 0) -> Rule:
    keep = (lambda v, c: v.isNotNull()) if required else None
    return Rule(name, lambda c, t, n=name: f(c[n]), keep=keep, reason="missing value", stage=stage)


def _id(name: str, options: CleaningOptions, optional: bool = False) -> Rule:
    def keep(v: Column, c) -> Column:
        ok = v.isNotNull()
        if options.id_limit is not None:
            ok = ok & (F.abs(v) < options.id_limit)
        return ok

    def optional_keep(v: Column, c) -> Column:
        if options.id_limit is None:
            return F.lit(True)
        return v.isNull() | (F.abs(v) < options.id_limit)

    return Rule(
        name,
        lambda c, t, n=name: fn.parse_id(c[n], t[n]),
        keep=optional_keep if optional else keep,
        reason="invalid id",
    )


def _decimal(name: str) -> Rule:
    return Rule(name, lambda c, t, n=name: fn.parse_decimal(c[n]))


def _positive_amount(name: str) -> Rule:
    return Rule(
        name,
        lambda c, t, n=name: fn.parse_decimal(c[n]),
        keep=lambda v, c: v > 0,
        reason="amount missing or not positive",
    )


def _stock(name: str, fill: int) -> Rule:
    return Rule(
        name,
        lambda c, t, n=name: F.coalesce(fn.parse_decimal(c[n]), F.lit(fill).cast(MONEY)),
        keep=lambda v, c: v > -1,
        reason="quantity below -1",
    )


def _positive_days(name: str, strip_days: bool = False) -> Rule:
    def value(c, t, n=name):
        raw = F.replace(F.trim(c[n]), F.lit("days"), F.lit("")) if strip_days else c[n]
        return fn.parse_integer(raw)

    return Rule(name, value, keep=lambda v, c: v > 0, reason="days missing or not positive")


def _timestamp(name: str) -> Rule:
    return Rule(
        name,
        lambda c, t, n=name: fn.parse_timestamp(c[n]),
        keep=lambda v, c: v.isNotNull(),
        reason="unparsable timestamp",
    )


def _flag(name: str) -> Rule:
    return Rule(name, lambda c, t, n=name: fn.parse_flag(c[n]))


def _min_order(name: str) -> Rule:
    def value(c, t, n=name):
        up = F.ceil(fn.parse_decimal(F.trim(c[n])))
        return F.when(up > 0, up).otherwise(F.lit(1)).cast(MONEY)

    return Rule(name, value)


def _unsigned_decimal(name: str) -> Rule:
    return Rule(name, lambda c, t, n=name: fn.parse_decimal(F.replace(c[n], F.lit("-"), F.lit(""))))


# ----------------------------------------------------------------- table rules

def location_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("location_id"),
        _text("location_type", fn.location_type),
        _text("city", fn.text_title),
        _text("location_name", fn.text_title, required=True),
        _flag("is_active"),
        _text("region", fn.region_text),
        _text("address", fn.text_title, required=True),
        _text("postal_code", fn.postal_code),
        Rule(
            "location_code",
            lambda c, t: fn.location_code(c["location_type"], c["city"]),
            stage=1,
        ),
        Rule(
            "location_type",
            lambda c, t: F.when(
                c["location_type"] == F.lit("regional warehouse"), F.lit(o.warehouse_type)
            ).otherwise(c["location_type"]),
            stage=2,
        ),
    ]
    output = ["location_id", "location_code", "location_name", "location_type", "address", "city",
              "postal_code", "region", "storage_capacity_m3", "is_active", "raw_file_path"]
    return TableRules("locations", rules, output, {"location_id": "bigint"})


def supplier_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("supplier_id"),
        _text("supplier_code", fn.supplier_code),
        _text("contact_name", fn.text_title, required=True),
        _text("country", fn.text_title),
        _text("supplier_name", F.trim),
        _text("email", fn.supplier_email, required=True),
        _decimal("avg_lead_time_days"),
        _decimal("reliability_score"),
        _flag("is_active"),
    ]
    output = ["supplier_id", "supplier_code", "supplier_name", "contact_name", "email", "country",
              "avg_lead_time_days", "reliability_score", "is_active", "raw_file_path"]
    return TableRules("suppliers", rules, output, {"supplier_id": "bigint"})


def product_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("product_id"),
        _text("sku", fn.product_sku),
        Rule("subcategory", lambda c, t: F.coalesce(fn.text_title(c["subcategory"]), F.lit("Unknown"))),
        _positive_days("lead_time_days", strip_days=True),
        _min_order("min_order_qty"),
        _unsigned_decimal("unit_price_eur"),
        _unsigned_decimal("unit_weight_kg"),
        _text("product_name", F.trim),
        _text("category", fn.text_title),
        _text("brand", fn.text_title),
        _text("unit_of_measure", fn.text_lower),
        _flag("is_active"),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ]
    output = ["product_id", "sku", "product_name", "category", "subcategory", "brand", "unit_of_measure",
              "unit_weight_kg", "unit_price_eur", "lead_time_days", "min_order_qty", "is_active",
              "created_at", "updated_at", "raw_file_path"]
    return TableRules("products", rules, output, {"product_id": "bigint"})


def customer_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("customer_id"),
        _text("customer_code", fn.customer_code),
        _text("customer_name", fn.text_title, required=True),
        Rule(
            "customer_type",
            lambda c, t: F.coalesce(fn.text_lower(c["customer_type"]), F.lit(o.default_customer_type)),
        ),
        _text("address", fn.text_title, required=True),
        _text("city", fn.text_title),
        _text("postal_code", fn.postal_code),
        _text("region", fn.region_text),
        _flag("is_professional"),
        _flag("is_active"),
    ]
    output = ["customer_id", "customer_code", "customer_name", "customer_type", "address", "city",
              "postal_code", "region", "is_professional", "is_active", "raw_file_path"]
    return TableRules("customers", rules, output, {"customer_id": "bigint"})


def product_supplier_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("id"),
        _positive_amount("supplier_unit_cost_eur"),
        _id("product_id", o),
        _id("supplier_id", o),
        _flag("is_preferred"),
        _positive_days("supplier_lead_time_days"),
    ]
    output = ["id", "product_id", "supplier_id", "supplier_unit_cost_eur", "supplier_lead_time_days",
              "is_preferred", "raw_file_path"]
    return TableRules("product_suppliers", rules, output, {"id": "bigint"})


# Fill values for missing stock quantities.
INVENTORY_FILLS = {
    "qty_on_hand": 50,
    "qty_reserved": 0,
    "min_stock_level": 50,
    "reorder_point": 20,
    "max_stock_level": 100,
}


def inventory_rules(o: CleaningOptions = DEFAULT_OPTIONS, fills: dict[str, int] | None = None) -> TableRules:
    fills = {**INVENTORY_FILLS, **(fills or {})}
    rules = [
        _same("inventory_id"),
        _id("product_id", o),
        _id("location_id", o),
        *[_stock(name, fill) for name, fill in fills.items()],
        _timestamp("last_updated"),
    ]
    output = ["inventory_id", "product_id", "location_id", "qty_on_hand", "qty_reserved",
              "min_stock_level", "reorder_point", "max_stock_level", "last_updated", "raw_file_path"]
    return TableRules("inventory", rules, output, {"inventory_id": "bigint"})


def movement_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _decimal("qty_delta"),
        _id("movement_id", o),
        _id("product_id", o),
        _id("location_id", o),
        _id("ref_order_id", o, optional=True),
        _text("movement_type", fn.text_lower),
        _text("ref_order_type", fn.text_lower),
        _text("notes", fn.text_lower),
        _timestamp("movement_ts"),
    ]
    output = ["movement_id", "product_id", "location_id", "movement_type", "qty_delta", "ref_order_id",
              "ref_order_type", "movement_ts", "notes", "raw_file_path"]
    return TableRules("inventory_movements", rules, output)


def sales_order_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("order_id"),
        _id("customer_id", o),
        _id("location_id", o),
        _timestamp("order_ts"),
        _text("status", fn.text_lower),
        _text("source", fn.text_lower, required=True),
        _positive_amount("total_amount_eur"),
    ]
    output = ["order_id", "customer_id", "location_id", "order_ts", "status", "source",
              "total_amount_eur", "raw_file_path"]
    return TableRules("sales_orders", rules, output, {"order_id": "bigint"})


def sales_line_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("line_id"),
        _id("order_id", o),
        _id("product_id", o),
        _stock("qty_ordered", 0),
        _stock("qty_fulfilled", 0),
        _positive_amount("unit_price_eur"),
        _positive_amount("line_total_eur"),
    ]
    output = ["line_id", "order_id", "product_id", "qty_ordered", "qty_fulfilled", "unit_price_eur",
              "line_total_eur", "raw_file_path"]
    return TableRules("sales_order_lines", rules, output, {"line_id": "bigint"})


def purchase_order_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _id("po_id", o),
        _id("supplier_id", o),
        _id("location_id", o),
        _timestamp("created_at"),
        Rule(
            "expected_delivery",
            lambda c, t: fn.parse_date(c["expected_delivery"]),
            keep=lambda v, c: v.isNotNull(),
            reason="unparsable date",
        ),
        Rule(
            "actual_delivery",
            lambda c, t: fn.parse_date(c["actual_delivery"]),
            keep=lambda v, c: v.isNotNull() | fn.null_tokens(c["actual_delivery"]).isNull(),
            reason="unparsable date",
        ),
        _text("status", fn.text_lower),
        _positive_amount("total_cost_eur"),
    ]
    output = ["po_id", "supplier_id", "location_id", "created_at", "expected_delivery", "actual_delivery",
              "status", "total_cost_eur", "raw_file_path"]
    return TableRules("purchase_orders", rules, output)


def purchase_line_rules(o: CleaningOptions = DEFAULT_OPTIONS) -> TableRules:
    rules = [
        _same("line_id"),
        _id("product_id", o),
        _id("po_id", o),
        _stock("qty_ordered", 0),
        _stock("qty_received", 0),
        _positive_amount("unit_cost_eur"),
        _positive_amount("line_total_eur"),
    ]
    output = ["line_id", "po_id", "product_id", "qty_ordered", "qty_received", "unit_cost_eur",
              "line_total_eur", "raw_file_path"]
    return TableRules("purchase_order_lines", rules, output, {"line_id": "bigint"})


TABLE_RULES = {
    "locations": location_rules,
    "suppliers": supplier_rules,
    "products": product_rules,
    "customers": customer_rules,
    "product_suppliers": product_supplier_rules,
    "inventory": inventory_rules,
    "inventory_movements": movement_rules,
    "sales_orders": sales_order_rules,
    "sales_order_lines": sales_line_rules,
    "purchase_orders": purchase_order_rules,
    "purchase_order_lines": purchase_line_rules,
}


_COMPILED: dict = {}


def clean(df: DataFrame, table: str, options: CleaningOptions = DEFAULT_OPTIONS) -> CleanResult:
    """Clean a raw extract of ``table``; returns kept and rejected rows.

    The rule expressions are compiled once per table, options, input schema
    and JVM, then reused by every job of the process."""
    types = {f.name: f.dataType for f in df.schema.fields}
    key = (table, options, tuple((n, t.simpleString()) for n, t in types.items()),
           id(df.sparkSession.sparkContext._jvm))
    compiled = _COMPILED.get(key)
    if compiled is None:
        compiled = compile_rules(TABLE_RULES[table](options), types)
        _COMPILED[key] = compiled
    return apply_compiled(df, compiled)


# Columns that identify a row: rows equal in them are exact copies. For every
# other table it is the first column.
IDENTITY_COLUMNS = {"products": ["product_id", "raw_file_path", "unit_price_eur", "updated_at"]}


def identity_columns(table: str, df: DataFrame) -> list[str]:
    return IDENTITY_COLUMNS.get(table, [df.columns[0]])


class CleanedTables:
    """Lazy access to the cleaned extracts of one raw folder.

    ``kept(name)`` is the cleaned table, duplicates included; ``distinct(name)``
    counts exact duplicate rows once, which is what the star schema and the
    analytics read.
    """

    def __init__(self, spark: SparkSession, folder: str, options: CleaningOptions = DEFAULT_OPTIONS):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.options = options

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def result(self, name: str) -> CleanResult:
        return clean(self.raw(name), name, self.options)

    def kept(self, name: str) -> DataFrame:
        return self.result(name).kept

    def distinct(self, name: str, columns=None) -> DataFrame:
        """Exact duplicate rows counted once.

        With ``columns`` only those columns (plus the identity columns) are
        kept before deduplicating: since rows equal in their identity columns
        are copies, this equals deduplicating whole rows and projecting, but
        shuffles only what the reader needs.
        """
        df = self.kept(name)
        if columns is not None:
            df = df.select(*dict.fromkeys([*identity_columns(name, df), *columns]))
        return df.distinct()


def write_cleaned(spark: SparkSession, folder: str, staging: str, table: str,
                  options: CleaningOptions = DEFAULT_OPTIONS) -> None:
    """Clean one extract and overwrite ``<staging>/<table>``; rejected rows
    overwrite ``<staging>/rejected/<table>``."""
    result = CleanedTables(spark, folder, options).result(table)
    overwrite_table(result.kept, f"{staging.rstrip('/')}/{table}")
    overwrite_table(result.rejected, f"{staging.rstrip('/')}/rejected/{table}")


def _runner(table: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        staging = work_folder(spark, "staging")
        write_cleaned(spark, folder, staging, table)
        return spark.read.parquet(f"{staging}/{table}")

    run.__name__ = f"run_clean_{table}"
    run.__doc__ = f"Cleaned ``{table}`` from the raw extract in ``folder``, written to a staging table and read back (duplicates pass through)."
    return run


run_clean_locations = _runner("locations")
run_clean_suppliers = _runner("suppliers")
run_clean_products = _runner("products")
run_clean_customers = _runner("customers")
run_clean_product_suppliers = _runner("product_suppliers")
run_clean_inventory = _runner("inventory")
run_clean_movements = _runner("inventory_movements")
run_clean_sales_orders = _runner("sales_orders")
run_clean_sales_lines = _runner("sales_order_lines")
run_clean_purchase_orders = _runner("purchase_orders")
run_clean_purchase_lines = _runner("purchase_order_lines")

assert set(TABLE_RULES) == set(RAW_TABLES)
