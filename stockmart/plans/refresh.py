"""Full refresh: rebuild every layer from the raw extracts in one run.

Order: the eleven cleaned tables (parents first), the schema-rule reports,
the eight dimensions, then the three facts. Each layer is written once and the
next layer reads the written tables back, which cuts lineage and lets every
stage start from compact Parquet. Every table is overwritten, so a second run
over the same input writes identical tables and keys.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.plans import dimensions as dims
from stockmart.plans import facts
from stockmart.plans import quality
from stockmart.plans.cleaning import CleanedTables, CleaningOptions
from stockmart.plans.demand import HEADER_COLUMNS, LINE_COLUMNS
from stockmart.plans.ledger import ledger_from
from stockmart.session import use_utc, work_folder
from stockmart.sources.raw import RAW_TABLES
from stockmart.sources.sinks import overwrite_table

# Date and timestamp columns of the cleaned tables; the calendar spans them all.
DATED_COLUMNS = {
    "products": ["created_at", "updated_at"],
    "inventory": ["last_updated"],
    "inventory_movements": ["movement_ts"],
    "sales_orders": ["order_ts"],
    "purchase_orders": ["created_at", "expected_delivery", "actual_delivery"],
}


def data_span(tables: dict[str, DataFrame]) -> tuple[date, date] | None:
    """First and last day found in the cleaned tables' date columns."""
    days = [
        tables[t].select(F.to_date(F.col(c)).alias("d")) for t, cols in DATED_COLUMNS.items() for c in cols
    ]
    row = reduce(lambda a, b: a.unionByName(b), days).agg(F.min("d"), F.max("d")).first()
    if row[0] is None:
        return None
    return row[0], row[1]


class _WrittenTables:
    """The cleaned tables as written by this run, in the shape the ledger reads."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def kept(self, name: str) -> DataFrame:
        return self.tables[name]

    def distinct(self, name: str, columns=None) -> DataFrame:
        df = self.tables[name]
        if columns is not None:
            df = df.select(*dict.fromkeys([df.columns[0], *columns]))
        return df.distinct()


def full_refresh(spark: SparkSession, folder: str, target: str, options: CleaningOptions | None = None) -> DataFrame:
    """Rebuild cleaned tables, checks, dimensions and facts under ``target``;
    returns (table_name, row_count) for the 22 data tables."""
    use_utc(spark)
    root = target.rstrip("/")
    t = CleanedTables(spark, folder, options or CleaningOptions())

    def path(name: str) -> str:
        return f"{root}/{name}"

    written: list[str] = []

    def write(name: str, df: DataFrame, sort: tuple[str, ...] = ()) -> DataFrame:
        overwrite_table(df, path(name), sort)
        written.append(name)
        return spark.read.parquet(path(name))

    cleaned: dict[str, DataFrame] = {}
    for name in RAW_TABLES:
        # Clean once: kept and rejected rows are both written from the
        # persisted rows (recomputed from the extract if a block is lost).
        result = t.result(name).persisted()
        overwrite_table(result.rejected, f"{root}/rejected/{name}")
        if name == "inventory_movements":
            overwrite_table(result.kept, path(name))
        else:
            cleaned[name] = write(name, result.kept)
        result.staged.unpersist()

    # Supplied movements are the ledger when any survive cleaning; otherwise
    # the ledger is derived from inventory, sales and purchases.
    if spark.read.parquet(path("inventory_movements")).isEmpty():
        overwrite_table(ledger_from(_WrittenTables(cleaned)), path("inventory_movements"))
    written.append("inventory_movements")
    cleaned["inventory_movements"] = spark.read.parquet(path("inventory_movements"))

    reports = {
        "check_not_null": quality.check_not_null(cleaned),
        "check_unique": quality.check_unique(cleaned),
        "check_foreign_key": quality.check_foreign_key(cleaned),
        "check_domain": quality.check_domain(cleaned),
        "check_range": quality.check_range(cleaned["suppliers"]),
    }
    for name, report in reports.items():
        overwrite_table(report, f"{root}/reports/{name}")

    span = data_span(cleaned)
    calendar = facts.Calendar(*(str(d) for d in span)) if span else facts.Calendar()
    source = _WrittenTables(cleaned)
    d_customer = write("dim_customer", dims.dim_customer(cleaned["customers"]))
    d_location = write("dim_location", dims.dim_location(cleaned["locations"]))
    d_product = write("dim_product", dims.dim_product(cleaned["products"]))
    d_supplier = write("dim_supplier", dims.dim_supplier(cleaned["suppliers"]))
    d_channel = write("dim_sales_channel", dims.dim_sales_channel(cleaned["sales_orders"]))
    d_status = write("dim_sales_status", dims.dim_sales_status(cleaned["sales_orders"]))
    d_pstatus = write("dim_purchase_status", dims.dim_purchase_status(cleaned["purchase_orders"]))
    write("dim_date", dims.dim_date(spark, calendar.start, calendar.end))

    write(
        "fact_sales_line",
        facts.fact_sales_line(
            source.distinct("sales_order_lines", LINE_COLUMNS), source.distinct("sales_orders", HEADER_COLUMNS),
            d_product, d_customer, d_location, d_channel, d_status, calendar=calendar,
        ),
        ("date_key",),
    )
    write(
        "fact_purchase_line",
        facts.fact_purchase_line(
            source.distinct("purchase_order_lines"), source.distinct("purchase_orders"), d_product, d_supplier, d_location,
            d_pstatus, calendar,
        ),
    )
    write(
        "fact_inventory_snapshot",
        facts.fact_inventory_snapshot(source.distinct("inventory"), d_product, d_location, calendar),
    )

    counts = [
        spark.read.parquet(path(name)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in written
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh into a fresh folder under the session's checkpoint root."""
    return full_refresh(spark, folder, work_folder(spark, "refresh"))
