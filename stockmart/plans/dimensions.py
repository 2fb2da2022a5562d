"""Dimensions of the star schema, with reproducible surrogate keys.

Entity dimensions keep one row per distinct combination of their columns (two
different rows for one natural id both stay; the table checks report them) and
number rows 1..n by the natural key, then the remaining columns, NULLs first.
Label dimensions hold the distinct non-NULL cleaned labels. The calendar is
generated from ``spark.range``, so it is spread over all tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart import functions as fn
from stockmart.functions.dates import CALENDAR_END, CALENDAR_START
from stockmart.operators.keys import dense_key
from stockmart.plans.cleaning import CleanedTables
from stockmart.session import work_folder
from stockmart.sources.sinks import written


def _status(flag: str, yes: str, no: str):
    return F.when(F.col(flag), F.lit(yes)).otherwise(F.lit(no))


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return dense_key(df.distinct(), key, df.columns)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension from cleaned customers."""
    rows = customers.select(
        F.col("customer_id").alias("customer_id_source"),
        "customer_code",
        "customer_name",
        "customer_type",
        _status("is_active", "active", "inactive").alias("customer_status"),
        _status("is_professional", "professional", "individual").alias("customer_segment"),
        "address",
        "city",
        "postal_code",
        F.col("region").alias("province"),
        fn.province_region(F.col("region")).alias("region"),
    )
    return _keyed(rows, "sk_dim_customer")


def dim_location(locations: DataFrame) -> DataFrame:
    """Location dimension from cleaned locations; capacity parsed to a decimal."""
    rows = locations.select(
        F.col("location_id").alias("location_id_source"),
        "location_code",
        "location_name",
        "location_type",
        _status("is_active", "active", "inactive").alias("location_status"),
        "address",
        "city",
        "postal_code",
        F.col("region").alias("province"),
        fn.province_region(F.col("region")).alias("region"),
        fn.parse_decimal(F.col("storage_capacity_m3")).alias("storage_capacity_m3"),
    )
    return _keyed(rows, "sk_dim_location")


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension; price and timestamps are not carried, so catalogue
    versions that differ only in those collapse into one row."""
    rows = products.select(
        F.col("product_id").alias("product_id_source"),
        "sku",
        "product_name",
        "category",
        "subcategory",
        "brand",
        _status("is_active", "active", "inactive").alias("product_status"),
        "unit_of_measure",
        "unit_weight_kg",
        "lead_time_days",
        "min_order_qty",
    )
    return _keyed(rows, "sk_dim_product")


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Supplier dimension from cleaned suppliers."""
    rows = suppliers.select(
        F.col("supplier_id").alias("supplier_id_source"),
        "supplier_code",
        "supplier_name",
        _status("is_active", "active", "inactive").alias("supplier_status"),
        "contact_name",
        "country",
        "email",
        "avg_lead_time_days",
        "reliability_score",
    )
    return _keyed(rows, "sk_dim_supplier")


def label_dimension(df: DataFrame, column: str, key: str, code: str, name: str) -> DataFrame:
    """Distinct non-NULL labels; the code is the label's first 3 characters in
    upper case (codes may collide); keys follow the label's order."""
    labels = df.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    keyed = dense_key(labels, key, [name])
    return keyed.select(key, fn.label_code(F.col(name)).alias(code), name)


def dim_sales_channel(orders: DataFrame) -> DataFrame:
    return label_dimension(orders, "source", "sk_dim_sales_channel", "source_code", "source_name")


def dim_sales_status(orders: DataFrame) -> DataFrame:
    return label_dimension(orders, "status", "sk_dim_sales_status", "status_code", "status_name")


def dim_purchase_status(purchase_orders: DataFrame) -> DataFrame:
    return label_dimension(purchase_orders, "status", "sk_dim_purchase_status", "status_code", "status_name")


def dim_date(spark: SparkSession, start: str | date = CALENDAR_START, end: str | date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``day_of_week`` counts from Sunday = 1; ``week_of_year`` is the ISO week.
    """
    first = date.fromisoformat(str(start))
    last = date.fromisoformat(str(end))
    if first > last:
        raise ValueError("start must not be after end")
    days = (last - first).days + 1
    d = F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("full_date"))
        .select(
            fn.date_key(F.col("full_date"), first, last).alias("date_key"),
            "full_date",
            F.dayofmonth("full_date").alias("day_of_month"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            F.dayofweek("full_date").alias("day_of_week"),
            F.weekofyear("full_date").alias("week_of_year"),
            F.dayofyear("full_date").alias("day_of_year"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
            F.year("full_date").alias("year"),
            F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        )
    )


def product_group_codes(products: DataFrame) -> DataFrame:
    """Each product row with its group code: category's first 3 characters in
    upper case, '-', and the product id (the id alone when the category is NULL)."""
    return products.select("product_id", "category", fn.group_code(F.col("category"), F.col("product_id")).alias("group_code"))


def run_group_code(spark: SparkSession, folder: str) -> DataFrame:
    return product_group_codes(CleanedTables(spark, folder).kept("products"))


def run_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_customer(CleanedTables(spark, folder).kept("customers")), f"{work_folder(spark, 'tables')}/dim_customer")


def run_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_location(CleanedTables(spark, folder).kept("locations")), f"{work_folder(spark, 'tables')}/dim_location")


def run_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_product(CleanedTables(spark, folder).kept("products")), f"{work_folder(spark, 'tables')}/dim_product")


def run_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_supplier(CleanedTables(spark, folder).kept("suppliers")), f"{work_folder(spark, 'tables')}/dim_supplier")


def run_dim_sales_channel(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_sales_channel(CleanedTables(spark, folder).kept("sales_orders")), f"{work_folder(spark, 'tables')}/dim_sales_channel")


def run_dim_sales_status(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_sales_status(CleanedTables(spark, folder).kept("sales_orders")), f"{work_folder(spark, 'tables')}/dim_sales_status")


def run_dim_purchase_status(spark: SparkSession, folder: str) -> DataFrame:
    return written(dim_purchase_status(CleanedTables(spark, folder).kept("purchase_orders")), f"{work_folder(spark, 'tables')}/dim_purchase_status")
