"""Every version of every product with its period of validity, so that past prices stay known.

The history is a written table. Merging an extract adds its versions and sets the periods
of the products it names anew, so extracts may come in any order and may come again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockmart.operators.latest import latest_rows
from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.state import PRODUCT_COLUMNS
from stockmart.session import checkpoint_root, work_folder
from stockmart.sources.sinks import overwrite_table

#: What a version says about its product.
VERSION_COLUMNS = [c for c in PRODUCT_COLUMNS if c not in ("product_id", "updated_at")]


def product_versions(products: DataFrame) -> DataFrame:
    """One row per product and ``valid_from``, with the extract it came from.

    Of several rows with the same time the one of the latest extract counts, then the one
    with the smallest price, then with the smallest other columns in table order, NULLs last.
    """
    smallest = ["unit_price_eur", *(c for c in VERSION_COLUMNS if c != "unit_price_eur")]
    rows = products.select("product_id", F.col("updated_at").alias("valid_from"), *VERSION_COLUMNS, "raw_file_path")
    rank = F.struct(*(e.alias(f"r{i}") for i, e in enumerate(e for c in smallest for e in (F.col(c).isNull(), F.col(c)))))
    # One row per extract first, then the latest extract's: without a join, no table is collected to be broadcast.
    times = ["product_id", "valid_from"]
    of_extract = rows.dropna(subset=[*times, "raw_file_path"]).groupBy(*times, "raw_file_path").agg(F.min_by(F.struct(*VERSION_COLUMNS), rank).alias("row"))
    picked = of_extract.groupBy(*times).agg(F.max_by(F.struct("row", "raw_file_path"), "raw_file_path").alias("last")).select(
        *times, F.col("last.row").alias("__row"), F.col("last.raw_file_path").alias("raw_file_path")
    )
    return picked.select("product_id", "valid_from", *(F.col(f"__row.{c}").alias(c) for c in VERSION_COLUMNS), "raw_file_path")


def merge_products(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Merge a cleaned catalogue extract into the history at ``path`` (created on first use); returns the history."""
    checkpoint_root(spark)
    rows = extract.select(*PRODUCT_COLUMNS, "raw_file_path")
    try:
        known = spark.read.parquet(path)
        rows = rows.unionByName(known.withColumnRenamed("valid_from", "updated_at").select(rows.columns))
    except AnalysisException:
        pass
    # Checkpointed first, so that the table is never read while it is replaced.
    overwrite_table(product_versions(rows).checkpoint(), path)
    return spark.read.parquet(path)


def with_periods(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the product's next ``valid_from`` (excluded), and ``is_current`` for its last one."""
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(
        "product_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *VERSION_COLUMNS
    )


def run_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's extracts merged one by one into a new history."""
    products = CleanedTables(spark, folder).kept("products")
    path = f"{work_folder(spark, 'history')}/products"
    extracts = [r[0] for r in products.select("raw_file_path").distinct().orderBy("raw_file_path").collect()]
    for extract in extracts or [None]:
        merge_products(spark, path, products.where(F.col("raw_file_path") == extract))
    return with_periods(spark.read.parquet(path))
