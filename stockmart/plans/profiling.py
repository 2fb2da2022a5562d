"""Profiles of the raw extracts and of the cleaning: NULL counts, duplicates,
and kept versus rejected rows. Each table is profiled in one aggregate pass."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.functions.numbers import parse_decimal, parse_integer
from stockmart.functions.text import null_tokens
from stockmart.operators.cleaning import REJECT_COLUMN, REJECT_REASON
from stockmart.plans.cleaning import CleanedTables
from stockmart.session import work_folder
from stockmart.sources.raw import RAW_TABLES
from stockmart.sources.sinks import written


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: ``row_count`` and ``null_count`` (true NULLs only)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    counted = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                  for i, c in enumerate(df.columns)])
    )
    return counted.select(F.col("__rows").alias("row_count"), stacked.alias("__c")).select(
        F.lit(table).alias("table_name"),
        F.col("__c.column_name").alias("column_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("__c.null_count").cast("bigint").alias("null_count"),
    )


def duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    """Exact duplicate rows and conflicting first-column keys.

    Rows are grouped on all columns (NULLs equal), then on the first column:
    ``conflicting_keys`` counts first-column values held by two or more
    distinct rows. Partial aggregation keeps hot keys cheap."""
    first = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(first).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("__distinct") > 1).cast("bigint").alias("conflicting_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        "conflicting_keys",
    )


def write_rejected(t: CleanedTables, target: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """The whole rejected rows of each table with the failing column, written to ``<target>/<table>``, apart from the cleaned ones."""
    return {name: written(t.result(name).rejected, f"{target}/{name}") for name in tables}


def reject_summary(raw: Mapping[str, DataFrame], rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: input rows, rows the cleaning keeps, rows it rejects."""
    none = F.lit(0).cast("bigint")
    counts = []
    for name, df in raw.items():
        counts.append(df.agg(F.count("*").alias("input_rows"), none.alias("rejected_rows")).withColumn("table_name", F.lit(name)))
        counts.append(rejected[name].agg(none.alias("input_rows"), F.count("*").alias("rejected_rows")).withColumn("table_name", F.lit(name)))
    sums = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*(F.sum(c).alias(c) for c in ("input_rows", "rejected_rows")))
    return sums.select("table_name", "input_rows", (F.col("input_rows") - F.col("rejected_rows")).alias("kept_rows"), "rejected_rows")


def rejected_rows(rejected: DataFrame) -> DataFrame:
    """One row per rejected raw row of a table: the first failing column, its
    untouched value, and the rule that it breaks. The first column is the row's id."""
    raw = [c for c in rejected.columns if c not in ("table_name", REJECT_COLUMN, REJECT_REASON)]
    value = F.coalesce(*[F.when(F.col(REJECT_COLUMN) == c, F.col(c).cast("string")) for c in raw])
    return rejected.select(
        "table_name", F.col(raw[0]).cast("bigint").alias("row_id"), F.col(REJECT_COLUMN).alias("column_name"),
        value.alias("raw_value"), F.col(REJECT_REASON).alias("rule"), "raw_file_path",
    )


def explain_rejects(rejects: DataFrame) -> DataFrame:
    """``rejected_rows`` with ``reason`` in place of the rule: ``missing`` (NULL or a
    null token), ``out of range`` (a number that is too small) or ``unreadable``."""
    days = F.when(F.col("column_name") == "lead_time_days", F.replace(F.trim("raw_value"), F.lit("days"), F.lit("")))
    judged = F.coalesce(days, F.col("raw_value"))
    number = F.when(F.col("rule").startswith("days"), parse_integer(judged)).when(
        F.col("rule").startswith("amount") | F.col("rule").startswith("quantity"), parse_decimal(judged)
    )
    reason = F.when(null_tokens(judged).isNull(), "missing").when(number.isNotNull(), "out of range").otherwise("unreadable")
    return rejects.select("table_name", "row_id", "column_name", "raw_value", reason.alias("reason"), "raw_file_path")


def run_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    return reduce(lambda a, b: a.unionByName(b), [null_profile(t.raw(n), n) for n in RAW_TABLES])


def run_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = CleanedTables(spark, folder)
    return reduce(lambda a, b: a.unionByName(b), [duplicate_profile(t.raw(n), n) for n in RAW_TABLES])


def run_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and rejected rows per table; the rejected ones are written to a work folder."""
    t = CleanedTables(spark, folder)
    return reject_summary({name: t.raw(name) for name in RAW_TABLES}, write_rejected(t, work_folder(spark, "rejected")))


def run_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that the cleaning jobs reject, and why; the whole rows are written to a work folder, apart from the cleaned tables."""
    rejected = write_rejected(CleanedTables(spark, folder), work_folder(spark, "rejected"))
    return explain_rejects(reduce(DataFrame.unionByName, map(rejected_rows, rejected.values())))
