"""Load cleaned tables into the operational schema with its rules enforced.

Each distinct row is loaded, or quarantined with the first rule that it breaks: a required
column is NULL, a value is outside its set or range, another row with the same key is
preferred, or a reference has no loaded parent. Parents are loaded first, so a quarantined
row takes its children with it, table by table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.plans import quality
from stockmart.plans.cleaning import CleanedTables
from stockmart.plans.state import INVENTORY_VERSION, product_version
from stockmart.session import work_folder
from stockmart.sources.raw import RAW_TABLES
from stockmart.sources.sinks import written

#: Keys besides the first column. Declared text lengths and unique codes are not enforced.
PAIR_KEYS = {"product_suppliers": ["product_id", "supplier_id"], "inventory": ["product_id", "location_id"]}
#: Lowest and highest value of a column.
RANGES = {("suppliers", "reliability_score"): (0, 1)}
#: What judging adds to a table's own columns.
JUDGED = ("rule", "column_name", "__row")
#: Places of rows that fail as a whole; others fail at the place of a column.
COPY, OUTDONE = -2, -1


def _version(table: str, df: DataFrame) -> Column:
    """Of rows with one key, the one with the greatest version is loaded; equal ones are told apart by their contents."""
    first = {
        "products": product_version,
        "inventory": lambda: [F.col(c) for c in INVENTORY_VERSION],
        "product_suppliers": lambda: [-F.col("id")],
    }.get(table, list)()
    return F.struct(*(c.alias(f"v{i}") for i, c in enumerate([*first, F.xxhash64(*df.columns)])))


def _broken(df: DataFrame, rules: Mapping[str, dict[str, Column]]) -> DataFrame:
    """Add ``rule`` and ``column_name``: the first rule with a broken column, and the first such column in table order."""
    columns = {rule: F.coalesce(*(F.when(F.coalesce(bad[c], F.lit(False)), F.lit(c)) for c in df.columns if c in bad), F.lit(None).cast("string")) for rule, bad in rules.items()}
    return df.withColumns({
        "rule": F.coalesce(*(F.when(c.isNotNull(), F.lit(rule)) for rule, c in columns.items())),
        "column_name": F.coalesce(*columns.values()),
    })


def own_rules(table: str, df: DataFrame) -> DataFrame:
    """``df`` with the first rule that a row breaks by itself, NULL if none."""
    required = [df.columns[0], *quality.REQUIRED_COLUMNS.get(table, [])]
    domains = {column: F.col(column).isNotNull() & ~F.col(column).isin(*allowed) for t, column, allowed in quality.DOMAINS if t == table}
    ranges = {column: ~F.col(column).between(*ends) for (t, column), ends in RANGES.items() if t == table}
    return _broken(df, {"null": {c: F.col(c).isNull() for c in required}, "domain": domains, "range": ranges})


def copies(own: DataFrame, work: str) -> DataFrame:
    """``__row`` of the rows that repeat another one. Only rows whose first column repeats are compared whole."""
    columns = [c for c in own.columns if c not in JUDGED]
    first = F.col(columns[0])
    repeated = written(own.groupBy(first.alias("__id")).agg(F.count("*").alias("__n")).where("__n > 1").select("__id"), work)
    rows = own.join(repeated, first.eqNullSafe(F.col("__id")), "left_semi")
    return rows.select("__row").join(rows.groupBy(*columns).agg(F.min("__row").alias("__row")).select("__row"), "__row", "left_anti")


def outdone_rows(table: str, passing: DataFrame, work: str) -> DataFrame:
    """``__row`` of the rows that share a key with a preferred one.

    The repeated keys are few as a rule, and written, so that they are broadcast if they are small.
    """
    columns = [c for c in passing.columns if c not in JUDGED]
    found = []
    for i, key in enumerate([[columns[0]], *([PAIR_KEYS[table]] if table in PAIR_KEYS else [])]):
        repeated = written(passing.groupBy(*key).agg(F.count("*").alias("__n")).where("__n > 1").select(*key), f"{work}/repeated_{i}/{table}")
        rows = passing.join(repeated, key).select(*key, "__row", _version(table, passing.select(*columns)).alias("__version"))
        best = rows.groupBy(*key).agg(F.max("__version").alias("__best"))
        found.append(rows.join(best, key).where("__version < __best").select("__row"))
    return reduce(DataFrame.unionByName, found)


def orphans(table: str, passing: DataFrame, loaded: Mapping[str, DataFrame]) -> list[DataFrame]:
    """For each reference of ``table``, the rows without a loaded parent: ``__row`` and the column's ``place`` in the table."""
    found = []
    for child, column, parent in quality.FOREIGN_KEYS:
        if child == table:
            ids = loaded[parent].select(F.col(loaded[parent].columns[0]).alias(column))
            missing = passing.where(F.col(column).isNotNull()).select(column, "__row").join(ids, column, "left_anti")
            found.append(missing.select("__row", F.lit(passing.columns.index(column)).alias("place")))
    return found


def load_operational_tables(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Replace ``<target>/<table>`` by the rows that keep the rules and ``<target>/quarantine/<table>`` by the others.

    ``tables`` holds cleaned rows, parents before children; copies count once. Quarantined rows are kept whole,
    with ``rule`` and ``column_name``. Returns one row for each: table_name, row_id, rule, column_name.

    Whole rows are written once with a number. Keys and references are judged by the columns they
    need, and only the numbers of the rows that fail are joined back.
    """
    loaded, reports, work = {}, [], None
    for table, df in tables.items():
        work = work or work_folder(df.sparkSession, "judged")
        own = written(own_rules(table, df).withColumn("__row", F.monotonically_increasing_id()), f"{work}/own/{table}")
        passing = own.where("rule is null")
        # Copies are left out. A broken key counts before a missing parent, and of several missing parents the first column.
        repeats = copies(own, f"{work}/copied/{table}").withColumn("place", F.lit(COPY))
        failed = [repeats, outdone_rows(table, passing, work).withColumn("place", F.lit(OUTDONE)), *orphans(table, passing, loaded)]
        failed = written(reduce(DataFrame.unionByName, failed).groupBy("__row").agg(F.min("place").alias("place")), f"{work}/failed/{table}")
        loaded[table] = written(passing.join(failed, "__row", "left_anti").select(*df.columns), f"{target}/{table}")
        rule = F.coalesce("rule", F.when(F.col("place") < 0, F.lit("key")).otherwise(F.lit("parent")))
        column = F.coalesce("column_name", F.get(F.array(*map(F.lit, df.columns)), F.col("place")))
        out = own.join(failed, "__row", "left").where(F.coalesce(F.col("place") != COPY, F.col("rule").isNotNull()))
        out = written(out.select(*df.columns, rule.alias("rule"), column.alias("column_name")), f"{target}/quarantine/{table}")
        reports.append(out.select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_id"), "rule", "column_name"))
    return reduce(DataFrame.unionByName, reports)


def run_load_operational_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined rows of a load of all eleven cleaned tables into a new work folder."""
    t = CleanedTables(spark, folder)
    return load_operational_tables({name: t.kept(name) for name in RAW_TABLES}, work_folder(spark, "operational"))
