"""stockmart: inventory, sales and purchasing analytics on Spark.

Raw ERP extracts are cleaned by declarative rule sets, checked against the operational schema's
rules, turned into a star schema with reproducible surrogate keys and a
stock-movement ledger, and queried for demand, stock history, lead times,
supplier performance and replenishment. Everything is expressed with Spark
DataFrames and built-in column expressions so that Catalyst plans the work.

Packages
--------
functions   Column -> Column cleaners and lookups (text, numbers, dates, geography).
operators   DataFrame -> DataFrame building blocks (rule engine, dense keys,
            latest-row selection, table checks).
sources     Readers and writers (raw Parquet folders, CSV landing folders, JDBC).
plans       The jobs: cleaning, dimensions, facts, ledger, quality checks and
            analytics, each runnable as ``run_<name>(spark, folder)``.
streaming   Structured Streaming jobs over the movement ledger.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
