"""Database tables over JDBC, read in parallel slices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table. With a numeric ``partition_column`` and bounds the
    read is split into ``num_partitions`` range queries that run in parallel
    (a single-connection read does not scale)."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write rows to a table: ``overwrite`` replaces rows and schema, ``append``
    adds rows matching columns by name."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
