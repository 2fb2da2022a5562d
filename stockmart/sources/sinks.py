"""Parquet table sinks.

Tables are folders of Parquet files. ``overwrite_table`` replaces a table's
rows and schema; ``append_table`` adds rows, matching columns by name against
the existing schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def overwrite_table(df: DataFrame, path: str, sort_within: Sequence[str] = ()) -> None:
    """Replace the table at ``path``. ``sort_within`` clusters each file on the
    given columns so Parquet min/max statistics can skip row groups."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return it as read back."""
    overwrite_table(df, path)
    return df.sparkSession.read.parquet(path)


def check_columns(df: DataFrame, known: Sequence[str], path: str) -> None:
    """Raise ``ValueError`` if ``df`` has a column that the table at ``path`` lacks."""
    names = {name.lower() for name in known}
    unknown = [name for name in df.columns if name.lower() not in names]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the table at {path}")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows, aligning columns by name with the existing table.

    Columns that ``df`` lacks are NULL; a column that the table lacks is an error.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).schema
    except AnalysisException:
        df.write.mode("append").parquet(path)
        return
    check_columns(df, existing.names, path)
    cols = []
    for field in existing.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    df.select(*cols).write.mode("append").parquet(path)
