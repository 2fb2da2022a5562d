"""Pick one row or value per key with plain aggregates.

``min_by`` / ``max_by`` over a struct ordering are declarative aggregates, so
Spark combines them map-side before the shuffle: a key holding a third of all
rows costs one partial row per task, not one giant group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_values(
    df: DataFrame,
    key: str | Sequence[str],
    version: str,
    columns: Sequence[str],
) -> DataFrame:
    """Per key, each column's value on the latest ``version``; among rows that
    share the latest version, the smallest non-NULL value of that column."""
    keys = [key] if isinstance(key, str) else list(key)
    newest_first = -F.unix_micros(F.col(version).cast("timestamp"))
    aggs = [
        F.min_by(F.col(c), F.struct(newest_first, F.col(c).isNull(), F.col(c))).alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs)


def latest_rows(
    df: DataFrame,
    key: str | Sequence[str],
    ordering: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """One whole row per key: the row with the greatest ``ordering`` struct.

    With ``count_as`` the number of rows per key is added under that name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*ordering)).alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__row.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return picked.select(*cols)


def smallest_key_lookup(dim: DataFrame, natural: str, surrogate: str, alias: str | None = None) -> DataFrame:
    """Natural key -> smallest surrogate key, one row per natural key, so that a
    lookup join can never multiply fact rows."""
    return dim.where(F.col(natural).isNotNull()).groupBy(natural).agg(
        F.min(surrogate).alias(alias or surrogate)
    )
