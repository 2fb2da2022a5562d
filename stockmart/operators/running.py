"""Running totals that a hot key does not send to one task.

A window over a key sorts all of its rows in one task. Here the rows of a key are cut into
stretches, such as days. The totals of the stretches are summed up first, in a small table,
and each stretch is then windowed on its own, starting from what came before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(
    df: DataFrame,
    keys: Sequence[str],
    stretch: Column,
    order: Sequence[Column | str],
    value: str,
    name: str,
    newest_first: bool = False,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` that come earlier, 0 for the first.

    Rows are ordered by ``stretch`` (descending if ``newest_first``), then by ``order``, which must
    settle the order within a stretch. Without ``keys`` the total runs over the whole table. Stretches
    and keys must not be NULL.
    """
    rows = df.withColumn("__stretch", stretch)
    cut = [*keys, "__stretch"]
    along = F.col("__stretch").desc() if newest_first else F.col("__stretch").asc()
    earlier = Window.unboundedPreceding, -1
    sums = rows.groupBy(*cut).agg(F.sum(value).alias("__sum")).select(
        *cut, F.sum("__sum").over(Window.partitionBy(*keys).orderBy(along).rowsBetween(*earlier)).alias("__before")
    )
    inside = F.sum(value).over(Window.partitionBy(*cut).orderBy(*order).rowsBetween(*earlier))
    zero = F.lit(0)
    return rows.join(sums, cut).withColumn(name, F.coalesce("__before", zero) + F.coalesce(inside, zero)).select(*df.columns, name)
