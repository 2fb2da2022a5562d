"""Dense surrogate keys without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned on the full sort order, sorted within
each partition and checkpointed to the shared checkpoint folder, which fixes
both the partition boundaries and the row order. A row's key is then the number
of rows in earlier partitions plus its position inside its own partition. Only
one small row per partition (its size) is aggregated on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.session import checkpoint_root


def dense_key(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = 1..n following ``order`` (ascending, NULLs first).

    Equal input gives equal keys whatever the partitioning, because ties can
    only occur between rows that are equal in every ordering column.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    staged = ordered.checkpoint(eager=True)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    with_pos = staged.withColumns({"__part": part, "__pos": position})
    sizes = staged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    keyed = with_pos.join(F.broadcast(offsets), "__part").withColumn(
        key, (F.col("__offset") + F.col("__pos") + 1).cast("long")
    )
    return keyed.select(key, *[c for c in df.columns])
