"""The first k rows of a DataFrame in a total order, numbered from 0, without funnelling them through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsift.sources.catalog import stored


def first_in_order(df: DataFrame, order: Sequence[Column], k: int, index_col: str) -> DataFrame:
    """Rows of ``df`` whose position in ``order`` is below ``k``, with that position in ``index_col``.

    ``order`` must be a total order (no ties), so the result is exact.  Rows are
    range-partitioned and sorted on ``order``; each partition's size gives its
    offset (one row per partition, broadcast), and a row's position is its
    partition offset plus its place in the partition.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = stored(ranged.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mid")))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__offset") + F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "__part").withColumn(index_col, position)
    return numbered.where(F.col(index_col) < k).drop("__part", "__mid", "__offset")
