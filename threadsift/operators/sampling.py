"""Weighted random samples without replacement, drawn in parallel and the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_sample(df: DataFrame, group: str, weight: str, key: str, n: int, seed: int = 0) -> DataFrame:
    """Up to ``n`` rows of each ``group`` (null is one), as if drawn one by one with chances in proportion to ``weight``.

    A row waits an exponential time at the rate of its weight, and the first ``n``
    are drawn.  The time comes from a hash of ``key``, which must be unique, and the
    seed.  Each partition passes on at most ``n`` rows of a group, so a large group
    never meets in one task.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + F.lit(0.5)) / float(1 << 53)
    timed = df.withColumn("__wait", -F.ln(uniform) / F.col(weight))
    first = Window.partitionBy(group).orderBy("__wait", key)
    return timed.withColumn("__place", F.row_number().over(first)).where(F.col("__place") <= n).select(*df.columns)
