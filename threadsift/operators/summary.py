"""Small helpers for one-row report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row (a union and a max, no join)."""
    names = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [p.select(*[F.col(n) if n in p.columns else F.lit(None).cast(types[n]).alias(n) for n in names]) for p in parts]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(n).alias(n) for n in names])
