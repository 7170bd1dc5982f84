"""Label flags and label-table reports.

Labels are stances towards a target: 1 positive, -1 negative, 0 neutral and
-99 not applicable.  Flags compare null-safely, so a null label gives ``False``
rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.sources.schemas import LABEL_COLUMNS

POSITIVE = 1
NEGATIVE = -1

# Column prefix used for each label column's flags.
LABEL_PREFIXES = {"labeldem": "dem", "labelgop": "gop", "labeldjt": "djt"}


def is_positive(label: Column) -> Column:
    return label.eqNullSafe(F.lit(POSITIVE))


def is_negative(label: Column) -> Column:
    return label.eqNullSafe(F.lit(NEGATIVE))


def label_positive(df: DataFrame, label_col: str = "labeldjt", out_col: str = "positive") -> DataFrame:
    """Add a Boolean flag that is true only where ``label_col`` is 1."""
    return df.withColumn(out_col, is_positive(F.col(label_col)))


def label_negative(df: DataFrame, label_col: str = "labeldjt", out_col: str = "negative") -> DataFrame:
    """Add a Boolean flag that is true only where ``label_col`` is -1."""
    return df.withColumn(out_col, is_negative(F.col(label_col)))


def label_flags(df: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Add ``positive`` and ``negative`` for one label column."""
    return label_negative(label_positive(df, label_col), label_col)


def label_flags_all_columns(df: DataFrame, label_cols=LABEL_COLUMNS) -> DataFrame:
    """``<prefix>_positive`` and ``<prefix>_negative`` for every label column."""
    flags = []
    for col in label_cols:
        prefix = LABEL_PREFIXES.get(col, col)
        flags += [is_positive(F.col(col)).alias(f"{prefix}_positive"), is_negative(F.col(col)).alias(f"{prefix}_negative")]
    return df.select("Input_id", *flags)


def label_value_counts(df: DataFrame, label_cols=LABEL_COLUMNS) -> DataFrame:
    """Rows per (label column, value), null being one value.

    The label columns are unpivoted into (label, value) pairs and counted with a
    map-side partial aggregation, so the shuffle carries at most one row per
    distinct pair and map partition.
    """
    long = df.unpivot([], list(label_cols), "label", "value")
    return long.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def _disagrees(col: str) -> Column:
    c = F.col(col)
    has_null = F.count_if(c.isNull()) > 0
    has_value = F.count(c) > 0
    return (F.min(c) != F.max(c)) | (has_null & has_value)


def label_conflicts(df: DataFrame) -> DataFrame:
    """Ids labelled more than once, with a flag per label column telling whether their rows disagree.

    Null counts as its own value.  Disagreement is min != max, or a null next to
    a number: every part is a plain partial aggregate, so an id that holds a
    large share of the rows is reduced map-side.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.coalesce(_disagrees(col), F.lit(False)).alias(f"{LABEL_PREFIXES[col]}_conflict") for col in LABEL_COLUMNS]
    return df.groupBy("Input_id").agg(*aggs).where(F.col("n_rows") >= 2)
