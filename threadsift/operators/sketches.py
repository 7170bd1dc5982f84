"""Approximate corpus statistics that stay cheap on very large comment dumps.

* Distinct terms: HyperLogLog sketches (``hll_sketch_agg``); a sketch of
  2^lg_k 4-bit registers has a relative standard error of about
  1.04 / sqrt(2^lg_k).  Many groups share a hash aggregation (``approx_count_distinct``).
* Heavy hitters: Spark's frequent-items sketches (``approx_top_k_accumulate``).
* Quantiles: exact, from the number of rows of each value.

Sketches of single partitions are first merged in ``MERGERS`` groups, so no task
receives one from every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketch sizes: 2^16 registers (about 0.4% standard error) for the corpus,
# 2^14 (about 0.8%) per group, where there are many sketches.
DISTINCT_LG_K = 16
GROUP_DISTINCT_LG_K = 14
MERGERS = 64


def _merger() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGERS)).alias("merger")


def approx_distinct_terms(df: DataFrame, tokens_col: str = "tokens", lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row, ``n_terms``: estimated distinct tokens over all rows."""
    terms = df.select(F.explode_outer(F.array_distinct(F.col(tokens_col))).alias("term"))
    merged = terms.groupBy(_merger()).agg(F.hll_sketch_agg(F.col("term"), lg_k).alias("sketch"))
    return merged.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("n_terms"))


def approx_distinct_terms_by_group(
    df: DataFrame, group_col: str, tokens_col: str = "tokens", lg_k: int = GROUP_DISTINCT_LG_K
) -> DataFrame:
    """Per group value with at least one token, estimated distinct tokens.

    Registers of ``approx_count_distinct`` lie in the rows of a hash aggregation.
    Sketch objects do not: beyond 128 groups in a task, Spark sorts all tokens for them.
    """
    terms = df.select(group_col, F.explode_outer(F.array_distinct(F.col(tokens_col))).alias("term"))
    # This error makes Spark take 2^lg_k registers.
    registers = F.approx_count_distinct("term", 1.106 / 2 ** (lg_k / 2 - 0.25))
    agg = terms.groupBy(group_col).agg(registers.alias("n_terms"), F.count("term").alias("__n"))
    return agg.where(F.col("__n") > 0).select(group_col, F.col("n_terms").cast("double").alias("n_terms"))


def approx_top_terms(df: DataFrame, tokens_col: str = "tokens", k: int = 100, capacity: int = 10_000) -> DataFrame:
    """Up to ``k`` most frequent tokens with estimated counts.

    ``capacity`` is how many tokens a sketch tracks, and must exceed ``k``.  The
    error of a count is within about 3 / ``capacity`` of all tokens.
    """
    tokens = df.select(F.explode_outer(F.col(tokens_col)).alias("term")).where(F.col("term").isNotNull())
    merged = tokens.groupBy(_merger()).agg(F.expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"))
    top = merged.agg(F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch")).select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("est_count"))


def quantiles(df: DataFrame, value: str, shares: Sequence[float]) -> DataFrame:
    """One row per share ``q`` with ``value``: the smallest that at least ``q`` of the rows do not exceed.

    Rows are counted per value first, so only distinct values meet in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    reached = counts.select("value", F.sum("n").over(Window.orderBy("value")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("total"))
    asked = reached.select("value", "upto", "total", F.explode(F.array(*[F.lit(float(q)) for q in shares])).alias("q"))
    return asked.where("upto >= q * total").groupBy("q").agg(F.min("value").cast("double").alias("value"))
