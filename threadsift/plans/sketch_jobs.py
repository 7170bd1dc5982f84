"""Approximate statistics over the token bags of every comment row of the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import sketches
from threadsift.plans.text_jobs import comment_tokens

TOKEN_COUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_terms(comment_tokens(spark, tables_dir, columns=()))


def approx_distinct_terms_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_terms_by_group(comment_tokens(spark, tables_dir, columns=("subreddit",)), "subreddit")


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_terms(comment_tokens(spark, tables_dir, columns=()), k=100)


def approx_token_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = comment_tokens(spark, tables_dir, columns=()).select(F.size("tokens").alias("n_tokens"))
    return sketches.quantiles(sizes, "n_tokens", TOKEN_COUNT_QUANTILES)
