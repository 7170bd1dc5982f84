"""From raw documents to packed training sequences, one stored table after another.

Stages run in the order of ``STAGES``.  Each takes what the one before it kept and
returns the same columns, but for the last, which returns token pieces with their
place in a sequence.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus, decontamination, lines, packing, quality, simhash
from threadsift.sources.catalog import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts."""
    return quality.keep_passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return _measured(lines.drop_recurring_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _measured(decontamination.remove_contamination(docs, read_table(spark, tables_dir, "benchmark")))


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces, each with its sequence and offset."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet to a new shared folder and read again."""
    folder = os.path.join(corpus.shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = corpus.documents(spark, tables_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
