"""What the corpus jobs share: the documents table, and cutting a plan where its rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadsift.sources.catalog import read_table, shared_folder, stored

__all__ = ["documents", "shared_folder", "stored"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, tables_dir, "documents")
