"""Reading the forum tables from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

COMMENTS = "comments"
SUBMISSIONS = "submissions"
COMMENT_LABELS = "comment_labels"
COMMENT_LINES = "comment_lines"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Callers select the columns they need right after, so the scan only reads
    those columns and receives pushed-down filters.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can read.

    It is the one that ``spark.checkpoint.dir`` names.  Only a session on this
    machine alone may go without one; it gets a fresh temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that losing an executor loses none of it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
