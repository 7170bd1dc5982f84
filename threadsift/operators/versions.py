"""Deduplicating dumps that hold several retrieved copies of one record.

Copies are collapsed with a grouped ``max_by`` on a struct of the wanted
columns rather than a window: the aggregate is combined map-side, so a key
with very many copies is reduced before the shuffle instead of being sorted
whole inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.sources.schemas import COMMENT_RECORD_COLUMNS


def latest_versions(df: DataFrame, key: str, order_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` with ``columns`` of the copy having the largest ``order_col``.

    Copies tied on ``order_col`` must be equal in ``columns``; any of them is kept.
    """
    cols = [c for c in columns if c not in (key, order_col)]
    latest = df.groupBy(key).agg(F.max_by(F.struct(order_col, *cols), F.col(order_col)).alias("__latest"))
    return latest.select(key, *[F.col(f"__latest.{c}").alias(c) for c in (order_col, *cols)])


def comment_body_changes(comments: DataFrame) -> DataFrame:
    """Comments whose copies hold two or more distinct bodies (null is a body), first and last body.

    Distinct bodies are found by grouping on (id, body) first; the second
    aggregation then sees one row per distinct body of an id.
    """
    per_body = comments.groupBy("id", "body").agg(
        F.min("retrieved_on").alias("first_seen"), F.max("retrieved_on").alias("last_seen")
    )
    per_id = per_body.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_bodies"),
        F.min_by("body", "first_seen").alias("first_body"),
        F.max_by("body", "last_seen").alias("last_body"),
    )
    return per_id.where(F.col("n_bodies") >= 2).select("id", "first_body", "last_body", "n_bodies")


def merge_comment_updates(dump: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert feed records into the comment dump: one current copy per id.

    ``dump`` has the ten record columns; ``feed`` has them plus ``seq``.  The
    largest ``retrieved_on`` wins; on a tie a feed record beats a dump row, and
    among feed records the largest ``seq`` wins.  ``source`` says where the kept
    copy came from.  Running the merge again on its own output with the same
    feed gives the same table: a kept feed row re-enters as a dump row with the
    same values, and the feed copy that won before still wins or ties with it.
    """
    cols = list(COMMENT_RECORD_COLUMNS)
    d = dump.select(*cols, F.lit(0).alias("__rank"), F.lit(None).cast("bigint").alias("seq"), F.lit("dump").alias("source"))
    f = feed.select(*cols, F.lit(1).alias("__rank"), F.col("seq"), F.lit("feed").alias("source"))
    both = d.unionByName(f)
    order = F.struct("retrieved_on", "__rank", F.coalesce("seq", F.lit(-1)))
    kept = both.groupBy("id").agg(F.max_by(F.struct(*[c for c in cols if c != "id"], "source"), order).alias("__kept"))
    return kept.select("id", *[F.col(f"__kept.{c}").alias(c) for c in cols if c != "id"], F.col("__kept.source").alias("source"))
