"""Erasing the text of comments that their author or a moderator has withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.operators import versions

#: What the forum shows in place of a withdrawn comment's text.
WITHDRAWN_BODIES = ("[deleted]", "[removed]")
#: The columns that tell what was written and by whom.
PERSONAL_COLUMNS = ("body", "author", "author_flair_text")


def withdrawn_comments(dump: DataFrame, feed: DataFrame) -> DataFrame:
    """``id`` and personal columns of each comment whose current copy is withdrawn.

    A comment that came back with text isn't.  Only the marks are carried to the
    merge of copies, so no comment's text is shuffled.
    """
    mark = F.when(F.col("body").isin(*WITHDRAWN_BODIES), F.col("body"))
    current = versions.merge_comment_updates(dump.withColumn("body", mark), feed.withColumn("body", mark))
    return current.where(F.col("body").isNotNull()).select("id", *PERSONAL_COLUMNS)


def erase(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``rows``, all of them, with the personal columns of withdrawn comments as in ``withdrawn``, nulls included.

    ``rows`` has ``id`` and any of the personal columns; its other columns stay as they are.
    """
    found = withdrawn.select(F.col("id").alias("__id"), F.struct(*PERSONAL_COLUMNS).alias("__now"))
    columns = [
        F.when(F.col("__id").isNotNull(), F.col(f"__now.{c}")).otherwise(F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
        for c in rows.columns
    ]
    return rows.join(found, F.col("id") == F.col("__id"), "left").select(*columns)


def rows_to_erase(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The ``rows`` of withdrawn comments that ``erase`` would change."""
    found = withdrawn.select(F.col("id").alias("__id"), F.struct(*PERSONAL_COLUMNS).alias("__now"))
    joined = rows.join(found, F.col("id") == F.col("__id"))
    return joined.where(~F.struct(*PERSONAL_COLUMNS).eqNullSafe(F.col("__now"))).select(*rows.columns)
