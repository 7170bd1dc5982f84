"""The purge job: stored comments and prepared labelled rows lose the text of withdrawn comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import withdrawals
from threadsift.plans.feed_jobs import MERGE_COMMENT_UPDATES_SQL
from threadsift.sources import feed, files
from threadsift.sources.catalog import stored
from threadsift.sources.months import MonthlyComments


def purge_withdrawn_comments(
    spark: SparkSession, comments: MonthlyComments, feed_lines: DataFrame, labelled_csv: str, purged_csv: str
) -> list[str]:
    """Erase withdrawn comments, as known after ``feed_lines``, from the comment table and the labelled rows.

    Only months that hold something to erase are written again.  The labelled rows at
    ``labelled_csv`` are written to ``purged_csv``, a new folder.  Running the job again
    with the same feed changes nothing.

    Returns the folders that still hold erased text and that this run didn't write:
    ``labelled_csv``, and months stored by earlier runs.  Their owner removes them.
    """
    records = feed.ingest_comment_feed(feed_lines, keep_seq=True)
    table = comments.read()
    withdrawn = stored(withdrawals.withdrawn_comments(table, records))
    months = [r.month for r in withdrawals.rows_to_erase(table, withdrawn).select("month").distinct().collect()]
    if months:
        held = F.col("month").isin([m for m in months if m is not None])
        held = held | F.col("month").isNull() if None in months else held
        comments.deliver(withdrawals.erase(table.where(held), withdrawn))
    files.write_labelled_csv(withdrawals.erase(files.read_labelled_csv(spark, labelled_csv), withdrawn), purged_csv)
    return [labelled_csv, *comments.drop_replaced()]


# The comment table after the purge, as DuckDB SQL.
PURGED_COMMENTS_SQL = f"""WITH withdrawn AS (SELECT id, body, author, author_flair_text FROM ({MERGE_COMMENT_UPDATES_SQL})
                  WHERE body IN ('[deleted]', '[removed]'))
SELECT c.id, CASE WHEN w.id IS NULL THEN c.body ELSE w.body END AS body, c.created_utc, c.link_id, c.parent_id,
       CASE WHEN w.id IS NULL THEN c.author ELSE w.author END AS author,
       CASE WHEN w.id IS NULL THEN c.author_flair_text ELSE w.author_flair_text END AS author_flair_text,
       c.subreddit, c.score, c.controversiality, c.retrieved_on
FROM comments c LEFT JOIN withdrawn w ON c.id = w.id"""
