"""Joins between labels, comments and submissions.

Join strategy is left to Catalyst and adaptive execution: small sides are
broadcast when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
otherwise the join shuffles both sides, and the adaptive skew-join split
handles the thread that holds a large share of all comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.operators.versions import latest_versions
from threadsift.sources.schemas import COMMENT_FEATURE_COLUMNS, LABEL_COLUMNS, LABELLED_COLUMNS

THREAD_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"


def thread_id(link_id: Column) -> Column:
    """The submission id a link id names: one leading ``t3_`` removed when present."""
    return F.regexp_replace(link_id, F.lit(f"^{THREAD_PREFIX}"), F.lit(""))


def project_submissions(submissions: DataFrame) -> DataFrame:
    """Keep the submission id, as ``submission_id``, and the title."""
    return submissions.select(F.col("id").alias("submission_id"), "title")


def project_comments(comments: DataFrame) -> DataFrame:
    """Keep the five comment columns the feature job needs."""
    return comments.select(*COMMENT_FEATURE_COLUMNS)


def join_labels_comments(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Label rows joined to comment rows on ``Input_id = id``; repeats on either side multiply."""
    lab = labels.select("Input_id", *LABEL_COLUMNS)
    com = project_comments(comments)
    return lab.join(com, lab["Input_id"] == com["id"], "inner").select("Input_id", *LABEL_COLUMNS, *COMMENT_FEATURE_COLUMNS)


def join_submission_titles(labelled: DataFrame, submissions: DataFrame) -> DataFrame:
    """Attach each labelled comment's thread title through its link id; rows without a thread drop out.

    Returns the ten labelled-comment columns in file order.
    """
    subs = project_submissions(submissions)
    joined = labelled.join(subs, thread_id(labelled["link_id"]) == subs["submission_id"], "inner")
    return joined.select(*LABELLED_COLUMNS)


def labelled_comments(labels: DataFrame, comments: DataFrame, submissions: DataFrame | None = None) -> DataFrame:
    """Labelled comments, with their thread titles when ``submissions`` is given."""
    labelled = join_labels_comments(labels, comments)
    return labelled if submissions is None else join_submission_titles(labelled, submissions)


def orphan_labels(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Label rows whose id matches no comment (anti-join; repeats kept)."""
    lab = labels.select("Input_id", *LABEL_COLUMNS)
    ids = comments.select("id")
    return lab.join(ids, lab["Input_id"] == ids["id"], "left_anti")


def comments_without_submission(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Link ids whose thread is missing from the submission dump, with row and distinct-comment counts.

    Comments are aggregated per link id first, so the anti-join sees one row
    per thread instead of one per comment.
    """
    per_link = comments.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_comments")
    )
    subs = submissions.select(F.col("id").alias("submission_id"))
    return per_link.join(subs, thread_id(per_link["link_id"]) == subs["submission_id"], "left_anti")


def parent_kind(parent_id: Column) -> Column:
    return (
        F.when(parent_id.startswith(COMMENT_PREFIX), F.lit("comment"))
        .when(parent_id.startswith(THREAD_PREFIX), F.lit("submission"))
    )


def join_parent_comments(labelled: DataFrame, comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each labelled comment with the text it replies to: the parent comment's body or the thread title.

    ``labelled`` needs ``Input_id``, ``id`` and ``parent_id``.  Of several copies of
    a parent, the most recently retrieved wins.  The parent tables are first
    cut down (semi-join) to the parents actually named, so only those copies
    are aggregated.
    """
    rows = labelled.select(
        "Input_id", "id", "parent_id",
        parent_kind(F.col("parent_id")).alias("parent_kind"),
        F.substring("parent_id", 4, 1 << 30).alias("__parent_key"),
    )
    wanted = rows.where(F.col("parent_kind").isNotNull()).select("parent_kind", "__parent_key").distinct()

    def latest_texts(table: DataFrame, kind: str, text_col: str) -> DataFrame:
        keys = wanted.where(F.col("parent_kind") == kind).select(F.col("__parent_key").alias("id"))
        copies = table.select("id", "retrieved_on", F.col(text_col).alias("parent_text")).join(keys, "id", "left_semi")
        latest = latest_versions(copies, "id", "retrieved_on", ["parent_text"])
        return latest.select(F.lit(kind).alias("parent_kind"), F.col("id").alias("__parent_key"), "parent_text")

    parents = latest_texts(comments, "comment", "body").unionByName(latest_texts(submissions, "submission", "title"))
    out = rows.join(parents, ["parent_kind", "__parent_key"], "left")
    return out.select("Input_id", "id", "parent_id", "parent_kind", "parent_text")
