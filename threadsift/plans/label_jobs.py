"""Label-table jobs: flags, reports and the joins that select labelled comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import joins, labels
from threadsift.operators.summary import one_row
from threadsift.sources.catalog import COMMENT_LABELS, COMMENTS, SUBMISSIONS, read_table
from threadsift.sources.schemas import LABEL_COLUMNS


def label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMENT_LABELS).select("Input_id", *LABEL_COLUMNS)


def label_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label row with ``positive``: labeldjt is 1."""
    return labels.label_positive(label_rows(spark, tables_dir)).select("Input_id", "labeldjt", "positive")


def label_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label row with ``negative``: labeldjt is -1."""
    return labels.label_negative(label_rows(spark, tables_dir)).select("Input_id", "labeldjt", "negative")


def label_flags_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_flags_all_columns(label_rows(spark, tables_dir))


def label_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_value_counts(label_rows(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_conflicts(label_rows(spark, tables_dir))


def join_labels_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows joined to comment rows on the comment id."""
    return joins.join_labels_comments(label_rows(spark, tables_dir), read_table(spark, tables_dir, COMMENTS))


def join_submission_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled comments with their thread titles, in the ten-column labelled-file order."""
    labelled = join_labels_comments(spark, tables_dir)
    return joins.join_submission_titles(labelled, read_table(spark, tables_dir, SUBMISSIONS))


def orphan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.orphan_labels(label_rows(spark, tables_dir), read_table(spark, tables_dir, COMMENTS))


def comments_without_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "link_id")
    return joins.comments_without_submission(comments, read_table(spark, tables_dir, SUBMISSIONS))


def join_parent_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled comments with the body of the comment, or the title of the thread, they reply to."""
    comments = read_table(spark, tables_dir, COMMENTS)
    lab = label_rows(spark, tables_dir).select("Input_id")
    labelled = lab.join(comments.select("id", "parent_id"), lab["Input_id"] == comments["id"], "inner")
    return joins.join_parent_comments(labelled, comments, read_table(spark, tables_dir, SUBMISSIONS))


def labelling_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting label rows through preparation: ids, orphans, matched comments, matched threads, conflicts.

    Comments and submissions are read once: repeated labels, copies of a comment and
    copies of a thread are counted per id and multiplied.
    """
    lab = label_rows(spark, tables_dir)
    totals = lab.agg(F.count(F.lit(1)).alias("n_label_rows"), F.count_distinct("Input_id").alias("n_label_ids"))
    ids = lab.groupBy("Input_id").agg(F.count(F.lit(1)).alias("n"))
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "link_id")
    threads = read_table(spark, tables_dir, SUBMISSIONS).groupBy(F.col("id").alias("thread")).agg(F.count(F.lit(1)).alias("n_titles"))
    found = ids.join(comments, ids["Input_id"] == comments["id"]).join(threads, joins.thread_id(F.col("link_id")) == F.col("thread"), "left")
    per_id = found.groupBy("Input_id", "n").agg(F.count(F.lit(1)).alias("n_comments"), F.coalesce(F.sum("n_titles"), F.lit(0)).alias("n_titles"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    matched = per_id.agg(
        total(F.col("n"), "matched"), total(F.col("n") * F.col("n_comments"), "n_labelled_rows"), total(F.col("n") * F.col("n_titles"), "n_prepared_rows")
    )
    conflicts = labels.label_conflicts(lab).where(
        F.col("dem_conflict") | F.col("gop_conflict") | F.col("djt_conflict")
    ).agg(F.count(F.lit(1)).alias("n_conflicting_ids"))
    return one_row([totals, matched, conflicts]).select(
        "n_label_rows", "n_label_ids", (F.col("n_label_rows") - F.col("matched")).alias("n_orphan_rows"),
        "n_labelled_rows", "n_prepared_rows", "n_conflicting_ids",
    )


# Expected results as DuckDB SQL for the label jobs, over views named after the tables.

LABEL_POSITIVE_SQL = "SELECT Input_id, labeldjt, coalesce(labeldjt = 1, false) AS positive FROM comment_labels"
LABEL_NEGATIVE_SQL = "SELECT Input_id, labeldjt, coalesce(labeldjt = -1, false) AS negative FROM comment_labels"
LABEL_FLAGS_ALL_COLUMNS_SQL = """SELECT Input_id,
  coalesce(labeldem = 1, false) AS dem_positive, coalesce(labeldem = -1, false) AS dem_negative,
  coalesce(labelgop = 1, false) AS gop_positive, coalesce(labelgop = -1, false) AS gop_negative,
  coalesce(labeldjt = 1, false) AS djt_positive, coalesce(labeldjt = -1, false) AS djt_negative
FROM comment_labels"""
LABEL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS label, {c} AS value, count(*) AS n_rows FROM comment_labels GROUP BY {c}" for c in LABEL_COLUMNS
)
LABEL_CONFLICTS_SQL = "SELECT Input_id, count(*) AS n_rows, " + ", ".join(
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) > 1 AS {p}_conflict"
    for c, p in (("labeldem", "dem"), ("labelgop", "gop"), ("labeldjt", "djt"))
) + " FROM comment_labels GROUP BY Input_id HAVING count(*) >= 2"
JOIN_LABELS_COMMENTS_SQL = """SELECT l.Input_id, l.labeldem, l.labelgop, l.labeldjt, c.id, c.body, c.created_utc, c.link_id, c.author_flair_text
FROM comment_labels l JOIN comments c ON l.Input_id = c.id"""
JOIN_SUBMISSION_TITLES_SQL = """SELECT l.Input_id, c.body, l.labeldem, l.labelgop, l.labeldjt, c.created_utc, c.link_id, c.author_flair_text, c.id, s.title
FROM comment_labels l JOIN comments c ON l.Input_id = c.id JOIN submissions s ON s.id = regexp_replace(c.link_id, '^t3_', '')"""
ORPHAN_LABELS_SQL = """SELECT Input_id, labeldem, labelgop, labeldjt FROM comment_labels l
WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.id = l.Input_id)"""
COMMENTS_WITHOUT_SUBMISSION_SQL = """SELECT link_id, count(*) AS n_rows, count(DISTINCT id) AS n_comments FROM comments c
WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = regexp_replace(c.link_id, '^t3_', '')) GROUP BY link_id"""
JOIN_PARENT_COMMENTS_SQL = """WITH
lc AS (SELECT l.Input_id, c.id, c.parent_id FROM comment_labels l JOIN comments c ON l.Input_id = c.id),
pc AS (SELECT id, body AS text FROM (SELECT id, body, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments) WHERE rn = 1),
ps AS (SELECT id, title AS text FROM (SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM submissions) WHERE rn = 1)
SELECT lc.Input_id, lc.id, lc.parent_id,
       CASE WHEN starts_with(lc.parent_id, 't1_') THEN 'comment' WHEN starts_with(lc.parent_id, 't3_') THEN 'submission' END AS parent_kind,
       CASE WHEN starts_with(lc.parent_id, 't1_') THEN pc.text WHEN starts_with(lc.parent_id, 't3_') THEN ps.text END AS parent_text
FROM lc LEFT JOIN pc ON starts_with(lc.parent_id, 't1_') AND pc.id = substr(lc.parent_id, 4)
        LEFT JOIN ps ON starts_with(lc.parent_id, 't3_') AND ps.id = substr(lc.parent_id, 4)"""
LABELLING_FUNNEL_SQL = f"""SELECT
  (SELECT count(*) FROM comment_labels) AS n_label_rows,
  (SELECT count(DISTINCT Input_id) FROM comment_labels) AS n_label_ids,
  (SELECT count(*) FROM ({ORPHAN_LABELS_SQL})) AS n_orphan_rows,
  (SELECT count(*) FROM ({JOIN_LABELS_COMMENTS_SQL})) AS n_labelled_rows,
  (SELECT count(*) FROM ({JOIN_SUBMISSION_TITLES_SQL})) AS n_prepared_rows,
  (SELECT count(*) FROM ({LABEL_CONFLICTS_SQL}) WHERE dem_conflict OR gop_conflict OR djt_conflict) AS n_conflicting_ids"""
# The labelled file as written: the ten columns with created_utc as its digits.
PREPARED_ROWS_SQL = f"""SELECT Input_id, body, labeldem, labelgop, labeldjt, created_utc::VARCHAR AS created_utc,
       link_id, author_flair_text, id, title FROM ({JOIN_SUBMISSION_TITLES_SQL})"""
SINK_ROW_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({JOIN_SUBMISSION_TITLES_SQL})"


def stance_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum and label column: labelled rows and how many are positive, negative, neutral or not applicable.

    Labelled rows are label rows joined to comment rows on the comment id.
    The label columns are unpivoted and counted in one aggregation combined
    map-side, so a forum with most of the labels is reduced before the shuffle.
    """
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "subreddit")
    lab = label_rows(spark, tables_dir)
    labelled = lab.join(comments, lab["Input_id"] == comments["id"], "inner")
    long = labelled.select("subreddit", *LABEL_COLUMNS).unpivot("subreddit", list(LABEL_COLUMNS), "label", "value")
    v = F.col("value")
    return long.groupBy("subreddit", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v == 1).alias("n_positive"),
        F.count_if(v == -1).alias("n_negative"),
        F.count_if(v == 0).alias("n_neutral"),
        F.count_if(v == -99).alias("n_not_applicable"),
    )


STANCE_BY_SUBREDDIT_SQL = " UNION ALL ".join(
    f"""SELECT c.subreddit, '{col}' AS label, count(*) AS n_rows, count(*) FILTER (WHERE {col} = 1) AS n_positive,
       count(*) FILTER (WHERE {col} = -1) AS n_negative, count(*) FILTER (WHERE {col} = 0) AS n_neutral,
       count(*) FILTER (WHERE {col} = -99) AS n_not_applicable
FROM comment_labels l JOIN comments c ON l.Input_id = c.id GROUP BY c.subreddit"""
    for col in LABEL_COLUMNS
)
