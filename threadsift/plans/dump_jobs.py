"""Jobs over the comment and submission dumps: projections, deduplication, threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import joins, threads, versions
from threadsift.sources.catalog import COMMENTS, SUBMISSIONS, read_table
from threadsift.sources.schemas import COMMENT_DUMP_COLUMNS, SUBMISSION_COLUMNS

SUBMISSION_VERSION_COLUMNS = ("id", "title", "subreddit", "created_utc", "retrieved_on", "score", "num_comments")


def project_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.project_submissions(read_table(spark, tables_dir, SUBMISSIONS))


def project_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.project_comments(read_table(spark, tables_dir, COMMENTS))


def latest_comment_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment id: its most recently retrieved copy, all columns."""
    comments = read_table(spark, tables_dir, COMMENTS)
    out = versions.latest_versions(comments, "id", "retrieved_on", COMMENT_DUMP_COLUMNS)
    return out.select(*COMMENT_DUMP_COLUMNS)


def latest_submission_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per submission id: its most recently retrieved copy."""
    subs = read_table(spark, tables_dir, SUBMISSIONS).select(*SUBMISSION_VERSION_COLUMNS)
    return versions.latest_versions(subs, "id", "retrieved_on", SUBMISSION_VERSION_COLUMNS).select(*SUBMISSION_VERSION_COLUMNS)


def comment_body_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "body", "retrieved_on")
    return versions.comment_body_changes(comments)


def comments_per_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "link_id")
    return threads.comments_per_submission(comments, read_table(spark, tables_dir, SUBMISSIONS))


def comment_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "parent_id", "retrieved_on")
    return threads.comment_thread_depth(comments)


def submission_preview_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per preview image resolution of every submission row."""
    subs = read_table(spark, tables_dir, SUBMISSIONS).select("id", "preview")
    images = subs.select("id", F.col("preview.enabled").alias("enabled"), F.posexplode("preview.images").alias("image_pos", "image"))
    res = images.select(
        "id", "enabled", "image_pos", F.col("image.id").alias("image_id"),
        F.posexplode("image.resolutions").alias("res_pos", "res"),
    )
    return res.select(
        "id",
        F.col("image_pos").cast("int"),
        "image_id",
        F.col("res_pos").cast("int"),
        F.col("res.width").alias("width"),
        F.col("res.height").alias("height"),
        F.col("res.url").alias("url"),
        "enabled",
    )


# Expected results as DuckDB SQL for the dump jobs.

PROJECT_SUBMISSIONS_SQL = "SELECT id AS submission_id, title FROM submissions"
PROJECT_COMMENTS_SQL = "SELECT id, body, created_utc, link_id, author_flair_text FROM comments"
LATEST_COMMENT_VERSIONS_SQL = f"""SELECT {', '.join(COMMENT_DUMP_COLUMNS)} FROM
(SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments) WHERE rn = 1"""
LATEST_SUBMISSION_VERSIONS_SQL = f"""SELECT {', '.join(SUBMISSION_VERSION_COLUMNS)} FROM
(SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM submissions) WHERE rn = 1"""
COMMENT_BODY_CHANGES_SQL = """WITH
ranked AS (SELECT id, body,
                  row_number() OVER (PARTITION BY id ORDER BY retrieved_on) AS first_rn,
                  row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS last_rn FROM comments),
agg AS (SELECT id, count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS n_bodies,
               max(CASE WHEN first_rn = 1 THEN body END) AS first_body, max(CASE WHEN last_rn = 1 THEN body END) AS last_body
        FROM ranked GROUP BY id)
SELECT id, first_body, last_body, n_bodies FROM agg WHERE n_bodies >= 2"""
COMMENTS_PER_SUBMISSION_SQL = """SELECT s.id AS submission_id, count(DISTINCT c.id) AS n_comments, count(c.id) AS n_rows
FROM (SELECT DISTINCT id FROM submissions) s LEFT JOIN comments c ON regexp_replace(c.link_id, '^t3_', '') = s.id
GROUP BY s.id"""
COMMENT_THREAD_DEPTH_SQL = """WITH RECURSIVE
nodes AS (SELECT id, parent_id FROM
          (SELECT id, parent_id, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments) WHERE rn = 1),
walk(id, depth, root_id) AS (
  SELECT id, 1, id FROM nodes WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT n.id, w.depth + 1, w.root_id FROM nodes n JOIN walk w ON starts_with(n.parent_id, 't1_') AND substr(n.parent_id, 4) = w.id)
SELECT nodes.id, walk.depth::INTEGER AS depth, walk.root_id FROM nodes LEFT JOIN walk ON nodes.id = walk.id"""
SUBMISSION_PREVIEW_IMAGES_SQL = """WITH
im AS (SELECT id, preview.enabled AS enabled, preview.images AS images, unnest(range(len(preview.images))) AS image_pos
       FROM submissions WHERE preview IS NOT NULL AND preview.images IS NOT NULL),
rs AS (SELECT id, enabled, image_pos, images[image_pos + 1] AS image,
              unnest(range(len(images[image_pos + 1].resolutions))) AS res_pos
       FROM im WHERE images[image_pos + 1].resolutions IS NOT NULL)
SELECT id, image_pos::INTEGER AS image_pos, image.id AS image_id, res_pos::INTEGER AS res_pos,
       image.resolutions[res_pos + 1].width AS width, image.resolutions[res_pos + 1].height AS height,
       image.resolutions[res_pos + 1].url AS url, enabled
FROM rs"""
SUBMISSIONS_SQL = "SELECT " + ", ".join(SUBMISSION_COLUMNS) + " FROM submissions"
