"""Withdrawn comments lose their text wherever it is stored.  All comments are made up for the tests."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import tables
from helpers import duck, duck_rows, rows
from threadsift.plans import feed_jobs, label_jobs, purge
from threadsift.sources import files
from threadsift.sources.months import MonthlyComments
from threadsift.sources.schemas import COMMENT_DUMP_SCHEMA, LABELLED_SCHEMA

JANUARY, FEBRUARY = 1735689600, 1738368000


def files_of(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def new_path(work_dir):
    return os.path.join(work_dir, f"purge-{uuid.uuid4().hex}")


def test_text_of_withdrawn_comments_is_gone_from_all_files(spark, work_dir):
    def comment(id_, body, created, retrieved):
        return (id_, body, created, "t3_x", "t3_x", "Ann", "flair", "Forum", 1, 0, retrieved)

    def line(seq, id_, body, retrieved):
        record = {"id": id_, "body": body, "created_utc": JANUARY, "link_id": "t3_x", "parent_id": "t3_x", "author": "[deleted]", "subreddit": "Forum", "score": 1, "retrieved_on": retrieved}
        return (seq, "f", None, json.dumps(record))

    dump = [
        comment("gone", "unwanted words", JANUARY, 1),
        comment("gone", "unwanted words, edited", JANUARY, 2),
        comment("back", "[removed]", JANUARY, 1),
        comment("stays", " [deleted]", FEBRUARY, 1),
        comment("older", "kept words", FEBRUARY, 9),
    ]
    feed = [line(1, "gone", "[deleted]", 5), line(2, "back", "text again", 5), line(3, "older", "[deleted]", 5)]
    feed_lines = spark.createDataFrame(feed, "seq long, file_name string, arrived_at timestamp, line string")
    table = MonthlyComments(spark, new_path(work_dir))
    table.deliver(spark.createDataFrame(dump, COMMENT_DUMP_SCHEMA))
    february = files_of(table.read().where("month = '2025-02'"))
    labelled, purged, again = (new_path(work_dir) for _ in range(3))
    label_rows = [(i, b, 1, 0, -1, "1", "t3_x", "flair", i, "Title") for i, b in (("gone", "unwanted words"), ("older", "kept words"))]
    files.write_labelled_csv(spark.createDataFrame(label_rows, LABELLED_SCHEMA), labelled)

    assert purge.purge_withdrawn_comments(spark, table, feed_lines, labelled, purged) == [labelled]
    after = {(r.id, r.retrieved_on): (r.body, r.author, r.author_flair_text) for r in table.read().collect()}
    assert after == {
        ("gone", 1): ("[deleted]", "[deleted]", None),
        ("gone", 2): ("[deleted]", "[deleted]", None),
        ("back", 1): ("[removed]", "Ann", "flair"),
        ("stays", 1): (" [deleted]", "Ann", "flair"),
        ("older", 9): ("kept words", "Ann", "flair"),
    }
    assert files_of(table.read().where("month = '2025-02'")) == february
    assert {(r.id, r.body, r.author_flair_text) for r in files.read_labelled_csv(spark, purged).collect()} == {("gone", "[deleted]", None), ("older", "kept words", "flair")}
    stored = spark.read.schema(COMMENT_DUMP_SCHEMA).option("recursiveFileLookup", "true").parquet(table._rows)
    assert stored.where("body LIKE 'unwanted%'").count() == 0

    before = files_of(table.read())
    purge.purge_withdrawn_comments(spark, table, feed_lines, purged, again)
    assert files_of(table.read()) == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purged_table_matches_sql(spark, work_dir, scale):
    folder = tables(scale)
    table = MonthlyComments(spark, new_path(work_dir))
    table.deliver(spark.read.parquet(os.path.join(folder, "comments.parquet")))
    labelled, purged = new_path(work_dir), new_path(work_dir)
    files.write_labelled_csv(label_jobs.join_submission_titles(spark, folder), labelled)
    purge.purge_withdrawn_comments(spark, table, feed_jobs.feed_lines(spark, folder), labelled, purged)
    assert rows(table.read().drop("month")) == duck_rows(duck(folder), purge.PURGED_COMMENTS_SQL)
