"""Inputs that once slipped through or were lost: odd feed lines, odd label ids, damaged dumps, empty label sets.

All records are made up for the tests.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from threadsift.operators import threads, vocabulary
from threadsift.plans import text_jobs
from threadsift.sources import feed, files
from threadsift.sources.schemas import COMMENT_DUMP_SCHEMA

GOOD = '{"id":"a","body":"x","created_utc":1}'


def new_path(work_dir):
    return os.path.join(work_dir, f"test-{uuid.uuid4().hex}")


def test_a_line_is_exactly_one_object(spark):
    lines = {
        1: GOOD,
        2: f"{GOOD} {GOOD}",
        3: GOOD + " junk}",
        4: f" \t{GOOD}\r\n",
        5: '{"id":"a","id":"b","body":"x"}',
        6: f"{GOOD},{GOOD}",
        7: f'{GOOD},"x"',
        8: f"{GOOD}],[1",
        9: "[]",
        10: "﻿" + GOOD,
    }
    df = spark.createDataFrame([(n, "f", None, line) for n, line in lines.items()], "seq long, file_name string, arrived_at timestamp, line string")
    good = {r.seq: r.id for r in feed.scan_comment_lines(df).collect()}
    assert good == {1: "a", 4: "a", 5: "b"}
    bad = {r.seq: (r.line, r.reason) for r in feed.quarantine_comment_lines(df).collect()}
    assert bad == {n: (line, "unparsable") for n, line in lines.items() if n not in good}


def test_label_ids_survive_the_csv(spark, work_dir):
    ids = ['a"b', "c,d", "e\\", " f ", "", "007", "g\\\"h"]
    quoted = [f'"{i.replace(chr(34), chr(34) * 2)}",1,,-99' for i in ids]
    path = new_path(work_dir)
    spark.createDataFrame([("\n".join(["Input_id,labeldem,labelgop,labeldjt", *quoted]),)], "value string").coalesce(1).write.text(path)
    rows = files.read_labels_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [(i, 1, None, -99) for i in ids]


@pytest.mark.parametrize("line", [GOOD[:-1], '{"id":"a","created_utc":"12"}'])
def test_damaged_dump_records_fail_the_read(spark, work_dir, line):
    path = new_path(work_dir)
    spark.createDataFrame([(GOOD,), (line,)], "value string").write.text(path)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILFAST|FAILED_READ_FILE"):
        files.read_json_lines(spark, path, COMMENT_DUMP_SCHEMA).collect()


def test_vectors_over_a_vocabulary_beyond_the_usual_limit(spark):
    size = vocabulary.DEFAULT_VOCAB_SIZE + 1
    terms = spark.range(size).select(F.concat(F.lit("t"), "id").alias("term"), F.col("id").cast("int").alias("term_index"))
    docs = spark.createDataFrame([(["t0", f"t{size - 1}", "unknown"],)], "tokens array<string>")
    vector = vocabulary.vectorize(docs, terms, "tokens").first().features
    assert (vector.size, list(vector.indices)) == (size, [0, size - 1])


def test_depth_of_a_long_chain_with_branches_and_a_cycle(spark):
    rows = [("c0", "t3_x")] + [(f"c{n}", f"t1_c{n - 1}") for n in range(1, 1500)]
    rows += [("b", "t1_c700"), ("lost", "t1_gone"), ("below", "t1_lost"), ("p", "t1_q"), ("q", "t1_p"), ("r", "t1_q")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id string, parent_id string, retrieved_on long")
    got = {r.id: (r.depth, r.root_id) for r in threads.comment_thread_depth(df).collect()}
    want = {f"c{n}": (n + 1, "c0") for n in range(1500)} | {"b": (702, "c0")}
    assert got == want | dict.fromkeys(("lost", "below", "p", "q", "r"), (None, None))


def empty_labels(spark, tables_dir, work_dir):
    folder = new_path(work_dir)
    for name in ("comments", "submissions", "comment_lines"):
        spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).limit(50).write.parquet(os.path.join(folder, f"{name}.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "comment_labels.parquet"))
    labels.limit(0).write.parquet(os.path.join(folder, "comment_labels.parquet"))
    return folder


def test_null_bodies_count_nothing_without_ansi_mode(spark, work_dir):
    folder = new_path(work_dir)
    row = spark.createDataFrame([("a", None), ("b", "One two.")], "id string, body string")
    row.write.parquet(os.path.join(folder, "comments.parquet"))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        counts = {r.id: tuple(r)[1:] for r in text_jobs.token_counts_per_comment(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert counts["a"] == (0, 0, 0, 0, 0) and counts["b"] == (1, 2, 1, 0, 3)
