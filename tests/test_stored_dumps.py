"""Comments stored by month, and dumps loaded with a quarantine.  All damaged lines are made up for the tests."""

import os
import uuid

from conftest import tables
from helpers import rows
from threadsift.sources import dumps
from threadsift.sources.months import MonthlyComments
from threadsift.sources.schemas import COMMENT_DUMP_SCHEMA, SUBMISSION_SCHEMA


def new_path(work_dir):
    return os.path.join(work_dir, f"test-{uuid.uuid4().hex}")


def comment(id_, created, body="x"):
    return (id_, body, created, None, "", None, None, "Forum", 1, 0, 5)


def test_a_month_delivered_again_replaces_only_itself(spark, work_dir):
    table = MonthlyComments(spark, new_path(work_dir))
    assert table.read().count() == 0
    january, february, beyond = 1735689600, 1738368000, 1 << 60
    first = [comment("a", january), comment("a", january), comment("b", february, ""), comment("c", None), comment("d", beyond)]
    table.deliver(spark.createDataFrame(first, COMMENT_DUMP_SCHEMA))
    again = spark.createDataFrame([comment("e", february, " two\nlines ")], COMMENT_DUMP_SCHEMA)
    for _ in range(2):
        table.deliver(again)
    got = [(r.id, r.body, r.month) for r in table.read().orderBy("id").collect()]
    assert got == [("a", "x", "2025-01"), ("a", "x", "2025-01"), ("c", "x", None), ("d", "x", None), ("e", " two\nlines ", "2025-02")]


def test_stored_months_hold_every_comment(spark, work_dir):
    table = MonthlyComments(spark, new_path(work_dir))
    comments = spark.read.parquet(os.path.join(tables("odd"), "comments.parquet"))
    table.deliver(comments)
    assert rows(table.read().select(*comments.columns)) == rows(comments)


def test_only_folders_of_the_same_run_are_removed(spark, work_dir):
    path = new_path(work_dir)
    one, other = (spark.createDataFrame([comment(i, 1735689600)], COMMENT_DUMP_SCHEMA) for i in "ab")
    MonthlyComments(spark, path).deliver(one)
    later = MonthlyComments(spark, path)
    later.deliver(other)
    later.deliver(one)
    assert len(later.replaced()) == 2
    left = later.drop_replaced()
    assert left == later.replaced() and len(left) == 1 and os.path.isdir(left[0])
    assert [r.id for r in later.read().collect()] == ["a"]


def test_a_month_is_read_alone(spark, work_dir):
    table = MonthlyComments(spark, new_path(work_dir))
    table.deliver(spark.createDataFrame([comment("a", 1735689600), comment("b", 1738368000)], COMMENT_DUMP_SCHEMA))
    january = table.read().where("month = '2025-01'")
    assert [r.id for r in january.collect()] == ["a"]
    scan = january._jdf.queryExecution().executedPlan().toString()
    filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "month" in filters and "delivery" in filters


def test_bad_dump_lines_go_to_quarantine(spark, work_dir):
    good = '{"id":"a","body":"}{","created_utc":1,"extra":[1]}'
    bad = {
        good[:-1]: "unparsable",
        good + good: "unparsable",
        "": "unparsable",
        "null": "unparsable",
        '{"id":"b","created_utc":"1"}': "type",
        '{"id":"c","score":1.5}': "type",
        '{"id":7}': "type",
    }
    source, table, quarantine = (new_path(work_dir) for _ in range(3))
    spark.createDataFrame([(line,) for line in [good, *bad]], "value string").write.text(source)
    dumps.load_dump(spark, source, COMMENT_DUMP_SCHEMA, table, quarantine)
    assert {r.line: r.reason for r in spark.read.parquet(quarantine).collect()} == bad
    assert [(r.id, r.body, r.created_utc, r.score) for r in spark.read.parquet(table).collect()] == [("a", "}{", 1, None)]


def test_a_sound_dump_loads_whole(spark, work_dir):
    source, table, quarantine = (new_path(work_dir) for _ in range(3))
    submissions = spark.read.parquet(os.path.join(tables("odd"), "submissions.parquet"))
    submissions.write.json(source)
    dumps.load_dump(spark, source, SUBMISSION_SCHEMA, table, quarantine)
    assert rows(spark.read.parquet(table)) == rows(submissions.select(*SUBMISSION_SCHEMA.names))
    assert spark.read.parquet(quarantine).count() == 0
