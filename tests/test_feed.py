"""Feed parsing rules on hand-made lines, including broken ones."""

import datetime

from threadsift.sources import feed

T0 = datetime.datetime(2025, 1, 1, 0, 0)

# Invented feed lines for the test: valid, broken and mistyped records.
LINES = [
    (1, '{"id": "a1", "body": "caf\\u00e9", "created_utc": 10, "score": -2, "retrieved_on": 11}', None),
    (2, '﻿{"id": "a2", "body": "x"}', "unparsable"),
    (3, '{"id": "a3", "body": "trunc', "unparsable"),
    (4, "[]", "unparsable"),
    (5, "null", "unparsable"),
    (6, "   ", "unparsable"),
    (7, "{}", "missing_id"),
    (8, '{"id": "a8", "body": "x", "created_utc": "123"}', "type"),
    (9, '{"id": "", "body": "x"}', "missing_id"),
    (10, '{"id": "a10", "body": null}', "missing_body"),
    (11, '{"id": "a11"}', "missing_body"),
    (12, '{"id": "a12", "body": "x", "score": 1.5}', "type"),
    (13, '{"id": 12, "body": "x"}', "type"),
    (14, '{"id": "a14", "body": "x"} trailing', "unparsable"),
    (15, "{'id': 'a15', 'body': 'x'}", "unparsable"),
    (16, ' {"body": "y", "id": "a16", "extra": [1, 2], "author_flair_text": null} ', None),
]


def _lines(spark):
    rows = [(seq, "RC_2025-01-01_00.jsonl", T0, line) for seq, line, _ in LINES]
    return spark.createDataFrame(rows, "seq long, file_name string, arrived_at timestamp, line string")


def test_reasons(spark):
    got = {r.seq: r.reason for r in feed.quarantine_comment_lines(_lines(spark)).collect()}
    want = {seq: reason for seq, _, reason in LINES if reason}
    assert got == want


def test_scan_types_and_decoding(spark):
    rows = {r.seq: r for r in feed.scan_comment_lines(_lines(spark)).collect()}
    assert set(rows) == {1, 7, 9, 10, 11, 16}
    assert rows[1].body == "café" and rows[1].score == -2 and rows[1].created_utc == 10
    assert rows[16].author_flair_text is None and rows[16].body == "y"


def test_every_line_is_good_or_quarantined(spark):
    lines = _lines(spark)
    bad = {r.seq for r in feed.quarantine_comment_lines(lines).collect()}
    good = {r.seq for r in feed.good_records(lines).collect()}
    assert bad.isdisjoint(good) and bad | good == {seq for seq, _, _ in LINES}


def test_redelivered_lines_count_once(spark):
    line = '{"id": "r1", "body": "same", "retrieved_on": 5}'
    rows = [(1, "f", T0, line), (2, "g", T0, line), (3, "g", T0, '{"id": "r1", "body": "other", "retrieved_on": 5}')]
    df = spark.createDataFrame(rows, "seq long, file_name string, arrived_at timestamp, line string")
    out = feed.ingest_comment_feed(df, keep_seq=True).collect()
    assert sorted((r.body, r.seq) for r in out) == [("other", 3), ("same", 2)]


def test_key_coverage(spark):
    got = {r.key: (r.n_lines, r.n_null, r.n_string) for r in feed.json_key_coverage(_lines(spark)).collect()}
    assert got["author_flair_text"] == (1, 1, 0)
    assert got["extra"] == (1, 0, 0)
    assert got["body"][1] == 1
