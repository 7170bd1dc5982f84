"""Deduplication, merge, thread depth and incremental features on hand-made rows."""

from pyspark.sql import functions as F

from conftest import tables
from threadsift.operators import threads, versions, vocabulary
from threadsift.plans import feed_jobs, incremental, vocabulary_jobs
from threadsift.sources.schemas import COMMENT_RECORD_COLUMNS


def _nodes(spark, pairs):
    return spark.createDataFrame([(i, p, 1) for i, p in pairs], "id string, parent_id string, retrieved_on long")


def _brute_force_depth(pairs):
    parent = dict(pairs)
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while True:
            p = parent.get(cur)
            if cur in seen or p is None:
                out[node] = (None, None)
                break
            seen.add(cur)
            depth += 1
            if p.startswith("t3_"):
                out[node] = (depth, cur)
                break
            if not p.startswith("t1_") or p[3:] not in parent:
                out[node] = (None, None)
                break
            cur = p[3:]
    return out


def test_thread_depth_against_brute_force(spark):
    chain = [("c0", "t3_s")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, 40)]
    cycle = [("x", "t1_y"), ("y", "t1_x"), ("z", "t1_x")]
    other = [("m", "t1_missing"), ("n", "t1_m"), ("o", "zz_q"), ("r", "t3_s2"), ("s", "t1_r")]
    pairs = chain + cycle + other
    got = {r.id: (r.depth, r.root_id) for r in threads.comment_thread_depth(_nodes(spark, pairs)).collect()}
    assert got == _brute_force_depth(pairs)
    assert got["c39"] == (40, "c0")


def _records(spark, rows):
    schema = ", ".join(f"{c} {'long' if c in ('created_utc', 'score', 'retrieved_on') else 'string'}" for c in COMMENT_RECORD_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_merge_prefers_latest_then_feed_then_seq(spark):
    base = lambda i, body, ret: (i, body, 1, "t3_s", "t3_s", "u", None, "f", 0, ret)
    dump = _records(spark, [base("a", "old", 1), base("a", "old", 1), base("b", "dump", 5), base("c", "keep", 9)])
    feed = _records(spark, [base("a", "new", 2), base("b", "feed1", 5), base("b", "feed2", 5)]).withColumn(
        "seq", F.when(F.col("body") == "feed2", 20).otherwise(10).cast("long")
    )
    merged = versions.merge_comment_updates(dump, feed)
    got = {r.id: (r.body, r.source) for r in merged.collect()}
    assert got == {"a": ("new", "feed"), "b": ("feed2", "feed"), "c": ("keep", "dump")}
    again = versions.merge_comment_updates(merged.drop("source"), feed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_merge_rerun_changes_nothing(spark):
    folder = tables("sf0.001")
    merged = feed_jobs.merge_comment_updates(spark, folder)
    from threadsift.sources import feed as feed_source

    records = feed_source.ingest_comment_feed(feed_jobs.feed_lines(spark, folder), keep_seq=True)
    again = versions.merge_comment_updates(merged.select(*COMMENT_RECORD_COLUMNS), records)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_equals_from_scratch(spark):
    folder = tables("sf0.001")
    terms = vocabulary.vocabulary_terms(vocabulary_jobs.fit_vocabulary(spark, folder))
    from threadsift.plans import dump_jobs

    before = incremental.feature_rows(dump_jobs.latest_comment_versions(spark, folder), terms).cache()
    merged = feed_jobs.merge_comment_updates(spark, folder).cache()
    updated = incremental.upsert_comment_features(before, merged, terms).cache()
    scratch = incremental.feature_rows(merged, terms)
    key = lambda r: (r.id, r.retrieved_on, tuple(r.features.indices), tuple(r.features.values))
    assert sorted(map(key, updated.collect())) == sorted(map(key, scratch.collect()))
    assert updated.count() == merged.count()
    rerun = incremental.upsert_comment_features(updated, merged, terms)
    assert sorted(map(key, rerun.collect())) == sorted(map(key, updated.collect()))
