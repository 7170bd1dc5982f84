"""Plan properties that keep the jobs scalable: map-side combining, pruned scans, no single-task top-k."""

from pyspark.sql import functions as F

from conftest import tables
from threadsift.operators import ordering, sketches, versions
from threadsift.plans import feed_jobs, label_jobs, text_jobs, vocabulary_jobs


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_combined_before_the_shuffle(spark):
    # Invented copies: one id holds a third of all rows.
    rows = spark.range(0, 30_000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("c%d", "id")).alias("id"),
        F.col("id").alias("retrieved_on"),
        F.format_string("body %d", "id").alias("body"),
    )
    latest = versions.latest_versions(rows, "id", "retrieved_on", ["body"])
    plan = _physical(latest)
    assert "partial_max_by" in plan
    hot = latest.where(F.col("id") == "hot").first()
    assert hot.retrieved_on == 29_997 and hot.body == "body 29997"
    assert latest.count() == 20_001


def test_top_k_is_not_merged_in_one_task(spark):
    df = spark.range(0, 50_000, numPartitions=5).select(F.col("id").alias("v"))
    for k in (100, 10_001):
        top = ordering.first_in_order(df, [F.desc("v")], k, "pos")
        assert "TakeOrderedAndProject" not in _physical(top)
        assert top.where(F.col("pos") == 0).first().v == 49_999 and top.count() == k


def test_scans_read_only_needed_columns(spark):
    plan = _physical(label_jobs.join_labels_comments(spark, tables("sf0.001")))
    comment_scans = [line for line in plan.split("\n") if "comments.parquet" in line]
    assert comment_scans and all("author," not in line and "score" not in line for line in comment_scans)
    assert any("IsNotNull(id)" in line for line in comment_scans)


def test_cleaner_filter_is_not_pushed_into_the_steps(spark):
    df = text_jobs.empty_token_comments(spark, tables("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("\\x1C-\\x1F") == 1


def test_texts_are_cleaned_where_they_are_read(spark):
    for job in (text_jobs.sanitize, vocabulary_jobs.terms_by_subreddit, feed_jobs.scan_comment_lines):
        below = _physical(job(spark, tables("sf0.001"))).split("CollectMetrics", 1)[1]
        assert "FileScan" in below or "Scan parquet" in below
        assert "Exchange" not in below.split("== ")[0]


def test_many_groups_are_estimated_without_sorting_their_tokens(spark):
    rows = spark.range(0, 6_000, numPartitions=2).select((F.col("id") % 300).alias("g"), F.array(F.col("id").cast("string"), F.lit("all")).alias("tokens"))
    estimates = sketches.approx_distinct_terms_by_group(rows, "g")
    plan = _physical(estimates)
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan
    found = [r.n_terms for r in estimates.collect()]
    assert len(found) == 300 and all(abs(n - 21) <= 1 for n in found)
