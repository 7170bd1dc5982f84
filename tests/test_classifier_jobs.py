"""The stance classifier: saved and loaded, tuned, calibrated and reported on."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from threadsift.operators import sampling


@pytest.fixture(scope="module")
def folder(spark, work_dir):
    """Labelled comments, made up for the test, whose words give the stance away."""
    path = os.path.join(work_dir, f"test-{uuid.uuid4().hex}")
    words = {1: "good fine", -1: "bad poor", 0: "plain"}
    labels = [(f"c{n}", 0, 0, (1, -1, 0, None)[n % 4]) for n in range(80)] + [("c1", 0, 0, -1)]
    bodies = [(f"c{n}", f"{words.get((1, -1, 0, None)[n % 4], 'other')} day {n}", 1735689600 + 86400 * (n % 3), n % 5) for n in range(80)]
    base = spark.createDataFrame(bodies, "id string, body string, created_utc long, flair int")
    text = lambda value, name: F.lit(value).cast("string").alias(name)
    comments = base.select(
        "id", "body", "created_utc", F.lit("t3_s").alias("link_id"), text("t3_s", "parent_id"), text("someone", "author"),
        F.when(F.col("flair") > 0, F.col("flair").cast("string")).alias("author_flair_text"), text("forum", "subreddit"),
        F.lit(1).cast("long").alias("score"), F.lit(0).alias("controversiality"), F.lit(5).cast("long").alias("retrieved_on"),
    )
    tables = {
        "comments": comments,
        "comment_labels": spark.createDataFrame(labels, "Input_id string, labeldem int, labelgop int, labeldjt int"),
        "submissions": spark.createDataFrame([("s", "A title")], "id string, title string"),
        "comment_lines": spark.createDataFrame([], "seq long, file_name string, arrived_at timestamp, line string"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_draws_follow_the_weights(spark):
    rows = spark.range(4000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 400).alias("g"), F.when(F.col("id") < 400, 4.0).otherwise(1.0).alias("w"))
    heavy = sampling.weighted_sample(rows, "g", "w", "id", 1, seed=3).where("w = 4").count()
    assert 400 * 4 / 13 - 40 < heavy < 400 * 4 / 13 + 40
