"""A stored word index over comments, and ranked search in it.

The index has one row for each word of each document, sorted by word, so a search
reads only the parts of the files that hold its words.  Beside it lie the number of
documents and of their words, which ranking needs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadsift.operators import cleaning, vocabulary
from threadsift.sources.catalog import stored

#: How much a repeated word adds, and how much of a document's length counts against it.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def store_index(docs: DataFrame, path: str) -> None:
    """Index ``docs`` (``id``, ``body``) by the words of their cleaned bodies in the new folder ``path``."""
    words = cleaning.sanitize(docs.select("id", "body"), "body").select("id", "unigrams", F.size("unigrams").cast("long").alias("n_words"))
    words = stored(words)
    words.agg(F.count(F.lit(1)).alias("n_documents"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words")).write.parquet(os.path.join(path, "totals"))
    postings = vocabulary.term_frequencies(words, "unigrams", ["id", "n_words"]).withColumnRenamed("term", "word")
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(os.path.join(path, "postings"))


def asked_words(spark: SparkSession, texts: Sequence[str]) -> list[tuple[str, str]]:
    """Each search text with each of its distinct words, cleaned as bodies are."""
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "search_text string")
    cleaned = cleaning.sanitize(asked, "search_text").select("search_text", F.array_distinct("unigrams").alias("words"))
    return [(row.search_text, word) for row in cleaned.collect() for word in row.words]


def search(spark: SparkSession, path: str, texts: Sequence[str], limit: int = 100) -> DataFrame:
    """The ``limit`` best documents for each search text, by BM25 over the index at ``path``.

    ``search_text``, ``rank`` from 1, ``id`` and ``score``, rounded to six decimals.
    Any word of the text may match; equal scores are ranked by id.
    """
    totals = spark.read.parquet(os.path.join(path, "totals")).first()
    asked = asked_words(spark, texts)
    postings = spark.read.parquet(os.path.join(path, "postings")).where(F.col("word").isin(sorted({word for _, word in asked})))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.ln(1 + (totals.n_documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    mean_words = totals.n_words / max(totals.n_documents, 1) or 1.0
    worn = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / mean_words)
    weight = rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + worn)
    matched = postings.join(holding, "word").join(spark.createDataFrame(asked, "search_text string, word string"), "word")
    scores = matched.groupBy("search_text", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("search_text").orderBy(F.desc("score"), F.asc("id"))).alias("rank")
    return scores.select("search_text", place, "id", "score").where(F.col("rank") <= limit)
