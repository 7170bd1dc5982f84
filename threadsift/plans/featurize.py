"""The feature job: prepared labelled comments to token bags, a vocabulary, count vectors and flags.

Each body is cleaned once: the token table is written first and both the
vocabulary fit and the vectorizing read it back.  The job writes three
Parquet tables under its output folder:

* ``tokens``: ``id``, the label column and ``body`` (the token bag);
* ``vocabulary``: ``term``, ``term_index``, ``term_count``, ``doc_count``;
* ``features``: ``id``, the label column, ``body``, ``features`` (sparse
  counts), ``positive`` and ``negative``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import cleaning, labels, vocabulary
from threadsift.sources import files


def featurize(
    spark: SparkSession,
    prepared_csv: str,
    out_dir: str,
    label_col: str = "labeldjt",
    compat: bool = False,
    binary: bool = False,
    min_df: int = vocabulary.DEFAULT_MIN_DF,
    vocab_size: int = vocabulary.DEFAULT_VOCAB_SIZE,
) -> DataFrame:
    """Run the feature job on the labelled CSV at ``prepared_csv`` and return the feature table.

    ``compat=True`` uses the legacy token bags (empty-string tokens,
    truncated last trigram, ASCII word characters).  ``binary=True`` stores
    1.0 for every known term instead of its count.
    """
    tokens_path = os.path.join(out_dir, "tokens")
    vocab_path = os.path.join(out_dir, "vocabulary")
    features_path = os.path.join(out_dir, "features")

    prepared = files.read_labelled_csv(spark, prepared_csv).select("id", label_col, "body")
    bags = cleaning.ngram_tokens(prepared, "body", "tokens", compat=compat)
    bags.select("id", label_col, F.col("tokens").alias("body")).write.mode("errorifexists").parquet(tokens_path)
    docs = spark.read.parquet(tokens_path)

    vocab = vocabulary.fit_vocabulary(vocabulary.term_frequencies(docs, "body", []), min_df, vocab_size)
    vocab.write.mode("errorifexists").parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)

    features = vocabulary.vectorize(docs, vocab, "body", "features", binary=binary)
    features = labels.label_flags(features, label_col)
    features.select("id", label_col, "body", "features", "positive", "negative").write.mode("errorifexists").parquet(features_path)
    return spark.read.parquet(features_path)
