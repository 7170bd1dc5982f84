"""Term statistics, vocabulary fitting and count vectors.

Per-document term frequencies are computed inside each row with higher-order
functions (sort the token bag, then measure the runs of equal tokens), so the
long form ``(document, term, tf)`` needs no shuffle.  Corpus statistics are
then one aggregation keyed on the term, combined map-side, which also absorbs
the skew of very common terms.

The fitted vocabulary is the only thing that reaches the driver, to build a
``CountVectorizerModel``; its size is bounded by ``vocab_size``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsift.operators.ordering import first_in_order

DEFAULT_MIN_DF = 5
DEFAULT_VOCAB_SIZE = 1 << 18


def term_frequencies(df: DataFrame, tokens_col: str, keep: Sequence[str]) -> DataFrame:
    """Long form: one row per document and distinct term, with columns ``keep``, ``term`` and ``tf``.

    Inside each row the bag is sorted, the start of every run of equal tokens
    is found, and each run becomes (term, run length).  Each of those arrays is
    its own projection so that the lambdas index a computed column instead of
    re-evaluating the sort.  ``explode_outer`` plus a null filter on the
    generated term keeps Catalyst from inferring a filter on the token bag and
    pushing it into the cleaner.
    """
    keep = list(keep)
    sorted_ = df.select(*keep, F.array_sort(F.col(tokens_col)).alias("__sorted"))
    s = F.col("__sorted")
    starts = F.filter(
        F.transform(s, lambda x, i: F.when(i == 0, i).when(x != s[i - 1], i).otherwise(F.lit(-1))),
        lambda i: i >= 0,
    )
    with_starts = sorted_.select(*keep, "__sorted", starts.alias("__starts"))
    st = F.col("__starts")
    runs = F.transform(
        st,
        lambda start, j: F.struct(
            s[start].alias("term"),
            (F.coalesce(F.try_element_at(st, j + 2), F.size(s)) - start).cast("bigint").alias("tf"),
        ),
    )
    exploded = with_starts.select(*keep, F.explode_outer(runs).alias("__run"))
    return exploded.where(F.col("__run").isNotNull()).select(
        *keep, F.col("__run.term").alias("term"), F.col("__run.tf").alias("tf")
    )


def term_statistics(tf_long: DataFrame) -> DataFrame:
    """``term``, ``term_count`` (occurrences) and ``doc_count`` (documents containing it)."""
    return tf_long.groupBy("term").agg(F.sum("tf").alias("term_count"), F.count(F.lit(1)).alias("doc_count"))


def fit_vocabulary(
    tf_long: DataFrame, min_df: int = DEFAULT_MIN_DF, vocab_size: int = DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Terms in at least ``min_df`` documents, most frequent first (ties by term), at most ``vocab_size``.

    ``term_index`` numbers the kept terms from 0 in that order.  Rows are
    numbered by range (see ``ordering.first_in_order``), so no single task
    receives every partition's candidates.
    """
    stats = term_statistics(tf_long).where(F.col("doc_count") >= min_df)
    top = first_in_order(stats, [F.desc("term_count"), F.asc("term")], vocab_size, "term_index")
    return top.select(
        "term",
        F.col("term_index").cast("int").alias("term_index"),
        F.col("term_count").cast("bigint").alias("term_count"),
        F.col("doc_count").cast("bigint").alias("doc_count"),
    )


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary's terms in index order, on the driver; ``fit_vocabulary``'s ``vocab_size`` bounds their number."""
    return [r.term for r in vocabulary.orderBy("term_index").select("term").collect()]


def count_vectorizer(
    terms: list[str], tokens_col: str, out_col: str = "features", binary: bool = False
) -> CountVectorizerModel | None:
    if not terms:
        return None
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col, outputCol=out_col, binary=binary)


def vectorize(
    df: DataFrame,
    vocabulary: DataFrame | list[str],
    tokens_col: str,
    out_col: str = "features",
    binary: bool = False,
) -> DataFrame:
    """Add a sparse count vector over ``vocabulary`` for every row; unknown tokens are ignored.

    ``binary=True`` stores 1.0 for every known term present.  Rows are never
    dropped.  With an empty vocabulary every vector is empty.
    """
    terms = vocabulary if isinstance(vocabulary, list) else vocabulary_terms(vocabulary)
    model = count_vectorizer(terms, tokens_col, out_col, binary)
    if model is None:
        return df.withColumn(out_col, array_to_vector(F.array().cast("array<double>")))
    return model.transform(df)


def vectorize_long(tf_long: DataFrame, vocabulary: DataFrame, keep: Sequence[str], binary: bool = False) -> DataFrame:
    """Vectors in long form: ``keep``, ``term_index``, ``value`` for every known term of a document.

    The vocabulary is bounded by its size limit, so Spark may broadcast it.
    """
    vocab = vocabulary.select("term", "term_index")
    joined = tf_long.join(vocab, "term", "inner")
    value = F.lit(1.0) if binary else F.col("tf").cast("double")
    return joined.select(*keep, "term_index", value.alias("value"))


def top_terms(
    tf_long: DataFrame, k: int, order: Sequence[Column], label: str | None = None, label_value: str | None = None
) -> DataFrame:
    """The ``k`` first terms of ``tf_long``'s statistics in ``order``, with their 1-based ``rank``.

    The top-k runs as a distributed take-ordered: each partition keeps its
    ``k`` best rows and only those are merged.
    """
    stats = term_statistics(tf_long)
    best = stats.orderBy(*order).limit(k)
    ranked = best.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    if label is not None:
        ranked = ranked.withColumn(label, F.lit(label_value))
    return ranked


def top_terms_by_label(tf_long: DataFrame, label_col: str = "labeldjt", k: int = 20) -> DataFrame:
    """The ``k`` terms in most positive and most negative documents for ``label_col``.

    Ranked by documents containing the term, then occurrences, then term.
    """
    order = [F.desc("doc_count"), F.desc("term_count"), F.asc("term")]
    parts = []
    for polarity, value in (("positive", 1), ("negative", -1)):
        docs = tf_long.where(F.col(label_col) == value)
        parts.append(top_terms(docs, k, order, "polarity", polarity))
    out = parts[0].unionByName(parts[1])
    return out.select("polarity", "rank", "term", "doc_count", "term_count")


def top_terms_per_group(df: DataFrame, group_col: str, tokens_col: str, k: int = 10) -> DataFrame:
    """Per group, the ``k`` terms found in most rows (ties by term), ranked from 1.

    Document counts are one aggregation on (group, term).  The rank filter is
    planned as a window group limit, which keeps only ``k`` rows per group in
    each partition before the rows are shuffled by group, so a group holding a
    large share of the data does not land whole in one task.
    """
    present = df.select(group_col, F.explode_outer(F.array_distinct(F.col(tokens_col))).alias("term"))
    counts = present.where(F.col("term").isNotNull()).groupBy(group_col, "term").agg(F.count(F.lit(1)).alias("doc_count"))
    w = Window.partitionBy(group_col).orderBy(F.desc("doc_count"), F.asc("term"))
    ranked = counts.select("*", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(group_col, "rank", "term", "doc_count")


def distinctive_terms(held: DataFrame, n_positive: int, n_negative: int) -> DataFrame:
    """Add ``chi2`` and ``leaning`` to ``term``, ``positive_docs`` and ``negative_docs``.

    ``chi2`` is Pearson's statistic, without continuity correction, of polarity
    against presence of the term among ``n_positive`` and ``n_negative`` documents.
    It is null when all documents, or none, have the term or one polarity.
    """
    positive, negative = F.col("positive_docs").cast("double"), F.col("negative_docs").cast("double")
    with_term = positive + negative
    lead = positive * n_negative - negative * n_positive
    n = n_positive + n_negative
    margins = F.lit(float(n_positive)) * n_negative * with_term * (n - with_term)
    chi2 = F.when(margins > 0, n * lead * lead / margins)
    leaning = F.when(lead > 0, F.lit("positive")).when(lead < 0, F.lit("negative"))
    return held.select(
        "term", "positive_docs", "negative_docs",
        F.when(chi2 < 1e-9, F.lit(0.0)).otherwise(chi2).alias("chi2"),
        (leaning if n_positive and n_negative else F.lit(None).cast("string")).alias("leaning"),
    )
