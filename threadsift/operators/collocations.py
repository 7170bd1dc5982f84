"""Word pairs that stand together more, or less, often than chance would put them.

Pairs are counted inside each text first, so one row per text and distinct pair is
added up, with map-side combining.  The margins (how often a word comes first, or
second, in any pair) are sums over the distinct pairs, never over the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.operators import cleaning, vocabulary
from threadsift.sources.catalog import stored

MIN_DOCUMENTS = 5
#: Smaller log-likelihoods are rounding errors of an independent pair.
LEAST_LIKELIHOOD = 0.001


def neighbours(phrases: Column) -> Column:
    """Structs ``first_word``, ``second_word`` of adjacent words within each phrase; null for a null text."""
    paired = lambda words: F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")),
    )
    return F.flatten(F.transform(phrases, paired))


def _excess(found: Column, row: Column, column: Column, total: Column) -> Column:
    """What one cell adds to half the log-likelihood; an empty cell adds nothing."""
    found, expected = found.cast("double"), row.cast("double") * column / total
    return F.when(found > 0, found * F.ln(found / expected)).otherwise(F.lit(0.0))


def collocations(docs: DataFrame, text_col: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every pair found in at least ``min_documents`` rows of ``docs``, with its counts and log-likelihood.

    ``n_pair``: occurrences of the pair; ``n_first`` and ``n_second``: of any pair
    with that first, or second, word.  ``log_likelihood`` tests whether the two are
    independent; ``attracted`` says that the pair is more frequent than it would be then.
    """
    pairs = cleaning.phrases(docs.select(text_col), text_col).select(neighbours(F.col("phrases")).alias("pairs"))
    counts = vocabulary.term_statistics(vocabulary.term_frequencies(pairs, "pairs", []))
    held = stored(counts.select("term.*", F.col("term_count").alias("n_pair"), "doc_count"))
    firsts = held.groupBy("first_word").agg(F.sum("n_pair").alias("n_first"))
    seconds = held.groupBy("second_word").agg(F.sum("n_pair").alias("n_second"))
    kept = held.where(F.col("doc_count") >= min_documents).join(firsts, "first_word").join(seconds, "second_word")
    n = held.agg(F.sum("n_pair").alias("n")).scalar()
    table = kept.select("first_word", "second_word", "n_pair", "n_first", "n_second", n.alias("n"))
    pair, first, second, total = (F.col(c) for c in ("n_pair", "n_first", "n_second", "n"))
    cells = (
        _excess(pair, first, second, total)
        + _excess(first - pair, first, total - second, total)
        + _excess(second - pair, total - first, second, total)
        + _excess(total - first - second + pair, total - first, total - second, total)
    )
    whole = lambda value: value.cast("decimal(19,0)")
    return table.select(
        "first_word", "second_word", "n_pair", "n_first", "n_second",
        F.when(2 * cells < LEAST_LIKELIHOOD, F.lit(0.0)).otherwise(2 * cells).alias("log_likelihood"),
        (whole(pair) * whole(total) > whole(first) * whole(second)).alias("attracted"),
    )
