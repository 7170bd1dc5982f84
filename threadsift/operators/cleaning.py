"""DataFrame jobs that clean a text column and cut it into n-grams.

Each cleaner step is its own projection.  Steps 5 and 6 read their input twice
and the phrases are read three times, so Catalyst keeps these projections apart
instead of inlining the cleaner many times over.  The cleaned columns then pass
through an ``observe`` node that counts cleaned and null texts; besides giving
the job a metric, that node keeps a later filter on the tokens (for example
``size(tokens) = 0``) from being pushed down and inlined into the cleaner.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.functions import text as T

# Cleaner steps in order; each takes the previous step's column.
STEP_NAMES = (
    "flatten_lines",
    "strip_urls",
    "strip_brackets_quotes",
    "normalize_space_case",
    "separate_punctuation",
    "strip_symbols",
    "split_phrases",
)

_observation_ids = itertools.count()

_TEXT = "__ts_text"
_PHRASES = "__ts_phrases"


def _step(df: DataFrame, expr: Column) -> DataFrame:
    return df.withColumn(_TEXT, expr)


def _cleaner_metrics(df: DataFrame, text_col: str) -> DataFrame:
    name = f"text_cleaner_{next(_observation_ids)}"
    return df.observe(
        name,
        F.count(F.lit(1)).alias("texts"),
        F.count_if(F.col(text_col).isNull()).alias("null_texts"),
    )


def clean_steps(df: DataFrame, text_col: str, upto: str = "strip_symbols", compat: bool = False) -> DataFrame:
    """Run the cleaner on ``text_col`` through step ``upto`` and add the result as ``__ts_text``.

    ``upto`` names one of ``STEP_NAMES`` except ``split_phrases``.  After
    ``strip_symbols`` the text has single spaces and is the parsed text.
    """
    last = STEP_NAMES.index(upto)
    df = _step(df, T.flatten_lines(F.col(text_col)))
    t = F.col(_TEXT)
    if last >= 1:
        df = _step(df, T.strip_urls(t))
    if last >= 2:
        df = _step(df, T.strip_brackets_quotes(t))
    if last >= 3:
        df = _step(df, T.normalize_space_case(t))
    if last >= 4:
        df = _step(df, T.separate_marks(t, compat))
        df = _step(df, T.detach_final_mark(t, compat))
    if last >= 5:
        df = _step(df, T.strip_symbols_before_space(t, compat))
        df = _step(df, T.strip_symbols_after_space(t, compat))
    return df


def _phrases(df: DataFrame, text_col: str, compat: bool) -> DataFrame:
    """Adds ``__ts_text`` (text after step 6b, spaces not yet squeezed) and ``__ts_phrases``."""
    df = clean_steps(df, text_col, "strip_symbols", compat)
    return df.withColumn(_PHRASES, T.split_phrases(F.col(_TEXT)))


def clean_step_text(df: DataFrame, text_col: str, upto: str, out_col: str = "text", compat: bool = False) -> DataFrame:
    """Add ``out_col``: ``text_col`` cleaned through step ``upto``.

    ``strip_symbols`` yields the final parsed text (spaces squeezed and trimmed).
    """
    df = clean_steps(df, text_col, upto, compat)
    out = F.col(_TEXT)
    if upto == "strip_symbols":
        out = T.squeeze_spaces(out)
    return _cleaner_metrics(df.withColumn(out_col, out).drop(_TEXT), text_col)


def phrases(df: DataFrame, text_col: str, out_col: str = "phrases", compat: bool = False) -> DataFrame:
    """Add ``out_col``: the cleaned text cut into phrases, each a list of words (null for null text)."""
    df = _phrases(df, text_col, compat)
    return _cleaner_metrics(df.withColumnRenamed(_PHRASES, out_col).drop(_TEXT), text_col)


def sanitize(df: DataFrame, text_col: str, compat: bool = False, keep_phrases: bool = False) -> DataFrame:
    """Add ``parsed_text``, ``unigrams``, ``bigrams`` and ``trigrams`` for ``text_col``.

    A null text gives a null parsed text and three empty arrays.  With
    ``keep_phrases`` the phrase lists are kept as ``phrases``.
    """
    df = _phrases(df, text_col, compat)
    p = F.col(_PHRASES)
    df = df.select(
        "*",
        T.squeeze_spaces(F.col(_TEXT)).alias("parsed_text"),
        T.unigrams(p).alias("unigrams"),
        T.ngrams(p, 2, compat).alias("bigrams"),
        T.ngrams(p, 3, compat).alias("trigrams"),
    ).drop(_TEXT)
    df = df.withColumnRenamed(_PHRASES, "phrases") if keep_phrases else df.drop(_PHRASES)
    return _cleaner_metrics(df, text_col)


def ngram_tokens(df: DataFrame, text_col: str, out_col: str = "tokens", compat: bool = False) -> DataFrame:
    """Add ``out_col``: the token bag of ``text_col`` (unigrams, then bigrams, then trigrams).

    By default no token is empty and a null or wordless text gives ``[]``.
    Under ``compat`` each empty group adds an empty-string token, as the
    legacy join-and-split token bag does.
    """
    df = _phrases(df, text_col, compat)
    p = F.col(_PHRASES)
    df = df.select(
        "*",
        T.unigrams(p).alias("__ts_u"),
        T.ngrams(p, 2, compat).alias("__ts_b"),
        T.ngrams(p, 3, compat).alias("__ts_t"),
    )
    u, b, t = F.col("__ts_u"), F.col("__ts_b"), F.col("__ts_t")
    bag = T.combine_ngrams_compat(u, b, t, F.col(text_col)) if compat else T.combine_ngrams(u, b, t)
    df = df.withColumn(out_col, bag).drop(_TEXT, _PHRASES, "__ts_u", "__ts_b", "__ts_t")
    return _cleaner_metrics(df, text_col)


def combine_sanitized(df: DataFrame, text_col: str, out_col: str = "tokens", compat: bool = False) -> DataFrame:
    """Token bag from the columns ``sanitize`` added (``unigrams``, ``bigrams``, ``trigrams``)."""
    u, b, t = F.col("unigrams"), F.col("bigrams"), F.col("trigrams")
    bag = T.combine_ngrams_compat(u, b, t, F.col(text_col)) if compat else T.combine_ngrams(u, b, t)
    return df.withColumn(out_col, bag)
