"""Cleaning jobs over the comment and submission dumps.

Every function takes a session and the folder holding the forum tables and
returns a lazy DataFrame.  Comment rows are kept as they are in the dump,
repeats included, and cleaned in the tasks that read them, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import cleaning
from threadsift.sources.catalog import COMMENTS, SUBMISSIONS, read_table


def comment_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and ``body`` of every comment row."""
    return read_table(spark, tables_dir, COMMENTS).select("id", "body")


def _step_job(upto: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        df = cleaning.clean_step_text(comment_bodies(spark, tables_dir), "body", upto, "text")
        return df.select("id", "text")

    job.__name__ = upto
    job.__doc__ = f"``id`` and the comment body cleaned through the {upto.replace('_', ' ')} step."
    return job


flatten_lines = _step_job("flatten_lines")
strip_urls = _step_job("strip_urls")
strip_brackets_quotes = _step_job("strip_brackets_quotes")
normalize_space_case = _step_job("normalize_space_case")
separate_punctuation = _step_job("separate_punctuation")
strip_symbols = _step_job("strip_symbols")


def split_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and the cleaned body cut into phrases of words."""
    return cleaning.phrases(comment_bodies(spark, tables_dir), "body").select("id", "phrases")


def _sanitized(spark: SparkSession, tables_dir: str, compat: bool) -> DataFrame:
    return cleaning.sanitize(comment_bodies(spark, tables_dir), "body", compat=compat)


def sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed text, unigrams, bigrams and trigrams of every comment body."""
    return _sanitized(spark, tables_dir, False).select("id", "parsed_text", "unigrams", "bigrams", "trigrams")


def sanitize_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``sanitize``, under the legacy token rules."""
    return _sanitized(spark, tables_dir, True).select("id", "parsed_text", "unigrams", "bigrams", "trigrams")


def unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sanitized(spark, tables_dir, False).select("id", "unigrams")


def bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sanitized(spark, tables_dir, False).select("id", "bigrams")


def trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sanitized(spark, tables_dir, False).select("id", "trigrams")


def trigrams_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sanitized(spark, tables_dir, True).select("id", "trigrams")


def comment_tokens(spark: SparkSession, tables_dir: str, compat: bool = False, columns=("id",)) -> DataFrame:
    """``columns`` of every comment row plus its token bag ``tokens``."""
    df = read_table(spark, tables_dir, COMMENTS).select(*dict.fromkeys([*columns, "body"]))
    return cleaning.ngram_tokens(df, "body", "tokens", compat=compat).select(*columns, "tokens")


def combine_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and the token bag: unigrams, then bigrams, then trigrams."""
    return comment_tokens(spark, tables_dir)


def combine_ngrams_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and the legacy token bag, empty-string tokens included."""
    return comment_tokens(spark, tables_dir, compat=True)


def sanitize_submission_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaner applied to every submission title."""
    subs = read_table(spark, tables_dir, SUBMISSIONS).select("id", "title")
    return cleaning.sanitize(subs, "title").select("id", "parsed_text", "unigrams", "bigrams", "trigrams")


def token_counts_per_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment row: non-empty phrases, words, bigrams, trigrams and distinct tokens."""
    df = cleaning.sanitize(comment_bodies(spark, tables_dir), "body", keep_phrases=True)
    df = cleaning.combine_sanitized(df, "body")
    return df.select(
        "id",
        F.greatest(F.coalesce(F.size(F.filter("phrases", lambda p: F.size(p) > 0)), F.lit(0)), F.lit(0)).cast("int").alias("n_phrases"),
        *[F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)).cast("int").alias(f"n_{c}") for c in ("unigrams", "bigrams", "trigrams")],
        F.greatest(F.coalesce(F.size(F.array_distinct("tokens")), F.lit(0)), F.lit(0)).cast("int").alias("n_distinct"),
    )


def empty_token_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows whose token bag is empty, with the body unchanged."""
    df = comment_tokens(spark, tables_dir, columns=("id", "body"))
    return df.where(F.size("tokens") == 0).select("id", "body")


# Expected results as DuckDB SQL for the cleaning jobs, over views
# named after the tables.  DuckDB lowercases every capital sigma to σ, so the
# SQL first marks a final sigma by the Unicode rule that Spark's lower()
# follows: preceded by a cased letter, and not followed by one, with
# case-ignorable characters skipped on both sides.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
# Case-ignorable: marks, format characters, modifier letters and symbols, and
# the word-internal punctuation ' . : · ‘ ’ ․ and their variants.
_CASE_IGNORABLE = (
    r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x{27}.:\x{B7}\x{387}\x{55F}\x{5F4}\x{2018}\x{2019}"
    r"\x{2024}\x{2027}\x{FE13}\x{FE52}\x{FE55}\x{FF07}\x{FF0E}\x{FF1A}"
)


def _duckdb_cleaner(source: str, keys: str, text: str, compat: bool = False) -> str:
    """CTEs ``c1`` .. ``c9`` computing every cleaner step of ``text`` for each row of ``source``."""
    w = r"a-zA-Z0-9" if compat else r"\p{L}\p{M}\p{N}"
    if compat:
        tri = "w[i] || '_' || CASE WHEN i = len(w) - 2 THEN left(w[i + 1], length(w[i + 1]) - 1) ELSE w[i + 1] END || '_' || w[i + 2]"
    else:
        tri = "w[i] || '_' || w[i + 1] || '_' || w[i + 2]"
    return rf"""
c1 AS (SELECT {keys}, {text} AS body, replace(replace({text}, chr(10), ' '), chr(9), ' ') AS t1 FROM {source}),
c2 AS (SELECT *, regexp_replace(t1, 'http[^ ]* ?', '', 'g') AS t2 FROM c1),
c3 AS (SELECT *, translate(t2, '()[]{{}}"“”', '         ') AS t3 FROM c2),
c4a AS (SELECT *, regexp_replace(trim(regexp_replace(t3, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{{Z}}]+', ' ', 'g')),
                 '([{_CASED}][{_CASE_IGNORABLE}]*)Σ', '\1' || chr(57344), 'g') AS t4a FROM c3),
c4 AS (SELECT *, replace(lower(regexp_replace(t4a, chr(57344) || '([{_CASE_IGNORABLE}]*[{_CASED}])', 'Σ\1', 'g')),
                 chr(57344), 'ς') AS t4 FROM c4a),
c5 AS (SELECT *, CASE WHEN t4 IS NULL THEN NULL ELSE regexp_replace(
          list_reduce(list_prepend(t4, list_distinct(regexp_extract_all(t4, '([^{w} *+|^$\\]) ', 1))),
                      lambda s, c: replace(s, c, CASE WHEN c IN ('.', '?') THEN ' ' || c || ' ' ELSE ' ' || c END)),
          '([^{w} ])\z', ' \1') END AS t5 FROM c4),
c6 AS (SELECT *, translate(t5, array_to_string(list_distinct(regexp_extract_all(t5, '([^{w} .!?,;:]) ', 1)), ''), '') AS t6a FROM c5),
c7 AS (SELECT *, translate(t6a, array_to_string(list_distinct(regexp_extract_all(t6a, ' ([^{w} .!?,;:])', 1)), ''), '') AS t6 FROM c6),
c8 AS (SELECT *, trim(regexp_replace(t6, ' +', ' ', 'g')) AS parsed_text,
              list_transform(string_split_regex(t6, '[.!?,;:]'), lambda p: list_filter(string_split(p, ' '), lambda x: x <> '')) AS phrases
       FROM c7),
c9 AS (SELECT *, coalesce(flatten(phrases), []::VARCHAR[]) AS unigrams,
              coalesce(flatten(list_transform(phrases, lambda w: list_transform(range(1, len(w)), lambda i: w[i] || '_' || w[i + 1]))), []::VARCHAR[]) AS bigrams,
              coalesce(flatten(list_transform(phrases, lambda w: list_transform(range(1, len(w) - 1), lambda i: {tri}))), []::VARCHAR[]) AS trigrams
       FROM c8)"""


def _duckdb_tokens(compat: bool) -> str:
    if compat:
        return (
            "CASE WHEN body IS NULL THEN []::VARCHAR[] ELSE string_split(concat_ws(' ', array_to_string(unigrams, ' '), "
            "array_to_string(bigrams, ' '), array_to_string(trigrams, ' ')), ' ') END"
        )
    return "list_concat(list_concat(unigrams, bigrams), trigrams)"


def comments_cleaned_sql(select: str, compat: bool = False, keys: str = "id") -> str:
    return f"WITH {_duckdb_cleaner('comments', keys, 'body', compat)}\nSELECT {select} FROM c9"


FLATTEN_LINES_SQL = comments_cleaned_sql("id, t1 AS text")
STRIP_URLS_SQL = comments_cleaned_sql("id, t2 AS text")
STRIP_BRACKETS_QUOTES_SQL = comments_cleaned_sql("id, t3 AS text")
NORMALIZE_SPACE_CASE_SQL = comments_cleaned_sql("id, t4 AS text")
SEPARATE_PUNCTUATION_SQL = comments_cleaned_sql("id, t5 AS text")
STRIP_SYMBOLS_SQL = comments_cleaned_sql("id, parsed_text AS text")
SPLIT_PHRASES_SQL = comments_cleaned_sql("id, phrases")
UNIGRAMS_SQL = comments_cleaned_sql("id, unigrams")
BIGRAMS_SQL = comments_cleaned_sql("id, bigrams")
TRIGRAMS_SQL = comments_cleaned_sql("id, trigrams")
TRIGRAMS_COMPAT_SQL = comments_cleaned_sql("id, trigrams", compat=True)
SANITIZE_SQL = comments_cleaned_sql("id, parsed_text, unigrams, bigrams, trigrams")
SANITIZE_COMPAT_SQL = comments_cleaned_sql("id, parsed_text, unigrams, bigrams, trigrams", compat=True)
COMBINE_NGRAMS_SQL = comments_cleaned_sql(f"id, {_duckdb_tokens(False)} AS tokens")
COMBINE_NGRAMS_COMPAT_SQL = comments_cleaned_sql(f"id, {_duckdb_tokens(True)} AS tokens", compat=True)
SANITIZE_SUBMISSION_TITLES_SQL = (
    f"WITH {_duckdb_cleaner('submissions', 'id', 'title')}\nSELECT id, parsed_text, unigrams, bigrams, trigrams FROM c9"
)
TOKEN_COUNTS_PER_COMMENT_SQL = comments_cleaned_sql(
    "id, coalesce(len(list_filter(phrases, lambda p: len(p) > 0)), 0)::INTEGER AS n_phrases, "
    "len(unigrams)::INTEGER AS n_unigrams, len(bigrams)::INTEGER AS n_bigrams, len(trigrams)::INTEGER AS n_trigrams, "
    f"len(list_distinct({_duckdb_tokens(False)}))::INTEGER AS n_distinct"
)
EMPTY_TOKEN_COMMENTS_SQL = comments_cleaned_sql(f"id, body") + f" WHERE len({_duckdb_tokens(False)}) = 0"


def _cleaned_feed_sql() -> str:
    from threadsift.plans.feed_jobs import PARSED_FEED_SQL

    source = (
        "(SELECT seq, json_extract_string(j, '$.body') AS body FROM p2 "
        "WHERE parses AND json_type(j, '$.body') = 'VARCHAR')"
    )
    return f"WITH {PARSED_FEED_SQL},{_duckdb_cleaner(source, 'seq', 'body')}\nSELECT seq, body, parsed_text, unigrams, bigrams, trigrams FROM c9"


CLEAN_COMMENT_LINES_SQL = _cleaned_feed_sql()
