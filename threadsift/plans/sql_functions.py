"""The cleaner and token combiner as SQL functions, for jobs written in SQL.

``register_text_functions`` creates temporary SQL functions in the session:

* ``sanitize(body STRING)`` returns ``STRUCT<parsed_text, unigrams, bigrams,
  trigrams>``;
* ``convert(s)`` turns that struct into the token bag.

Both follow the legacy rules (ASCII word characters, truncated last trigram per
phrase, and a bag that is the three n-gram groups joined with spaces and split on
single spaces), or with ``compat=False`` the cleaner's default ones.

Each cleaner step is its own SQL function.  Spark evaluates a SQL function's
arguments once, in a projection below its body, so steps that read their input
twice do not copy the earlier steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.functions import text as T
from threadsift.functions.time import FIRST_SECOND, LAST_SECOND, utc_month

SANITIZED_TYPE = "STRUCT<parsed_text: STRING, unigrams: ARRAY<STRING>, bigrams: ARRAY<STRING>, trigrams: ARRAY<STRING>>"


def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _function_sql(compat: bool) -> list[str]:
    w = T.word_chars(compat)
    lit = sql_literal
    marks = f"([^{w} {T.UNMOVED_MARKS}]) "
    symbols_before = f"([^{w} {T.PHRASE_MARKS}]) "
    symbols_after = f" ([^{w} {T.PHRASE_MARKS}])"
    final_mark = f"([^{w} ])\\z"
    if compat:
        trigram = "concat_ws('_', x, IF(i = size(w) - 3, left(w[i + 1], length(w[i + 1]) - 1), w[i + 1]), w[i + 2])"
    else:
        trigram = "concat_ws('_', slice(w, i + 1, 3))"
    legacy_bag = "split(concat_ws(' ', array_join(s.unigrams, ' '), array_join(s.bigrams, ' '), array_join(s.trigrams, ' ')), ' ', -1)"
    bag = legacy_bag if compat else "concat(s.unigrams, s.bigrams, s.trigrams)"
    return [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ts_lines_urls_case(t STRING) RETURNS STRING RETURN
            lower(trim(regexp_replace(translate(regexp_replace(translate(t, {lit(chr(10) + chr(9))}, '  '),
            {lit('http[^ ]* ?')}, ''), {lit(T.BRACKETS_AND_QUOTES)}, {lit(' ' * len(T.BRACKETS_AND_QUOTES))}),
            {lit(T.WHITESPACE_RUN)}, ' ')))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ts_separate_punctuation(t STRING) RETURNS STRING RETURN
            regexp_replace(aggregate(array_distinct(regexp_extract_all(t, {lit(marks)}, 1)), t,
            (s, c) -> replace(s, c, IF(c IN ('.', '?'), concat(' ', c, ' '), concat(' ', c)))),
            {lit(final_mark)}, ' $1')""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ts_strip_before(t STRING) RETURNS STRING RETURN
            translate(t, array_join(array_distinct(regexp_extract_all(t, {lit(symbols_before)}, 1)), ''), '')""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ts_strip_after(t STRING) RETURNS STRING RETURN
            translate(t, array_join(array_distinct(regexp_extract_all(t, {lit(symbols_after)}, 1)), ''), '')""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ts_phrases(t STRING) RETURNS ARRAY<ARRAY<STRING>> RETURN
            transform(split(t, {lit('[' + T.PHRASE_MARKS + ']')}, -1), p -> filter(split(p, ' ', -1), x -> x <> ''))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ts_from_phrases(t STRING, p ARRAY<ARRAY<STRING>>)
            RETURNS {SANITIZED_TYPE} RETURN named_struct(
              'parsed_text', trim(regexp_replace(t, ' +', ' ')),
              'unigrams', coalesce(flatten(p), CAST(array() AS ARRAY<STRING>)),
              'bigrams', coalesce(flatten(transform(p, w -> transform(slice(w, 1, greatest(size(w) - 1, 0)),
                         (x, i) -> concat_ws('_', slice(w, i + 1, 2))))), CAST(array() AS ARRAY<STRING>)),
              'trigrams', coalesce(flatten(transform(p, w -> transform(slice(w, 1, greatest(size(w) - 2, 0)),
                         (x, i) -> {trigram}))), CAST(array() AS ARRAY<STRING>)))""",
        """CREATE OR REPLACE TEMPORARY FUNCTION ts_sanitize_text(t STRING) RETURNS """
        + SANITIZED_TYPE
        + """ RETURN ts_from_phrases(t, ts_phrases(t))""",
        """CREATE OR REPLACE TEMPORARY FUNCTION sanitize(body STRING) RETURNS """
        + SANITIZED_TYPE
        + """ RETURN ts_sanitize_text(ts_strip_after(ts_strip_before(ts_separate_punctuation(ts_lines_urls_case(body)))))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION convert(s {SANITIZED_TYPE}) RETURNS ARRAY<STRING> RETURN
            IF(s.parsed_text IS NULL, CAST(array() AS ARRAY<STRING>), {bag})""",
    ]


def register_text_functions(spark: SparkSession, compat: bool = True) -> None:
    """Create the SQL functions ``sanitize`` and ``convert`` (and their step helpers) in this session.

    They replace those of an earlier call.
    """
    for statement in _function_sql(compat):
        spark.sql(statement)


def select_tokens_sql(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """``id``, ``labeldjt`` and the legacy token bag of the prepared rows, computed in SQL.

    The rows are exposed as a temporary view for the query and the view is
    dropped afterwards; the returned DataFrame keeps the analysed plan.
    """
    register_text_functions(spark, compat=True)
    view = f"labelled_rows_{uuid.uuid4().hex[:8]}"
    prepared.createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT id, labeldjt, convert(sanitize(body)) AS body FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def sql_text_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled comments' token bags computed through the SQL functions."""
    from threadsift.plans.label_jobs import join_submission_titles

    return select_tokens_sql(spark, join_submission_titles(spark, tables_dir))


def _sql_text_functions_expected() -> str:
    from threadsift.plans.label_jobs import JOIN_SUBMISSION_TITLES_SQL
    from threadsift.plans.text_jobs import _duckdb_cleaner, _duckdb_tokens

    source = f"({JOIN_SUBMISSION_TITLES_SQL}) AS prepared"
    return f"WITH {_duckdb_cleaner(source, 'id, labeldjt', 'body', compat=True)}\nSELECT id, labeldjt, {_duckdb_tokens(True)} AS body FROM c9"


# Expected results as DuckDB SQL: the legacy token bags of the prepared rows.
SQL_TEXT_FUNCTIONS_SQL = _sql_text_functions_expected()


def sql_term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary term and creation month (UTC), how many current comments hold the term, asked in SQL.

    The comments and the vocabulary are temporary views during the call.  OUTER
    keeps the test for empty bags above the cleaner, which would otherwise run twice.
    """
    from threadsift.plans import dump_jobs, vocabulary_jobs

    register_text_functions(spark, compat=False)
    run = uuid.uuid4().hex[:8]
    comments, vocabulary = f"current_comments_{run}", f"vocabulary_{run}"
    latest = dump_jobs.latest_comment_versions(spark, tables_dir)
    latest.select("id", utc_month(F.col("created_utc")).alias("month"), "body").createOrReplaceTempView(comments)
    vocabulary_jobs.fit_vocabulary(spark, tables_dir).createOrReplaceTempView(vocabulary)
    try:
        return spark.sql(f"""
            WITH months AS (SELECT month, count(*) AS n_month FROM {comments} GROUP BY month),
            bags AS (SELECT month, array_distinct(convert(sanitize(body))) AS terms FROM {comments}),
            uses AS (SELECT month, term FROM bags LATERAL VIEW OUTER explode(terms) AS term),
            counts AS (SELECT month, term, count(*) AS n_comments FROM uses JOIN {vocabulary} USING (term) GROUP BY month, term)
            SELECT term, counts.month, n_comments, n_month, n_comments / n_month AS share
            FROM counts JOIN months ON counts.month <=> months.month""")
    finally:
        spark.catalog.dropTempView(comments)
        spark.catalog.dropTempView(vocabulary)


def _sql_term_trends_expected() -> str:
    from threadsift.plans.dump_jobs import LATEST_COMMENT_VERSIONS_SQL
    from threadsift.plans.text_jobs import _duckdb_cleaner, _duckdb_tokens
    from threadsift.plans.vocabulary_jobs import FIT_VOCABULARY_SQL

    month = f"CASE WHEN created_utc BETWEEN {FIRST_SECOND} AND {LAST_SECOND} THEN strftime(make_timestamp(created_utc * 1000000), '%Y-%m') END"
    source = f"(SELECT id, {month} AS month, body FROM ({LATEST_COMMENT_VERSIONS_SQL})) AS latest"
    return f"""WITH {_duckdb_cleaner(source, 'id, month', 'body')},
months AS (SELECT month, count(*) AS n_month FROM c9 GROUP BY month),
uses AS (SELECT DISTINCT id, month, u.term FROM c9, unnest({_duckdb_tokens(False)}) AS u(term)),
counts AS (SELECT month, term, count(*) AS n_comments FROM uses WHERE term IN (SELECT term FROM ({FIT_VOCABULARY_SQL})) GROUP BY month, term)
SELECT term, c.month, n_comments, n_month, n_comments / n_month AS share FROM counts c JOIN months m ON c.month IS NOT DISTINCT FROM m.month"""


SQL_TERM_TRENDS_SQL = _sql_term_trends_expected()
