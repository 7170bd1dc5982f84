"""Batch jobs over the raw comment feed, and its merge into the comment dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadsift.operators import cleaning, versions
from threadsift.sources import feed
from threadsift.sources.catalog import COMMENT_LINES, COMMENTS, read_table
from threadsift.sources.schemas import COMMENT_RECORD_COLUMNS


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMENT_LINES).select("seq", "file_name", "arrived_at", "line")


def scan_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.scan_comment_lines(feed_lines(spark, tables_dir))


def quarantine_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarantine_comment_lines(feed_lines(spark, tables_dir))


def json_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.json_key_coverage(feed_lines(spark, tables_dir))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_summary(feed_lines(spark, tables_dir))


def ingest_comment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable feed records as typed comment rows."""
    return feed.ingest_comment_feed(feed_lines(spark, tables_dir))


def clean_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line with a string body, cleaned into parsed text and n-grams."""
    bodies = feed.bodies_to_clean(feed_lines(spark, tables_dir))
    out = cleaning.sanitize(bodies, "body")
    return out.select("seq", "body", "parsed_text", "unigrams", "bigrams", "trigrams")


def merge_comment_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment dump with the feed upserted: one current copy per comment id."""
    dump = read_table(spark, tables_dir, COMMENTS).select(*COMMENT_RECORD_COLUMNS)
    records = feed.ingest_comment_feed(feed_lines(spark, tables_dir), keep_seq=True)
    return versions.merge_comment_updates(dump, records)


# Expected results as DuckDB SQL for the feed jobs.  A line parses when it is valid
# JSON whose top level is an object; the typed keys are then checked on the
# JSON type of their value.

_STRING_KEYS = ("id", "body", "link_id", "parent_id", "author", "author_flair_text", "subreddit")
_INTEGER_KEYS = ("created_utc", "score", "retrieved_on")


def _type_ok(key: str, integer: bool) -> str:
    t = f"json_type(j, '$.{key}')"
    if integer:
        fits = f"(json_extract_string(j, '$.{key}')::HUGEINT <= 9223372036854775807)"
        return f"({t} IS NULL OR {t} IN ('NULL', 'BIGINT') OR ({t} = 'UBIGINT' AND {fits}))"
    return f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR'))"


_TYPED = ",\n       ".join(
    [f"CASE WHEN ok THEN json_extract_string(j, '$.{k}') END AS {k}" for k in ("id", "body")]
    + ["CASE WHEN ok THEN json_extract(j, '$.created_utc')::BIGINT END AS created_utc"]
    + [f"CASE WHEN ok THEN json_extract_string(j, '$.{k}') END AS {k}" for k in ("link_id", "parent_id", "author", "author_flair_text", "subreddit")]
    + [f"CASE WHEN ok THEN json_extract(j, '$.{k}')::BIGINT END AS {k}" for k in ("score", "retrieved_on")]
)

PARSED_FEED_SQL = f"""
p00 AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM comment_lines),
p0 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parses FROM p00),
p1 AS (SELECT *, parses AND {' AND '.join([_type_ok(k, False) for k in _STRING_KEYS] + [_type_ok(k, True) for k in _INTEGER_KEYS])} AS ok FROM p0),
p2 AS (SELECT *, CASE WHEN NOT parses THEN 'unparsable' WHEN NOT ok THEN 'type'
                      WHEN json_extract_string(j, '$.id') IS NULL OR json_extract_string(j, '$.id') = '' THEN 'missing_id'
                      WHEN json_extract_string(j, '$.body') IS NULL THEN 'missing_body' END AS reason,
              {_TYPED}
       FROM p1)"""

SCAN_COMMENT_LINES_SQL = (
    f"WITH {PARSED_FEED_SQL}\nSELECT seq, id, body, created_utc, link_id, parent_id, author, author_flair_text, subreddit, score, retrieved_on "
    "FROM p2 WHERE ok"
)
QUARANTINE_COMMENT_LINES_SQL = f"WITH {PARSED_FEED_SQL}\nSELECT seq, file_name, line, reason FROM p2 WHERE reason IS NOT NULL"
INGEST_COMMENT_FEED_SQL = (
    f"WITH {PARSED_FEED_SQL}\nSELECT DISTINCT id, body, created_utc, link_id, parent_id, author, author_flair_text, subreddit, score, retrieved_on "
    "FROM p2 WHERE ok AND reason IS NULL"
)
FEED_FILE_SUMMARY_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad, count(*) FILTER (WHERE reason = 'unparsable') AS n_unparsable,
       count(*) FILTER (WHERE reason = 'type') AS n_type,
       timezone('UTC', min(arrived_at)) AS first_arrival, timezone('UTC', max(arrived_at)) AS last_arrival
FROM p2 GROUP BY file_name"""
JSON_KEY_COVERAGE_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT e.key AS key, count(*) AS n_lines, count(*) FILTER (WHERE e.type = 'NULL') AS n_null,
       count(*) FILTER (WHERE e.type = 'VARCHAR') AS n_string
FROM (SELECT j AS doc FROM p2 WHERE parses) AS l, json_each(l.doc) AS e GROUP BY e.key"""
MERGE_COMMENT_UPDATES_SQL = f"""WITH {PARSED_FEED_SQL},
feed AS (SELECT id, body, created_utc, link_id, parent_id, author, author_flair_text, subreddit, score, retrieved_on,
                max(seq) AS seq
         FROM p2 WHERE ok AND reason IS NULL
         GROUP BY ALL),
both_ AS (SELECT id, body, created_utc, link_id, parent_id, author, author_flair_text, subreddit, score, retrieved_on,
                 0 AS r, -1 AS seq, 'dump' AS source FROM comments
          UNION ALL
          SELECT id, body, created_utc, link_id, parent_id, author, author_flair_text, subreddit, score, retrieved_on,
                 1 AS r, seq, 'feed' AS source FROM feed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, r DESC, seq DESC) AS rn FROM both_)
SELECT id, body, created_utc, link_id, parent_id, author, author_flair_text, subreddit, score, retrieved_on, source
FROM ranked WHERE rn = 1"""


# The streaming jobs' results, once the whole feed has been consumed.

STREAM_LABEL_JOIN_SQL = f"""WITH records AS ({INGEST_COMMENT_FEED_SQL})
SELECT l.Input_id, l.labeldem, l.labelgop, l.labeldjt, r.id, r.body, r.created_utc, r.link_id, r.author_flair_text
FROM comment_labels l JOIN records r ON l.Input_id = r.id"""
STREAM_HOURLY_COMMENT_COUNTS_SQL = f"""WITH records AS ({INGEST_COMMENT_FEED_SQL})
SELECT subreddit, (to_timestamp(floor(created_utc / 3600) * 3600) AT TIME ZONE 'UTC') AS hour, count(*) AS n_comments
FROM records GROUP BY ALL"""


def _stream_term_counts_sql() -> str:
    from threadsift.plans.text_jobs import _duckdb_cleaner, _duckdb_tokens

    source = (
        "(SELECT seq, json_extract_string(j, '$.body') AS body FROM p2 "
        "WHERE parses AND json_type(j, '$.body') = 'VARCHAR')"
    )
    return f"""WITH {PARSED_FEED_SQL},{_duckdb_cleaner(source, 'seq', 'body')},
tf AS (SELECT seq, u.term, count(*) AS tf FROM c9, unnest({_duckdb_tokens(False)}) AS u(term) GROUP BY seq, u.term)
SELECT term, count(*) AS doc_count, sum(tf)::BIGINT AS term_count FROM tf GROUP BY term"""


STREAM_TERM_COUNTS_SQL = _stream_term_counts_sql()
