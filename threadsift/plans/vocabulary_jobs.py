"""Vocabulary and count-vector jobs over labelled comments and the whole dump.

Labelled documents are label rows joined to comment rows on the comment id,
one document per matching pair.  Token bags are cleaned on the executors;
only the fitted vocabulary (bounded by its size limit) is fetched to the
driver to build the vectorizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.operators import cleaning, joins, vocabulary
from threadsift.operators.summary import one_row
from threadsift.plans.label_jobs import label_rows
from threadsift.sources.catalog import COMMENTS, read_table, stored

CAPPED_VOCAB_SIZE = 1000
SUBREDDIT_TOKEN_PREFIX = "r/"


def labelled_documents(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """``id``, ``labeldjt`` and the token bag ``tokens`` of every labelled comment row."""
    labelled = joins.join_labels_comments(label_rows(spark, tables_dir), read_table(spark, tables_dir, COMMENTS))
    docs = labelled.select("id", "labeldjt", "body")
    return cleaning.ngram_tokens(docs, "body", "tokens", compat=compat).select("id", "labeldjt", "tokens")


def labelled_term_frequencies(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    return vocabulary.term_frequencies(labelled_documents(spark, tables_dir, compat), "tokens", ["labeldjt"])


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least five labelled documents, most frequent first, at most 262,144."""
    return vocabulary.fit_vocabulary(labelled_term_frequencies(spark, tables_dir))


def fit_vocabulary_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of the legacy token bags, where the empty string is a term."""
    return vocabulary.fit_vocabulary(labelled_term_frequencies(spark, tables_dir, compat=True))


def fit_vocabulary_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary limited to 1,000 terms, so the cut-off and its tie-break decide membership."""
    return vocabulary.fit_vocabulary(labelled_term_frequencies(spark, tables_dir), vocab_size=CAPPED_VOCAB_SIZE)


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and documents of every term of the labelled corpus."""
    return vocabulary.term_statistics(labelled_term_frequencies(spark, tables_dir))


def _vectorized(spark: SparkSession, tables_dir: str, binary: bool) -> DataFrame:
    docs = stored(labelled_documents(spark, tables_dir))
    vocab = vocabulary.fit_vocabulary(vocabulary.term_frequencies(docs, "tokens", []))
    return vocabulary.vectorize(docs, vocab, "tokens", binary=binary).select("id", "labeldjt", "features")


def vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse count vector of every labelled document over the fitted vocabulary."""
    return _vectorized(spark, tables_dir, binary=False)


def vectorize_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``vectorize`` with 1.0 for every known term present."""
    return _vectorized(spark, tables_dir, binary=True)


def vectorize_all_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment row of the dump as a count vector over the labelled-corpus vocabulary."""
    vocab = fit_vocabulary(spark, tables_dir)
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "retrieved_on", "body")
    docs = cleaning.ngram_tokens(comments, "body", "tokens")
    return vocabulary.vectorize(docs, vocab, "tokens").select("id", "retrieved_on", "features")


def top_terms_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty terms in most positive and most negative labelled documents for labeldjt."""
    return vocabulary.top_terms_by_label(stored(labelled_term_frequencies(spark, tables_dir).where("labeldjt IN (1, -1)")), "labeldjt", 20)


def terms_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum, the ten terms found in the most of its comment rows."""
    comments = read_table(spark, tables_dir, COMMENTS).select("subreddit", "body")
    docs = cleaning.ngram_tokens(comments, "body", "tokens")
    return vocabulary.top_terms_per_group(docs, "subreddit", "tokens", 10)


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: labelled documents, tokens, distinct terms, vocabulary size and the top term."""
    docs = stored(labelled_documents(spark, tables_dir))
    tf = vocabulary.term_frequencies(docs, "tokens", [])
    vocab = vocabulary.fit_vocabulary(tf)
    counts = docs.agg(
        F.count(F.lit(1)).alias("n_documents"), F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("n_tokens")
    )
    terms = tf.agg(F.count_distinct("term").alias("n_terms"))
    vocab_stats = vocab.agg(
        F.count(F.lit(1)).alias("vocabulary_size"),
        F.min_by("term", "term_index").alias("top_term"),
        F.min_by("term_count", "term_index").alias("top_term_count"),
        F.min_by("doc_count", "term_index").alias("top_term_docs"),
    )
    return one_row([counts, terms, vocab_stats])


def featurize_with_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents whose token bag also holds their forum, as ``r/<forum>``, vectorized.

    The forum token lets a classifier learn per-forum stance priors next to the n-grams.
    """
    comments = read_table(spark, tables_dir, COMMENTS).select("id", "subreddit", "body")
    labels = label_rows(spark, tables_dir)
    docs = labels.join(comments, labels["Input_id"] == comments["id"], "inner").select("id", "labeldjt", "subreddit", "body")
    docs = cleaning.ngram_tokens(docs, "body", "tokens")
    forum_token = F.when(F.col("subreddit").isNotNull(), F.array(F.concat(F.lit(SUBREDDIT_TOKEN_PREFIX), "subreddit")))
    docs = stored(docs).withColumn("body", F.concat("tokens", F.coalesce(forum_token, F.array().cast("array<string>"))))
    tf = vocabulary.term_frequencies(docs, "body", [])
    vocab = vocabulary.fit_vocabulary(tf)
    return vocabulary.vectorize(docs, vocab, "body").select("id", "labeldjt", "body", "features")


# Expected results as DuckDB SQL for the vocabulary jobs.


def _labelled_docs_sql(compat: bool = False) -> str:
    from threadsift.plans.text_jobs import _duckdb_cleaner, _duckdb_tokens

    source = (
        "(SELECT row_number() OVER () AS doc, l.labeldjt, c.body FROM comment_labels l "
        "JOIN comments c ON l.Input_id = c.id) AS src"
    )
    return (
        f"{_duckdb_cleaner(source, 'doc, labeldjt', 'body', compat)},\n"
        f"docs AS (SELECT doc, labeldjt, {_duckdb_tokens(compat)} AS tokens FROM c9),\n"
        "tf AS (SELECT doc, labeldjt, u.term, count(*) AS tf FROM docs, unnest(tokens) AS u(term) GROUP BY doc, labeldjt, u.term),\n"
        "stats AS (SELECT term, sum(tf)::BIGINT AS term_count, count(*) AS doc_count FROM tf GROUP BY term)"
    )


def _vocabulary_sql(compat: bool = False, vocab_size: int = 1 << 18) -> str:
    return f"""WITH {_labelled_docs_sql(compat)}
SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index, term_count, doc_count
FROM stats WHERE doc_count >= 5 ORDER BY term_count DESC, term LIMIT {vocab_size}"""


FIT_VOCABULARY_SQL = _vocabulary_sql()
FIT_VOCABULARY_COMPAT_SQL = _vocabulary_sql(compat=True)
FIT_VOCABULARY_CAPPED_SQL = _vocabulary_sql(vocab_size=CAPPED_VOCAB_SIZE)
TERM_STATISTICS_SQL = f"WITH {_labelled_docs_sql()}\nSELECT term, term_count, doc_count FROM stats"
TOP_TERMS_BY_LABEL_SQL = f"""WITH {_labelled_docs_sql()},
pol AS (SELECT CASE labeldjt WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' END AS polarity, term,
               count(*) AS doc_count, sum(tf)::BIGINT AS term_count
        FROM tf WHERE labeldjt IN (1, -1) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY doc_count DESC, term_count DESC, term) AS rank FROM pol)
SELECT polarity, rank::INTEGER AS rank, term, doc_count, term_count FROM ranked WHERE rank <= 20"""
CORPUS_SUMMARY_SQL = f"""WITH {_labelled_docs_sql()},
vocab AS (SELECT term, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_index, term_count, doc_count
          FROM stats WHERE doc_count >= 5 ORDER BY term_count DESC, term LIMIT {1 << 18})
SELECT (SELECT count(*) FROM docs) AS n_documents,
       (SELECT coalesce(sum(len(tokens)), 0) FROM docs)::BIGINT AS n_tokens,
       (SELECT count(*) FROM stats) AS n_terms,
       (SELECT count(*) FROM vocab) AS vocabulary_size,
       (SELECT term FROM vocab WHERE term_index = 0) AS top_term,
       (SELECT term_count FROM vocab WHERE term_index = 0) AS top_term_count,
       (SELECT doc_count FROM vocab WHERE term_index = 0) AS top_term_docs"""


def _terms_by_subreddit_sql() -> str:
    from threadsift.plans.text_jobs import _duckdb_cleaner, _duckdb_tokens

    source = "(SELECT row_number() OVER () AS doc, subreddit, body FROM comments) AS src"
    return f"""WITH {_duckdb_cleaner(source, 'doc, subreddit', 'body')},
present AS (SELECT DISTINCT doc, subreddit, u.term FROM c9, unnest({_duckdb_tokens(False)}) AS u(term)),
counts AS (SELECT subreddit, term, count(*) AS doc_count FROM present GROUP BY subreddit, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY doc_count DESC, term) AS rank FROM counts)
SELECT subreddit, rank::INTEGER AS rank, term, doc_count FROM ranked WHERE rank <= 10"""


TERMS_BY_SUBREDDIT_SQL = _terms_by_subreddit_sql()


def feed_vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered feed file: cleaned tokens and how many the labelled-corpus vocabulary knows.

    A falling share of known tokens means new comments drift away from the
    vocabulary the classifier was trained on.  The vocabulary is bounded by its
    size limit, so the membership join may broadcast it.
    """
    from threadsift.plans.feed_jobs import feed_lines
    from threadsift.sources import feed

    vocab = fit_vocabulary(spark, tables_dir).select("term", F.lit(True).alias("known"))
    lines = feed_lines(spark, tables_dir)
    parsed = feed.parse_feed_lines(lines)
    v = F.col("__v")
    bodies = parsed.where(v.isNotNull() & (F.schema_of_variant(F.variant_get(v, "$.body", "variant")) == "STRING")).select(
        "file_name", F.variant_get(v, "$.body", "string").alias("body")
    )
    docs = cleaning.ngram_tokens(bodies, "body", "tokens")
    tf = vocabulary.term_frequencies(docs, "tokens", ["file_name"]).join(vocab, "term", "left")
    per_file = tf.groupBy("file_name").agg(
        F.sum("tf").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("tf"))), F.lit(0)).cast("bigint").alias("n_known"),
    )
    files = lines.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known"),
    )


def _feed_vocabulary_coverage_sql() -> str:
    from threadsift.plans.feed_jobs import PARSED_FEED_SQL
    from threadsift.plans.text_jobs import _duckdb_cleaner, _duckdb_tokens

    source = (
        "(SELECT file_name, json_extract_string(j, '$.body') AS body FROM p2 "
        "WHERE parses AND json_type(j, '$.body') = 'VARCHAR')"
    )
    vocab = f"SELECT term FROM ({FIT_VOCABULARY_SQL})"
    return f"""WITH {PARSED_FEED_SQL},{_duckdb_cleaner(source, 'file_name', 'body')},
toks AS (SELECT file_name, u.term FROM c9, unnest({_duckdb_tokens(False)}) AS u(term)),
per_file AS (SELECT file_name, count(*) AS n_tokens, count(*) FILTER (WHERE term IN ({vocab})) AS n_known FROM toks GROUP BY file_name)
SELECT f.file_name, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_known, 0)::BIGINT AS n_known
FROM (SELECT DISTINCT file_name FROM comment_lines) f LEFT JOIN per_file p ON f.file_name = p.file_name"""


FEED_VOCABULARY_COVERAGE_SQL = _feed_vocabulary_coverage_sql()


def comment_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labeldjt value (null included): labelled documents and their token-bag sizes.

    If one stance had much longer comments, bag size alone would predict the
    label; this report shows whether it does.  One aggregation, combined map-side.
    """
    docs = labelled_documents(spark, tables_dir).select("labeldjt", F.size("tokens").alias("n"))
    return docs.groupBy("labeldjt").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.min("n").cast("int").alias("min_tokens"),
        F.max("n").cast("int").alias("max_tokens"),
        F.avg("n").alias("mean_tokens"),
    )


COMMENT_LENGTH_BY_LABEL_SQL = f"""WITH {_labelled_docs_sql()}
SELECT labeldjt, count(*) AS n_documents, sum(len(tokens))::BIGINT AS n_tokens, min(len(tokens))::INTEGER AS min_tokens,
       max(len(tokens))::INTEGER AS max_tokens, avg(len(tokens)) AS mean_tokens
FROM docs GROUP BY labeldjt"""


def distinctive_terms_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each vocabulary term sets positive labelled documents apart from negative ones, by chi-squared.

    ``leaning`` names the side that has the term in a larger share of its documents.
    """
    docs = stored(labelled_documents(spark, tables_dir))
    tf = vocabulary.term_frequencies(docs, "tokens", ["labeldjt"])
    count = lambda label, name: F.count_if(F.col("labeldjt") == label).alias(name)
    totals = docs.agg(count(1, "positive"), count(-1, "negative")).first()
    held = tf.groupBy("term").agg(count(1, "positive_docs"), count(-1, "negative_docs"))
    return vocabulary.distinctive_terms(vocabulary.fit_vocabulary(tf).select("term").join(held, "term"), totals.positive, totals.negative)


DISTINCTIVE_TERMS_BY_LABEL_SQL = f"""WITH {_labelled_docs_sql()},
totals AS (SELECT count(*) FILTER (WHERE labeldjt = 1) AS p, count(*) FILTER (WHERE labeldjt = -1) AS n FROM docs),
held AS (SELECT term, count(*) FILTER (WHERE labeldjt = 1) AS a, count(*) FILTER (WHERE labeldjt = -1) AS b
         FROM tf WHERE term IN (SELECT term FROM ({FIT_VOCABULARY_SQL})) GROUP BY term),
tested AS (SELECT *, (p + n)::DOUBLE * (a * n - b * p)::DOUBLE ** 2
                     / nullif(p::DOUBLE * n * (a + b) * (p + n - a - b), 0) AS chi2 FROM held, totals)
SELECT term, a AS positive_docs, b AS negative_docs, CASE WHEN chi2 < 1e-9 THEN 0 ELSE chi2 END AS chi2,
       CASE WHEN p = 0 OR n = 0 THEN NULL WHEN a * n > b * p THEN 'positive' WHEN a * n < b * p THEN 'negative' END AS leaning
FROM tested"""
