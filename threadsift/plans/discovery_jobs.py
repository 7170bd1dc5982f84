"""Finding things in the current comments: fixed expressions, and comments that match a text."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from threadsift.operators import search
from threadsift.operators.collocations import collocations as find_collocations
from threadsift.plans.dump_jobs import LATEST_COMMENT_VERSIONS_SQL, latest_comment_versions
from threadsift.plans.text_jobs import _duckdb_cleaner
from threadsift.sources.catalog import shared_folder

SEARCH_TEXTS = ("tax plan", "Party money?", "court of law")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words of current comments, with how strongly each pair attracts or avoids each other."""
    return find_collocations(latest_comment_versions(spark, tables_dir), "body")


def comment_search(spark: SparkSession, tables_dir: str, texts: tuple[str, ...] = SEARCH_TEXTS) -> DataFrame:
    """The hundred best current comments for each search text, from an index stored under the session's checkpoint folder."""
    path = os.path.join(shared_folder(spark), f"comment-index-{uuid.uuid4().hex}")
    search.store_index(latest_comment_versions(spark, tables_dir), path)
    return search.search(spark, path, texts)


# Expected results as DuckDB SQL.
_CURRENT_WORDS = _duckdb_cleaner(f"({LATEST_COMMENT_VERSIONS_SQL}) AS latest", "id", "body")

COLLOCATIONS_SQL = f"""WITH {_CURRENT_WORDS},
phrase AS (SELECT id, unnest(phrases) AS w FROM c9),
pair AS (SELECT id, unnest(list_transform(range(1, len(w)), lambda i: {{'a': w[i], 'b': w[i + 1]}})) AS p FROM phrase),
held AS (SELECT p.a AS a, p.b AS b, count(*) AS k, count(DISTINCT id) AS docs FROM pair GROUP BY ALL),
firsts AS (SELECT a, sum(k)::BIGINT AS r FROM held GROUP BY a), seconds AS (SELECT b, sum(k)::BIGINT AS c FROM held GROUP BY b),
counted AS (SELECT *, (SELECT sum(k) FROM held)::BIGINT AS n FROM held JOIN firsts USING (a) JOIN seconds USING (b) WHERE docs >= 5),
cells AS (SELECT *, [[k, r, c], [r - k, r, n - c], [c - k, n - r, c], [n - r - c + k, n - r, n - c]] AS o FROM counted),
tested AS (SELECT *, 2 * list_sum(list_transform(o, lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / (x[2]::DOUBLE * x[3] / n)) ELSE 0 END)) AS g FROM cells)
SELECT a AS first_word, b AS second_word, k AS n_pair, r AS n_first, c AS n_second,
       CASE WHEN g < 0.001 THEN 0 ELSE g END AS log_likelihood, k::HUGEINT * n > r::HUGEINT * c AS attracted FROM tested"""

# The search texts' words are written out as the cleaner gives them.
COMMENT_SEARCH_SQL = f"""WITH {_CURRENT_WORDS},
asked(search_text, word) AS (VALUES ('tax plan', 'tax'), ('tax plan', 'plan'), ('Party money?', 'party'), ('Party money?', 'money'),
                                    ('court of law', 'court'), ('court of law', 'of'), ('court of law', 'law')),
totals AS (SELECT count(*) AS n_docs, avg(len(unigrams)) AS mean FROM c9),
posting AS (SELECT id, len(unigrams) AS length, word, count(*) AS f FROM (SELECT id, unigrams, unnest(unigrams) AS word FROM c9) GROUP BY ALL),
holding AS (SELECT word, count(*) AS n FROM posting GROUP BY word),
scored AS (SELECT search_text, id, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
           FROM asked JOIN posting USING (word) JOIN holding USING (word), totals GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search_text ORDER BY score DESC, id) AS rank FROM scored)
SELECT search_text, rank::INTEGER AS rank, id, score FROM ranked WHERE rank <= 100"""
