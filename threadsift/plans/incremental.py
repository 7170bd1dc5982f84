"""Keeping a feature table of current comments up to date.

The stored table holds, per comment id, the current copy's ``retrieved_on``,
a fingerprint of its body and its count vector over a fixed vocabulary.
When a new current table arrives (for example after merging the feed into
the dump), only rows whose (id, retrieved_on, body fingerprint) changed are
cleaned and vectorized again; the other rows are carried over unchanged.
Running the update again with the same current table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.operators import cleaning, vocabulary

FEATURE_TABLE_COLUMNS = ("id", "retrieved_on", "body_fingerprint", "features")
_VERSION_KEY = ("id", "retrieved_on", "body_fingerprint")


def body_fingerprint(body: Column) -> Column:
    """SHA-256 of the body; a null body has its own fingerprint."""
    return F.sha2(F.to_json(F.struct(body.alias("body"))), 256)


def feature_rows(current: DataFrame, terms: list[str]) -> DataFrame:
    """Feature-table rows for ``current`` (``id``, ``retrieved_on``, ``body``), vectorized from scratch."""
    docs = current.select("id", "retrieved_on", "body", body_fingerprint(F.col("body")).alias("body_fingerprint"))
    docs = cleaning.ngram_tokens(docs, "body", "tokens")
    return vocabulary.vectorize(docs, terms, "tokens", "features").select(*FEATURE_TABLE_COLUMNS)


def upsert_comment_features(previous: DataFrame, current: DataFrame, terms: list[str]) -> DataFrame:
    """The feature table for ``current``, reusing the rows of ``previous`` whose copy did not change.

    ``previous`` has ``FEATURE_TABLE_COLUMNS``; ``current`` has one row per id
    with ``id``, ``retrieved_on`` and ``body``.  Both joins are on the version
    key, so unchanged rows are matched exactly and every id of ``current``
    appears once.
    """
    cur = current.select("id", "retrieved_on", "body", body_fingerprint(F.col("body")).alias("body_fingerprint"))
    keys = cur.select(*_VERSION_KEY)
    kept = previous.select(*FEATURE_TABLE_COLUMNS).join(keys, list(_VERSION_KEY), "left_semi")
    changed = cur.join(previous.select(*_VERSION_KEY), list(_VERSION_KEY), "left_anti")
    return kept.unionByName(feature_rows(changed, terms))
