"""How the sources of a language differ in the words that they use.

Every source gives each frequent term of its language a smoothed share of its
words.  Two sources are compared by how far those shares lie apart, summed over all
terms.  A share depends only on how often the term occurs in the source, its count
level.  So a block of terms becomes a matrix of indicators, one column for each
source and level, and the product of its transpose with itself is the joint table of
every two sources: how many terms have level a in one and level b in the other.
Pricing a table's cells gives that block's part of the distance, and the parts add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadsift.llm import corpus

#: A term is kept where at least this many documents of its language have it.
MIN_DOCUMENTS = 30
SMOOTHING = 5
#: Shares are whole numbers of this many parts.
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Counts, zeros included, that a task turns into indicators: terms times sources.
BLOCK_COUNTS = 1 << 16
#: Terms and sources of one matrix product.
BLOCK_TERMS = 128
BLOCK_SOURCES = 32

#: Maps the bytes of a text so that only terms are left between blanks: ASCII letters, in lower case, and all bytes above ASCII.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``n_documents``; null values count as ''.

    Every group of ``lang`` and ``source`` also has a row with a null term.  Terms
    are added up in the tasks that read the texts, so a few rows of each batch are
    shuffled, whatever share of the documents one source holds.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, source), rows in batch.groupby(["lang", "source"], sort=False):
                counts, found_in = Counter(), Counter()
                for text in rows["text"]:
                    terms = text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
                    counts.update(terms)
                    found_in.update(set(terms))
                names = [None, *(term.decode("utf-8", "surrogatepass") for term in counts)]
                yield pd.DataFrame(
                    {"lang": lang, "source": source, "term": names, "count": [0, *counts.values()], "n_documents": [0, *map(found_in.__getitem__, counts)]}
                )

    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = filled.mapInPandas(count, "lang string, source string, term string, count long, n_documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("n_documents").alias("n_documents"))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term, as a whole number of ``SCALE`` parts, from 1."""
    whole = lambda value: value.cast("decimal(20,0)")
    parts = whole(F.lit(SCALE)) * whole(count + SMOOTHING)
    return F.when(n_terms > 0, F.call_function("div", parts, whole(total + SMOOTHING * n_terms)) + 1).cast("long")


def joint_distances(levels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """For every two sources, the summed distance of their shares over a block of terms.

    ``levels`` and ``shares`` have a row for each term and a column for each source.
    Equal levels of a source must have equal shares.
    """
    n_terms, n_sources = levels.shape
    sums = np.zeros((n_sources, n_sources), dtype=np.int64)
    # Terms of like frequency have few levels between them, which keeps the matrices small.
    by_frequency = np.argsort(levels.sum(axis=1), kind="stable")
    for at in range(0, n_terms, BLOCK_TERMS):
        block = by_frequency[at : at + BLOCK_TERMS]
        indicators = [_indicators(levels[block, low : low + BLOCK_SOURCES], shares[block, low : low + BLOCK_SOURCES]) for low in range(0, n_sources, BLOCK_SOURCES)]
        for i, (left, left_prices, left_starts) in enumerate(indicators):
            for j, (right, right_prices, right_starts) in enumerate(indicators[: i + 1]):
                joint = (left.T @ right).astype(np.int64)
                priced = joint * np.abs(left_prices[:, None] - right_prices)
                found = np.add.reduceat(np.add.reduceat(priced, left_starts, axis=0), right_starts, axis=1)
                rows, columns = (slice(n * BLOCK_SOURCES, n * BLOCK_SOURCES + len(s)) for n, s in ((i, left_starts), (j, right_starts)))
                sums[rows, columns] += found
                if i != j:
                    sums[columns, rows] += found.T
    return sums


def _indicators(levels: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The one-hot matrix of terms against levels, each level's share, and where each source's levels start."""
    columns, prices, starts = np.empty(levels.shape, dtype=np.int64), [], []
    width = 0
    for n in range(levels.shape[1]):
        _, first, place = np.unique(levels[:, n], return_index=True, return_inverse=True)
        columns[:, n] = width + place
        prices.append(shares[first, n])
        starts.append(width)
        width += len(first)
    matrix = np.zeros((len(levels), width), dtype=np.float32)
    matrix[np.arange(len(levels))[:, None], columns] = 1
    return matrix, np.concatenate(prices), np.array(starts)


def source_distances(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Two tables from stored ``term_counts``: the distance of every two sources, and the terms that a source favours.

    The first has ``lang``, ``source``, ``item`` (the other source) and ``value``;
    it is 0 where a language keeps no term.  The second has ``item`` (the term) and
    ``value``, by how much the source's share exceeds the language's.
    """
    by_term = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("n_documents").alias("n_documents"))
    kept = by_term.where(F.col("n_documents") >= min_documents).select("lang", "term", "lang_count")
    held = corpus.stored(counts.where("count > 0").join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count"))
    groups = counts.where("term IS NULL").select("lang", "source")
    langs = held.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("n_terms"))
    totals = groups.join(held.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    numbers = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    sources = corpus.stored(
        totals.join(langs, "lang", "left").join(numbers, "lang").select(
            "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
            F.coalesce("lang_total", F.lit(0)).alias("lang_total"), "n_sources",
        )
    )
    priced = held.join(sources, ["lang", "source"])
    share = _share(F.col("count"), F.col("total"), F.col("n_terms"))
    favoured = priced.select("lang", "source", F.col("term").alias("item"), (share - _share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms"))).alias("value"))

    n_blocks = F.ceil(F.col("n_terms") * F.col("n_sources") / BLOCK_COUNTS)
    cells = priced.select("lang", F.pmod(F.xxhash64("term"), n_blocks).alias("block"), "source", "term", "count", share.alias("share"))
    # Each block also learns of every source, and of the share that it gives a term it does not have.
    absent = _share(F.lit(0).cast("long"), F.col("total"), F.col("n_terms")).alias("share")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block")
    unseen = sources.where("n_terms > 0").select("lang", blocks, "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count"), absent)
    parts = cells.union(unseen).groupBy("lang", "block").applyInPandas(_block_distances, "lang string, source string, item string, value long")
    alone = sources.where("n_terms = 0")
    zeros = alone.select("lang", "source").join(alone.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).union(zeros.select("*", F.lit(0).cast("long")))
    return pairs, favoured.where("value > 0")


def _block_distances(found: pd.DataFrame) -> pd.DataFrame:
    """The part of every two sources' distance that one block of terms makes; rows without a term name the sources."""
    unseen, found = found[found["term"].isna()], found[found["term"].notna()]
    names = unseen["source"].to_numpy()
    row, terms = pd.factorize(found["term"])
    column = pd.Index(names).get_indexer(found["source"])
    levels = np.zeros((len(terms), len(names)), dtype=np.int64)
    shares = np.tile(unseen["share"].to_numpy(dtype=np.int64), (len(terms), 1))
    levels[row, column], shares[row, column] = found["count"], found["share"]
    sums = joint_distances(levels, shares)
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": unseen["lang"].iloc[0], "source": names[left], "item": names[right], "value": sums[left, right]})


def divergence_report(docs: DataFrame) -> DataFrame:
    """For each source of a language, the other sources by distance (part ``pair``) and the terms it favours most (``term``)."""
    counts = corpus.stored(term_counts(docs))
    pairs, terms = source_distances(counts)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))).alias("rank")
    columns = ("lang", "source", "part", "item", "value", "rank")
    ranked = pairs.select("*", F.lit("pair").alias("part"), rank).select(*columns)
    return ranked.unionByName(terms.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= TOP_TERMS).select(*columns))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence report of all documents."""
    return divergence_report(corpus.documents(spark, tables_dir).select("lang", "source", "text"))
