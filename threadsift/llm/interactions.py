"""How filters overlap: what each of several filters removes, in every order in which they can run.

A document is read once, for a mask with one bit for each filter that it fails.
Documents are then counted by mask, which leaves at most 32 cells for each part of
the corpus.  A walk through all sets of active filters in Gray-code order switches
one filter at a time: each cell counts its active failures, and leaves or joins the
survivors when that number leaves or reaches zero.  Each step of each order is the
difference of two of the stored states.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus
from threadsift.sources.catalog import read_table

#: What each filter removes: texts of few words, repeated words, many capitals, symbols, and copies of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 200
DISTINCT_PERCENT = 50
CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: What is added up: documents, those labelled good, and those labelled toxic.
MEASURES = ("n", "good", "toxic")
REPORT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failures(text: str) -> int:
    """The bits of the first four filters that ``text`` fails, A lowest."""
    spelled = text.encode("utf-8", "surrogatepass")
    words = spelled.split()
    n_capitals = len(spelled) - len(spelled.translate(None, CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * n_capitals > CAPITALS_PERCENT * len(text),
        len(spelled) > len(spelled.translate(None, SYMBOLS)),
    )
    return sum(1 << n for n, fails in enumerate(failed) if fails)


def _judged(text: Column) -> Column:
    """Struct of the text's ``mask`` and its 128-bit ``digest``; a null text counts as empty."""

    @F.pandas_udf("mask int, digest binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        digests = [xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in texts]
        return pd.DataFrame({"mask": np.array([failures(t) for t in texts], dtype=np.int32), "digest": digests})

    return judge(text)


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and ``mask``, with those labelled ``good`` and ``toxic``.

    Of equal texts, all but the one with the smallest ``doc_id`` fail the last
    filter.  A text's copies are never gathered: its first row is one aggregation,
    combined before the shuffle, and the copies are all rows but the first ones.
    Rows that repeat a ``doc_id`` and its text count as copies.  A document with
    several labels is good, or toxic, if any of them says so.
    """
    flagged = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)))
    flags = labels.groupBy("doc_id").agg(flagged("quality").alias("good"), flagged("toxic").alias("toxic"))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _judged(F.col("text")).alias("judged"))
    judged = read.select("doc_id", "part", "judged.mask", "judged.digest").join(flags, "doc_id", "left")
    cell = ["part", "mask", "good", "toxic"]
    rows = corpus.stored(judged.select("doc_id", "digest", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).select("first.*")
    counted = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("n_all"), F.lit(0).cast("long").alias("n_first"))
    counted = counted.union(firsts.groupBy(*cell).agg(F.lit(0).cast("long"), F.count(F.lit(1))))
    cells = counted.groupBy(*cell).agg(F.sum("n_all").alias("n_all"), F.sum("n_first").alias("n_first"))
    copy_bit = 1 << (len(FILTERS) - 1)
    split = F.explode(
        F.array(
            F.struct(F.col("mask").alias("mask"), F.col("n_first").alias("n")),
            F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), (F.col("n_all") - F.col("n_first")).alias("n")),
        )
    )
    total = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    return cells.select("part", "good", "toxic", split.alias("c")).select("part", "good", "toxic", "c.*").groupBy("part", "mask").agg(F.sum("n").alias("n"), total("good"), total("toxic"))


def surviving(masks: np.ndarray, sizes: np.ndarray, n_filters: int = len(FILTERS)) -> np.ndarray:
    """For every set of active filters, as a bit mask, the summed ``sizes`` of the cells that fail none of them."""
    active_failures = np.zeros(len(masks), dtype=np.int64)
    left = sizes.sum(axis=0)
    states = np.empty((1 << n_filters, sizes.shape[1]), dtype=np.int64)
    states[0] = left
    active = 0
    for step in range(1, 1 << n_filters):
        toggled = (step & -step).bit_length() - 1
        active ^= 1 << toggled
        failing = (masks >> toggled & 1).astype(bool)
        if active >> toggled & 1:
            left = left - sizes[failing & (active_failures == 0)].sum(axis=0)
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            left = left + sizes[failing & (active_failures == 0)].sum(axis=0)
        states[active] = left
    return states


def orders_report(part: str, masks: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """One row for each order of the filters and step in it, as ``REPORT_SCHEMA`` has them.

    ``sizes`` has a row for each of ``masks``, with the columns ``MEASURES``.
    """
    states = surviving(masks, sizes)
    failing = [int(sizes[masks >> n & 1 == 1, 0].sum()) for n in range(len(FILTERS))]
    alone = [int(sizes[masks == 1 << n, 0].sum()) for n in range(len(FILTERS))]
    shapley = [0] * len(FILTERS)
    rows = []
    for order in permutations(range(len(FILTERS))):
        active = 0
        for step, n in enumerate(order, 1):
            lost = states[active] - states[active | 1 << n]
            active |= 1 << n
            removed, good, toxic = lost.tolist()
            shapley[n] += removed
            rows.append(["".join(FILTERS[i] for i in order), step, int(states[active][0]), removed, failing[n] - removed, alone[n], good, toxic, n])
    report = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    report["shapley"] = report["shapley"].map(shapley.__getitem__)
    report.insert(0, "part", part)
    return report


def filter_orders(cells: DataFrame) -> DataFrame:
    """The report of every part in ``cells``, which has at most 32 rows for each; no rows without documents."""

    def report(found: pd.DataFrame) -> pd.DataFrame:
        return orders_report(found["part"].iloc[0], found["mask"].to_numpy(), found[list(MEASURES)].to_numpy(dtype=np.int64))

    return cells.groupBy("part").applyInPandas(report, REPORT_SCHEMA)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language, order of the five filters and step: what the filter removes there, and what it would remove anyway."""
    docs = corpus.documents(spark, tables_dir).select("doc_id", "text", "lang")
    return filter_orders(mask_cells(docs, read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")))
