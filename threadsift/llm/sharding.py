"""Reproducible shuffling and sharding: a keyed permutation of the rows' global numbers.

Rows are numbered 0 to N-1 in an order that depends on their content alone.  A
Feistel network permutes those numbers, and ``position % n_shards`` and
``position // n_shards`` are a row's shard and its slot there.  Any row's place
can be computed from its number, and any place's row from the place, without a
lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadsift.llm import corpus

ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _walk(numbers: np.ndarray, n: int, seed: int, backwards: bool) -> np.ndarray:
    """Encrypt (or decrypt) within the smallest even number of bits that holds ``n``; results of ``n`` or more go in again."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right ^ (_mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (_mix(right ^ key) & mask)
        return (left << half) | right

    with np.errstate(over="ignore"):
        out = once(np.asarray(numbers, dtype=np.uint64))
        while (outside := out >= n).any():
            out[outside] = once(out[outside])
    return out.astype(np.int64)


def position_of(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Where the rows with these numbers (0 to n-1) stand after the shuffle."""
    return _walk(numbers, n, seed, backwards=False)


def number_at(positions: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The numbers of the rows that stand at these positions; inverse of ``position_of``."""
    return _walk(positions, n, seed, backwards=True)


def assign_shards(rows: DataFrame, key: Sequence[str], n_shards: int, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards-1) and ``slot`` (from 0 without gaps in each shard).

    Shard sizes differ by at most one row.  The same rows, key columns and seed
    give the same result, however the input is partitioned.  ``key`` should tell
    rows apart; rows that agree on it are ordered by all their columns, and equal
    rows are interchangeable.  Columns named ``shard`` or ``slot`` are replaced.
    An empty input gives an empty result.

    Rows are numbered by a hash bucket of their key and their place in it.  The
    bucket sizes need a scan of the key columns only, and no more than
    ``buckets`` rows are broadcast.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*[F.col("row")[k] for k in key], "row")) - 1

    @F.pandas_udf("long")
    def shuffled(number: pd.Series, total: pd.Series) -> pd.Series:
        if number.empty:
            return number
        return pd.Series(position_of(number.to_numpy(), int(total.iloc[0]), seed))

    placed = (
        keyed.withColumn("place", place)
        .join(F.broadcast(starts), "bucket")
        .select("row", shuffled(F.col("start") + F.col("place"), F.col("total")).alias("position"))
    )
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(
        *kept,
        F.pmod("position", F.lit(n_shards)).cast("int").alias("shard"),
        F.expr(f"position div {n_shards}").alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 16 shards in a reproducible random order, with a checksum of each text.

    A missing text counts as no bytes.  ``law`` names what the shards balance:
    the number of rows.  ``grown_shard`` is null, because adding a shard moves
    rows between all shards.
    """
    texts = corpus.documents(spark, tables_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return assign_shards(texts, ["doc_id"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
