"""Near-duplicate documents by SimHash: fingerprints, links found in BK-trees, and connected groups.

Equal texts have equal fingerprints, so only distinct fingerprints are compared.
Two of them within ``RADIUS`` bits agree wholly on at least two of ``RADIUS + 2``
blocks of bits, whichever bits differ.  Each fingerprint therefore goes to one
bucket for every two blocks, and a BK-tree per bucket finds its neighbours there.
A bucket that outgrows one tree is divided into shards, and every two shards meet
in a tree of their own, so no link is lost and no task holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
HASH_SEED = 42
#: Fingerprints of a bucket that go into one tree; two such shards at most meet in a task.
TREE_SIZE = 4096
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned 64-bit number; 0 for a text without words.

    Words are parted by ASCII white space, with A-Z in lower case.  Every run of
    ``width`` words counts, repeats included; a shorter text is one run.  A bit is
    set when more than half of the runs' hashes have it.
    """
    spelled = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not spelled:
        return 0
    runs = len(spelled) - width + 1
    if runs < 1:
        return xxhash.xxh64_intdigest(b" ".join(spelled), HASH_SEED)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, runs, CHUNK):
        part = spelled[at : at + CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[n:] for n in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long with the same bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(text)


class LinkingTree:
    """A BK-tree that tells, for each fingerprint added, which sets of linked ones it joins."""

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.leader: list[int] = []

    def _lead(self, node: int) -> int:
        while self.leader[node] != node:
            self.leader[node] = node = self.leader[self.leader[node]]
        return node

    def add(self, value: int) -> list[int]:
        """Insert ``value``; one fingerprint within the radius from each set that had no link to it yet."""
        new, radius, values, children = len(self.values), self.radius, self.values, self.children
        joined: list[int] = []
        self.leader.append(new)
        waiting = [0] if values else []
        while waiting:
            at = waiting.pop()
            distance = (values[at] ^ value).bit_count()
            if distance <= radius and (leader := self._lead(at)) != new:
                self.leader[leader] = new
                joined.append(values[at])
            waiting += [child for edge, child in children[at].items() if -radius <= edge - distance <= radius]
        at = 0 if values else None
        while at is not None:
            distance = (values[at] ^ value).bit_count()
            parent, at = at, children[at].get(distance)
            if at is None:
                children[parent][distance] = new
        values.append(value)
        children.append({})
        return joined


def _buckets(fingerprint: Column, radius: int) -> Column:
    """One number for every two of ``radius + 2`` blocks: which two, and their bits."""
    edges = [BITS * n // (radius + 2) for n in range(radius + 3)]
    blocks = [F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])]
    widest = max(high - low for low, high in zip(edges, edges[1:]))
    pairs = enumerate(combinations(blocks, 2))
    return F.array(*[F.lit(n << 2 * widest).bitwiseOR(F.shiftleft(a, widest)).bitwiseOR(b) for n, (a, b) in pairs])


def links(prints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct values of ``fingerprint`` within ``radius`` bits that connect all that are linked.

    Not every link is listed: within a tree, a pair is left out when others
    already connect its two ends.
    """
    spread = prints.select("fingerprint", F.explode(_buckets(F.col("fingerprint"), radius)).alias("bucket"))
    crowded = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    n_shards = F.ceil(F.col("n") / tree_size)
    own = F.pmod(F.xxhash64("fingerprint"), n_shards)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), n_shards - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    met = spread.join(crowded, "bucket").select("bucket", "fingerprint", F.explode(cells).alias("cell")).select("bucket", "cell.low", "cell.high", "fingerprint")

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, tree = None, LinkingTree(radius)
        for batch in batches:
            found = []
            values = batch["fingerprint"].to_numpy().view(np.uint64).tolist()
            for *place, value in zip(batch["bucket"], batch["low"], batch["high"], values):
                if place != cell:
                    cell, tree = place, LinkingTree(radius)
                found += [(value, other) for other in tree.add(value)]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    place = ["bucket", "low", "high"]
    return met.repartition(*place).sortWithinPartitions(*place).mapInPandas(connect, "a long, b long").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """Every value in ``pairs`` (``a``, ``b``) but the smallest of its connected group as ``node``, with that smallest as ``root``.

    Alternates two steps until nothing changes: all larger neighbours of a value
    move to its smallest neighbour, then all smaller ones do.  A value with very
    many neighbours is never gathered: its minimum is combined before the shuffle.
    """
    edges = corpus.stored(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == state or not now[0]:
            return edges
        state = now
        lowest = edges.select("node", "root").union(edges.select("root", "node")).groupBy(F.col("node").alias("root")).agg(F.min("root").alias("lowest"))
        larger = edges.join(lowest, "root").select("node", F.least("root", "lowest").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("lowest"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array(F.struct("node", F.col("lowest").alias("root")), F.struct(F.col("root").alias("node"), F.col("lowest").alias("root")))).alias("edge"))
        edges = corpus.stored(smaller.select("edge.*").where("node != root").distinct())


def groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each distinct value of ``fingerprint`` with the ``root`` that all values linked to it share."""
    distinct = prints.select("fingerprint").distinct()
    roots = connected(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row for each group of near-duplicate texts: the one with the smallest ``doc_id``.

    Texts without words, null ones included, are one group.  Rows that agree on
    ``doc_id`` and text count as one.  Columns and their order stay.
    """
    digest = F.xxhash64("text")
    prints = corpus.stored(docs.select("doc_id", digest.alias("digest"), fingerprint_of(F.col("text"), width).alias("fingerprint")))
    first = F.min(F.struct("doc_id", "digest")).alias("first")
    kept = prints.join(groups(prints, radius), "fingerprint").groupBy("root").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its component: the smallest ``doc_id`` reachable over links."""
    docs = corpus.documents(spark, tables_dir)
    prints = corpus.stored(docs.select("doc_id", fingerprint_of(F.col("text")).alias("fingerprint")))
    found = groups(prints)
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(found, "fingerprint").groupBy("root").agg(F.min("first").alias("component_id"))
    components = found.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
