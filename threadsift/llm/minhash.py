"""Near-duplicate documents by the words that they share, found with SuperMinHash.

A document is its set of distinct shingles.  SuperMinHash gives every shingle a
random order of the signature's slots, and the slot at place ``j`` of that order the
value ``j`` plus a fraction; each slot keeps its smallest value.  Later places only
matter while some slot is above them, so most shingles stop after a place or two,
and the slots of one signature vary less together than independent ones would.

Documents with equal sets are one set.  Sets that agree on a whole band of slots may
be similar; those connected so form a family.  The shingles of a family's sets meet
in a task, which counts what every two of them share and keeps the links that
connect them.  A large family is divided, and every two parts meet in a task of
their own.  No link of the wanted similarity is lost but by the chance that it
shares no band, which is below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus, simhash

SHINGLE_WORDS = 5
#: Two sets are linked when what they share is at least this percentage of what they hold together.
SIMILAR_PERCENT = 85
BANDS = 24
BAND_SLOTS = 5
SLOTS = BANDS * BAND_SLOTS
#: Shingles that are ranked at a time; it bounds memory, not results.
CHUNK = 1 << 17
#: Sets, and shingles in them, of a family that go into one part; two parts meet in a task.
PART_SETS = 2048
PART_SHINGLES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; of all words where they are fewer, and none without words.

    Words are parted by ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    values = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)
    width = min(width, len(values))
    if not width:
        return values
    runs = np.full(len(values) - width + 1, width, dtype=np.uint64)
    for n in range(width):
        runs = runs * _GOLDEN + values[n : n + len(runs)]
    runs = np.sort(_mixed(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def rank_shingles(slots: np.ndarray, owner: np.ndarray, values: np.ndarray) -> None:
    """Lower the signatures ``slots`` (one row for each set) by shingles ``values`` of the sets ``owner``.

    A slot holds the place in its top byte and the fraction below it.
    """
    n_slots = slots.shape[1]
    flat = slots.reshape(-1)
    order = None
    for place in range(n_slots):
        open_ = slots.max(axis=1) >= np.uint64(place << 56)
        live = open_[owner]
        if not live.all():
            owner, values = owner[live], values[live]
            order = None if order is None else order[live]
        if not len(owner):
            return
        random = _mixed(values + np.uint64(int(_GOLDEN) * (2 * place + 1) % (1 << 64)))
        swapped = place + (_mixed(random ^ _GOLDEN) % np.uint64(n_slots - place)).astype(np.int64)
        if order is None:
            order = np.tile(np.arange(n_slots, dtype=np.uint8), (len(owner), 1))
        rows = np.arange(len(owner))
        slot = order[rows, swapped]
        order[rows, swapped] = order[:, place]
        np.minimum.at(flat, owner * n_slots + slot, np.uint64(place << 56) | (random >> np.uint64(8)))


def signatures(sets: Sequence[np.ndarray], n_slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of each set of hashes, one row for each."""
    slots = np.full((len(sets), n_slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    for at in range(0, len(values), CHUNK):
        first, last = owner[at], owner[min(at + CHUNK, len(owner)) - 1]
        rank_shingles(slots[first : last + 1], owner[at : at + CHUNK] - first, values[at : at + CHUNK])
    return slots


def bands(slots: np.ndarray) -> np.ndarray:
    """One hash for each band of slots, with the band's number in it."""
    banded = slots.reshape(len(slots), -1, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(banded.shape[1], dtype=np.uint64), banded.shape[:2])
    for n in range(BAND_SLOTS):
        keys = _mixed(keys * _GOLDEN + banded[:, :, n])
    return keys


def _described(text: Column) -> Column:
    """Struct of the text's number of shingles, the 128-bit digest of its set, and the bands."""

    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text) for text in texts]
        digests = [xxhash.xxh3_128_digest(s) for s in sets]
        keys = list(bands(signatures(sets)).view(np.int64))
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "digest": digests, "bands": keys})

    return describe(text)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_hash`` of every row, with ``n_shingles``, ``digest`` and ``bands`` of its set."""
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _described(F.col("text")).alias("set"))
    return found.select("doc_id", "text_hash", "set.*")


def _sharing(sets: Sequence[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of rows, its first row and how many shingles each of its sets shares with every set.

    Shingles of many sets are columns of a matrix that is multiplied with its
    transpose; the sets of a rarer one are counted pair by pair.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, ids, found_in = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = found_in * 8 >= max(n, 16)
    columns = np.cumsum(common) - 1
    matrix = np.zeros((n, int(common.sum())), dtype=np.float32)
    dense = common[ids]
    matrix[owner[dense], columns[ids[dense]]] = 1
    rare = ~dense & (found_in[ids] > 1)
    by_id = np.argsort(ids[rare], kind="stable")
    posted, posted_ids = owner[rare][by_id], ids[rare][by_id]
    lengths, starts = found_in[posted_ids], np.searchsorted(posted_ids, posted_ids)
    by_owner = np.argsort(posted, kind="stable")
    edges = np.searchsorted(posted[by_owner], np.arange(n + 1))
    work = np.concatenate([[0], np.cumsum(lengths[by_owner])])[edges]
    at = 0
    while at < n:
        end = max(at + 1, min(at + 512, int(np.searchsorted(work, work[at] + CHUNK * 32, side="right")) - 1))
        shared = (matrix[at:end] @ matrix.T).astype(np.int64)
        mine = by_owner[edges[at] : edges[end]]
        if len(mine):
            upto = np.cumsum(lengths[mine])
            others = posted[np.repeat(starts[mine] - upto + lengths[mine], lengths[mine]) + np.arange(upto[-1])]
            cells = np.repeat(posted[mine] - at, lengths[mine]) * n + others
            shared += np.bincount(cells, minlength=shared.size).reshape(shared.shape)
        yield at, shared
        at = end


def connecting_links(sets: Sequence[np.ndarray], percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Pairs of similar sets, by index, that connect all sets which similar pairs connect."""
    sizes = np.array([len(s) for s in sets])
    leader = np.arange(len(sets))
    links = []
    for at, shared in _sharing(sets):
        similar = 100 * shared >= percent * (sizes[at : at + len(shared), None] + sizes - shared)
        for row, linked in enumerate(similar, at):
            others = np.flatnonzero(linked[:row])
            groups, first = np.unique(leader[others], return_index=True)
            if len(groups):
                links += [(row, int(other)) for other in others[first]]
                leader[np.isin(leader, groups)] = row
    return links


def _families(sets: DataFrame) -> DataFrame:
    """Each ``digest`` that shares a band with another one, with the ``root`` of all that are connected so."""
    spread = sets.select("digest", F.explode("bands").alias("band"))
    met = spread.groupBy("band").agg(F.min("digest").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = spread.join(met.select("band", "b"), "band").select(F.col("digest").alias("a"), "b").where("a != b")
    found = simhash.connected(pairs)
    return found.select(F.col("node").alias("digest"), "root").union(found.select("root", "root").distinct())


def links(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of digests of similar sets that connect all that are linked.

    ``prints`` is what ``described`` gives for ``docs``.  Shingles are computed
    again for one document of each set that has a family.
    """
    one_of = F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("one")
    sets = corpus.stored(prints.where("n_shingles > 0").groupBy("digest").agg(one_of, F.first("bands").alias("bands")))
    members = corpus.stored(sets.join(_families(sets), "digest").select("digest", "root", "one.*"))
    n_parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_SETS, F.sum("n_shingles") / PART_SHINGLES))
    large = members.groupBy("root").agg(n_parts.alias("n_parts")).where("n_parts > 1")
    placed = members.join(large, "root", "left").withColumn("n_parts", F.coalesce("n_parts", F.lit(1).cast("long")))
    own = F.pmod(F.xxhash64("digest"), F.col("n_parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1), lambda other: (other != own) | (F.col("n_parts") == 1))
    cells = F.transform(others, lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    placed = placed.select("root", "digest", "doc_id", "text_hash", cells.alias("cells"))
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    texts = keyed.join(placed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[shingles(text).tobytes() for text in batch["text"]]).rename(columns={"text": "held"})

    schema = "root binary, digest binary, cells array<struct<low: long, high: long>>, held binary"
    held = texts.select("root", "digest", "cells", "text").mapInPandas(spell, schema)
    met = held.select("root", F.explode("cells").alias("cell"), "digest", "held").select("root", "cell.low", "cell.high", "digest", "held")
    place = ["root", "low", "high"]

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held = None, {}
        for batch in batches:
            found = []
            for root, low, high, digest, spelled in zip(*(batch[c] for c in (*place, "digest", "held"))):
                if (root, low, high) != cell:
                    found += connected_digests(held)
                    cell, held = (root, low, high), {}
                held[digest] = spelled
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(connected_digests(held), columns=["a", "b"])

    return met.repartition(*place).sortWithinPartitions(*place).mapInPandas(connect, "a binary, b binary")


def connected_digests(held: dict[bytes, bytes]) -> list[tuple[bytes, bytes]]:
    """``connecting_links`` of the sets in ``held``, as pairs of their digests."""
    if len(held) < 2:
        return []
    digests = list(held)
    return [(digests[a], digests[b]) for a, b in connecting_links([np.frombuffer(s, dtype=np.uint64) for s in held.values()])]


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  A text without
    words has no shingles and no links, so it is a group of its own, whatever other
    texts there are; so is a null one.  Rows that repeat a ``doc_id`` stay.
    """
    prints = corpus.stored(described(docs))
    roots = simhash.connected(links(docs, prints))
    smallest = prints.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    rooted = smallest.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select("digest", "first", F.coalesce("root", "digest").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_digest = rooted.join(components, "root").select("digest", "component_id")
    return (
        prints.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(by_digest, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles, its group of similar documents, and whether it is the one that stays."""
    found = similar_groups(corpus.documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
