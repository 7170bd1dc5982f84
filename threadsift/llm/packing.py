"""Packing tokenised documents into training sequences of a fixed length.

How to fill sequences depends only on how many pieces there are of each length,
so the plan is made from that histogram: which patterns of lengths to use, and how
often.  That is a linear program over patterns.  Every length has a price, a
knapsack finds the dearest patterns, these take what shares of the pieces they can,
and prices are multiplied up where pieces remain.  The same prices give a lower
bound for any packing.  Shares are then rounded down, the pieces left over are
placed by whole patterns in the same way, and the last few by best fit.
Pieces then find their place by their length and their number within it.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadsift.llm import corpus

CAPACITY = 2048
END_OF_TEXT = 0
ROUNDS = 60
GROWTH = 0.2
#: A pattern must fill this share of a sequence; pieces that no such pattern takes are left to best fit.
FILLED = 0.99
#: How a byte-level tokenizer parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that have an id of their own, wherever they stand in a text, as in the vocabulary's tokenizer file.
SPECIAL = {"<|endoftext|>": 50256}
#: White space that is too long for ``PATTERN``, whose look-ahead keeps every step in memory.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, by a rank file's content: a line for each token, its bytes in base 64 and its id.

    White space before a word leaves its last character to that word.  Long white
    space is parted there in advance and merged as one piece.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    ordinary, blank = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens=SPECIAL) for pattern in (PATTERN, r"\s+"))

    encoded = lambda text: ordinary.encode_to_numpy(text, allowed_special="all")

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for found in LONG_BLANK.finditer(text):
            end = found.end() - (found.end() < len(text))
            parts += [encoded(text[at : found.start()]), blank.encode_to_numpy(text[found.start() : end])]
            at = end
        return np.concatenate([*parts, encoded(text[at:])])

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each closed by id 0, in pieces of at most ``capacity``.

    Only a longer document is cut: its last pieces are full and the first has the
    rest.  Columns: ``doc_id``, ``piece`` from 0, ``start`` (ids before it),
    ``length``, ``ids_crc32`` of the ids as little-endian 32-bit numbers, and
    ``ids`` on request.  A null or empty text is its closing id alone.
    """
    with open(tokenizer_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(sent.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids = encode(text or "").astype("<u4").tobytes() + END_OF_TEXT.to_bytes(4, "little")
                first = (len(ids) // 4 - 1) % capacity + 1
                ends = range(4 * first, len(ids) + 1, 4 * capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - 4 * capacity) if piece else 0
                    own = ids[start:end]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), *([np.frombuffer(own, "<u4").astype(np.int32)] if with_ids else [])))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def _dearest_fill(price: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """For each room, the highest total price that fits and the length to put in first (0: leave a place free)."""
    best, put = np.zeros(len(price)), [0] * len(price)
    for room in range(1, len(price)):
        totals = price[1 : room + 1] + best[room - 1 :: -1]
        dearest = int(totals.argmax())
        best[room] = best[room - 1]
        if totals[dearest] > best[room]:
            best[room], put[room] = totals[dearest], dearest + 1
    return best, put


def _best_fit(left: list[int]) -> Counter[tuple[int, ...]]:
    """Patterns for the remaining pieces: longest first, each into the fullest sequence that has room."""
    capacity = len(left) - 1
    open_: dict[int, Counter[tuple[int, ...]]] = {capacity: Counter()}
    for length in range(capacity, 0, -1):
        while left[length]:
            rooms = [room for room, patterns in open_.items() if room >= length and patterns]
            if rooms:
                room = min(rooms)
                pattern, available = open_[room].popitem()
                n = min(left[length], available)
                if available > n:
                    open_[room][pattern] = available - n
            else:
                room, pattern = capacity, ()
                n = max(1, left[length] // (capacity // length))
            open_.setdefault(room - length, Counter())[(*pattern, length)] += n
            left[length] -= n
    return sum(open_.values(), Counter())


class Plan(NamedTuple):
    """How often to use each pattern of lengths, and how many sequences any packing needs at least."""

    patterns: Counter[tuple[int, ...]]
    lower_bound: int


def _by_prices(left: np.ndarray, whole: bool) -> tuple[Counter[tuple[int, ...]], float]:
    """Take patterns by multiplicative weights until none fits; ``left`` keeps what they don't place.

    Amounts are whole numbers or shares.  The second result is the best bound that
    the prices prove: what all pieces cost over what the dearest pattern holds.
    """
    capacity, counts = len(left) - 1, left.copy()
    lengths, weight, patterns, bound = np.arange(capacity + 1), np.ones(capacity + 1), Counter(), 0.0
    for _ in range(ROUNDS):
        price = lengths / capacity * weight
        best, put = _dearest_fill(np.where(left > 0, price, -1.0))
        if best[capacity] > 0:
            bound = max(bound, float(counts @ np.where(left > 0, price, 0) / best[capacity]))
        taken = 0.0
        for length in range(capacity, 0, -1):
            if left[length] <= 0:
                continue
            pattern, room = [length], capacity - length
            while room:
                pattern += [put[room]] if put[room] else []
                room -= put[room] or 1
            uses = Counter(pattern)
            n = min(left[k] / m for k, m in uses.items())
            n = float(int(n)) if whole else n
            if n > 0 and sum(pattern) >= FILLED * capacity:
                patterns[tuple(pattern)] += n
                taken += n
                for k, m in uses.items():
                    left[k] -= n * m
                    left[k] *= left[k] > 1e-9 * counts[k]
        if not taken:
            break
        weight *= (1 + GROWTH) ** (left / np.maximum(counts, 1))
        weight /= weight.max()
    return patterns, bound


def plan(counts: list[int]) -> Plan:
    """A plan that places all pieces in few sequences.

    ``counts[n]`` is the number of pieces of length ``n``, and the last index is
    the capacity.  The number of patterns depends on the capacity, not on the
    number of pieces.
    """
    capacity, left = len(counts) - 1, np.array([0, *counts[1:]], dtype=np.float64)
    shares, bound = _by_prices(left.copy(), whole=False)
    patterns = Counter({pattern: int(n) for pattern, n in shares.items() if n >= 1})
    for pattern, n in patterns.items():
        for length in pattern:
            left[length] -= n
    more, _ = _by_prices(left, whole=True)
    patterns.update({pattern: int(n) for pattern, n in more.items()})
    patterns.update(_best_fit([int(n) for n in left]))
    # Pieces over half the capacity need a sequence each, whatever the prices say.
    return Plan(patterns, max(math.ceil(bound - 1e-6), sum(counts[capacity // 2 + 1 :])))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0 without gaps) and ``offset``, the place in that sequence.

    ``length`` must lie between 1 and ``capacity``.  Sequences are filled from
    offset 0 without gaps.  Only the histogram of lengths, at most ``capacity``
    rows, comes to the driver.  An empty input gives an empty result.
    """
    keyed = corpus.stored(pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1024))))
    sizes = keyed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = [0] * (capacity + 1)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    # One entry for each length in each pattern: the first number it serves, and where that piece goes.
    entries, served, sequence = [], Counter(), 0
    for pattern, n in sorted(plan(counts).patterns.items()):
        offset = 0
        for length in pattern:
            entries.append((length, served[length], sequence, offset))
            served[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        own = table[np.searchsorted(keys, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": own[:, 2] + number.to_numpy() - own[:, 1], "offset": own[:, 3]})

    before = Window.partitionBy("length").orderBy("bucket")
    starts = sizes.select("length", "bucket", (F.sum("n").over(before) - F.col("n")).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = keyed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["length", "bucket"])
    return numbered.withColumn("to", place("length", F.col("first") + F.col("place"))).select(*pieces.columns, "to.sequence_id", "to.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 2,048, with the rank file in the folder that TOKENIZER_DIR names."""
    return pack_texts(corpus.documents(spark, tables_dir))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` tokenised with the byte-level vocabulary of TOKENIZER_DIR and packed."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
