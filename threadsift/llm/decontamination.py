"""Benchmark decontamination: find test passages in documents with a suffix automaton of the test items.

The automaton holds every run of words of every item.  A document's words go
through it once; at each word it knows the longest run ending there that some
item contains.  Runs of ``WINDOW`` words or more are hits, and so is a whole item
that is shorter than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus
from threadsift.sources.catalog import read_table

WINDOW = 13
#: Items are broadcast in parts of about so many characters, which make an automaton of some 200 MB.
PART_CHARS = 2_000_000
#: A document with at least this share of its words in hits is contaminated as a whole.
MAX_COVERAGE = 0.05

#: Bytes that separate words: all of ASCII but digits and letters.  Letters outside ASCII belong to words.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD = re.compile(rb"[^ ]+")


def _spaced(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z in lower case and a space for every separator, so byte offsets stay."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE)


def words(text: str | None) -> list[bytes]:
    return _spaced(text).split()


class Automaton:
    """Generalised suffix automaton over the words of items, with what each state says about whole windows.

    ``long_items[s]``: items that contain the ``window``-word run ending in state
    ``s``.  ``short_items[s]``: items of fewer words that are spelled by ``s`` itself.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.long_items: dict[int, set[str]] = {}
        self.short_items: dict[int, set[str]] = {}
        texts = [(item, spelled) for item, text in items if (spelled := words(text))]
        for _, spelled in texts:
            last = 0
            for word in spelled:
                last = self._extend(last, word)
        for item, spelled in texts:
            state = 0
            for n, word in enumerate(spelled, 1):
                state = self.next[state][word]
                if n >= window:
                    self.long_items.setdefault(self._suffix(state, window), set()).add(item)
            if len(spelled) < window:
                self.short_items.setdefault(state, set()).add(item)
        #: The nearest state up the suffix links, the state itself included, that spells a short item.
        self.short_at = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short_at[state] = state if state in self.short_items else self.short_at[self.link[state]]

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` spells."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the prefix that ends in ``last``; the state of the longer prefix."""
        ready = self.next[last].get(word)
        if ready is not None:
            return ready if self.length[ready] == self.length[last] + 1 else self._split(last, ready, word)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, target, word)
        return new

    def _state(self, edges: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, target: int, word: bytes) -> int:
        """Part the runs of ``target`` that are no longer than ``at`` and ``word`` from the longer ones."""
        short = self._state(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def hits(self, spelled: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of hit words, as (first, end) without overlaps, and the items that have an occurring window."""
        edges, link, length, short_at, window = self.next, self.link, self.length, self.short_at, self.window
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for n, word in enumerate(spelled, 1):
            target = edges[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = edges[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            run = 0
            if matched >= window:
                run = matched
                items |= self.long_items[self._suffix(state, window)]
            short = short_at[state] if matched == length[state] else short_at[link[state]]
            while short > 0:
                run = max(run, length[short])
                items |= self.short_items[short]
                short = short_at[link[short]]
            if run:
                first = n - run
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, n))
        return spans, items


def _merged(found: list[list[tuple[int, int]]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(span for spans in found for span in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(_spaced(text))]
    raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for first, end in spans:
        kept.append(raw[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str | None], ...], window: int) -> Automaton:
    return Automaton(items, window)


FOUND = "n_words long, n_hit long, spans array<int>, items array<string>"


def _finder(df: DataFrame, items: list[tuple[str, str | None]], window: int):
    sent = df.sparkSession.sparkContext.broadcast(tuple(items))

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(sent.value, window)
        for texts, spans_before, items_before in batches:
            rows = []
            for text, flat, known in zip(texts, spans_before, items_before, strict=True):
                spelled = words(text)
                spans, found = automaton.hits(spelled)
                if len(flat):
                    spans = _merged([spans, list(zip(flat[::2], flat[1::2], strict=True))])
                rows.append((len(spelled), sum(end - first for first, end in spans), [int(x) for span in spans for x in span], sorted(found.union(known))))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return find


def with_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with what its ``text`` shares with ``items`` (``item_id``, ``text``) in ``found``.

    ``found``: ``n_words``; ``n_hit``, words inside an occurrence of a window;
    ``spans``, the hit stretches as word numbers first, end, first, end and so on;
    ``items``, the ids of the items with an occurring window, sorted.  A null or
    empty text has no words and no hits, and an item without words has no window.

    The size of the items is checked first.  When they exceed ``part_chars``, they
    are taken part by part, and the rows are stored between the passes, so one
    automaton is in memory at a time.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = 1 + size // part_chars
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    out = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items")).alias("found"),
    )
    for n in range(n_parts):
        find = _finder(docs, [tuple(r) for r in items.where(part == n).collect()], window)
        out = out.select("row", find(F.col("row.text"), F.col("found.spans"), F.col("found.items")).alias("found"))
        if n < n_parts - 1:
            out = corpus.stored(out)
    return out


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without test passages.

    A document goes when hits make up ``max_coverage`` of its words or more.  From
    any other, the hit stretches are cut out of ``text``.  Rows without hits stay
    as they are, null texts included.
    """
    cut_out = F.udf(lambda text, flat: text and cut(text, list(zip(flat[::2], flat[1::2], strict=True))), "string")
    hit = F.col("found.n_hit") > 0
    kept = with_hits(docs, items, window).where(~hit | (F.col("found.n_hit") / F.col("found.n_words") < max_coverage))
    text = F.when(hit, cut_out(F.when(hit, F.col("row.text")), F.col("found.spans"))).otherwise(F.col("row.text"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, which items, and whether that contaminates it."""
    docs = corpus.documents(spark, tables_dir).select("doc_id", "text")
    found = with_hits(docs, read_table(spark, tables_dir, "benchmark")).select("row.doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
