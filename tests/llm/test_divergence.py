"""Source distances against plain sums over all terms.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from threadsift.llm import divergence

TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_report(docs, min_documents):
    """``docs`` holds language, source and text; the full report but for the limit on terms."""
    docs = [tuple(v or "" for v in d) for d in docs]
    found_in, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        terms = TERMS.findall(lowered(text))
        found_in[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in found_in[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(by_source[s][t] - by_source[o][t]) for t in kept)) for o in sources if o != s]
            favoured = [(t, by_source[s][t] - whole[t]) for t in kept if counts[lang, s][t] and by_source[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", favoured)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, n) for n, (item, value) in enumerate(items, 1) if part == "pair" or n <= 50]
    return sorted(out)


def made_up_documents():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "É", "ß", "Yz", "日本")] + ["1", "_", "don't", "a-b"]
    docs = [(None, None, None), ("", "s1", ""), ("xx", "s1", "Rare words"), ("xx", "s2", None), ("xx", None, "1 2")]
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice([None, "s1", "s1", "s1", "s2", "é", "z"])
        docs.append((lang, source, " ".join(rng.choices(words, k=rng.randrange(40)))))
    return docs


@pytest.mark.parametrize("small_blocks", [False, True])
def test_report_equals_plain_sums(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(divergence, "BLOCK_COUNTS", 40)
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, count int").repartition(3)
    assert sorted(map(tuple, divergence.divergence_report(table).collect())) == plain_report(docs, 30)


def test_no_documents_give_no_rows(spark):
    assert divergence.divergence_report(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_joint_tables_price_every_two_sources(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 3)
    levels = np.random.default_rng(4).integers(0, 9, (50, 8)) ** 2
    shares = levels * np.arange(1, 9) + 5
    want = np.abs(shares[:, :, None] - shares[:, None, :]).sum(axis=0)
    assert (divergence.joint_distances(levels, shares) == want).all()
