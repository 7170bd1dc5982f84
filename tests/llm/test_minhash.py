"""SuperMinHash groups against all pairs of shingle sets.  All texts are made up."""

import random
import re

import numpy as np
import pytest

from threadsift.llm import minhash

WORDS = re.compile(r"[^ \t-\r]+")


def plain_set(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {" ".join(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def plain_components(docs):
    sets = {doc_id: plain_set(text) for doc_id, text in docs}
    leader = {doc_id: doc_id for doc_id in sets}

    def lead(v):
        while leader[v] != v:
            v = leader[v]
        return v

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((lead(a), lead(b)))
                leader[high] = low
    return {(doc_id, len(s), lead(doc_id)) for doc_id, s in sets.items()}


def edited(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"edit{rng.randrange(10**6)}"
    return words


def made_up_documents():
    """Families around a text whose members differ in more and more words, so that many pairs are close to the limit."""
    rng = random.Random(3)
    texts = [None, None, "", " \t\n", "one", "ONE", "one two", "É a b c d", "é a b c d", "a b c d " * 80]
    for size in (20, 60, 150, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(30):
            base = edited(rng, base, 1) if rng.random() < 0.3 else base
            texts.append(" ".join(edited(rng, base, rng.randrange(size // 20 + 1))))
    texts += rng.choices(texts, k=20)
    rng.shuffle(texts)
    return [(7 * n - 50, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("part_sets", [2048, 10])
def test_groups_equal_all_pairs(spark, monkeypatch, part_sets):
    monkeypatch.setattr(minhash, "PART_SETS", part_sets)
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, digest string").repartition(3)
    found = minhash.similar_groups(table).collect()
    assert len(found) == len(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == plain_components(docs)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None), (5, "")]
    found = minhash.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 1, 4), (4, 1, 4), (4, 1, 4), (5, 0, 5)]
    assert minhash.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_estimates_similarity_and_ignores_how_sets_are_cut(monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 300, dtype=np.uint64)
    sets = [base, base[60:], base[:3], base[:1], np.empty(0, np.uint64)]
    found = minhash.signatures(sets)
    assert abs(float(np.mean(found[0] == found[1])) - 0.8) < 0.12
    places = np.sort(found[3] >> np.uint64(56))
    assert places.tolist() == list(range(minhash.SLOTS))
    monkeypatch.setattr(minhash, "CHUNK", 17)
    assert (minhash.signatures(sets) == found).all()


def test_shared_shingles_are_counted_exactly():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 900, rng.integers(1, 200), dtype=np.uint64)) for _ in range(120)]
    got = np.concatenate([shared for _, shared in minhash._sharing(sets)])
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
