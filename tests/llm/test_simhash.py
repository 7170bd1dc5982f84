"""SimHash groups against all pairs of fingerprints.  All texts are made up."""

import random

import xxhash
from pyspark.sql import functions as F

from threadsift.llm import simhash


def plain_fingerprint(text):
    spelled = []
    word = ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            spelled += [word] if word else []
            word = ""
        else:
            word += c.lower() if c.isascii() else c
    runs = [" ".join(spelled[n : n + 3]) for n in range(max(1, len(spelled) - 2))] if spelled else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(values, radius):
    leader = {v: v for v in values}

    def lead(v):
        while leader[v] != v:
            v = leader[v]
        return v

    for a in leader:
        for b in leader:
            if a < b and (a ^ b).bit_count() <= radius:
                low, high = sorted((lead(a), lead(b)))
                leader[high] = low
    return {v: lead(v) for v in leader}


def test_fingerprint_follows_its_rule(monkeypatch):
    texts = [None, "", " \n", "One", "two Words", "É é\x0bA b c", "a b c d " * 30, "x y z w v", "  a b c"]
    want = [plain_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t) for t in texts] == want
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert [simhash.fingerprint(t) for t in texts] == want


def near(rng, value, flips):
    for bit in rng.sample(range(64), flips):
        value ^= 1 << bit
    return value


def test_groups_match_all_pairs_even_in_crowded_buckets(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        values.append(near(rng, rng.choice(values), rng.randint(0, 5)))
    centre = rng.getrandbits(64)
    values += [near(rng, centre, rng.randint(1, 2)) for _ in range(150)] + [0, 1, 2**64 - 1]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = plain_roots(set(values), 3)
    for size in (simhash.TREE_SIZE, 20):
        pairs = simhash.links(prints.distinct(), tree_size=size).collect()
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in pairs)
        roots = {r.node: r.root for r in simhash.connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
        parts = {}
        for v in set(signed):
            parts.setdefault(roots.get(v, v), set()).add(v % 2**64)
        plain = {}
        for v, root in want.items():
            plain.setdefault(root, set()).add(v)
        assert sorted(map(sorted, parts.values())) == sorted(map(sorted, plain.values()))


def test_long_chains_connect(spark):
    pairs = spark.createDataFrame([(n, n + 1) for n in range(200)] + [(500, 400), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in simhash.connected(pairs).collect()}
    assert roots == {n: 0 for n in range(1, 201)} | {500: 400}


def test_one_row_per_group_stays(spark):
    body = " ".join(f"w{n}" for n in range(300))
    rows = [(5, body, "x"), (3, body, "y"), (3, body, "y"), (4, body + " end", "z"), (None, "alone again here", "n"), (8, None, "a"), (7, " ", "b"), (9, "other text altogether", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    out = simhash.keep_one_per_group(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.digest) for r in out.where(F.col("doc_id").isNull() | (F.col("doc_id") != 9)).collect()) == [(0, "n"), (3, "y"), (7, "b")]
    assert out.count() == 4
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
