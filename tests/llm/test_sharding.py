"""The keyed permutation and the shards made from it."""

from collections import Counter

import numpy as np
import pytest

from threadsift.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_and_inverse(n):
    numbers = np.arange(n)
    places = sharding.position_of(numbers, n, seed=7)
    assert sorted(places) == list(range(n))
    assert (sharding.number_at(places, n, seed=7) == numbers).all()


def test_order_depends_on_the_seed_and_is_mixed():
    one, two = (sharding.position_of(np.arange(10_000), 10_000, seed=s) for s in (1, 2))
    assert (one != two).mean() > 0.99
    assert abs(np.corrcoef(np.arange(10_000), one)[0, 1]) < 0.05


def test_shards_are_even_gapless_and_independent_of_partitioning(spark):
    rows = [(n % 90 if n % 7 else None, "same" if n < 40 else str(n), n % 3) for n in range(203)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot long")
    place = lambda x: Counter(tuple(r) for r in sharding.assign_shards(x, ["doc_id"], 4).collect())
    got = place(df)
    assert got == place(df.repartition(7)) and sum(got.values()) == 203
    shards = Counter(shard for _, _, shard, _ in got.elements())
    assert max(shards.values()) - min(shards.values()) <= 1
    for shard, size in shards.items():
        assert sorted(slot for _, _, s, slot in got.elements() if s == shard) == list(range(size))
    assert sharding.assign_shards(df.limit(0), ["doc_id"], 4).count() == 0
