"""Approximate statistics stay within their stated error bounds of the exact answers."""

from collections import Counter


from conftest import tables
from threadsift.operators import sketches
from threadsift.plans import sketch_jobs, text_jobs


def _exact(spark, folder):
    bags = [r.tokens for r in text_jobs.comment_tokens(spark, folder, columns=()).collect()]
    return bags, Counter(t for bag in bags for t in bag)


def test_distinct_terms_within_two_percent(spark):
    folder = tables("sf0.01")
    _, counts = _exact(spark, folder)
    est = sketch_jobs.approx_distinct_terms(spark, folder).collect()[0].n_terms
    assert abs(est - len(counts)) <= 0.02 * len(counts)


def test_top_terms_bounds(spark):
    folder = tables("sf0.01")
    _, counts = _exact(spark, folder)
    n = sum(counts.values())
    got = {r.term: r.est_count for r in sketch_jobs.approx_top_terms(spark, folder).collect()}
    c100 = sorted(counts.values(), reverse=True)[99]
    assert len(got) == 100
    assert all(abs(v - counts[t]) <= 0.001 * n for t, v in got.items())
    assert all(t in got for t, c in counts.items() if c > c100 + 0.002 * n)
    assert all(counts[t] >= c100 - 0.002 * n for t in got)


def test_top_terms_with_tiny_capacity_still_bounded(spark):
    # Invented skewed token stream: few heavy terms among many rare ones.
    bags = [["hot"] * 50 + ["warm"] * 20 + [f"rare{i}_{j}" for j in range(30)] for i in range(40)]
    df = spark.createDataFrame([(b,) for b in bags], "tokens array<string>").repartition(4)
    n = sum(len(b) for b in bags)
    got = {r.term: r.est_count for r in sketches.approx_top_terms(df, k=2, capacity=50).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 2000) <= n / 51 and abs(got["warm"] - 800) <= n / 51


def test_quantile_ranks(spark):
    folder = tables("sf0.01")
    bags, _ = _exact(spark, folder)
    sizes = sorted(len(b) for b in bags)
    for r in sketch_jobs.approx_token_count_quantiles(spark, folder).collect():
        lo = sum(1 for s in sizes if s < r.value)
        hi = sum(1 for s in sizes if s <= r.value)
        target = r.q * len(sizes)
        assert lo - 0.005 * len(sizes) <= target <= hi + 0.005 * len(sizes)


def test_distinct_by_group_within_five_percent(spark):
    folder = tables("sf0.001")
    docs = text_jobs.comment_tokens(spark, folder, columns=("subreddit",)).collect()
    exact = {}
    for r in docs:
        exact.setdefault(r.subreddit, set()).update(r.tokens)
    exact = {k: len(v) for k, v in exact.items() if v}
    got = {r.subreddit: r.n_terms for r in sketch_jobs.approx_distinct_terms_by_subreddit(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
