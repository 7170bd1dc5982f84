"""Collocations and comment search against DuckDB, and what their results promise."""

import os

import pytest

from conftest import tables
from helpers import duck
from threadsift.operators import collocations, search
from threadsift.plans import discovery_jobs as D


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_collocations_match_sql(spark, scale):
    got = {(r.first_word, r.second_word): tuple(r)[2:] for r in D.collocations(spark, tables(scale)).collect()}
    want = {tuple(r[:2]): r[2:] for r in duck(tables(scale)).execute(D.COLLOCATIONS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for pair, (*counts, likelihood, attracted) in got.items():
        assert (*counts, attracted) == (*want[pair][:3], want[pair][4])
        assert likelihood == pytest.approx(want[pair][3], rel=1e-6, abs=2e-3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_matches_sql(spark, scale):
    got = sorted(map(tuple, D.comment_search(spark, tables(scale)).collect()))
    want = sorted(duck(tables(scale)).execute(D.COMMENT_SEARCH_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


def test_pairs_stay_inside_phrases_and_apart(spark):
    # Made-up comments: five that hold "a_b c" and "a b_c", which read the same once joined.
    docs = spark.createDataFrame([("a_b c. x y",)] * 5 + [("a b_c. y",)] * 5 + [(None,), ("",)], "body string")
    found = {(r.first_word, r.second_word): r for r in collocations.collocations(docs, "body").collect()}
    assert set(found) == {("a_b", "c"), ("a", "b_c"), ("x", "y")}
    assert all(r.attracted and r.n_pair == r.n_first == r.n_second == 5 for r in found.values())


def test_search_reads_the_index_alone_and_ignores_case(spark, work_dir):
    # Made-up comments.
    docs = spark.createDataFrame([("a", "Tax, tax plan"), ("b", "the plan"), ("c", "plan the"), ("d", None), ("e", "")], "id string, body string")
    path = os.path.join(work_dir, "small_index")
    search.store_index(docs, path)
    found = search.search(spark, path, ["TAX plan", "tax PLAN", "nothing", "?"], limit=2).collect()
    by_text = {t: [(r.rank, r.id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.search_text == t] for t in ("TAX plan", "tax PLAN")}
    assert by_text["TAX plan"] == by_text["tax PLAN"] and [i for _, i, _ in by_text["TAX plan"]] == ["a", "b"]
    assert len(found) == 4
    empty = os.path.join(work_dir, "empty_index")
    search.store_index(docs.limit(0), empty)
    assert search.search(spark, empty, ["tax"]).count() == 0
