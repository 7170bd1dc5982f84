"""Hits of the suffix automaton against a plain search for every window in every text.  All texts are made up."""

import random

import pytest

from threadsift.llm import decontamination as d


def plain(text, items, window):
    spelled, hit, found = d.words(text), set(), set()
    for item, item_text in items:
        whole = d.words(item_text)
        size = min(window, len(whole))
        for first in range(len(whole) - size + 1) if whole else ():
            for at in range(len(spelled) - size + 1):
                if spelled[at : at + size] == whole[first : first + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(spelled), len(hit), sorted(found)


def cases(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["a", "B", "cé", "d1", "e"][: rng.randint(1, 5)]) for _ in range(n))
    items = [(str(n), text(rng.randint(0, 9))) for n in range(12)] + [("copy", None), ("12", "a,b."), ("13", "a b")]
    return items, [text(rng.randint(0, 40)) for _ in range(60)] + [None, "", "  ,. ", "A-b\tA", "É cÉ"]


@pytest.mark.parametrize("seed", range(6))
def test_automaton_finds_what_a_plain_search_finds(seed):
    items, texts = cases(seed)
    automaton = d.Automaton(items, 4)
    for text in texts:
        spelled = d.words(text)
        spans, found = automaton.hits(spelled)
        assert (len(spelled), sum(b - a for a, b in spans), sorted(found)) == plain(text, items, 4)


def test_parts_give_what_one_automaton_gives(spark):
    items, texts = cases(9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    whole, parts = (d.with_hits(docs, tests, 4, size).select("row.doc_id", "found.*").collect() for size in (10**6, 60))
    assert sorted(whole) == sorted(parts)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in whole} == {n: plain(t, items, 4) for n, t in enumerate(texts)}


def test_removal_cuts_passages_and_keeps_clean_rows(spark):
    passage = " ".join(f"word{n}" for n in range(15))
    filler = " ".join(f"Other{n}," for n in range(400))
    rows = [(1, f"Start. {passage}, end {filler}", "x"), (2, passage, "x"), (3, filler, None), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    tests = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    out = {r.doc_id: r for r in d.remove_contamination(docs, tests).collect()}
    assert sorted(out) == [1, 3, 4, 5]
    assert out[1].text == f"Start. , end {filler}"
    assert (out[3].text, out[4].text, out[5].text, out[3].found) == (filler, None, "", None)
    assert d.remove_contamination(docs.limit(0), tests).columns == docs.columns
    assert d.remove_contamination(docs, tests.limit(0)).count() == 5
