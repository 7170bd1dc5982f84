"""Language identification: held-out texts, and evidence beyond the text.  All pages and hosts are made up."""

import os
import random

import pytest

from threadsift.llm import language


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_accuracy(spark, labelled):
    pages = labelled.where("doc_id % 5 = 0 and length(text) > 40").selectExpr("doc_id AS page_id", "CAST(null AS string) AS url", "text AS html", "lang AS host")
    found = language.identify(pages, labelled.where("doc_id % 5 != 0"))
    right = found.join(labelled.selectExpr("doc_id AS page_id", "lang AS truth"), "page_id")
    assert right.where("lang = truth").count() >= 0.97 * pages.count() > 100


def test_markup_and_host_decide_where_the_text_cannot(spark, labelled):
    rng = random.Random(1)
    texts = {lang: [r.text for r in labelled.where(f"lang = '{lang}' and length(text) > 200").limit(20).collect()] for lang in ("de", "fr")}
    rows = []
    for n in range(40):
        lang = "de" if n % 2 else "fr"
        rows.append((n, f"https://{lang}.site{n % 4}.example/{n}", f"<html lang='{lang}'><script>the of and</script><p>{rng.choice(texts[lang])}</p>"))
    rows += [(100, "https://de.site1.example/x", ""), (101, None, "<html lang=fr>"), (102, "https://fr.site0.example", None), (103, None, None), (None, "no address", "<b>")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, scores string")
    found = {r.page_id: r for r in language.identify(pages, labelled).collect()}
    assert len(found) == len(rows)
    assert all(found[n].lang == ("de" if n % 2 else "fr") for n in range(40))
    assert [found[n].lang for n in (100, 101, 102)] == ["de", "fr", "fr"]
    assert found[100].text_lang is None and 0 < found[103].probability < 1
    assert language.identify(pages.limit(0), labelled).count() == 0
    assert {r.lang for r in language.identify(pages, labelled.limit(0)).collect()} == {None}
