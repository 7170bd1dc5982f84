"""The filter report against applying the filters one after another.  All texts are made up."""

import random
import re
from itertools import permutations

from threadsift.llm import interactions

WORDS = re.compile(r"[^ \t-\r]+")


def failed(docs):
    """For each document, which filters it fails, by the rules as written."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = WORDS.findall(text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text):
            fails.add("C")
        if any(c in "#$%&*|" for c in text):
            fails.add("D")
        if any((other or "") == text and earlier < doc_id for earlier, other, _ in docs):
            fails.add("E")
        out.append(fails)
    return out


def plain_report(docs, labels):
    fails = failed(docs)
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        mine = [(doc_id, f) for (doc_id, _, lang), f in zip(docs, fails) if (lang or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [doc_id for doc_id, f in left if name in f]
                redundant = sum(name in f for _, f in mine) - len(gone)
                left = [(doc_id, f) for doc_id, f in left if name not in f]
                removed_in_all[name] += len(gone)
                good, toxic = (sum(labels.get(doc_id, (0, 0))[n] == 1 for doc_id in gone) for n in (0, 1))
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, sum(f == {name} for _, f in mine), good, toxic]
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(removed_in_all[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def made_up_documents():
    rng = random.Random(5)
    long_text = lambda n, distinct: " ".join(f"w{rng.randrange(distinct)}" for _ in range(n))
    texts = [None, "", " \n\t", "SHOUTED words", "é # x", "a|b", "word " * 300, "W" * 5000]
    texts += [long_text(rng.choice([150, 199, 200, 400]), rng.choice([50, 5000])) + rng.choice(["", " #", " ABCDEFGHIJ" * 8]) for _ in range(60)]
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return [(n * 3, text, rng.choice(["en", "de", "", None])) for n, text in enumerate(texts)]


def test_report_equals_filtering_in_every_order(spark):
    docs = made_up_documents()
    labels = {doc_id: (doc_id % 2, doc_id % 5 == 0) for doc_id, _, _ in docs if doc_id % 4}
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, lang string, mask string").repartition(3)
    marks = spark.createDataFrame([(k, int(q), int(t)) for k, (q, t) in labels.items()] + [(999, None, None)], "doc_id long, quality int, toxic int")
    report = interactions.filter_orders(interactions.mask_cells(table, marks)).collect()
    assert len(report) == 3 * 120 * 5
    assert {tuple(r) for r in report} == plain_report(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions.filter_orders(interactions.mask_cells(docs, labels)).count() == 0


def test_repeated_rows_are_copies_and_labels_may_be_missing(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = interactions.filter_orders(interactions.mask_cells(docs, labels)).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (2, 1, 0)
