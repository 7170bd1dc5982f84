"""Recurring lines against a plain search.  All texts are made up."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from threadsift.llm import lines


def template(line):
    words = line.lower().split()
    masked = tuple("*" if re.search(r"[0-9@]|://", w) else w for w in words)
    fixed = len(masked) - masked.count("*")
    return (masked, fixed) if fixed >= min(3, len(words)) and fixed * 2 >= len(words) else (tuple(words), len(words))


def plain(rows):
    keepers, texts = {}, defaultdict(set)
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            keepers.setdefault(template(line), text)
            texts[template(line)].add(text)

    def gone(line, text):
        length = template(line)[1]
        return (len(texts[template(line)]) - 1) * length >= (20 if length >= 3 else 200) and keepers[template(line)] != text

    return {doc_id: text and "\n".join(line for line in text.split("\n") if not gone(line, text)) for doc_id, text in rows}


def dropped(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.row.doc_id: sorted(r.dropped) for r in lines.with_recurring_lines(docs).collect()}


def test_recurring_templates_are_dropped_but_for_one_copy(spark):
    rng = random.Random(8)
    common = ["Page {} of 12 was printed on 2020-01-{}", "see http://x.example/{} for more", "short {}", "all the same words in this line", "one two three"]
    rows = [(0, None), (1, ""), (2, "\n\n")]
    for n in range(3, 90):
        own = [f"own w{rng.random()} line text{'x' * n}" if rng.random() < 0.5 else f"prose {'a' * n} b c d"]
        rows.append((n, "\n".join(rng.sample([*own, *(c.format(rng.randint(1, 9), rng.randint(10, 28)) for c in common)], k=rng.randint(1, 5)))))
    passage = " ".join(["passage"] * 51)
    rows += [(100, f"first\n{passage}\nend"), (101, f"{passage}\nother"), (102, f"{passage}\nother"), (103, passage)]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in rows], "doc_id long, text string, dropped string")
    out = lines.drop_recurring_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == plain(rows)
    assert got[100] == rows[-4][1] and got[101] == got[102] == "other" and got[103] == ""
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


def test_very_long_words_take_no_time(spark):
    text = "漢" * 400_000
    docs = spark.createDataFrame([(1, text), (2, f"{text} 1")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()} == {1: text, 2: f"{text} 1"}


def test_lines_that_differ_in_a_few_plain_words_share_a_template(spark):
    notice = "this shop in {} sells fresh bread and warm soup to {} people on every day of the whole long year"
    texts = [notice.format(*names) for names in [("london", "hungry"), ("paris", "hungry"), ("rome", "tired"), ("oslo", "busy")]]
    other = "this shop in town buys old bread or cold soup from sad people on no day of any short dark year"
    assert dropped(spark, [*texts, other]) == {0: [], 1: [0], 2: [0], 3: [0], 4: []}


def test_different_rows_of_numbers_stay(spark):
    rows = [f"{n} {n * 7} {n * 9} {n} {n} {n} {n} {n} {n} {n}\ntotal {n} {n + 1} {n + 2} {n + 3}" for n in range(30)]
    same = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20"
    assert dropped(spark, [*rows, same, same + "\nend"]) == {**{n: [] for n in range(31)}, 31: [0]}


def test_short_lines_and_lines_without_spaces_can_recur(spark):
    notice = "本网站使用缓存来改善您的体验并且分析流量请阅读我们的隐私政策以了解更多信息更新于{}年谢谢您的来访"
    texts = [f"Share\n}}\nown{'x' * n}" for n in range(202)]
    found = dropped(spark, [*texts, notice.format(2019), notice.format(2020) + "\nend"])
    assert found == {0: [], **{n: [0] for n in range(1, 202)}, 202: [], 203: [0]}


def test_large_branches_are_divided_and_give_the_same_lines(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('klmnp')}{rng.choice('aeiou')}"
    notices = [f"please note that {' '.join(word() for _ in range(17))}" for _ in range(40)]
    texts = []
    for n in range(400):
        words = rng.choice(notices).split()
        for at in (7, 12):
            words[at] = word() + "x"
        texts.append(f"{' '.join(words)}\nplease note that {' '.join(word() for _ in range(17))}")
    want = dropped(spark, texts)
    assert sum(map(len, want.values())) > 300
    monkeypatch.setattr(lines, "BRANCH_SIZE", 50)
    assert dropped(spark, texts) == want


def test_no_part_of_a_large_branch_holds_much_of_it(spark):
    # 100,000 made-up templates with one opening, whose other words are drawn evenly from 500.
    drawn = lambda: F.transform(F.sequence(F.lit(4), F.lit(12)), lambda at: F.pmod(F.hash("id", at), F.lit(500)).cast("smallint"))
    opening = F.array(*[F.lit(n).cast("smallint") for n in (1, 2, 3)])
    templates = spark.range(100_000).select(F.lit(12).alias("n_words"), F.concat(opening, drawn()).alias("codes"))
    for block in range(3):
        largest = templates.groupBy(lines._block_hash(block)).count().agg(F.max("count")).first()[0]
        assert largest < 100
