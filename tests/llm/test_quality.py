"""The quality ledger against plain counting.  All texts are made up."""

import random
import re

from threadsift.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    covered = set()
    for n, window in enumerate(windows):
        if windows.count(window) > 1:
            covered.update(range(n, n + 8))
    rows = [line for line in text.split("\n") if re.fullmatch(r"[ \t]*\|.*\|[ \t\r]*", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered),
        sum(row.count("|") for row in rows), len(re.findall("[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]", text)),
    )


def texts():
    rng = random.Random(5)
    out = [None, "", " \n\t ", "one", "a b é\x0bc\x1cd", "x\n\nx\n x\nx ", "##|| <a> & $5 50%", " lead and trail ", "| a | b |\n|-|\n a | b\n| c |x", "漢字 かな ไทย é"]
    for _ in range(80):
        out.append("".join(rng.choice(["a", "b", "𝛼c"]) + rng.choice([" ", "\n", "  ", "\r\n"]) for _ in range(rng.randint(1, 60))))
    return [*out, "a b c d e f g h " * 5, " ".join(map(str, range(400)))]


def ledger(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, row string, words int")
    return docs, quality.ledger(docs)


def test_measurements(spark):
    rows = [(n, t, "clash", None, n) for n, t in enumerate(texts())]
    docs, entries = ledger(spark, rows)
    got = {r.row.doc_id: tuple(r[m] for m in quality.MEASURES) for r in entries.collect()}
    assert got == {n: plain(t) for n, t, *_ in rows}
    kept = quality.keep_passing(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows)
    assert quality.keep_passing(docs.limit(0)).count() == 0


def test_policies_and_ablation(spark):
    prose = " ".join(f"word{n}" for n in range(40))
    rows = [(1, prose), (2, "too short"), (3, "# " * 30 + prose[:60]), (4, "a b c d e f g h " * 9), (5, None), (6, prose + "\n" + "\n".join(["same line here"] * 9))]
    _, entries = ledger(spark, [(n, t, None, None, 0) for n, t in rows])
    verdicts = {r.row.doc_id: (r["base"], r["v1"]) for r in entries.select("row", quality.passes("base").alias("base"), quality.passes().alias("v1")).collect()}
    assert verdicts[1] == (True, True) and verdicts[2] == verdicts[5] == verdicts[4] == (False, False)
    failures = [r.failures for r in entries.collect()]
    for rule, failed, only in quality.ablation(entries).collect():
        bit = quality.bits([rule])
        assert (failed, only) == (sum(f & bit > 0 for f in failures), sum(f == bit for f in failures))


def test_tables_and_unspaced_scripts_pass_and_noise_does_not(spark):
    table = "\n".join(f"| item{n} | {n} | a note |" for n in range(20))
    japanese = "\n".join(f"これは{n}行目の普通の文章であり読みやすい日本語です。" for n in range(60))
    menu = " | ".join(f"entry{n}" for n in range(60))
    noise = " ".join(f"word{n}$$$" for n in range(60))
    long_words = " ".join(f"{n}{'x' * 20}" for n in range(60))
    rows = [(1, table), (2, japanese), (3, menu), (4, noise), (5, long_words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.row.doc_id for r in quality.ledger(docs).where(quality.passes()).collect()} == {1, 2}


def test_filtering_the_ledger_measures_once(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    measure_once, filtered = (df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") for df in (quality.ledger(docs), quality.ledger(docs).where(quality.passes())))
    assert filtered == measure_once > 0
