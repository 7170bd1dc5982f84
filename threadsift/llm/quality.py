"""Quality rules kept as a ledger: each rule is evaluated once, and policies are applied to the stored bits.

The ledger holds a row's measurements and one number whose bits say which rules
it fails.  A policy is a set of rules under a version name.  Changing the policy,
or asking what a single rule costs, reads the bits and never the texts.  All of it
is built from Spark SQL functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus

SPACE = " \t\n\x0b\f\r"
WINDOW = 8
#: A row of a table has a bar at both ends.
TABLE_ROW = r"(?m)^[ \t]*\|.*\|[ \t\r]*$"
#: Characters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Chinese, Japanese).
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"

#: Rule name to the condition, over the measurements, under which a document fails.  The order gives the bits.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * (n_symbols - n_table_bars) > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars - n_unspaced > 15 * n_words",
}
#: Policy version to the rules that reject a document under it.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def bits(rules: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _measured(docs: DataFrame) -> DataFrame:
    """Each row as struct ``row``, with its measurements in columns of their own."""
    text = F.coalesce("row.text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    n_bars = lambda of: F.char_length(of) - F.char_length(F.replace(of, F.lit("|"), F.lit("")))
    split = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.when(text.contains("|"), n_bars(text) - n_bars(F.regexp_replace(text, TABLE_ROW, ""))).otherwise(0).cast("long").alias("n_table_bars"),
        F.when(F.octet_length(text) > F.char_length(text), F.regexp_count(text, F.lit(UNSPACED))).otherwise(0).cast("long").alias("n_unspaced"),
    )
    n_windows = F.size("words") - (WINDOW - 1)
    hashes = F.transform(F.sequence(F.lit(1), n_windows), lambda at: F.xxhash64(F.slice("words", at, WINDOW)))
    hashed = split.select(
        "row",
        "n_symbols",
        "n_table_bars",
        "n_unspaced",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n_windows > 0, hashes).otherwise(F.array().cast("array<long>")).alias("hashes"),
    )
    # Only texts in which a window comes back have their windows sorted.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ordered = F.array_sort(F.transform("hashes", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    sorted_ = hashed.withColumn("windows", F.when(repeats, ordered))
    same = lambda window, at: F.coalesce(F.get("windows", at)["hash"] == window["hash"], F.lit(False))
    found_again = F.filter("windows", lambda window, at: same(window, at - 1) | same(window, at + 1))
    starts = F.array_sort(F.transform(found_again, lambda window: window["at"]))
    begin = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        starts, begin, lambda done, at: F.struct((done["total"] + F.least(F.lit(WINDOW), at - done["last"])).alias("total"), at.alias("last"))
    )
    return sorted_.withColumn("n_repeat_words", F.coalesce(covered["total"], F.lit(0)).cast("long")).drop("hashes", "windows")


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_table_bars", "n_unspaced")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: struct ``row``, the ``MEASURES``, and ``failures`` with a bit for each failed rule.

    ``n_words``: runs of characters other than ASCII white space.  ``word_chars``:
    characters in them.  ``n_symbols``: characters of ``#*$%&|<>``.  ``n_lines``:
    lines with a word, and ``n_dup_lines``: those equal to an earlier one.
    ``n_repeat_words``: words inside runs of eight that occur twice or more in the
    text, first occurrences included.  ``n_table_bars``: bars in rows of a table.
    ``n_unspaced``: characters of scripts that put no spaces between words.  A null
    text measures 0 throughout.

    The rows pass a node that counts them.  Without it, a filter on the failures
    would move below the measurements and spell out each of them wherever it is used.
    """
    failed = sum((F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)) for n, rule in enumerate(RULES.values())), F.lit(0))
    entries = _measured(docs).select("row", *MEASURES, failed.cast("long").alias("failures"))
    return entries.observe(f"quality_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("n_documents"))


def passes(policy: str = "v1") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed``, and ``n_only``, the documents that it alone rejects.

    The ledger is first reduced to one row for each set of failed rules, so at
    most two to the number of rules are left.  A rule that no row fails has zeros.
    """
    sets = entries.groupBy(F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits([rule])).cast("long").alias("bit")) for rule in POLICIES[policy]])).alias("r")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias
    return (
        sets.select("failed", "n", rules)
        .groupBy("r.rule")
        .agg(total(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)("n_failed"), total(F.col("failed") == F.col("r.bit"))("n_only"))
    )


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that a policy accepts, unchanged."""
    return ledger(docs).where(passes(policy)).select("row.*")


def quality_rule_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule of every policy rejects among all documents, and what it alone rejects, from one stored ledger."""
    entries = corpus.stored(ledger(corpus.documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", *MEASURES, "failures"))
    costs = [ablation(entries, policy).select(F.lit(policy).alias("policy"), "*") for policy in POLICIES]
    return reduce(DataFrame.unionByName, costs)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, its failed rules, and whether the current policy keeps it."""
    entries = ledger(corpus.documents(spark, tables_dir).select("doc_id", "text"))
    return entries.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures",
    )
