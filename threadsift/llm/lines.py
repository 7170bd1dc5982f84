"""Dropping lines that recur across documents, by their template.

Lines are parsed as log messages are.  Words that vary from copy to copy (numbers,
dates, links, addresses) become a wildcard.  A tree then sorts the lines: first by
how many words they have, then by their leading words.  Within a branch, lines
whose words mostly agree share one template, in which the words that differ become
wildcards too.  A template that different texts share is boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus

#: Words whose content varies: they hold a digit, an @ or ://.  Matches begin with a word, so a very long one is searched once.
VARIABLE = r"(?<!\S)\S*(?:[0-9@]|://)\S*"
#: Characters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Chinese, Japanese).  Each is taken as a word.
UNSPACED = r"([฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\x{20000}-\x{3ffff}])"
LEADING_WORDS = 3
#: Lines with fewer fixed words, or with more variable words than fixed ones, are data rather than phrases and are compared as they are.
FIXED_WORDS = 3
#: Lines share a template while at most one in so many of its fixed words differs.
FIXED_TO_DIFFERING = 5
#: A template recurs when its copies in further texts hold so many words together.
REPEATED_WORDS = 20
#: The same for lines of fewer than ``SHORT`` words, which are common in ordinary prose.
SHORT, REPEATED_SHORT_WORDS = 3, 200
#: Branches are marked in a table of this many bits, whatever their number.
MARKS = 1 << 22
#: The templates of a branch are merged in so many parts first, and then those that are left.
PARTS = 16
#: A branch that still has more templates is not gathered; they meet by the words that they share behind the leading ones.
BRANCH_SIZE = 10_000

TEMPLATE = "n_words int, branch long, part int, leaf long, n_fixed int, codes array<smallint>, wild array<int>, leaves array<long>"


def _parsed(docs: DataFrame) -> DataFrame:
    """One row for each line with a letter or digit: the row's keys, the line's number, its length and its place in the tree.

    ``codes`` has a number for each word of a line that can share a template with different lines, and is null for others.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.lower("text").alias("text"), F.col("text").rlike(UNSPACED).alias("unspaced"))
    spaced = F.when(F.col("unspaced"), F.regexp_replace("text", UNSPACED, " $1 ")).otherwise(F.col("text"))
    lines = texts.select("doc_id", "digest", "unspaced", F.posexplode(F.split(spaced, "\n")).alias("at", "line"))
    split = lambda line: F.split(F.btrim(line, F.lit(" \t\r\f\v")), r"\s+")
    masked = lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("*", split(F.regexp_replace("line", VARIABLE, "*")).alias("masked"))
    sized = masked.select("*", F.size("masked").alias("n_words"), F.size(F.array_remove("masked", "*")).alias("n_fixed"))
    phrase = (F.col("n_fixed") >= F.least(F.lit(FIXED_WORDS), F.col("n_words"))) & (F.col("n_fixed") * 2 >= F.col("n_words"))
    words = sized.select("*", phrase.alias("phrase"), F.when(phrase, F.col("masked")).otherwise(split(F.col("line"))).alias("words"))
    length = F.when(F.col("phrase"), F.col("n_fixed")).otherwise(F.col("n_words"))
    code = lambda word: F.shiftright(F.hash(word), 16).cast("smallint")
    return words.select(
        "doc_id",
        "digest",
        "at",
        "n_words",
        "n_fixed",
        # Two characters of an unspaced script are about as much as a word.
        F.when(F.col("unspaced") & F.col("line").rlike(UNSPACED), F.ceil(length / 2).cast("int")).otherwise(length).alias("length"),
        F.xxhash64(F.slice("words", 1, LEADING_WORDS)).alias("branch"),
        F.xxhash64("words").alias("leaf"),
        F.when(F.col("phrase") & (F.col("n_fixed") >= FIXED_TO_DIFFERING), F.transform("words", code)).alias("codes"),
    )


def _merge_branch(templates: Iterable[dict]) -> list[dict]:
    """The templates of one branch, each merged into the first that it mostly agrees with.

    Templates that agree have a block of words in common, as there are more blocks
    than words that may differ.  So only those with a common block are compared.
    """
    kept, with_block = [], {}
    for new in templates:
        codes, n = new["codes"], new["n_words"]
        n_blocks = _n_blocks(n)
        blocks = [(b, tuple(codes[b * n // n_blocks : (b + 1) * n // n_blocks])) for b in range(n_blocks)]
        for at in sorted({at for block in blocks for at in with_block.get(block, ())}):
            old = kept[at]
            wild = {*old["wild"], *new["wild"], *(i for i, (a, b) in enumerate(zip(old["codes"], codes)) if a != b)}
            n_fixed = min(old["n_fixed"], new["n_fixed"])
            if len(wild) * FIXED_TO_DIFFERING <= n_fixed:
                old.update(wild=sorted(wild), n_fixed=n_fixed)
                old["leaves"].extend(new["leaves"])
                break
        else:
            for block in blocks:
                with_block.setdefault(block, []).append(len(kept))
            kept.append(new)
    return kept


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_merge_branch`` for rows that come branch by branch."""
    schema = None

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            yield from batch.to_pylist()

    done = []
    for _, templates in groupby(rows(), lambda row: (row["n_words"], row["branch"], row["part"])):
        done += _merge_branch(templates)
        if len(done) >= 5000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _merged_parts(templates: DataFrame) -> DataFrame:
    """The templates after those of each ``part`` of a branch met in one task."""
    keys = ["n_words", "branch", "part"]
    return templates.repartition(*keys).sortWithinPartitions(*keys, "leaf").mapInArrow(_merge, TEMPLATE)


def _n_blocks(n_words: int) -> int:
    """More blocks than words that may differ, so that templates which agree have one in common."""
    return n_words // FIXED_TO_DIFFERING + 1


def _block_hash(block: int) -> F.Column:
    """A hash of one block of the words behind the leading ones; a line with fewer blocks begins again with its first."""
    n_blocks = F.floor(F.col("n_words") / FIXED_TO_DIFFERING) + 1
    at, behind = F.lit(block) % n_blocks, F.col("n_words") - LEADING_WORDS
    start, end = F.floor(at * behind / n_blocks), F.floor((at + 1) * behind / n_blocks)
    return F.hash(at, F.slice("codes", (start + LEADING_WORDS + 1).cast("int"), (end - start).cast("int")))


def _shared_templates(parsed: DataFrame) -> DataFrame:
    """``leaf``, ``template`` and ``n_wild`` (its words that differ) of lines that share a template with different lines."""
    mark = F.pmod(F.xxhash64("n_words", "branch"), F.lit(MARKS)).cast("int")
    able = parsed.where("codes is not null")
    crowded = able.groupBy("n_words", "branch").agg(F.min("leaf").alias("least"), F.max("leaf").alias("most")).where("least < most")
    marks = np.zeros(MARKS, np.uint8)
    marks[crowded.select(mark.alias("mark")).distinct().toPandas()["mark"].to_numpy(np.int64)] = 1
    bits = np.packbits(marks, bitorder="little").view("<i8").tolist()
    marked = F.broadcast(parsed.sparkSession.createDataFrame([(bits,)], "marks array<long>"))
    near = able.join(marked, F.getbit(F.get("marks", F.shiftright(mark, 6)), mark % 64) == 1, "left_semi")
    templates = near.groupBy("n_words", "branch", "leaf").agg(F.min("n_fixed").alias("n_fixed"), F.first("codes").alias("codes"))
    part = F.pmod("leaf", F.lit(PARTS)).cast("int")
    merged = templates.select("n_words", "branch", part.alias("part"), "leaf", "n_fixed", "codes", F.array().cast("array<int>").alias("wild"), F.array("leaf").alias("leaves"))
    merged = corpus.stored(_merged_parts(merged))
    branch = ["n_words", "branch"]
    large = merged.groupBy(*branch).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BRANCH_SIZE).select(*branch)
    longest = corpus.stored(large).agg(F.max("n_words")).first()[0]
    if longest is None:
        merged = _merged_parts(merged.withColumn("part", F.lit(0)))
    else:
        divided = merged.join(large, branch, "left_semi")
        for block in range(_n_blocks(longest)):
            divided = _merged_parts(divided.withColumn("part", _block_hash(block)))
        merged = _merged_parts(merged.join(large, branch, "left_anti").withColumn("part", F.lit(0))).union(divided)
    return merged.where(F.size("leaves") > 1).select(F.explode("leaves").alias("leaf"), F.col("leaf").alias("template"), F.size("wild").alias("n_wild"))


def with_recurring_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with the numbers of its droppable lines (from 0) in ``dropped``.

    A line is droppable when its template recurs, unless its text is the one that
    keeps it: that of the smallest ``doc_id`` with the template.  So one copy of
    everything stays, and equal texts, which count as one, are treated alike.  A
    null or empty text has no lines.
    """
    parsed = corpus.stored(_parsed(docs))
    shared = corpus.stored(_shared_templates(parsed)).withColumnRenamed("leaf", "shared_leaf")
    placed = parsed.join(shared, F.col("leaf") == F.col("shared_leaf"), "left").select(
        "doc_id", "digest", "at", F.coalesce("template", "leaf").alias("template"), (F.col("length") - F.coalesce("n_wild", F.lit(0))).alias("length")
    )
    once = placed.groupBy("template", "digest").agg(F.min("doc_id").alias("doc_id"), F.min("length").alias("length"))
    recurring = (
        once.groupBy("template")
        .agg(F.count(F.lit(1)).alias("n_texts"), F.min("length").alias("length"), F.min(F.struct("doc_id", "digest"))["digest"].alias("keeper"))
        .where((F.col("n_texts") - 1) * F.col("length") >= F.when(F.col("length") < SHORT, REPEATED_SHORT_WORDS).otherwise(REPEATED_WORDS))
        .select("template", "keeper")
    )
    dropped = (
        placed.join(recurring, "template")
        .where("digest != keeper")
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("digest").alias("dropped_digest"))
        .agg(F.collect_set("at").alias("dropped"))
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("dropped_id")) & (F.xxhash64("row.text") == F.col("dropped_digest"))
    none = F.array().cast("array<int>")
    return docs.select(F.struct("*").alias("row")).join(dropped, same, "left").select("row", F.coalesce("dropped", none).alias("dropped"))


def _without_dropped() -> F.Column:
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    # A one-element array names the lines once, so they are not split again for each line.
    joined = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(kept, lambda at: F.get(all_, at)), "\n"))
    return F.when(F.size("dropped") > 0, F.get(joined, F.lit(0))).otherwise(F.col("row.text"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; all rows and other columns stay."""
    found = with_recurring_lines(docs)
    return found.select(*[_without_dropped().alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that other documents have, and how many lines it lost."""
    found = with_recurring_lines(corpus.documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("row.doc_id", F.size("dropped").cast("long").alias("n_dropped"), _without_dropped().alias("text"))
