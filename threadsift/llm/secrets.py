"""Credentials in texts: known shapes, and strings that look random by their Shannon entropy.

Known shapes are found by pattern.  Beyond those, long strings of one class of
characters are candidates.  A window slides over each; the number of times every
character stands in it changes by one character in and one out, and so does the
sum that gives the entropy.  A candidate counts when a window reaches its class's
threshold, unless the allow-list explains it.  All of it is built from Spark SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind of secret to its pattern and the test that a match must pass.  Spans that begin together are listed in this order.
SHAPES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (ASSIGNMENT, lambda found: F.char_length(F.regexp_extract(found, ASSIGNMENT, 2)) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda found: F.char_length(found) >= 18),
    "hex": ("[0-9a-f]{16,}", lambda found: F.lit(True)),
}
#: Class of characters to its pattern, the window's width and the least entropy, in bits a character, of a random string.
#: A window of random characters of the class falls below its limit in less than 1 % of cases.
CLASSES = {
    "mixed": ("[A-Za-z0-9+/_=-]{20,}", 20, 3.6),
    "upper": ("[A-Z0-9]{20,}", 20, 3.34),
    "upperhex": ("[0-9A-F]{32,}", 32, 3.2),
}
#: Candidates that are no secrets: made of words and numbers, in capitals without a digit, without a letter, UUIDs, and marked placeholders.
ALLOWED = (
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]++|[+/_=-]++)++$|^[^0-9a-z]*$|^[^A-Za-z]*$"
    r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:example|placeholder|your[_-]|x{6})"
)
#: What a candidate assigns: all after its last =, but for padding.
VALUE = r"(?<![^=])[^=]++=*+$"

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches of a text whose places are worked out together.
BLOCK = 256


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column], kind: str, rank: int) -> Column:
    """The kept matches of ``pattern`` in ``text`` as spans in code points; the texts between matches give their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
    steps = F.zip_with(between, found, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("size"), keep(match).alias("kept")))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(match["kept"], F.concat(done["spans"], span)).otherwise(done["spans"]).cast(SPAN).alias("spans"))

    def block(done: Column, steps: Column, first: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), F.array().cast(SPAN).alias("spans"))
        added = lambda own: F.struct(own["at"].alias("at"), F.concat(done["spans"], F.array(own["spans"])).alias("spans"))
        return F.aggregate(F.slice(steps, first, BLOCK), begin, step, added)

    # Every added span copies those before it, so they are gathered in blocks.
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    firsts = lambda steps: F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK))
    in_blocks = lambda steps: F.aggregate(firsts(steps), begin, lambda done, first: block(done, steps, first), lambda done: F.flatten(done["spans"]))
    # A one-element array names the matches once, so the text is not searched again for each block.
    spans = F.get(F.transform(F.array(steps), in_blocks), F.lit(0))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def highest_entropy(candidate: Column, width: int) -> Column:
    """The highest Shannon entropy, in bits a character, of a window of ``width`` characters; 0 for shorter strings."""
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def over(chars: Column) -> Column:
        def count(char: Column, first: Column, size: Column) -> Column:
            return F.size(F.filter(F.slice(chars, first, size), lambda other: other == char)).cast("double")

        def step(done: Column, at: Column) -> Column:
            left = F.element_at(chars, F.greatest(at - width, F.lit(1)))
            n_left = count(left, at - width, F.lit(width))
            after_leaving = F.when(at > width, done["terms"] - term(n_left) + term(n_left - 1)).otherwise(done["terms"])
            n_new = count(F.element_at(chars, at), F.greatest(at - width + 1, F.lit(1)), F.least(at - 1, F.lit(width - 1)))
            terms = after_leaving - term(n_new) + term(n_new + 1)
            entropy = F.when(at >= width, F.log2(F.lit(float(width))) - terms / width).otherwise(F.lit(0.0))
            return F.struct(terms.alias("terms"), F.greatest(done["best"], entropy).alias("best"))

        start = F.struct(F.lit(0.0).alias("terms"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step, lambda done: done["best"])

    # A one-element array names the characters once, so they are not split again at each step.
    return F.element_at(F.transform(F.array(F.split(candidate, "")), over), 1)


def secret_spans(text: Column) -> Column:
    """All spans in ``text``, by start and then kind; ``rank`` is below ``len(SHAPES)`` for known shapes.  A null or empty text has none."""
    text = F.coalesce(text, F.lit(""))
    found = [_matches(text, pattern, keep, kind, rank) for rank, (kind, (pattern, keep)) in enumerate(SHAPES.items())]
    for rank, (kind, (pattern, width, least)) in enumerate(CLASSES.items(), len(SHAPES)):
        random = lambda match, width=width, least=least: F.when(F.regexp_extract(match, VALUE, 0).rlike(ALLOWED), F.lit(False)).otherwise(highest_entropy(match, width) >= least)
        found.append(_matches(text, pattern, random, kind, rank))
    return F.array_sort(F.concat(*found))


def with_secrets(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with the spans of its ``text`` in ``spans``."""
    return docs.select(F.struct("*").alias("row")).withColumn("spans", secret_spans(F.col("row.text")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each known shape it holds, a digest of their places, and the places of all secrets."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda span: span["rank"] < len(SHAPES))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(corpus.documents(spark, tables_dir).select("doc_id", "text")).select(
        "row.doc_id", *[count(kind) for kind in SHAPES], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
