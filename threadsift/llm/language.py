"""The language of web pages: what the text looks like, weighed with what markup and address say.

The text's likelihood under each language comes from byte trigrams, counted over
labelled documents.  What a declared language means, and which languages a host
serves, is learned from the pages themselves by grouped counts.  A host with few
pages leans on its domain, a domain on its suffix, and a suffix on all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import corpus
from threadsift.sources.catalog import read_table

BUCKETS = 1 << 13
#: Neighbouring trigrams say much the same, so each counts for this part of independent evidence.
TEXT_WEIGHT = 0.1
#: How many pages' worth of evidence the level above gives to a host, domain or suffix.
SMOOTHING = 5.0

_NO_LETTER = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes.maketrans(_NO_LETTER, b" " * len(_NO_LETTER))
#: What a browser does not show: scripts, styles, comments and tags.  What is not closed lasts to the end.
_HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)


def trigrams(text: str | None) -> np.ndarray:
    """The bucket of every three neighbouring bytes of the text's words in lower case."""
    words = b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_TO_SPACE).split())
    codes = np.frombuffer(b" " + words + b" ", dtype=np.uint8).astype(np.uint32)
    return ((codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> 13) % BUCKETS if words else codes[:0]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``n`` over all rows of ``labelled`` (``text``, ``lang``) that have a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts[lang] = counts.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    rows = labelled.where("lang is not null").select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def _likelihoods(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the log-likelihood of each bucket in each; as many numbers as languages times buckets."""
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    n = np.ones((len(languages), BUCKETS))
    n[np.searchsorted(languages, table["lang"]), table["bucket"]] += table["n"]
    return languages, np.log(n / n.sum(axis=1, keepdims=True))


def _shares(counts: Column, above: Column, own: Column) -> Column:
    """Each language's share at a level, its count without the page itself smoothed by the level above."""
    others = F.zip_with(counts, own, lambda n, mine: n - mine)
    total = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(others, above, lambda n, share: (n + SMOOTHING * share) / (total + SMOOTHING))


def identify(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id``, ``lang``, ``probability``, ``text_lang``, ``declared`` and ``host`` for each of ``pages`` (``page_id``, ``url``, ``html``).

    ``text_lang`` is what the text alone says, and null for a page without words;
    such a page gets the language that its markup and host suggest.  A missing
    address or declaration adds no evidence.  Without labelled texts, ``lang`` and
    ``probability`` are null.  Equal probabilities go to the first language by name.
    """
    languages, likelihood = _likelihoods(trigram_counts(labelled))
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))

    @F.pandas_udf("array<double>")
    def text_scores(sources: pd.Series) -> pd.Series:
        shown = (trigrams(html.unescape(_HIDDEN.sub(" ", source or ""))) for source in sources)
        return pd.Series([likelihood[:, codes].sum(axis=1) * TEXT_WEIGHT if len(codes) else None for codes in shown], dtype=object)

    read = pages.select("page_id", host.alias("host"), declared.alias("declared"), (text_scores("html") if languages else F.lit(None).cast("array<double>")).alias("scores"))
    if not languages:
        return read.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"), "declared", "host")
    best = lambda values: F.array_position(values, F.array_max(values)).cast("int")
    scored = corpus.stored(read.withColumn("guess", best(F.col("scores"))))
    one_hot = F.array(*[F.coalesce((F.col("guess") == k).cast("double"), F.lit(0.0)) for k in range(1, len(languages) + 1)])
    counted = scored.select(
        "*",
        F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0).alias("domain"),
        F.regexp_extract("host", r"[^.]+$", 0).alias("suffix"),
        one_hot.alias("own"),
    )
    sums = F.array(*[F.sum(F.get("own", F.lit(k))) for k in range(len(languages))])
    totals = counted.agg(sums).first()[0]
    totals = [n or 0.0 for n in totals]
    out = counted
    for level in ("suffix", "domain", "host", "declared"):
        out = out.join(counted.where(F.col(level).isNotNull()).groupBy(level).agg(sums.alias(f"{level}_counts")), level, "left")
    shares = F.array(*[F.lit((n + 1) / (sum(totals) + len(totals))) for n in totals])
    for level in ("suffix", "domain", "host"):
        shares = F.when(F.col(f"{level}_counts").isNull(), shares).otherwise(_shares(F.col(f"{level}_counts"), shares, F.col("own")))
        out = out.withColumn(f"{level}_shares", shares)
        shares = F.col(f"{level}_shares")
    # How often pages of a language declare what this page declares.
    sayings = F.zip_with(F.zip_with("declared_counts", "own", lambda n, mine: n - mine), F.array(*map(F.lit, totals)), lambda n, total: F.log((n + 0.5) / (total + 1.0)))
    evidence = F.zip_with(F.transform(shares, lambda share: F.log(share)), F.coalesce(sayings, F.array(*[F.lit(0.0)] * len(languages))), lambda a, b: a + b)
    fused = out.withColumn("fused", F.zip_with(evidence, F.coalesce("scores", F.array(*[F.lit(0.0)] * len(languages))), lambda a, b: a + b))
    names = F.array(*map(F.lit, languages))
    weight = F.aggregate("fused", F.lit(0.0), lambda total, value: total + F.exp(value - F.array_max("fused")))
    return fused.select("page_id", F.get(names, best(F.col("fused")) - 1).alias("lang"), (1 / weight).alias("probability"), F.get(names, F.col("guess") - 1).alias("text_lang"), "declared", "host")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with trigrams counted over all documents."""
    return identify(read_table(spark, tables_dir, "pages"), corpus.documents(spark, tables_dir))
