"""Parsing the raw comment feed: one JSON Lines record per row.

Each line is parsed once into a ``VARIANT`` with ``try_parse_json``, which
follows RFC 8259 strictly (no single quotes, NaN, comments or leading zeros;
a byte-order mark or a truncated record does not parse).  A line parses when,
apart from surrounding JSON whitespace, it is exactly one object.  Spark's
JSON readers stop after the first value, so the line is parsed as the first
element of an array whose second element is a marker made for this run: with
anything after the object, the marker is not where it should be.  A key may
repeat, as RFC 8259 permits; its last value counts.

Types are checked on the variant itself, so a digit string in an integer
field is a type error rather than being cast.

The parsed lines pass through an ``observe`` node counting lines and bad
lines.  Besides the metric, it keeps filters on ``reason`` from being pushed
below the parse, where they would repeat ``try_parse_json`` once per check.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.sources.schemas import COMMENT_RECORD_SCHEMA

STRING_KEYS = ("id", "body", "link_id", "parent_id", "author", "author_flair_text", "subreddit")
INTEGER_KEYS = ("created_utc", "score", "retrieved_on")

# Reasons a line cannot become a comment row, in the order they are checked.
UNPARSABLE = "unparsable"
TYPE_ERROR = "type"
MISSING_ID = "missing_id"
MISSING_BODY = "missing_body"

_JSON_WS = "[ \\t\\n\\r]"
_observation_ids = itertools.count()


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _field_type(v: Column, key: str) -> Column:
    """Variant type name of ``key`` (``STRING``, ``BIGINT``, ``VOID`` for JSON null ...); null when absent."""
    return F.schema_of_variant(_field(v, key))


def has_type(v: Column, key: str, allowed: tuple[str, ...]) -> Column:
    """Whether ``key`` is absent from the record or has one of the variant types ``allowed``."""
    t = _field_type(v, key)
    return t.isNull() | t.isin(*allowed)


def parse_objects(lines: DataFrame, line_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the line as a variant when it is exactly one JSON object, else null."""
    raw = F.col(line_col)
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marker = uuid.uuid4().hex
    wrapped = F.when(raw.rlike(f"^{_JSON_WS}*\\{{"), F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{marker}"]'))))
    alone = F.schema_of_variant(F.variant_get("__array", "$[1]", "variant")) == "STRING"
    alone = alone & (F.try_variant_get("__array", "$[1]", "string") == marker)
    return lines.withColumn("__array", wrapped).withColumn(out_col, F.when(alone, F.variant_get("__array", "$[0]", "variant"))).drop("__array")


def parse_feed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``__v`` (the parsed record, null when the line does not parse) and ``reason``.

    ``reason`` is null for a usable comment record, otherwise the first of
    ``unparsable``, ``type``, ``missing_id`` and ``missing_body`` that applies.
    """
    df = parse_objects(lines, line_col, "__v")
    v = F.col("__v")
    type_ok = F.lit(True)
    for key in STRING_KEYS:
        type_ok = type_ok & has_type(v, key, ("STRING", "VOID"))
    for key in INTEGER_KEYS:
        type_ok = type_ok & has_type(v, key, ("BIGINT", "VOID"))
    record_id = F.variant_get(v, "$.id", "string")
    reason = (
        F.when(v.isNull(), F.lit(UNPARSABLE))
        .when(~type_ok, F.lit(TYPE_ERROR))
        .when(record_id.isNull() | (record_id == ""), F.lit(MISSING_ID))
        .when(F.variant_get(v, "$.body", "string").isNull(), F.lit(MISSING_BODY))
    )
    return df.withColumn("reason", reason).observe(
        f"feed_lines_{next(_observation_ids)}",
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("reason")).alias("bad_lines"),
    )


def typed_fields(v: Column) -> list[Column]:
    """The ten comment fields read from a parsed record; absent keys and JSON nulls give null."""
    return [F.variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in COMMENT_RECORD_SCHEMA.fields]


def scan_comment_lines(lines: DataFrame) -> DataFrame:
    """``seq`` and the ten typed fields of every line that parses without a type error."""
    parsed = parse_feed_lines(lines)
    ok = parsed.where(F.col("__v").isNotNull() & (F.col("reason").isNull() | F.col("reason").isin(MISSING_ID, MISSING_BODY)))
    return ok.select("seq", *typed_fields(F.col("__v")))


def quarantine_comment_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot become a usable comment row, unchanged, with its first reason."""
    parsed = parse_feed_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select("seq", "file_name", "line", "reason")


def good_records(lines: DataFrame) -> DataFrame:
    """``seq`` and the ten typed fields of every usable line (one row per delivered line)."""
    parsed = parse_feed_lines(lines)
    return parsed.where(F.col("reason").isNull()).select("seq", *typed_fields(F.col("__v")))


def ingest_comment_feed(lines: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Distinct usable records: lines equal in all ten fields (redeliveries) give one row.

    With ``keep_seq`` the largest ``seq`` among a record's deliveries is kept,
    which the upsert into the comment dump uses to order tied feed records.
    The grouping is combined map-side, so heavily repeated records are reduced
    before the shuffle.
    """
    cols = [f.name for f in COMMENT_RECORD_SCHEMA.fields]
    distinct = good_records(lines).groupBy(*cols).agg(F.max("seq").alias("seq"))
    return distinct if keep_seq else distinct.select(*cols)


def bodies_to_clean(lines: DataFrame) -> DataFrame:
    """``seq``, ``id`` and ``body`` of every line that parses as an object whose body is a JSON string."""
    parsed = parse_feed_lines(lines)
    v = F.col("__v")
    is_string = F.schema_of_variant(_field(v, "body")) == "STRING"
    return parsed.where(v.isNotNull() & is_string).select(
        "seq", F.variant_get(v, "$.id", "string").alias("id"), F.variant_get(v, "$.body", "string").alias("body")
    )


def json_key_coverage(lines: DataFrame) -> DataFrame:
    """Per top-level key of the parsed lines: lines holding it, with a JSON null, with a JSON string."""
    spark = lines.sparkSession
    parsed = parse_feed_lines(lines).where(F.col("__v").isNotNull()).select("__v")
    entries = parsed.lateralJoin(spark.tvf.variant_explode(F.col("__v").outer()))
    kind = F.schema_of_variant(F.col("value"))
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "VOID").alias("n_null"),
        F.count_if(kind == "STRING").alias("n_string"),
    )


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, bad lines by reason, and first and last arrival."""
    parsed = parse_feed_lines(lines)
    r = F.col("reason")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(r).alias("n_bad"),
        F.count_if(r == UNPARSABLE).alias("n_unparsable"),
        F.count_if(r == TYPE_ERROR).alias("n_type"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
