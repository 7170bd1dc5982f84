"""Loading JSON Lines dumps without losing bad records: good ones to a typed table, bad lines to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadsift.sources import feed
from threadsift.sources.catalog import stored

_BAD = "__bad"


def parse_dump_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``line``, ``record`` under ``schema``, and ``reason`` for each row of ``lines`` (``line``).

    ``reason`` is null for a good record, ``unparsable`` for a line that is not one
    whole JSON object, and ``type`` when a value has the wrong type.  Spark's JSON
    parser turns a number into text where text is wanted, so top-level text
    columns are checked on the JSON value.
    """
    parsed = feed.parse_objects(lines, "line", "__v")
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    typed = F.from_json("line", T.StructType([*schema.fields, T.StructField(_BAD, T.StringType())]), {"columnNameOfCorruptRecord": _BAD})
    read = parsed.withColumn("record", F.when(F.col("__v").isNotNull(), typed))
    wrong = F.col(f"record.{_BAD}").isNotNull()
    for name in texts:
        wrong = wrong | ~feed.has_type(F.col("__v"), name, ("STRING", "VOID"))
    reason = F.when(F.col("__v").isNull(), F.lit(feed.UNPARSABLE)).when(wrong, F.lit(feed.TYPE_ERROR))
    return read.select("line", "record", reason.alias("reason"))


def load_dump(spark: SparkSession, json_path: str, schema: T.StructType, table_path: str, quarantine_path: str) -> None:
    """Write the dump's good records to ``table_path`` and its bad lines, with their reason, to ``quarantine_path``.

    Both are Parquet, and neither may exist.  Each line is parsed once.
    """
    lines = spark.read.option("lineSep", "\n").text(json_path).withColumnRenamed("value", "line")
    parsed = parse_dump_lines(lines, schema)
    kept = stored(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
    kept.where("reason IS NULL").select(*[F.col("record")[name].alias(name) for name in schema.names]).write.parquet(table_path)
    kept.where("reason IS NOT NULL").select("reason", "line").write.parquet(quarantine_path)
