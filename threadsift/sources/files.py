"""Readers and writers for the delivered file formats: label CSV, labelled-comment CSV, JSON Lines dumps.

CSV is read and written with ``"`` as both quote and escape character, so
quotes inside fields are doubled, and with leading and trailing spaces kept.
A null is an empty unquoted field and an empty string is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadsift.sources.schemas import (
    COMMENT_DUMP_SCHEMA,
    LABEL_COLUMNS,
    LABELLED_COLUMNS,
    LABELLED_SCHEMA,
    SUBMISSION_SCHEMA,
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Writing marks an empty string as "" so that it reads back apart from null.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# On reading, Spark turns both an empty field and "" into the null value; a
# quoted empty field is therefore first read as this private-use marker and
# then mapped back to the empty string.
_EMPTY_MARK = "\ue000\ue001empty\ue001\ue000"


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hand labels from CSV with a header, label types inferred as delivered.

    Types are inferred in one pass over the file; the id is then read as a
    string whatever it looks like, so an id made only of digits keeps its
    leading zeros.  Quoted ids may hold line breaks; each file is therefore read
    by one task, and several files in parallel.
    """
    options = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}
    reader = spark.read.options(**options)
    inferred = reader.option("inferSchema", "true").csv(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == "Input_id" else f.dataType) for f in inferred.fields]
    df = spark.read.options(**options, enforceSchema="false").schema(T.StructType(fields)).csv(path)
    comment_id = F.when(F.col("Input_id") == _EMPTY_MARK, F.lit("")).otherwise(F.col("Input_id"))
    return df.select(comment_id.alias("Input_id"), *[F.col(c).try_cast("int").alias(c) for c in LABEL_COLUMNS])


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled comments from CSV under the fixed ten-column schema, bound by position.

    Bodies may hold quoted line breaks, so files are parsed in multi-line mode
    (each file is then read by one task; write many part files to read in parallel).
    """
    df = spark.read.options(**CSV_OPTIONS, emptyValue=_EMPTY_MARK, multiLine="true", mode="FAILFAST").schema(LABELLED_SCHEMA).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in LABELLED_SCHEMA.fields
        ]
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with one header per part file; fails if ``path`` exists.

    Parts are written in parallel unless ``single_file`` asks for one part.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_labelled_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write labelled comments in the ten-column file order."""
    write_csv(df.select(*LABELLED_COLUMNS), path, single_file)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines, plain or compressed (the codec follows the file extension), keys varying by record.

    With ``schema`` absent keys read as null and no inference pass is made.  A
    line that doesn't parse, or has a value of the wrong type in a column that is
    read, fails the job instead of turning into nulls.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_comments_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, path, COMMENT_DUMP_SCHEMA)


def read_submissions_json(spark: SparkSession, path: str, schema: T.StructType | None = SUBMISSION_SCHEMA) -> DataFrame:
    """The submission dump with nested previews; pass ``schema=None`` to infer the types instead."""
    df = read_json_lines(spark, path, schema)
    if schema is None:
        present = set(df.columns)
        df = df.select(
            *[F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in SUBMISSION_SCHEMA.fields]
        )
    return df
