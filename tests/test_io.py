"""Round trips through the delivered file formats."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from helpers import rows
from threadsift.sources import files
from threadsift.sources.catalog import read_table
from threadsift.sources.schemas import LABELLED_SCHEMA


def test_labelled_csv_round_trip(spark, work_dir):
    # Invented rows with quotes, commas, line breaks, padding, nulls and empty strings.
    data = [
        ("i1", 'he said "hi", then\nleft', 1, -1, 0, "1735689600", "t3_abc", None, "i1", "  padded  "),
        ("i2", "", None, 0, -99, "1", "abc", "", "i2", "x\ry"),
        ("i3", None, 1, 1, 1, None, None, "flair, with comma", "i3", '"'),
    ]
    df = spark.createDataFrame(data, LABELLED_SCHEMA)
    path = os.path.join(work_dir, "labelled_round_trip")
    files.write_labelled_csv(df.repartition(2), path)
    assert rows(files.read_labelled_csv(spark, path)) == rows(df)
    with pytest.raises(Exception):
        files.write_labelled_csv(df, path)


def test_label_csv_inferred(spark, work_dir):
    path = os.path.join(work_dir, "labels_csv")
    os.makedirs(path)
    with open(os.path.join(path, "labels.csv"), "w") as f:
        f.write('Input_id,labeldem,labelgop,labeldjt\n"0012345",1,-1,\n"abc",0,-99,1\n"abc",0,1,1\n"a\nb""c",1,,0\n')
    out = files.read_labels_csv(spark, path)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "int", "int", "int"]
    want = [("0012345", 1, -1, None), ('a\nb"c', 1, None, 0), ("abc", 0, -99, 1), ("abc", 0, 1, 1)]
    assert sorted(map(tuple, out.collect())) == want


def test_submissions_json_round_trip(spark, work_dir):
    subs = read_table(spark, tables("sf0.001"), "submissions")
    path = os.path.join(work_dir, "submissions_json")
    subs.write.option("compression", "bzip2").json(path)
    assert any(name.endswith(".bz2") for name in os.listdir(path))
    assert rows(files.read_submissions_json(spark, path)) == rows(subs)
    inferred = files.read_submissions_json(spark, path, schema=None)
    assert rows(inferred) == rows(subs)


def test_single_file_only_on_request(spark, work_dir):
    df = spark.range(100).select(F.col("id").cast("string").alias("Input_id"))
    many, one = os.path.join(work_dir, "many_parts"), os.path.join(work_dir, "one_part")
    files.write_csv(df.repartition(4), many)
    files.write_csv(df.repartition(4), one, single_file=True)
    parts = lambda p: [n for n in os.listdir(p) if n.endswith(".csv")]
    assert len(parts(many)) > 1 and len(parts(one)) == 1
