"""The SQL functions give the DataFrame cleaner's results."""

from conftest import tables
from helpers import rows
from threadsift.operators import cleaning
from threadsift.plans import label_jobs, sql_functions


def test_sql_equals_dataframe(spark):
    prepared = label_jobs.join_submission_titles(spark, tables("sf0.01"))
    via_sql = sql_functions.select_tokens_sql(spark, prepared)
    via_df = cleaning.ngram_tokens(prepared, "body", "body_tokens", compat=True).select("id", "labeldjt", "body_tokens")
    assert rows(via_sql) == rows(via_df)
    assert not [v for v in spark.catalog.listTables() if v.name.startswith("labelled_rows_")]


def test_sql_functions_on_odd_text(spark):
    sql_functions.register_text_functions(spark)
    df = spark.sql("SELECT convert(sanitize(b)) AS t FROM VALUES ('Wow'), (''), (NULL), ('a b c') AS v(b)")
    assert [r.t for r in df.collect()] == [["wow", "", ""], ["", "", ""], [], ["a", "b", "c", "a_b", "b_c", "a__c"]]


def test_default_rules_in_sql(spark):
    sql_functions.register_text_functions(spark, compat=False)
    comments = spark.read.parquet(tables("odd") + "/comments.parquet").select("id", "body")
    via_sql = comments.selectExpr("id", "convert(sanitize(body)) AS tokens")
    assert rows(via_sql) == rows(cleaning.ngram_tokens(comments, "body", "tokens").select("id", "tokens"))
